"""Base classes and helpers for streaming jobs. Each job stores its checkpoint and tables in one folder."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chatlake.functions.times import DAY
from chatlake.scaling.skew import broadcast_if_small
from chatlake.session import session_settings
from chatlake.storage.tables import KeyedTable

# Time-based tables are partitioned by period, and a micro-batch reads only the partitions it affects. A live
# micro-batch covers hours of data, while a backfill covers months.
LIVE_PERIOD = DAY
BACKFILL_PERIOD = 28 * DAY


def affected_keys(batch_df: DataFrame, *key_columns: str) -> DataFrame:
    """Return the batch's distinct numeric join keys, used to select the stored rows it affects.

    A small key set is broadcast, so a large table is filtered without a shuffle. Otherwise both sides are shuffled.
    Cardinality is estimated with a HyperLogLog sketch, since an exact count would require another shuffle.
    """
    approx_key_count = batch_df.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*key_columns)))
    ).first()[0]
    return broadcast_if_small(
        batch_df.select(*key_columns).distinct(), approx_key_count
    )


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame to executor disk, not memory, for reuse across the actions in a ``with`` block."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


def add_counts(
    table: KeyedTable, deltas_df: DataFrame, count_columns: Sequence[str], batch_id: int
) -> None:
    """Add the deltas to the stored counts for each key. Delete keys whose first count column reaches zero."""
    if table.has(batch_id):
        return
    stored_df = table.read(table.partitions_of(deltas_df))
    totals_df = (
        deltas_df.withColumn("is_changed", F.lit(True))
        .unionByName(stored_df, allowMissingColumns=True)
        .groupBy(*table.key, *table.versions.partition_by)
        .agg(
            *[F.sum(name).alias(name) for name in count_columns],
            F.bool_or("is_changed").alias("is_changed"),
        )
    )
    table.upsert(
        totals_df.filter("is_changed"), batch_id, delete_if=F.col(count_columns[0]) == 0
    )


class StreamJob(ABC):
    """Base streaming job. All state is persisted, so a new instance on the same folder resumes from the checkpoint."""

    # Spark config for this job's query only; a streaming query clones the session when it starts.
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.folder = job_dir.rstrip("/")

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer that updates this job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or keep running if given a trigger interval such as ``"1 minute"``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with session_settings(self.spark, self.settings):
            return writer.trigger(**trigger).start()


class MergingJob(StreamJob):
    """A job that merges each micro-batch into stored tables.

    Spark retries a failed micro-batch with the same batch ID, and the tables skip IDs they have already committed,
    giving exactly-once semantics. Unlike watermarked state, stored tables accept arbitrarily late data.
    """

    # Let adaptive execution coalesce cached plans too, so a small micro-batch produces few tasks and files.
    settings = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into the rows and columns that ``merge`` needs."""

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. Must be idempotent for a given batch ID."""

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        return self.prepare(*streams).writeStream.foreachBatch(self._merge_cached)

    def _merge_cached(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            self.merge(batch_df, batch_id)
        finally:
            batch_df.unpersist()
