"""Streaming jobs for the JSON Lines feed, a stream of ``line_id``, ``received_at`` and ``payload``."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chatlake.functions.messages import SENT, is_valid, rejection_reason
from chatlake.functions.times import DAY, HOUR, MINUTE, WEEK, period_index
from chatlake.operators.enhance import YEAR_MONTH, with_time_columns
from chatlake.plain_sql import FEED_LINES_CTE, utc_timestamp_sql, valid_messages_cte
from chatlake.schemas import MESSAGE_SCHEMA, MESSAGE_FEED_SCHEMA, TIME_COLUMNS_SCHEMA
from chatlake.sources.json_lines import parse_lines
from chatlake.sources.tables import read_message_feed
from chatlake.storage.journal import pin_parameters
from chatlake.storage.tables import BatchTable, KeyedTable
from chatlake.storage.workspace import job_folder
from chatlake.streaming.job import MergingJob, StreamJob, add_counts, affected_keys
from chatlake.streaming.replay import BATCH_ROWS, BY_RECEIVED_AT, replay


class FeedIngest(StreamJob):
    """Stores valid lines as enhanced messages and quarantines the rest with their payload and rejection reason.

    Both use one file sink, partitioned as ``status=stored/year=/month=`` and ``status=quarantined``, so
    each line is parsed once and a single commit writes it to exactly one of the two.
    """

    _SCHEMA = f"{MESSAGE_FEED_SCHEMA}, {MESSAGE_SCHEMA}, reason string, status string, {TIME_COLUMNS_SCHEMA}"

    def writer(self, feed_df: DataFrame) -> DataStreamWriter:
        reason = F.when(F.col("is_corrupt"), "corrupt").otherwise(rejection_reason())
        lines_df = (
            with_time_columns(parse_lines(feed_df))
            .withColumn("reason", reason)
            .drop("is_corrupt")
        )
        is_accepted = F.col("reason").isNull()
        routed_df = lines_df.withColumns(
            {name: F.when(is_accepted, F.col(name)) for name in (SENT, *YEAR_MONTH)}
            | {"payload": F.when(~is_accepted, F.col("payload"))}
            | {"status": F.when(is_accepted, "stored").otherwise("quarantined")}
        )
        writer = routed_df.writeStream.format("parquet").partitionBy(
            "status", *YEAR_MONTH
        )
        return writer.option("path", f"{self.folder}/lines")

    def read(self) -> DataFrame:
        return self._with_status("stored").drop("payload", "reason")

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines with their rejection reasons."""
        return self._with_status("quarantined").select(
            "line_id", "received_at", "payload", "reason"
        )

    def _with_status(self, status: str) -> DataFrame:
        lines_df = self.spark.read.schema(self._SCHEMA).parquet(f"{self.folder}/lines")
        return lines_df.filter(F.col("status") == status).drop("status")


class FeedDeduplication(MergingJob):
    """Drops a line if the same payload, whether kept or dropped, was received at most ``memory_seconds`` earlier.

    Lines must arrive in order. ``dropDuplicatesWithinWatermark`` would measure from the kept line only, and would
    send all duplicates of a payload to one task; here they are aggregated before the shuffle. The state table holds
    payload digests: a micro-batch looks up and appends only its own, and expired partitions are dropped without a scan.
    """

    _PERIODS_IN_MEMORY = 4

    def __init__(self, spark: SparkSession, job_dir: str, memory_seconds: int = DAY):
        super().__init__(spark, job_dir)
        pin_parameters(spark, self.folder, memory_seconds=memory_seconds)
        self.memory_micros = memory_seconds * 1_000_000
        self.kept = BatchTable(
            spark, f"{self.folder}/kept_lines", "line_id bigint, payload string"
        )
        state_schema = "digest binary, micros bigint, period bigint"
        self.memory = BatchTable(
            spark, f"{self.folder}/receipts", state_schema, ["period"]
        )

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        digest = F.unhex(F.sha2("payload", 256)).alias("digest")
        received_micros = F.unix_micros("received_at").alias("micros")
        return feed_df.filter(F.col("payload") != "").select(
            "line_id", "payload", digest, received_micros
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        (latest_micros,) = batch_df.agg(F.max("micros")).first()
        if latest_micros is None:
            return
        # Slots are as long as the deduplication window, so only a payload's first occurrence in each can be kept.
        # State rows have a null line id, which sorts them first and excludes them from the output.
        state_df = self.memory.read().join(
            affected_keys(batch_df, "digest"), "digest", "left_semi"
        )
        slots_df = (
            batch_df.unionByName(state_df, allowMissingColumns=True)
            .groupBy(
                "digest",
                (F.col("micros") - F.pmod("micros", F.lit(self.memory_micros))).alias(
                    "slot"
                ),
            )
            .agg(
                F.min(F.struct("micros", "line_id", "payload")).alias("first"),
                F.max("micros").alias("micros"),
            )
        )
        gap = F.col("first.micros") - F.lag("micros").over(
            Window.partitionBy("digest").orderBy("slot")
        )
        deduped_df = slots_df.withColumn(
            "is_fresh", F.coalesce(gap > self.memory_micros, F.lit(True))
        ).filter("is_fresh")
        self.kept.append_and_merge(
            deduped_df.select("first.*").filter(F.col("line_id").isNotNull()), batch_id
        )

        cutoff = latest_micros - self.memory_micros
        period_micros = self.memory_micros // self._PERIODS_IN_MEMORY
        last_seen_df = (
            batch_df.filter(F.col("micros") >= cutoff)
            .groupBy("digest")
            .agg(F.max("micros").alias("micros"))
        )
        self.memory.append_and_merge(
            last_seen_df.withColumn("period", period_index("micros", period_micros)),
            batch_id,
        )
        partitions = self.memory.partitions()
        self.memory.forget(
            [
                name
                for name in partitions
                if int(name.removeprefix("period=")) < cutoff // period_micros
            ]
        )

    def read(self) -> DataFrame:
        return self.kept.read()


class FeedQuality(MergingJob):
    """Counts corrupt and invalid lines by arrival time in one-hour windows that slide every 15 minutes.

    Each micro-batch is added to the stored window counts, so a file is counted however late it arrives.
    """

    _COUNTS = ["line_count", "corrupt_lines", "invalid_lines"]
    _STEP = 15 * MINUTE

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        schema = ", ".join(
            f"{name} bigint" for name in ["window_start", *self._COUNTS, "period"]
        )
        self.windows = KeyedTable(
            spark, f"{self.folder}/windows", schema, ["window_start"], ["period"]
        )

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        quarter_hour = (
            period_index(F.unix_seconds("received_at"), self._STEP) * self._STEP
        ).alias("quarter")
        return parse_lines(feed_df).select(
            quarter_hour,
            "is_corrupt",
            (~F.col("is_corrupt") & ~is_valid()).alias("is_invalid"),
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy("quarter").agg(
            F.count("*"), F.count_if("is_corrupt"), F.count_if("is_invalid")
        )
        window_starts = F.sequence(
            F.col("quarter") - HOUR + self._STEP, F.col("quarter"), F.lit(self._STEP)
        )
        windows_df = counts_df.toDF("quarter", *self._COUNTS).withColumn(
            "window_start", F.explode(window_starts)
        )
        add_counts(
            self.windows,
            windows_df.withColumn("period", period_index("window_start", 52 * WEEK)),
            self._COUNTS,
            batch_id,
        )

    def read(self) -> DataFrame:
        bad_lines = F.col("corrupt_lines") + F.col("invalid_lines")
        return (
            self.windows.read()
            .drop("period")
            .withColumn("bad_share", bad_lines / F.col("line_count"))
        )


def stream_ingest_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Replay the feed into a message table partitioned by year and month, quarantining corrupt and invalid lines.

    Returns one row per stored line, including late arrivals.
    """
    stored_df = _replay_feed(
        FeedIngest(spark, job_folder(spark, "feed-ingest", output_dir)),
        data_dir,
        batch_rows,
    )
    return stored_df.select(
        "line_id",
        "order_id",
        "from_id",
        "sender_app_type",
        "order_stage",
        SENT,
        *YEAR_MONTH,
    )


def stream_dedupe_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Replay and deduplicate the feed, keeping lines whose payload was not seen in the previous 24 hours.

    Payloads are compared byte for byte. Null and empty payloads are dropped.
    """
    return _replay_feed(
        FeedDeduplication(spark, job_folder(spark, "feed-dedupe", output_dir)),
        data_dir,
        batch_rows,
    )


def stream_feed_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Replay the feed and return the fraction of bad lines per one-hour window, sliding every 15 minutes.

    A line is corrupt if it is not a JSON object, and invalid if it is an object that fails message validation.
    """
    return _replay_feed(
        FeedQuality(spark, job_folder(spark, "feed-quality", output_dir)),
        data_dir,
        batch_rows,
    )


def _replay_feed(job: StreamJob, data_dir: str, batch_rows: int) -> DataFrame:
    replay(job, [read_message_feed(job.spark, data_dir)], BY_RECEIVED_AT, batch_rows)
    return job.read()


INGESTED_LINES_SQL = f"""
WITH {FEED_LINES_CTE}, {valid_messages_cte("feed_lines")}
SELECT line_id, order_id, from_id, sender_app_type, order_stage, sent AS message_sent_timestamp,
       year({utc_timestamp_sql("sent")})::INT AS year, month({utc_timestamp_sql("sent")})::INT AS month
FROM valid
"""

DEDUPLICATED_FEED_SQL = """
SELECT line_id, payload FROM message_feed line
WHERE payload <> '' AND NOT EXISTS (
    FROM message_feed earlier
    WHERE earlier.payload = line.payload
      AND (earlier.received_at, earlier.line_id) < (line.received_at, line.line_id)
      AND earlier.received_at >= line.received_at - INTERVAL 24 HOURS
)
"""

FEED_QUALITY_SQL = f"""
WITH {FEED_LINES_CTE}, {valid_messages_cte("feed_lines")}
SELECT window_start, count(*) AS line_count, count(*) FILTER (is_corrupt) AS corrupt_lines,
       count(*) FILTER (NOT is_corrupt AND line_id NOT IN (SELECT line_id FROM valid)) AS invalid_lines,
       (corrupt_lines + invalid_lines) / line_count AS bad_share
FROM (SELECT *, (floor(received / 900)::BIGINT - unnest([0, 1, 2, 3])) * 900 AS window_start FROM feed_lines)
GROUP BY window_start
"""
