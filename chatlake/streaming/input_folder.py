"""Ingest message files as they arrive, instead of waiting for the monthly run.

Spark's file source tracks every discovered file on the driver. To avoid that, tasks list the input folder and record new
files as notifications in a few Parquet files, which are streamed instead. Micro-batch tasks then read the listed files.
"""

import time
import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.functions import paths
from chatlake.functions.times import parse_strict_date
from chatlake.operators.enhance import YEAR_MONTH, enhance, rejects
from chatlake.plain_sql import FILE_RECORDS_CTE, valid_messages_cte
from chatlake.quality.checks import total_by_run
from chatlake.scaling.running import SortedGroups, total
from chatlake.schemas import CHAT_MESSAGES_SCHEMA, ENHANCED_MESSAGES_SCHEMA
from chatlake.session import run_concurrently
from chatlake.sources.array_pieces import PIECE_BYTES
from chatlake.sources.folders import list_folder, encode_file_name, write_files
from chatlake.sources.json_files import FILE_MESSAGES_SQL, records_of, unpack_arrays
from chatlake.sources.tables import BATCH_BYTES, read_input_files
from chatlake.storage.datasets import write_parquet
from chatlake.storage.filesystem import Folder
from chatlake.storage.tables import BatchTable
from chatlake.storage.workspace import Scratch, job_folder
from chatlake.streaming.job import MergingJob
from chatlake.streaming.replay import BY_RUN_DATE, run_deliveries

FILES_PER_DELIVERY = 100_000

_FILES_SCHEMA = "run_date date, file_name string, outcome string, unread_text string"
_NOTIFICATION_SCHEMA = "path string, size_bytes bigint"
_REJECTED_SCHEMA = f"{CHAT_MESSAGES_SCHEMA}, file_name string, reason string"


class FolderIngest(MergingJob):
    """Processes each file moved into ``<input_dir>/<run date>/messages/`` exactly once.

    Valid records go to ``messages`` and invalid ones to ``rejected``. ``files`` logs every file with its
    outcome, and stores the raw text of malformed files.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        input_dir: str,
        piece_bytes: int = PIECE_BYTES,
    ):
        super().__init__(spark, job_dir)
        self.input_dir = input_dir
        self.piece_bytes = piece_bytes
        self.messages = BatchTable(
            spark, f"{self.folder}/messages", ENHANCED_MESSAGES_SCHEMA, YEAR_MONTH
        )
        self.rejected = BatchTable(spark, f"{self.folder}/rejected", _REJECTED_SCHEMA)
        self._files = BatchTable(spark, f"{self.folder}/files", _FILES_SCHEMA)
        self._notices = f"{self.folder}/notices"

    def watch(self, every: str | None = None, batch_bytes: int = BATCH_BYTES) -> None:
        """Process the available files and return, or keep polling if ``every`` specifies an interval.

        A micro-batch reads up to ``batch_bytes`` of files, plus at most one more file.
        """
        poll_seconds = every and _interval_seconds(self.spark, every)
        self._catch_up(batch_bytes)
        while every:
            time.sleep(poll_seconds)
            self._catch_up(batch_bytes)

    def prepare(self, notifications_df: DataFrame) -> DataFrame:
        return notifications_df.withColumnRenamed("path", "file_name")

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        scratch = Scratch(self.spark)
        unpacked_df = unpack_arrays(
            self.input_dir, batch_df, "messages", self.piece_bytes
        )
        staged_df = scratch.keep(
            unpacked_df.withColumnRenamed("file_name", "path").withColumns(
                _file_key_columns()
            ),
            "rows",
        )
        appends = [
            partial(
                self.messages.append_and_merge, enhance(records_of(staged_df)), batch_id
            ),
            partial(
                self.rejected.append_and_merge, rejects(records_of(staged_df)), batch_id
            ),
            partial(
                self._files.append_and_merge,
                staged_df.filter(F.coalesce("record_index", F.lit(0)) == 0),
                batch_id,
            ),
        ]
        run_concurrently(self.spark, appends)
        scratch.release_all()

    def read(self) -> DataFrame:
        return self.messages.read()

    def files(self) -> DataFrame:
        """Return every processed file with its outcome."""
        return self._files.read()

    def summary(self) -> DataFrame:
        """Return file, record and conversation counts per run date."""
        malformed_count = F.count_if(F.col("outcome") == "malformed").alias(
            "malformed_files"
        )
        messages_by_run = self.messages.read().groupBy("run_date")
        count_dfs = [
            self.files()
            .groupBy("run_date")
            .agg(F.count("*").alias("file_count"), malformed_count),
            messages_by_run.agg(F.count("*").alias("stored_records")),
            self.rejected.read()
            .groupBy("run_date")
            .agg(F.count("*").alias("rejected_records")),
            messages_by_run.agg(F.count_distinct("order_id").alias("conversations")),
        ]
        return total_by_run(count_dfs)

    def _catch_up(self, batch_bytes: int) -> None:
        """Write notifications for new files, then process them along with any left by an interrupted run."""
        notifications_dir = Folder(self.spark, self._notices)
        poll_id = uuid.uuid4().hex
        scratch = Scratch(self.spark)
        notifications_dir.create()
        files_df = scratch.keep(self._new_files(), "arrived")
        if (size := files_df.agg(F.sum("size_bytes")).first()[0]) is not None:
            batched_df = (
                files_df.withColumn("batch", F.lit(0))
                if size <= batch_bytes
                else _assign_batches(files_df, batch_bytes)
            )
            write_parquet(
                batched_df.repartition("batch"),
                f"{self._notices}/{poll_id}",
                ["batch"],
                rebalance=False,
            )
        scratch.release_all()
        reader = self.spark.readStream.schema(_NOTIFICATION_SCHEMA).options(
            recursiveFileLookup="true", maxFilesPerTrigger=1
        )
        self.start(reader.parquet(self._notices)).awaitTermination()
        # A query stopped externally terminates without an error, and still needs the notifications on restart.
        if self._unhandled(self._noted()).isEmpty():
            notifications_dir.remove(poll_id)

    def _new_files(self) -> DataFrame:
        path = F.col("path")
        listing_df = list_folder(
            self.spark, self.input_dir, levels=1
        ).withColumnRenamed("file_path", "path")
        is_complete_file = ~(
            path.endswith("/") | path.endswith("._COPYING_") | paths.is_hidden(path)
        )
        return self._unhandled(listing_df.filter(is_complete_file)).join(
            self._noted(), "path", "left_anti"
        )

    def _noted(self) -> DataFrame:
        return self.spark.read.schema(_NOTIFICATION_SCHEMA).parquet(
            self._notices, recursiveFileLookup=True
        )

    def _unhandled(self, files_df: DataFrame) -> DataFrame:
        keyed_df = files_df.withColumns(_file_key_columns()).filter(
            F.col("run_date").isNotNull()
        )
        return keyed_df.join(
            self.files(), ["run_date", "file_name"], "left_anti"
        ).select(*files_df.columns)


def _assign_batches(files_df: DataFrame, batch_bytes: int) -> DataFrame:
    """Assign each file a ``batch`` number by cumulative size, in arrival order."""
    offsets = SortedGroups.cut_all(
        files_df, [], ["modified_at", "path"]
    ).with_preceding(batch=total(F.col("size_bytes")))
    return offsets.rows().withColumn("batch", F.floor(F.col("batch") / batch_bytes))


def _interval_seconds(spark: SparkSession, interval: str) -> float:
    """Convert an interval string such as ``"1 minute"`` to seconds."""
    epoch_plus_interval = F.timestamp_seconds(F.lit(0)) + F.lit(interval).cast(
        "interval"
    )
    return spark.range(1).select(F.unix_millis(epoch_plus_interval)).first()[0] / 1000


def _file_key_columns() -> dict[str, Column]:
    """Return expressions that parse ``run_date`` and ``file_name`` from a ``path`` relative to the input folder."""
    pattern = r"(?s)\A([0-9-]{10})/messages/(.+)\z"
    run_date, file_name = (F.regexp_extract("path", pattern, group) for group in (1, 2))
    return {"run_date": parse_strict_date(run_date), "file_name": file_name}


def stream_input_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_rows: int = FILES_PER_DELIVERY,
) -> DataFrame:
    """Replay the archived message files into a watched folder, oldest first, and return an ingestion summary.

    Returns one row per run date, with counts of its files and of their stored and rejected records.
    """
    job_dir = job_folder(spark, "folder-ingest", output_dir)
    job = FolderIngest(spark, job_dir, f"{job_dir}/input")
    files_df = read_input_files(spark, data_dir).filter(F.col("dataset") == "messages")
    columns = {
        "file_path": F.concat_ws(
            "/",
            "run_date",
            "dataset",
            encode_file_name(F.col("file_name"), F.lit(False)),
        ),
        "content": F.col("content").cast("binary"),
        "source": F.lit(None).cast("string"),
    }

    def write_delivery(_: int, predicate: Column) -> None:
        Folder(spark, job.input_dir).create()
        write_files(
            files_df.filter(predicate).withColumns(columns).select(*columns),
            job.input_dir,
        ).count()

    run_deliveries(job, [files_df], BY_RUN_DATE, batch_rows, write_delivery, job.watch)
    return job.summary()


FOLDER_SUMMARY_SQL = f"""
WITH {FILE_RECORDS_CTE}, file_messages AS ({FILE_MESSAGES_SQL}), {valid_messages_cte("file_messages")},
stored AS (SELECT run_date, count(*) AS size, count(DISTINCT order_id) AS orders FROM valid GROUP BY run_date)
SELECT run_date, count(*) AS file_count, count(*) - count(records) AS malformed_files,
       coalesce(max(size), 0) AS stored_records,
       coalesce(sum(len(records)), 0)::BIGINT - stored_records AS rejected_records,
       coalesce(max(orders), 0) AS conversations
FROM parsed_files LEFT JOIN stored USING (run_date) WHERE dataset = 'messages' GROUP BY run_date
"""
