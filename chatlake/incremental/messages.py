"""Incremental table of enhanced messages, partitioned by year and month, with support for late-arriving rows."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlake.functions.messages import SENT
from chatlake.operators.enhance import (
    ENHANCED_MESSAGES_SQL,
    YEAR_MONTH,
    enhance,
    with_time_columns,
)
from chatlake.schemas import ENHANCED_MESSAGES_SCHEMA, MESSAGE_COLUMNS
from chatlake.session import run_concurrently
from chatlake.sources.tables import read_chat_messages, run_dates
from chatlake.storage.compaction import compact, file_counts
from chatlake.storage.tables import BatchTable
from chatlake.storage.workspace import job_folder, materialize


class MessageStore:
    """Append-only message table. A run adds files only to the month partitions it has rows for.

    Each run date in the input is written as one batch. Runs that are already committed are skipped.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(spark, path, ENHANCED_MESSAGES_SCHEMA, YEAR_MONTH)

    def read(self) -> DataFrame:
        """Read the messages as of the last committed batch, each with the ``run_date`` that wrote it."""
        return self.table.read()

    def append_runs(self, raw_messages: DataFrame) -> None:
        """Append all valid messages, including duplicates. Runs are independent, so they are written concurrently."""
        messages = enhance(raw_messages)
        batches = {
            day: messages.filter(F.col("run_date") == day)
            for day in run_dates(raw_messages)
        }
        run_concurrently(
            self.table.spark,
            [partial(self.table.append, df, day) for day, df in batches.items()],
        )

    def merge_runs(self, raw_messages: DataFrame) -> DataFrame:
        """Insert the valid messages that are not in the table yet, oldest run first, and return a merge report."""
        messages = enhance(raw_messages)
        input_counts = materialize(
            messages.groupBy("run_date", *YEAR_MONTH).count(), "delivered"
        )
        months_by_run = input_counts.groupBy("run_date").agg(
            F.collect_set(self.table.partition_name())
        )
        for run_date, months in sorted(months_by_run.collect()):
            self._merge(
                messages.filter(F.col("run_date") == run_date), months, run_date
            )
        return _build_merge_report(input_counts, self.read())

    def _merge(self, batch: DataFrame, months: Collection[str], run_date: date) -> None:
        """Append the batch's new messages. Duplicates share a sent time, so only the batch's partitions are read."""
        # Joining on a struct of the nine columns is null-safe, so one shuffle deduplicates both within the batch and
        # against the table. Leading with the sent time lets the join sort on a primitive value.
        key_columns = [SENT, F.struct(*MESSAGE_COLUMNS).alias("message")]
        existing_df = self.table.read(months).select(*key_columns)
        new_df = (
            batch.select(*key_columns)
            .distinct()
            .join(existing_df, [SENT, "message"], "left_anti")
        )
        self.table.append(
            with_time_columns(
                new_df.select("message.*", F.lit(run_date).alias("run_date"))
            ),
            run_date,
        )


def _build_merge_report(
    input_counts: DataFrame, stored_messages: DataFrame
) -> DataFrame:
    """Count the inserted and skipped messages per run and month, with the month's running row count."""
    keys = ["run_date", *YEAR_MONTH]
    inserted_counts = stored_messages.groupBy(*keys).agg(F.count("*").alias("inserted"))
    cumulative_window = Window.partitionBy(*YEAR_MONTH).orderBy("run_date")
    return (
        input_counts.join(inserted_counts, keys, "full")
        .fillna(0, ["inserted"])
        .withColumn("skipped", F.col("count") - F.col("inserted"))
        .withColumn("rows_after", F.sum("inserted").over(cumulative_window))
        .filter(F.col("count").isNotNull())
        .drop("count")
    )


def merge_late_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the monthly batches into one deduplicated message table, partitioned by sent month.

    Returns one row per run and sent month, with the inserted and skipped counts and the row count after the merge.
    """
    store = MessageStore(
        spark, f"{job_folder(spark, 'incremental', output_dir)}/merged_messages"
    )
    return store.merge_runs(read_chat_messages(spark, data_dir))


def compact_message_partitions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each monthly batch, then compact the partitions that late-arriving rows fragmented into small files.

    Returns one row per month, with message, conversation and run counts and the file counts before and after.
    """
    store = MessageStore(
        spark, f"{job_folder(spark, 'incremental', output_dir)}/appended_messages"
    )
    store.append_runs(read_chat_messages(spark, data_dir))
    files_before = file_counts(store.table).select(
        *YEAR_MONTH, F.col("files").alias("files_before")
    )
    compact(store.table)
    files_after = file_counts(store.table).select(
        *YEAR_MONTH, F.col("files").alias("files_after")
    )
    by_month = store.read().groupBy(*YEAR_MONTH)
    monthly_stats = by_month.agg(
        F.count("*").alias("messages"),
        F.count_distinct("order_id").alias("conversations"),
        F.count_distinct("run_date").alias("runs"),
    )
    return monthly_stats.join(files_before, list(YEAR_MONTH)).join(
        files_after, list(YEAR_MONTH)
    )


MERGE_REPORT_SQL = f"""
WITH deliveries AS (
    SELECT *, row_number() OVER (PARTITION BY {", ".join(MESSAGE_COLUMNS)} ORDER BY run_date) AS delivery
    FROM ({ENHANCED_MESSAGES_SQL})
)
SELECT run_date, year, month,
       count(*) FILTER (delivery = 1) AS inserted, count(*) FILTER (delivery > 1) AS skipped,
       sum(inserted) OVER (PARTITION BY year, month ORDER BY run_date)::BIGINT AS rows_after
FROM deliveries GROUP BY run_date, year, month
"""
