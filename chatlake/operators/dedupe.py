"""Deduplicate redelivered messages, which have no unique ID and inflate every count."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.scaling.skew import HotKeys
from chatlake.schemas import MESSAGE_COLUMNS
from chatlake.sources.tables import read_chat_messages
from chatlake.storage.datasets import write_parquet
from chatlake.storage.workspace import job_folder

ROWS_PER_TASK = 250_000


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Return one row per distinct message, valid or not, with its delivery count and first and last run dates.

    Most messages are unique, so map-side aggregation would hold a whole input split in memory for no benefit.
    They are repartitioned first, to about ``ROWS_PER_TASK`` rows per task. The few heavily duplicated messages
    (hot keys) are still aggregated map-side.
    """
    hashed = messages.withColumn("_digest", F.xxhash64(*MESSAGE_COLUMNS))
    hot_keys = HotKeys.of(hashed, "_digest")
    num_partitions = max(
        messages.sparkSession.sparkContext.defaultParallelism,
        math.ceil(messages.count() / ROWS_PER_TASK),
    )
    non_skewed = (
        hashed.filter(~hot_keys.is_hot()).drop("_digest")
        if hot_keys.pieces
        else messages
    )
    counts = _count_copies(non_skewed.repartition(num_partitions, *MESSAGE_COLUMNS))
    return (
        counts.union(_count_copies(hashed.filter(hot_keys.is_hot())))
        if hot_keys.pieces
        else counts
    )


def _count_copies(messages: DataFrame) -> DataFrame:
    return messages.groupBy(*MESSAGE_COLUMNS).agg(
        F.count("*").alias("copies"),
        F.min("run_date").alias("first_run_date"),
        F.max("run_date").alias("last_run_date"),
    )


def dedupe_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate messages and write them to Parquet.

    Duplicates match on all nine fields, with nulls treated as equal. Invalid messages are retained.
    """
    path = f"{job_folder(spark, 'dedupe', output_dir)}/distinct_messages"
    return write_parquet(distinct_messages(read_chat_messages(spark, data_dir)), path)


DISTINCT_MESSAGES_SQL = """
SELECT * EXCLUDE (run_date), count(*) AS copies,
       min(run_date) AS first_run_date, max(run_date) AS last_run_date
FROM chat_messages GROUP BY ALL
"""
