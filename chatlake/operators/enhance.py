"""Validate raw messages, add numeric time columns, and write them partitioned by year and month."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake import schemas
from chatlake.errors import DataQualityError
from chatlake.functions.messages import SENT, is_valid, rejection_reason
from chatlake.functions.times import epoch_seconds, utc_date
from chatlake.plain_sql import VALID_CTE, epoch_seconds_sql, utc_timestamp_sql
from chatlake.session import run_concurrently
from chatlake.sources.tables import read_chat_messages
from chatlake.storage.datasets import write_parquet
from chatlake.storage.workspace import job_folder

YEAR_MONTH = ("year", "month")


def with_time_columns(messages: DataFrame) -> DataFrame:
    """Add the sent time in epoch seconds, and its UTC year and month."""
    timestamped = messages.withColumn(SENT, epoch_seconds(F.col("message_sent_time")))
    return timestamped.withColumns(
        {"year": F.year(utc_date(SENT)), "month": F.month(utc_date(SENT))}
    )


def enhance(messages: DataFrame) -> DataFrame:
    """Filter to valid messages and add time columns. The result is the input to every conversation operator."""
    return with_time_columns(messages.filter(is_valid()))


def rejects(messages: DataFrame) -> DataFrame:
    """Return the invalid messages that ``enhance`` filters out, adding only a rejection ``reason``."""
    return messages.filter(~is_valid()).withColumn("reason", rejection_reason())


def read_valid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid messages from ``data_dir`` and add time columns."""
    return enhance(read_chat_messages(spark, data_dir))


def read_period(
    spark: SparkSession, path: str, year: int | None = None, month: int | None = None
) -> DataFrame:
    """Read enhanced messages, optionally filtered by year, month or both. Other partitions are pruned."""
    messages = spark.read.schema(schemas.ENHANCED_MESSAGES_SCHEMA).parquet(path)
    if year is not None:
        messages = messages.filter(F.col("year") == year)
    if month is not None:
        messages = messages.filter(F.col("month") == month)
    return messages


def enhance_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the valid messages partitioned by year and month, as the base for downstream tables.

    Invalid messages are quarantined. The job fails unless the two outputs add up to the input row count.
    """
    folder = job_folder(spark, "enhance", output_dir)
    raw = read_chat_messages(spark, data_dir)
    enhanced, quarantined, input_count = run_concurrently(
        spark,
        [
            lambda: write_parquet(enhance(raw), f"{folder}/enhanced", YEAR_MONTH),
            lambda: write_parquet(rejects(raw), f"{folder}/rejected"),
            raw.count,
        ],
    )
    output_count = sum(run_concurrently(spark, [enhanced.count, quarantined.count]))
    if output_count != input_count:
        raise DataQualityError(
            f"{input_count} messages were delivered but {output_count} stored or quarantined"
        )
    return enhanced


def rejected_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the invalid messages partitioned by run date, each with the first validation check it failed.

    The reasons are ``missing_order_id``, ``missing_from_id``, ``missing_time`` and ``bad_time``.
    """
    path = f"{job_folder(spark, 'rejects', output_dir)}/rejected_by_run"
    return write_parquet(
        rejects(read_chat_messages(spark, data_dir)), path, ["run_date"]
    )


def read_by_year_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write messages partitioned by year and month, then read back 2023, February 2024 and every January.

    Return one row per ``request`` and message. Use ``read_period`` to query any other period.
    """
    path = f"{job_folder(spark, 'periods', output_dir)}/enhanced"
    write_parquet(read_valid_messages(spark, data_dir), path, YEAR_MONTH)
    periods = {
        "year": read_period(spark, path, year=2023),
        "year_month": read_period(spark, path, year=2024, month=2),
        "month": read_period(spark, path, month=1),
    }
    columns = [
        "order_id",
        "from_id",
        "sender_app_type",
        "order_stage",
        SENT,
        *YEAR_MONTH,
    ]
    results = [
        df.select(F.lit(name).alias("request"), *columns)
        for name, df in periods.items()
    ]
    return reduce(DataFrame.unionByName, results)


ENHANCED_MESSAGES_SQL = f"""
WITH {VALID_CTE}
SELECT * EXCLUDE (sent, by_courier), sent AS message_sent_timestamp,
       year({utc_timestamp_sql("sent")})::INT AS year, month({utc_timestamp_sql("sent")})::INT AS month
FROM valid
"""

REJECTED_MESSAGES_SQL = f"""
SELECT *, CASE WHEN order_id IS NULL THEN 'missing_order_id'
               WHEN from_id IS NULL THEN 'missing_from_id'
               WHEN message_sent_time IS NULL THEN 'missing_time'
               WHEN ({epoch_seconds_sql("message_sent_time")}) IS NULL THEN 'bad_time' END AS reason
FROM chat_messages
WHERE reason IS NOT NULL
"""

MESSAGES_BY_PERIOD_SQL = f"""
WITH enhanced AS (
    SELECT order_id, from_id, sender_app_type, order_stage, message_sent_timestamp, year, month
    FROM ({ENHANCED_MESSAGES_SQL})
)
SELECT 'year' AS request, * FROM enhanced WHERE year = 2023
UNION ALL SELECT 'year_month', * FROM enhanced WHERE year = 2024 AND month = 2
UNION ALL SELECT 'month', * FROM enhanced WHERE month = 1
"""
