"""Readers for messages in JSON Lines, a splittable format that can be validated line by line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.functions.json_text import typed_columns, with_json_object
from chatlake.plain_sql import FEED_LINES_CTE
from chatlake.scaling.skew import repartition_small_scan
from chatlake.schemas import MESSAGE_COLUMNS, MESSAGE_FIELDS
from chatlake.sources.tables import read_message_feed
from chatlake.storage.datasets import write_parquet
from chatlake.storage.workspace import job_folder


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``payload`` in a batch or streaming DataFrame, adding ``is_corrupt`` and the nine message columns."""
    parsed_df = with_json_object(lines_df, F.col("payload"), MESSAGE_FIELDS)
    record = F.col("record")
    fields = typed_columns(record, MESSAGE_FIELDS)
    return parsed_df.select(
        *lines_df.columns, record.isNull().alias("is_corrupt"), *fields
    )


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parse a JSON Lines file or directory. Large files are split across tasks."""
    return parse_lines(spark.read.text(path).withColumnRenamed("value", "payload"))


def read_message_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the recorded feed line by line, so a corrupt record does not affect the others.

    Returns one row per line, with null fields for corrupt lines. Their raw text is saved under ``is_corrupt=true``.
    """
    lines_df = parse_lines(
        repartition_small_scan(
            read_message_feed(spark, data_dir).select("line_id", "payload"), "line_id"
        )
    )
    lines_df = lines_df.withColumn(
        "payload", F.when(F.col("is_corrupt"), F.col("payload"))
    )
    path = f"{job_folder(spark, 'lines', output_dir)}/parsed_lines"
    stored_df = write_parquet(lines_df, path, ["is_corrupt"], rebalance=False)
    return stored_df.select("line_id", "is_corrupt", *MESSAGE_COLUMNS)


FEED_MESSAGES_SQL = (
    f"WITH {FEED_LINES_CTE} SELECT * EXCLUDE (received_at, received) FROM feed_lines"
)
