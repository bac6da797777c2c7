"""Readers for the input tables, each a Parquet file or directory at ``<data_dir>/<table>.parquet``."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from chatlake.scaling.skew import HotKeys
from chatlake.schemas import TABLE_SCHEMAS

# Maximum input size per streaming micro-batch, regardless of the backlog.
BATCH_BYTES = 4 * 1024**3


def read_chat_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw messages, typed but not cleaned."""
    return _read_table(spark, data_dir, "chat_messages")


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw order records. An order may have multiple records."""
    return _read_table(spark, data_dir, "delivery_orders")


def read_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of input files, including their full text."""
    return _read_table(spark, data_dir, "input_files")


def read_message_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines recorded from the live JSON Lines feed."""
    return _read_table(spark, data_dir, "message_feed")


def read_lake_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a stored data lake file listing, which has the same schema as the output of ``list_folder``."""
    return _read_table(spark, data_dir, "lake_files")


def read_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cities served, one row per city code."""
    return _read_table(spark, data_dir, "cities")


def read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the files arriving in a table directory, oldest first, up to ``batch_bytes`` per micro-batch."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(f"{data_dir}/{table_name}.parquet")


def find_hot_orders(spark: SparkSession, data_dir: str) -> HotKeys:
    """Find skewed orders with too many messages for one task, such as a help desk. Scans only ``order_id``."""
    return HotKeys.of(read_chat_messages(spark, data_dir), "order_id")


def run_dates(*dfs: DataFrame) -> list[date]:
    """Return the distinct run dates across the DataFrames in ascending order, one per monthly delivery."""
    dates_df = reduce(
        DataFrame.unionByName, [df.select("run_date") for df in dfs]
    ).distinct()
    return sorted(row.run_date for row in dates_df.collect())


def _read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
