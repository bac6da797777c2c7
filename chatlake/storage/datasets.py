"""Readers and writers for Parquet and CSV datasets produced by a single write."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chatlake.session import set_default_conf

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 16

# Use RFC 4180 quoting and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty placeholder for a missing dataset. The optimizer knows it is empty and eliminates its joins."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
        )
        .limit(0)
    )


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with the schema's types and column order, so partition ``city_code=042`` keeps its leading zero."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Let each task write up to ``OPEN_FILES`` partitions concurrently instead of sorting its rows first."""
    set_default_conf(spark, OPEN_FILES_SETTING, OPEN_FILES)


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), rebalance: bool = True
) -> DataFrame:
    """Overwrite the dataset at ``path`` and read it back.

    ``rebalance`` shuffles each partition's rows into well-sized files. Disable it to avoid the shuffle
    when there are only a few partitions or the data is already suitably partitioned.
    """
    replace_parquet(rows, path, partition_by, rebalance)
    return read_parquet(rows.sparkSession, path, rows.schema)


def replace_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), rebalance: bool = True
) -> None:
    """Overwrite the dataset like ``write_parquet``, but skip the read-back and its file listing."""
    _build_writer(rows, partition_by, rebalance).option(
        "partitionOverwriteMode", "static"
    ).parquet(path)


def overwrite_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Dynamically overwrite only the partitions present in ``rows`` and read back the full dataset."""
    _build_writer(rows, partition_by, rebalance=True).option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path)
    return read_parquet(rows.sparkSession, path, rows.schema)


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` as CSV with a header. Nulls are written as empty fields and empty strings as ``""``."""
    rows.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dataset written by ``write_csv``, preserving values exactly."""
    # Without a sentinel nullValue, Spark reads both quoted and unquoted empty fields as null.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine="true", nullValue="\0null"
    )
    return reader.csv(path)


def _build_writer(
    rows: DataFrame, partition_by: Sequence[str], rebalance: bool
) -> DataFrameWriter:
    if partition_by and rebalance:
        enable_concurrent_writers(rows.sparkSession)
        # Unlike repartition, the rebalance hint splits a skewed partition across multiple tasks and files.
        rows = rows.hint("rebalance", *partition_by)
    return rows.write.mode("overwrite").partitionBy(*partition_by)
