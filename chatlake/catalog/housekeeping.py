"""Lake housekeeping reports: orphan files and dataset volume anomalies."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlake.catalog.inventory import INVENTORY_SQL, data_files
from chatlake.functions import paths
from chatlake.functions.times import parse_strict_date
from chatlake.sources.tables import read_lake_files

VOLUME_ANOMALY_FACTOR = 2


def summarize_orphan_files(listing: DataFrame) -> DataFrame:
    """Aggregate orphan file counts and bytes by ``top_folder`` and ``reason``. Does not delete any files."""
    path = F.col("file_path")
    top_folder = F.when(path.contains("/"), F.substring_index(path, "/", 1))
    reason = (
        F.when(
            F.array_contains(paths.segments(paths.parent(path)), "_temporary"),
            "aborted_write",
        )
        .when(parse_strict_date(top_folder).isNull(), "outside_runs")
        .when(paths.depth(path) == 2, "outside_datasets")
        .when((F.col("size_bytes") == 0) & path.endswith(".parquet"), "empty_parquet")
    )
    return (
        listing.filter(~path.endswith("/") & reason.isNotNull())
        .groupBy(top_folder.alias("top_folder"), reason.alias("reason"))
        .agg(
            F.count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.unix_seconds(F.max("modified_at")).alias("last_modified"),
        )
    )


def compute_volume_changes(
    listing: DataFrame, factor: float = VOLUME_ANOMALY_FACTOR
) -> DataFrame:
    """Compare each dataset's size with the previous run that wrote it; flag growth or shrinkage beyond ``factor``."""
    curr_bytes = F.col("total_bytes")
    prev_bytes = F.col("previous_bytes")
    return (
        data_files(listing)
        .groupBy("run_date", "dataset")
        .agg(F.sum("size_bytes").alias("total_bytes"))
        .withColumn(
            "previous_bytes",
            F.lag(curr_bytes).over(Window.partitionBy("dataset").orderBy("run_date")),
        )
        .withColumn("growth", F.try_divide(curr_bytes, prev_bytes))
        .withColumn(
            "is_suspicious",
            F.greatest(curr_bytes, prev_bytes)
            > factor * F.least(curr_bytes, prev_bytes),
        )
    )


def lake_cleanup_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the storage used by aborted writes, orphan files and empty Parquet files.

    Returns one row per top-level folder and reason. Nothing is deleted.
    """
    return summarize_orphan_files(read_lake_files(spark, data_dir))


def dataset_volume_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect partial or duplicated monthly loads from file sizes alone, without reading any data.

    A dataset is flagged if it is less than half, or more than twice, its size in the previous run.
    """
    return compute_volume_changes(read_lake_files(spark, data_dir))


ORPHAN_FILES_SQL = """
WITH files AS (
    SELECT *, split(file_path, '/') AS parts, if(len(parts) > 1, parts[1], NULL) AS top_folder,
           CASE WHEN contains('/' || file_path, '/_temporary/') THEN 'aborted_write'
                WHEN (strftime(try_strptime(top_folder, '%Y-%m-%d'), '%Y-%m-%d') = top_folder) IS NOT TRUE
                    THEN 'outside_runs'
                WHEN len(parts) = 2 THEN 'outside_datasets'
                WHEN size_bytes = 0 AND file_path LIKE '%.parquet' THEN 'empty_parquet' END AS reason
    FROM lake_files WHERE parts[-1] <> ''
)
SELECT top_folder, reason, count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
       floor(epoch(max(modified_at)))::BIGINT AS last_modified
FROM files WHERE reason IS NOT NULL GROUP BY top_folder, reason
"""

VOLUME_CHANGES_SQL = f"""
SELECT *, lag(total_bytes) OVER (PARTITION BY dataset ORDER BY run_date) AS previous_bytes,
       total_bytes / nullif(previous_bytes, 0) AS growth,
       (total_bytes > {VOLUME_ANOMALY_FACTOR} * previous_bytes OR previous_bytes > {VOLUME_ANOMALY_FACTOR} * total_bytes)
           IS TRUE AS is_suspicious
FROM (SELECT run_date, dataset, sum(total_bytes)::BIGINT AS total_bytes FROM ({INVENTORY_SQL}) GROUP BY ALL)
"""
