"""Small-file compaction for table partitions fragmented by repeated batch writes."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.storage.tables import BatchTable

TARGET_FILE_BYTES = 256 * 1024 * 1024


def file_counts(table: BatchTable) -> DataFrame:
    """Return the file count (``files``) and total size (``bytes``) per partition, without reading data columns."""
    # A table with no files has no rows, and its _metadata column is unavailable.
    file_columns = (
        ["_metadata.file_path", "_metadata.file_size"]
        if table.folders()
        else [F.lit(0).alias("file_size")]
    )
    files_df = table.read().select(*table.partition_by, *file_columns).distinct()
    return files_df.groupBy(*table.partition_by).agg(
        F.count("*").alias("files"), F.sum("file_size").alias("bytes")
    )


def compact(table: BatchTable, target_bytes: int = TARGET_FILE_BYTES) -> list[str]:
    """Compact partitions with at least twice the target file count for their size, and return their names.

    The new files replace the old ones in a single commit, so an interruption cannot lose or duplicate rows.
    """
    candidates_df = (
        file_counts(table)
        .filter(F.col("files") > 1)
        .select(table.partition_name(), "files", "bytes")
    )
    target_counts = {}
    for partition, file_count, size_bytes in candidates_df.collect():
        target_count = math.ceil(size_bytes / target_bytes)
        if file_count >= 2 * target_count:
            target_counts[partition] = target_count
    if not target_counts:
        return []
    # Assign rows to output files by hashing their source file and row index. This distributes even duplicate
    # rows and is deterministic across task retries.
    file_count = F.map_from_arrays(
        F.lit(list(target_counts)), F.lit(list(target_counts.values()))
    )[table.partition_name()]
    file_index = F.pmod(
        F.xxhash64("_metadata.file_path", "_metadata.row_index"), file_count
    )
    df = table.read(target_counts).withColumn("_file", file_index)
    df = df.repartition(sum(target_counts.values()), *table.partition_by, "_file")
    table.rewrite(df, table.folders(target_counts), rebalance=False)
    return sorted(target_counts)
