"""Distributed directory listing and per-file I/O.

Spark's built-in file sources skip empty and hidden files, which the landing copy and the catalog must include,
and its writers generate their own file names. These tasks use PyArrow filesystems instead (local, HDFS, S3,
GCS, Azure). The task functions are self-contained, so executors do not need this package installed.
"""

import hashlib
import math
import re
import shutil
import uuid
from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chatlake.functions.paths import base_name, is_hidden
from chatlake.session import TRANSFER_BYTES, TRANSFER_SETTING, set_default_conf
from chatlake.storage.filesystem import Folder

DATASETS = ("messages", "orders")

# Target input size per task. Opening a file is estimated to cost as much as reading _OPEN_COST_BYTES.
TASK_BYTES = 64 << 20
_OPEN_COST_BYTES = 4 << 10
_CHUNK_BYTES = 1 << 20

_ENTRY_SCHEMA = (
    "file_path string, size_bytes bigint, modified_micros bigint, unvisited boolean"
)
_ENTRIES_PER_BATCH = 10_000
_MAX_NAME_LENGTH = 240
# Extra escapes for URL-encoded names that Spark would treat as a glob pattern, hidden file or compressed file.
_ESCAPES = {
    r"\+": "%20",
    r"\*": "%2A",
    r"\A_": "%5F",
    r"(?i)\A[.]|[.](?=(?:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z)": "%2E",
    r"\A\z": "%00",
}

Batches = Iterator[pa.RecordBatch]


def list_folder(spark: SparkSession, path: str, levels: int = 3) -> DataFrame:
    """Recursively list the files in a directory as ``file_path``, ``size_bytes`` and ``modified_at``.

    Paths are relative; an empty directory appears as a path ending in ``/``. Entries are repartitioned after
    each of the first ``levels`` levels, and the final stage traverses the remaining subtrees.
    """
    filesystem, root = resolve_filesystem(spark, path)
    if filesystem.get_file_info(root).type != fs.FileType.Directory:
        raise FileNotFoundError(f"{path} is not a folder")
    entries_df = spark.range(1, numPartitions=1).select(
        F.lit("").alias("file_path"),
        F.col("id").alias("size_bytes"),
        F.col("id").alias("modified_micros"),
        F.lit(True).alias("unvisited"),
    )
    for _ in range(levels):
        entries_df = entries_df.mapInArrow(
            _make_folder_visitor(filesystem, root, descend=False), _ENTRY_SCHEMA
        )
        entries_df = entries_df.repartition(
            spark.sparkContext.defaultParallelism, "file_path"
        )
    entries_df = entries_df.mapInArrow(
        _make_folder_visitor(filesystem, root, descend=True), _ENTRY_SCHEMA
    )
    return entries_df.where(F.col("file_path") != "").select(
        "file_path",
        "size_bytes",
        F.timestamp_micros("modified_micros").alias("modified_at"),
    )


def infer_dataset(path: Column) -> Column:
    """Classify a file path as one of ``DATASETS`` or ``other``.

    A top-level directory named ``messages``, ``orders`` or ``other`` takes precedence. Otherwise, a ``.json`` or
    ``.jsonl`` file is matched by the dataset in its name. Hidden files are in-progress uploads and always ``other``.
    """
    top_level_dir = F.when(path.contains("/"), F.substring_index(path, "/", 1))
    is_json = path.endswith(".json") | path.endswith(".jsonl")
    dir_rules = [(top_level_dir == name, name) for name in DATASETS]
    file_name_rules = [
        (is_json & base_name(path).contains(name), name) for name in DATASETS
    ]
    dataset = F.when(is_hidden(path) | (top_level_dir == "other"), "other")
    for condition, name in dir_rules + file_name_rules:
        dataset = dataset.when(condition, name)
    return dataset.otherwise("other")


def encode_file_name(file_name: Column, is_jsonl: Column) -> Column:
    """Percent-encode a file name to prevent path traversal and special handling by Spark's file sources.

    Names that would exceed the length limit are truncated and suffixed with a SHA-256 hash.
    """
    name = F.url_encode(file_name)
    truncated = F.concat(
        F.url_encode(F.left(file_name, F.lit(12))), F.lit("-"), F.sha2(file_name, 256)
    )
    is_too_long = F.length(F.regexp_replace(name, r"[+*]", "...")) > _MAX_NAME_LENGTH
    name = F.when(
        is_too_long, F.concat(truncated, F.when(is_jsonl, ".jsonl").otherwise(""))
    ).otherwise(name)
    for pattern, replacement in _ESCAPES.items():
        name = F.regexp_replace(name, pattern, replacement)
    return F.when(is_jsonl, name).otherwise(
        F.regexp_replace(name, r"[.](?=jsonl\z)", "%2E")
    )


def write_files(
    files_df: DataFrame, path: str, source_dir: str | None = None
) -> DataFrame:
    """Write each row to its relative ``file_path`` and add the output file's ``size_bytes`` and ``sha256``.

    Data comes from ``content`` or, if that is null, is streamed from the ``source`` file under ``source_dir``.
    Each file is written to a temporary path and then renamed, so task retries and streaming readers never see a
    partial file. Writes are lazy and only happen when the result is evaluated. Unless ``TRANSFER_SETTING`` is
    already set, each Arrow batch holds up to ``TRANSFER_BYTES`` of content, plus at most one more file.
    """
    set_default_conf(files_df.sparkSession, TRANSFER_SETTING, TRANSFER_BYTES)
    target_fs, target_root = resolve_filesystem(files_df.sparkSession, path)
    source_fs, source_root = resolve_filesystem(
        files_df.sparkSession, source_dir or path
    )
    metadata_df = files_df.drop("content", "source")
    metadata_columns = metadata_df.columns

    def write_file(
        file_path: str, content: pa.Buffer | None, source_path: str | None
    ) -> dict:
        target_path = f"{target_root}/{file_path}"
        parent_dir = target_path.rpartition("/")[0]
        temp_path = f"{parent_dir}/.pending-{uuid.uuid4().hex}"
        target_fs.create_dir(parent_dir)
        with target_fs.open_output_stream(temp_path, compression=None) as output_stream:
            if content is None:
                with source_fs.open_input_stream(
                    f"{source_root}/{source_path}", compression=None
                ) as input_stream:
                    shutil.copyfileobj(input_stream, output_stream)
            else:
                output_stream.write(content)
        target_fs.move(temp_path, target_path)
        with target_fs.open_input_file(target_path) as file:
            return {
                "size_bytes": file.size(),
                "sha256": hashlib.file_digest(file, "sha256").hexdigest(),
            }

    def write_partition(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            contents = (
                content.as_buffer()
                for content in batch["content"].cast(pa.large_binary())
            )
            file_stats = list(
                map(
                    write_file,
                    batch["file_path"].to_pylist(),
                    contents,
                    batch["source"].to_pylist(),
                )
            )
            stats_columns = {
                name: [stats[name] for stats in file_stats] for name in file_stats[0]
            }
            yield pa.record_batch(
                {name: batch[name] for name in metadata_columns} | stats_columns
            )

    return files_df.mapInArrow(
        write_partition,
        f"{metadata_df.schema.toDDL()}, size_bytes bigint, sha256 string",
    )


def read_ranges(
    ranges_df: DataFrame,
    path: str,
    read_fn: Callable[[pa.NativeFile, int, int], dict],
    fields_ddl: str,
) -> DataFrame:
    """Apply ``read_fn`` to bytes ``start`` to ``end`` of each row's ``file_name``, adding the ``fields_ddl`` columns.

    File names are relative to ``path``. The partition count is based on total size rather than file count, and
    the ranges are never collected to the driver.
    """
    spark = ranges_df.sparkSession
    filesystem, root = resolve_filesystem(spark, path)
    schema = StructType([*ranges_df.schema, *StructType.fromDDL(fields_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                with filesystem.open_input_file(f"{root}/{row['file_name']}") as file:
                    rows.append(row | read_fn(file, row["start"], row["end"]))
                buffered_bytes += row["end"] - row["start"] + _OPEN_COST_BYTES
                if buffered_bytes >= _CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    total_bytes = (
        ranges_df.agg(F.sum(F.col("end") - F.col("start") + _OPEN_COST_BYTES)).first()[
            0
        ]
        or 1
    )
    min_tasks = min(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / _CHUNK_BYTES)
    )
    repartitioned_df = ranges_df.repartition(
        max(min_tasks, math.ceil(total_bytes / TASK_BYTES)), "file_name", "start"
    )
    return repartitioned_df.mapInArrow(read_partition, schema)


def resolve_filesystem(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem that tasks use to access a directory, and the directory's path within it."""
    filesystem, root = fs.FileSystem.from_uri(
        re.sub(r"\As3[an]:", "s3:", Folder(spark, path).uri)
    )
    return filesystem, root.rstrip("/")


def _make_folder_visitor(
    filesystem: fs.FileSystem, root: str, descend: bool
) -> Callable[[Batches], Batches]:
    """Build a task function that expands unvisited directories into their entries, recursively if ``descend``."""

    def to_entry(info: fs.FileInfo) -> dict:
        is_dir = info.type == fs.FileType.Directory
        return {
            "file_path": info.path[len(root) + 1 :] + ("/" if is_dir else ""),
            "size_bytes": info.size or 0,
            "modified_micros": (info.mtime_ns or 0) // 1000,
            "unvisited": is_dir,
        }

    def expand_directories(batches: Batches) -> Batches:
        for batch in batches:
            entries = batch.to_pylist()
            yield pa.RecordBatch.from_pylist(
                [row for row in entries if not row["unvisited"]], batch.schema
            )
            pending_dirs = [row for row in entries if row["unvisited"]]
            while pending_dirs:
                parent = pending_dirs.pop()
                selector = fs.FileSelector(
                    f"{root}/{parent['file_path']}".rstrip("/"), allow_not_found=True
                )
                infos = filesystem.get_file_info(selector)
                for chunk in batched(
                    map(to_entry, infos) if infos else [parent | {"unvisited": False}],
                    _ENTRIES_PER_BATCH,
                ):
                    if descend:
                        pending_dirs += [row for row in chunk if row["unvisited"]]
                        chunk = [row for row in chunk if not row["unvisited"]]
                    yield pa.RecordBatch.from_pylist(list(chunk), batch.schema)

    return expand_directories
