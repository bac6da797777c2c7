"""Test listing, reading and writing files in directories on disk. All files are synthetic."""

import json
import random
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from chatlake.session import TRANSFER_BYTES
from chatlake.sources import folders
from chatlake.sources.folders import list_folder
from chatlake.sources.json_lines import read_json_lines
from tests.made_up import order, write_files
from tests.support import assert_same_rows


@pytest.mark.parametrize("levels", [0, 3])
def test_listing_includes_hidden_files_empty_files_and_empty_directories(
    spark, tmp_path, levels
):
    files = {"top.json": "[]", "a/_SUCCESS": "", "a/b/c/d/e é/.deep": "xyz"}
    write_files(tmp_path, files)
    for empty_dir in ["hollow", "a/b/c/d/hollow"]:
        (tmp_path / empty_dir).mkdir()
    size_by_path = dict(
        list_folder(spark, str(tmp_path), levels)
        .select("file_path", "size_bytes")
        .collect()
    )
    assert size_by_path == {name: len(text) for name, text in files.items()} | {
        "hollow/": 0,
        "a/b/c/d/hollow/": 0,
    }


def large_files_df(spark):
    return spark.range(200, numPartitions=1).select(
        F.col("id").cast("string").alias("file_path"),
        F.repeat(F.lit("a"), 100_000).cast("binary").alias("content"),
        F.lit(None).cast("string").alias("source"),
    )


def test_write_files_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    files_df = large_files_df(spark.newSession())
    map_in_arrow = type(files_df).mapInArrow
    monkeypatch.setattr(
        type(files_df),
        "mapInArrow",
        lambda df, *_: map_in_arrow(df, get_batch_sizes, "size bigint"),
    )
    batch_sizes = [
        size for (size,) in folders.write_files(files_df, str(tmp_path)).collect()
    ]
    assert sum(batch_sizes) > 20_000_000 and max(batch_sizes) < TRANSFER_BYTES + 200_000


def test_write_files_does_not_copy_contents_in_memory(spark, tmp_path, monkeypatch):
    files_df = large_files_df(spark)
    batches = files_df.toArrow().combine_chunks().to_batches()
    monkeypatch.setattr(type(files_df), "mapInArrow", lambda _, func, schema: func)
    write_batches = folders.write_files(files_df, str(tmp_path))
    tracemalloc.start()
    try:
        written_files = pa.Table.from_batches(write_batches(batches))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        written_files["size_bytes"].to_pylist() == [100_000] * 200
        and peak_bytes < 5_000_000
    )


def test_json_lines_are_validated_independently(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"feed.jsonl": '{"orderId": 1}\r\n{"orderId": \n\n{"orderId": 2}\n'}
    )
    lines_df = read_json_lines(spark, input_dir).select(
        "payload", "is_corrupt", "order_id"
    )
    expected = [
        ('{"orderId": 1}', False, 1),
        ('{"orderId": ', True, None),
        ("", True, None),
    ]
    expected += [('{"orderId": 2}', False, 2)]
    assert_same_rows(lines_df, spark.createDataFrame(expected, lines_df.schema))
