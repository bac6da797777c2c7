"""Tests for atomic and idempotent batch writes, table compaction, CSV I/O, and scratch storage."""

import time
from pathlib import Path
from unittest import mock
from urllib.parse import urlsplit

import pyarrow as pa
import pytest
from chatlake.storage.datasets import read_csv, write_csv
from chatlake.storage.filesystem import Folder
from chatlake.storage.journal import Journal
from chatlake.storage.workspace import (
    CHECKPOINT_SETTING,
    Scratch,
    job_folder,
    materialize,
)
from tests.support import assert_same_rows

SCHEMA = "id bigint, amount bigint, part bigint"


def create_batch_df(spark, *rows):
    return spark.createDataFrame(
        pa.table(dict(zip(["id", "amount", "part"], zip(*rows))))
    )


def test_reopened_journal_restores_state_after_each_update(spark, tmp_path):
    writer = Journal(spark, str(tmp_path))
    for entry_count in range(1, 12):
        writer.update(lambda state: {"count": state.get("count", 0) + 1})
        reader = Journal(spark, str(tmp_path))
        assert (len(reader), reader.state()) == (entry_count, {"count": entry_count})


def test_journal_write_conflict_fails_later_commit(spark, tmp_path):
    def update_with_conflict(_):
        Journal(spark, str(tmp_path)).update(lambda _: {"by": "faster"})
        return {"by": "slower"}

    with pytest.raises(FileExistsError):
        Journal(spark, str(tmp_path)).update(update_with_conflict)
    assert Journal(spark, str(tmp_path)).state() == {"by": "faster"}


def test_glob_characters_in_folder_name_are_treated_as_literals(spark, tmp_path):
    (tmp_path / "a[1]" / "inside").mkdir(parents=True)
    assert Folder(spark, str(tmp_path / "a[1]")).matches("*") == ["inside"]


def test_replacing_scratch_table_deletes_previous_files(spark):
    scratch = Scratch(spark)
    original_df = scratch.keep(spark.range(3), "numbers")
    original_files = [Path(urlsplit(uri).path) for uri in original_df.inputFiles()]
    replacement_df = scratch.keep(original_df.filter("id > 0"), "numbers")
    assert (
        original_files
        and not any(file.exists() for file in original_files)
        and replacement_df.count() == 2
    )


def test_csv_round_trip_preserves_values(spark, tmp_path):
    values = [
        None,
        "",
        " padded ",
        'quote " and, comma',
        "two\nlines",
        "back\\slash",
        "007",
        "größe",
        "#",
        "null",
    ]
    df = spark.createDataFrame(
        pa.table({"text": values, "number": [None, *range(1, len(values))]})
    )
    write_csv(df, str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path), df.schema), df)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get(CHECKPOINT_SETTING)).as_uri()
    assert all(
        uri.startswith(checkpoint_uri)
        for uri in materialize(spark.range(3), "numbers").inputFiles()
    )


def test_job_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        job_folder(mock_spark, "anything")
