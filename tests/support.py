"""Helpers for comparing Spark results with reference SQL and hand-computed rows."""

import contextlib
import io
import itertools
import math
from collections.abc import Iterator
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from chatlake.schemas import TABLE_SCHEMAS
from chatlake.storage.journal import Journal


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run an in-process DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return sorted rows, excluding floats from the sort key so rounding errors cannot affect the order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*[column.to_pylist() for column in table.columns])

    def sort_key(row: tuple) -> list:
        return [
            (value is None, value)
            for value in row
            if value is not None and not isinstance(value, float)
        ]

    return sorted(
        rows, key=lambda row: ([value is None for value in row], sort_key(row))
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual, expected = [
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    ]
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(sorted_rows(actual), sorted_rows(expected)):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} should be {wanted}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` matches the result of the reference SQL query on the same tables."""
    assert_same_rows(df, run_sql(query, data_dir))


def snapshot_mtimes(directory: Path | str) -> dict[str, int]:
    """Return the modification time of every file under ``directory``, for verifying that nothing changed."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextlib.contextmanager
def stopping(after_commits: int = 0) -> Iterator[None]:
    """Allow ``after_commits`` data commits, then fail each later one between writing files and updating the journal."""
    original_update = Journal.update
    commit_counter = itertools.count()

    def failing_update(journal: Journal, change) -> None:
        is_data_commit = not journal._folder.uri.endswith("/_parameters")
        if is_data_commit and next(commit_counter) >= after_commits:
            raise Stopped
        original_update(journal, change)

    with mock.patch.object(Journal, "update", failing_update):
        yield


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
