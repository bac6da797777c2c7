"""Tests for line deduplication against a brute-force reference implementation."""

import random

import duckdb
import pytest

import corpus_pipeline
from chatlake.llm.cli import main
from chatlake.llm.line_dedup import (
    DEDUPLICATED_LINES_SQL,
    line_dedup_report,
    deduplicate_lines,
)
from tests.llm.corpora import make_df, random_text, read_table_rows, write_corpus


def brute_force_dedup(docs, min_run=1):
    seen = set()
    for doc_id, text in sorted(docs):
        lines, deleted = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for start in range(len(nonblank_indices) - min_run + 1):
            run = tuple(
                lines[i].strip() for i in nonblank_indices[start : start + min_run]
            )
            if run in seen:
                deleted.update(nonblank_indices[start : start + min_run])
            seen.add(run)
        for prev_index, next_index in zip(nonblank_indices, nonblank_indices[1:]):
            if {prev_index, next_index} <= deleted:
                deleted.update(range(prev_index, next_index))
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in deleted
        )


def test_report_matches_brute_force_on_sample_documents(spark, medium_dir):
    report = line_dedup_report(spark, medium_dir).collect()
    assert {row.doc_id: row.text for row in report} == dict(
        brute_force_dedup(read_table_rows(medium_dir))
    )
    assert sum(row.n_removed for row in report) > 100


@pytest.mark.parametrize("way", ["report", "stage", "command", "sql"])
def test_removes_duplicate_one_and_two_line_passages(spark, tmp_path, way):
    # The passages are synthetic; the first two have 60 words each.
    one_line = random_text("one", 60)
    two_lines = f"{random_text('upper', 30)}\n{random_text('lower', 30)}"
    docs = list(
        enumerate(
            [
                one_line,
                two_lines,
                f"a\n{one_line}\nb",
                f"c\n{two_lines}\nd",
                f"{one_line}\ne",
                "f\na\nf",
            ]
        )
    )
    data_dir = write_corpus(tmp_path, documents=docs)
    if way == "report":
        df = line_dedup_report(spark, data_dir)
    elif way == "stage":
        df = corpus_pipeline.delete_repeated_lines(
            spark, make_df(spark, docs), data_dir
        )
    elif way == "command":
        main(
            [
                "dedup-lines",
                "--input",
                f"{data_dir}/documents.parquet",
                "--output",
                f"{data_dir}/cleaned",
            ]
        )
        df = spark.read.parquet(f"{data_dir}/cleaned")
    else:
        with duckdb.connect() as connection:
            connection.execute(
                f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
            )
            df = spark.createDataFrame(
                connection.sql(DEDUPLICATED_LINES_SQL).to_arrow_table()
            )
    assert dict(df.select("doc_id", "text").collect()) == dict(
        enumerate([one_line, two_lines, "a\nb", "c\nd", "e", "f"])
    )


@pytest.mark.parametrize("min_run, gram", [(1, 1), (3, 2), (5, 2)])
def test_matches_brute_force_with_skewed_fingerprints(
    spark, cluster_like, min_run, gram
):
    rng = random.Random(min_run)
    choices = ["a", "a", "a", " a\r", "b", "c", "é", "", " "]
    docs = [
        (doc_id, "\n".join(rng.choices(choices, k=rng.randrange(25))))
        for doc_id in range(-20, 100)
    ]
    cleaned = deduplicate_lines(make_df(spark, docs), min_run, gram).select(
        "doc_id", "text"
    )
    assert dict(cleaned.collect()) == dict(brute_force_dedup(docs, min_run))


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"{i} {random_text(i, 3)}" for i in range(20_000))
    docs = [
        (None, "a\nb\nc"),
        (1, None),
        (2, ""),
        (3, "a\nb\nc"),
        (3, "a\nb\nc"),
        (5, long_text),
        (6, long_text),
    ]
    docs += [(4, "x\na\n\nb\nc\ny")] * 2
    cleaned = deduplicate_lines(make_df(spark, docs)).orderBy("doc_id")
    assert cleaned.select(
        "doc_id", "text", "n_lines", "n_removed", "removed_lines"
    ).collect() == [
        (None, "a\nb\nc", 3, 0, []),
        (1, None, 0, 0, []),
        (2, "", 0, 0, []),
        *[(3, "a\nb\nc", 3, 0, [])] * 2,
        *[(4, "x\ny", 6, 4, [(1, 5)])] * 2,
        (5, long_text, 20_000, 0, []),
        (6, "", 20_000, 20_000, [(0, 20_000)]),
    ]
