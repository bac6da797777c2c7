"""Pipeline tests from raw documents to packed sequences, using a corpus with one test case per stage."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import make_df, edge_case_documents, random_text, write_corpus
from tests.support import Stopped, snapshot_mtimes, stopping

SHARED_LINES = "\n".join(random_text(seed, 8) for seed in range(10, 14))
TEST_ITEM = random_text("item", 15)
TEXTS = {
    1: f"{random_text(1, 60)}\n{SHARED_LINES}",
    2: "12345 !!",
    3: None,
    4: f"{SHARED_LINES}\n{random_text(4, 60)}",
    5: SHARED_LINES,
    6: random_text(6, 2000),
    7: f"{random_text(6, 2000)} more",
    8: f"{random_text(8, 30)} {TEST_ITEM}",
}


def test_each_stage_is_applied_and_preserves_schema(spark, tmp_path):
    data_dir = write_corpus(tmp_path, benchmark=[(1, TEST_ITEM)])
    conflicting_columns = dict.fromkeys(
        ["score", "n_removed", "contaminated", "row", "key"], F.lit("mine")
    )
    docs_df = make_df(spark, [(*doc, "xx") for doc in TEXTS.items()])
    docs_df = docs_df.withColumns(
        {"n_chars": F.length("text").cast("bigint")} | conflicting_columns
    )
    expected_dtypes = docs_df.dtypes
    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        last_input_df = docs_df
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        doc_ids_by_stage.append(sorted({row.doc_id for row in docs_df.collect()}))
    assert doc_ids_by_stage == [
        [1, 4, 5, 6, 7, 8],
        [1, 4, 6, 7, 8],
        [1, 4, 6, 8],
        [1, 4, 6],
        [1, 4, 6],
    ]
    expected_texts = {1: TEXTS[1], 4: random_text(4, 60), 6: TEXTS[6]}
    expected = [
        (doc_id, text, "xx", len(text), *["mine"] * 5)
        for doc_id, text in expected_texts.items()
    ]
    assert sorted(last_input_df.collect()) == expected


def test_handles_edge_case_documents(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark,
        write_corpus(
            tmp_path, documents=[(*doc, "xx") for doc in edge_case_documents()]
        ),
    )
    doc_counts = Counter(row.doc_id for row in packed_df.collect() if row.piece == 0)
    assert {
        903,
        904,
        905,
        906,
        -(2**63),
    } <= doc_counts.keys() and not doc_counts.keys() & {900, 901, 902, 2**63 - 1}
    assert doc_counts[906] <= 2


def test_language_filter_keeps_prose_when_labels_are_missing(spark, caplog):
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, make_df(spark, list(TEXTS.items())), "unused"
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 4, 5, 6, 7, 8]
    assert "No document has a language label" in caplog.text


def test_handles_empty_corpus(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed_df.collect() == []


def test_resume_reuses_only_stages_completed_by_interrupted_run(spark, tmp_path):
    output_dir = tmp_path / "prepared"
    corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=[(99, TEXTS[1], "xx")]), str(output_dir)
    )
    data_dir = write_corpus(
        tmp_path,
        documents=[(*doc, "xx") for doc in TEXTS.items()],
        benchmark=[(1, TEST_ITEM)],
    )
    with stopping(after_commits=2), pytest.raises(Stopped):
        corpus_pipeline.run(spark, data_dir, str(output_dir))
    mtimes_before_resume = snapshot_mtimes(output_dir / "language_id")

    packed_df = corpus_pipeline.run(spark, data_dir, str(output_dir), resume=True)
    assert {row.doc_id for row in packed_df.collect()} == {1, 4, 6}
    assert snapshot_mtimes(output_dir / "language_id") == mtimes_before_resume
    with pytest.raises(ValueError, match="cannot be resumed"):
        corpus_pipeline.run(
            spark, write_corpus(output_dir), str(output_dir), resume=True
        )
