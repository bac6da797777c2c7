"""Test quality rule statistics against a brute-force reference and the isolation forest against held-out labels."""

import re
from collections import Counter

import numpy as np

from chatlake.llm.isolation_forest import compute_anomaly_scores, fit_isolation_forest
from chatlake.llm.quality import (
    UNCALIBRATED_THRESHOLD,
    fit_quality_model,
    quality_report,
    add_rule_statistics,
)
from tests.llm.corpora import (
    split_on_whitespace,
    make_df,
    edge_case_documents,
    random_text,
    read_table_rows,
    write_corpus,
)


def expected_metrics(doc_id, text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_word_count = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbol_count, base_failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * repeated_word_count > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        base_failed,
    )


def numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def test_rule_statistics_and_held_out_predictions(spark, medium_dir, tmp_path):
    boundary_texts = [
        numbered_words(0, 49),
        numbered_words(0, 50),
        *[f"{numbered_words(0, stop)} {numbered_words(0, 15)}" for stop in (44, 45)],
    ]
    docs = [
        *read_table_rows(medium_dir),
        *edge_case_documents(),
        *enumerate([*boundary_texts, "a\n \n \na\na\r"], start=5000),
    ]
    labels = {
        doc_id: quality
        for doc_id, quality in read_table_rows(medium_dir, "labels")
        if doc_id < 900
    }
    train_labels = [
        *[row for row in labels.items() if row[0] % 2],
        (None, 0),
        (0, None),
    ]
    report_rows = quality_report(
        spark, write_corpus(tmp_path, documents=docs, labels=train_labels * 2)
    ).collect()
    assert Counter(row[:7] for row in report_rows) == Counter(
        expected_metrics(*doc) for doc in docs
    )
    assert not any(row.kept and row.base_failed for row in report_rows)

    held_out = [
        row
        for row in report_rows
        if row.doc_id in labels and row.doc_id % 2 == 0 and not row.base_failed
    ]
    assert np.mean([row.kept for row in held_out if labels[row.doc_id]]) >= 0.97
    assert np.mean([row.kept for row in held_out if not labels[row.doc_id]]) <= 0.15


def test_single_class_labels_leave_threshold_uncalibrated(spark):
    stats_df = add_rule_statistics(
        make_df(spark, [(doc_id, random_text(doc_id, 80)) for doc_id in range(20)])
    )
    model = fit_quality_model(
        stats_df, make_df(spark, [(1, 1), (2, 1)], "labels"), trees=5
    )
    assert (len(model.forest), model.threshold) == (5, UNCALIBRATED_THRESHOLD)


def test_anomaly_score_is_highest_for_outlier_and_neutral_for_identical_rows():
    points = np.vstack([np.random.default_rng(0).normal(size=(300, 2)), [[9, -9]]])
    scores = compute_anomaly_scores(fit_isolation_forest(points, 100, 256), points)
    assert scores.argmax() == 300 and scores[300] > 0.75 and np.median(scores) < 0.5
    for identical_points in (np.ones((1, 2)), np.ones((9, 2))):
        assert np.allclose(
            compute_anomaly_scores(
                fit_isolation_forest(identical_points, 3, 256), identical_points
            ),
            0.5,
        )
