"""Filter low-quality documents using two heuristic rules and an isolation forest over text statistics."""

import operator
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.llm.corpus import read_documents, read_labels
from chatlake.llm.frames import (
    annotate_rows,
    materialize_step,
    downsample_by_stratum,
    to_utf8_bytes,
)
from chatlake.llm.isolation_forest import compute_anomaly_scores, fit_isolation_forest
from chatlake.llm.trees import Tree
from chatlake.scaling.skew import salted_join

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
UNCALIBRATED_THRESHOLD = 0.6
BASE_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
STATISTICS = (*BASE_STATISTICS, "n_capitals", "n_stutters")

_SCORE_BINS = 1000
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
# ASCII whitespace and UTF-8 continuation bytes.
_IGNORED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


class QualityModel(NamedTuple):
    """An isolation forest and the anomaly score at or above which a document is rejected."""

    forest: list[Tree]
    threshold: float


def add_rule_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` counts and ``base_failed`` (under 50 words, or over half of them in repeated trigrams).

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters
    ``#*$%&|<>`` and ``n_capitals`` A-Z. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.
    ``n_repeat_words`` counts words in a repeated trigram, and ``n_stutters`` words equal to the previous word.
    A null or empty text has all counts zero and therefore fails.
    """
    statistics = annotate_rows(
        docs,
        _compute_text_statistics,
        ", ".join(f"{name} bigint" for name in STATISTICS),
        to_utf8_bytes("text"),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return statistics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    max_rows: int = 25_600,
    trees: int = 100,
    rows_per_tree: int = 256,
) -> QualityModel:
    """Fit an isolation forest on the documents that pass the base rules, and calibrate its threshold.

    Training uses at most ``max_rows`` documents, sampled by hash with labelled ones first. The threshold minimizes
    misclassifications over all documents in ``labels`` (``doc_id``, ``quality`` 0 or 1). Null labels are ignored and
    conflicting labels resolve to the lower value. If either class is missing, ``UNCALIBRATED_THRESHOLD`` is used.
    """
    doc_labels = labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("is_good"))
    passing_docs = statistics.filter(~F.col("base_failed")).select(
        "doc_id", *STATISTICS
    )
    candidates = materialize_step(
        salted_join(passing_docs, doc_labels, ["doc_id"], "left"), "quality-candidates"
    )
    unlabelled = F.col("is_good").isNull()
    sample = downsample_by_stratum(
        candidates, unlabelled, max_rows, "doc_id", *STATISTICS
    ).orderBy(unlabelled, "draw")
    forest = fit_isolation_forest(
        np.array(sample.limit(max_rows).select(*_feature_columns()).collect()),
        trees,
        rows_per_tree,
    )

    score_bin = F.floor(_anomaly_score(forest) * _SCORE_BINS).alias("step")
    scored = candidates.filter(F.col("is_good").isNotNull()).select(
        "is_good", score_bin
    )
    histograms = np.zeros((2, _SCORE_BINS + 1), np.int64)
    for is_good, score_bin, count in (
        scored.groupBy("is_good", "step").count().collect()
    ):
        histograms[int(is_good), score_bin] = count
    return QualityModel(forest, _find_best_threshold(*histograms))


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``anomaly_score`` and ``kept`` (the document passes the base rules and scores below the threshold)."""
    scored = statistics.withColumn("anomaly_score", _anomaly_score(model.forest))
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly_score") < model.threshold)
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics and whether it passes the rules and a forest calibrated on the labels."""
    annotated = add_rule_statistics(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    statistics = materialize_step(annotated.drop("text"), "rule-statistics")
    scored = score_quality(
        statistics, fit_quality_model(statistics, read_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", *BASE_STATISTICS, "base_failed", "kept", "anomaly_score"
    )


def _compute_text_statistics(text: bytes) -> tuple[int, ...]:
    words = text.split()
    characters = text.translate(None, _IGNORED_BYTES)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(characters),
        len(characters) - len(characters.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_words_in_repeats(words),
        len(characters) - len(characters.translate(None, _CAPITALS)),
        sum(map(operator.eq, words, words[1:])),
    )


def _count_words_in_repeats(words: list[bytes]) -> int:
    trigrams = list(map(b" ".join, zip(words, words[1:], words[2:])))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    starts = np.flatnonzero(np.fromiter(map(counts.get, trigrams), np.int64) > 1)
    return int(np.minimum(np.diff(starts), 3).sum()) + 3


def _feature_columns() -> list[Column]:
    """Return ratio features, so length alone does not make a document anomalous. A base rule covers repetition."""
    ratios = [
        ("n_symbols", "word_chars"),
        ("n_symbols", "n_words"),
        ("n_capitals", "word_chars"),
        ("n_stutters", "n_words"),
        ("word_chars", "n_words"),
    ]
    return [
        F.col(numerator) / F.greatest(F.col(denominator), F.lit(1))
        for numerator, denominator in ratios
    ]


def _anomaly_score(forest: list[Tree]) -> Column:
    def score_batch(*features: pa.Array) -> pa.Array:
        return pa.array(
            compute_anomaly_scores(
                forest, np.stack([column.to_numpy() for column in features], axis=1)
            )
        )

    return F.arrow_udf(score_batch, "double")(*_feature_columns())


def _find_best_threshold(bad_counts: np.ndarray, good_counts: np.ndarray) -> float:
    """Return the threshold with the fewest errors, given per-class score histograms. On ties, use the middle one."""
    if not (bad_counts.any() and good_counts.any()):
        return UNCALIBRATED_THRESHOLD
    errors = np.cumsum(bad_counts) + good_counts.sum() - np.cumsum(good_counts)
    best_bins = np.flatnonzero(errors == errors.min())
    return (int(best_bins[len(best_bins) // 2]) + 1) / _SCORE_BINS
