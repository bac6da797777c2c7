"""Tests for the language identification GRU: gradient checks and accuracy on held-out documents."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from chatlake.llm.gru import (
    PADDING,
    Network,
    compute_gradients,
    predict_probabilities,
    init_network,
)
from chatlake.llm.language_id import (
    fit_language_model,
    identify_languages,
    label_language_spans,
    language_report,
)
from tests.llm.corpora import make_df, write_corpus

# Two synthetic languages that share an alphabet and differ only in letter order.
FORWARDS, BACKWARDS = "abc" * 50, "cba" * 50


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, FORWARDS, "fw"),
        (2, BACKWARDS, "bw"),
        (3, None, "xx"),
        (4, "12", "xx"),
        (5, "unlabelled", None),
    ]
    return fit_language_model(make_df(spark, rows), steps=60)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(*(weights.astype(float) for weights in init_network(3, 2, rng)))
    symbols = np.array([[1, 2], [2, 0], [0, PADDING], [1, PADDING]])
    labels = np.array([0, 1])

    def loss(perturbed_network):
        return -np.log(
            predict_probabilities(perturbed_network, symbols)[:, labels, [0, 1]][
                symbols != PADDING
            ]
        ).mean()

    for name, gradient in compute_gradients(network, symbols, labels)._asdict().items():
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_plus, loss_minus = (
            loss(network._replace(**{name: getattr(network, name) + sign * step}))
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-5
        )


def test_padding_does_not_affect_predictions():
    network = init_network(4, 3, np.random.default_rng(0))
    padded = predict_probabilities(network, np.array([[5], [6], [PADDING], [PADDING]]))
    assert (
        np.allclose(padded[:2], predict_probabilities(network, np.array([[5], [6]])))
        and not padded[2:].any()
    )


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    }
    report = language_report(spark, medium_dir).collect()
    assert sorted(row[:2] for row in report) == sorted(
        (doc_id, held_out(doc_id)) for doc_id in true_labels
    )
    assert all(0 <= row.score <= 1 for row in report)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in report if row.held_out]
        )
        >= 0.98
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    docs = [
        (doc_id, *((BACKWARDS, "bw") if held_out(doc_id) else (FORWARDS, "fw")))
        for doc_id in range(12)
    ]
    report = language_report(
        spark, write_corpus(tmp_path, documents=[*docs, (None, BACKWARDS, "bw")])
    ).collect()
    assert {(row.held_out, row.lang_pred) for row in report} == {
        (False, "fw"),
        (True, "fw"),
    }


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    texts = [None, "", "12 +- ²😀", FORWARDS.upper(), FORWARDS * 100 + BACKWARDS * 300]
    predictions = (
        identify_languages(make_df(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )
    assert model.languages == ("bw", "fw")
    assert [row.lang_pred for row in predictions] == ["und", "und", "und", "fw", "bw"]
    assert [row.score for row in predictions] == pytest.approx(
        [0, 0, 0, 1, 0.75], abs=0.02
    )


def test_spans_mark_language_boundaries(spark, model):
    labelled = label_language_spans(
        make_df(spark, [(1, FORWARDS + BACKWARDS), (2, None)]), model
    )
    spans = dict(labelled.select("doc_id", "language_spans").collect())
    first, last = spans[1][0], spans[1][-1]
    assert (first.start, first.lang, last.end, last.lang, spans[2]) == (
        0,
        "fw",
        300,
        "bw",
        [],
    )
    assert first.end >= 120 and last.start <= 256


def test_language_is_undetermined_without_training_labels(spark):
    docs = make_df(spark, [(1, FORWARDS)])
    assert identify_languages(docs, fit_language_model(docs)).select(
        "lang_pred", "score"
    ).collect() == [("und", 0)]
