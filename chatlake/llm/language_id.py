"""Language identification with a byte-level recurrent network.

The network is trained on a bounded sample of labelled rows, then applied to full texts on the executors without a
shuffle. Texts are split into fixed-size frames and scored in batches, so the cost per byte does not grow with length.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.llm.arrays import is_run_start, lengths_to_offsets
from chatlake.llm.corpus import read_documents
from chatlake.llm.frames import (
    annotate_batches,
    hash_partition_id,
    downsample_by_stratum,
    to_utf8_bytes,
)
from chatlake.llm.gru import (
    PADDING,
    Network,
    predict_probabilities,
    init_network,
    train,
)

UNDETERMINED = "und"

_EXCERPT_CHARS = 400
_FRAME_BYTES, _FRAMES_AT_ONCE = 128, 384
_TRAINING_BYTES = 40
_TRAINING_BATCH = 96
_LEARNING_RATE = 0.04
_LETTER = regex.compile(r"\p{L}")


class LanguageModel(NamedTuple):
    """A trained network and the language label for each output class."""

    languages: tuple[str, ...]
    network: Network


def fit_language_model(
    train_df: DataFrame,
    rows_per_language: int = 1000,
    max_rows: int = 50_000,
    units: int = 12,
    steps: int = 300,
) -> LanguageModel:
    """Train a classifier on the ``text`` and ``lang`` columns, weighting all languages equally.

    Samples about ``rows_per_language`` rows per language by text hash, up to ``max_rows`` in total, and takes one
    excerpt from each. Rows with no label or no letters are ignored; if none remain, the model has no languages.
    Increase ``units`` and ``steps`` when training on more than a few languages.
    """
    excerpts: dict[str, list[bytes]] = {}
    for language, excerpt in _sample_excerpts(
        train_df, rows_per_language, max_rows
    ).collect():
        excerpts.setdefault(language, []).append(bytes(excerpt))
    languages = tuple(sorted(excerpts))
    rng = np.random.default_rng(0)
    network = init_network(units, max(len(languages), 1), rng)
    if languages:
        batches = _iter_training_batches(
            [b" ".join(excerpts[language]) + b" " for language in languages], rng
        )
        train(
            network,
            batches,
            np.linspace(_LEARNING_RATE, 0, steps, endpoint=False).tolist(),
        )
    return LanguageModel(languages, network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the language with the highest mean per-byte probability, and that mean as ``score``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    """

    def predict_languages(texts: list[bytes]) -> list[tuple[str, float]]:
        frames, frame_offsets = _encode_frames(texts)
        frame_scores = np.concatenate(
            [probs.sum(axis=0).T for probs in _predict_frames(model.network, frames)]
        )
        doc_scores = np.add.reduceat(
            frame_scores.astype(np.float64), frame_offsets[:-1]
        )
        return [
            (
                (model.languages[scores.argmax()], scores.max() / scores.sum())
                if _can_identify_language(model, text)
                else (UNDETERMINED, 0.0)
            )
            for text, scores in zip(texts, doc_scores)
        ]

    return annotate_batches(
        docs, predict_languages, "lang_pred string, score double", to_utf8_bytes("text")
    )


def label_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``language_spans``: UTF-8 byte ranges with the same predicted language. Empty for ``und`` texts."""

    def labels_to_spans(labels: np.ndarray) -> list[tuple[int, int, str]]:
        starts = np.flatnonzero(is_run_start(labels)).tolist()
        return [
            (start, end, model.languages[labels[start]])
            for start, end in zip(starts, [*starts[1:], len(labels)])
        ]

    def predict_spans(texts: list[bytes]) -> list[tuple[list]]:
        frames, frame_offsets = _encode_frames(texts)
        labels = np.concatenate(
            [
                probs.argmax(axis=1).T.ravel()
                for probs in _predict_frames(model.network, frames)
            ]
        )
        return [
            (
                (
                    labels_to_spans(labels[start : start + len(text)])
                    if _can_identify_language(model, text)
                    else []
                ),
            )
            for text, start in zip(texts, frame_offsets * _FRAME_BYTES)
        ]

    return annotate_batches(
        docs,
        predict_spans,
        "language_spans array<struct<start: bigint, end: bigint, lang: string>>",
        to_utf8_bytes("text"),
    )


def has_letter() -> Column:
    """Return whether ``text`` contains a Unicode letter, or null if ``text`` is null."""
    return F.col("text").rlike(_LETTER.pattern)


def is_held_out() -> Column:
    """Return whether a document is in the holdout split (one third of ids), or null if ``doc_id`` is null."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Rows flagged ``held_out`` are excluded from training for evaluation."""
    docs = read_documents(spark, data_dir)
    model = fit_language_model(docs.filter(~is_held_out()))
    held_out = F.coalesce(is_held_out(), F.lit(False)).alias("held_out")
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def _sample_excerpts(
    train_df: DataFrame, rows_per_language: int, max_rows: int
) -> DataFrame:
    sample = downsample_by_stratum(
        train_df.select("lang", "text").dropna(subset="lang"),
        F.col("lang"),
        rows_per_language,
        "text",
    )
    start = (
        hash_partition_id(
            F.greatest(F.length("text") - _EXCERPT_CHARS + 1, F.lit(1)), "draw"
        ).cast("int")
        + 1
    )
    excerpt = F.substring("text", start, _EXCERPT_CHARS).cast("binary").alias("excerpt")
    excerpts = sample.filter(has_letter()).select("draw", "lang", excerpt).distinct()
    return excerpts.orderBy("draw", "lang").limit(max_rows).drop("draw")


def _iter_training_batches(
    texts: Sequence[bytes], rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield endless batches of random windows from one text per language, truncating some to mimic short documents."""
    lengths = np.array([len(text) for text in texts])
    symbols = np.frombuffer(b"".join(texts).lower(), np.uint8).astype(np.int16)
    offsets = lengths_to_offsets(lengths)
    timesteps = np.arange(_TRAINING_BYTES)[:, None]
    while True:
        labels = rng.integers(len(texts), size=_TRAINING_BATCH)
        batch = symbols[
            offsets[labels]
            + (rng.integers(lengths[labels]) + timesteps) % lengths[labels]
        ]
        batch[timesteps >= rng.integers(3, 5 * _TRAINING_BYTES, _TRAINING_BATCH)] = (
            PADDING
        )
        yield batch, labels


def _encode_frames(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase and split each text into one or more padded frames. Return the frames and per-text frame offsets."""
    lengths = np.array([len(text) for text in texts])
    frame_offsets = lengths_to_offsets(np.maximum(1, -(-lengths // _FRAME_BYTES)))
    symbols = np.full(frame_offsets[-1] * _FRAME_BYTES, PADDING, np.int16)
    for text, start in zip(texts, frame_offsets * _FRAME_BYTES):
        symbols[start : start + len(text)] = np.frombuffer(text.lower(), np.uint8)
    return symbols.reshape(-1, _FRAME_BYTES), frame_offsets


def _predict_frames(network: Network, frames: np.ndarray) -> Iterator[np.ndarray]:
    for start in range(0, len(frames), _FRAMES_AT_ONCE):
        yield predict_probabilities(
            network, np.ascontiguousarray(frames[start : start + _FRAMES_AT_ONCE].T)
        )


def _can_identify_language(model: LanguageModel, text: bytes) -> bool:
    return bool(model.languages and _LETTER.search(text.decode(errors="replace")))
