"""Detect license notices in documents, using fuzzy matching to tolerate minor misspellings.

A notice that allows k edits is split into k + 1 seeds, so every occurrence contains at least one exact seed. An
Aho-Corasick automaton finds all seeds in a single pass, and fuzzy matching runs only on a small window around each.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.llm.arrays import lengths_to_offsets
from chatlake.llm.corpus import read_documents
from chatlake.llm.frames import annotate_batches, to_utf8_bytes
from chatlake.llm.texts import WORD_NORMALIZATION_TABLE, find_word_boundaries


class Notice(NamedTuple):
    """A phrase that identifies a license, and the maximum Levenshtein distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int = 0


# Standard names and opening phrases of common licenses. Shorter phrases tolerate fewer edits.
BASE_NOTICES = (
    Notice("mit", "mit license"),
    Notice("apache", "apache license", 1),
    Notice("gpl", "general public license", 2),
)
_CREATIVE_COMMONS = (
    "cc-by",
    "cc-by-sa",
    "cc-by-nd",
    "cc-by-nc",
    "cc-by-nc-sa",
    "cc-by-nc-nd",
)
NOTICES = (
    *BASE_NOTICES,
    Notice("mit", "mit licence"),
    Notice("mit", "under the mit license", 2),
    Notice("mit", "permission is hereby granted, free of charge", 4),
    Notice("apache", "apache license, version 2.0", 3),
    Notice("gpl", "gnu gpl"),
    Notice("lgpl", "lesser general public license", 2),
    Notice("agpl", "affero general public license", 2),
    Notice("mpl", "mozilla public license", 2),
    Notice("epl", "eclipse public license", 2),
    Notice("bsd", "bsd license"),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("public-domain", "into the public domain", 2),
    Notice("all-rights-reserved", "all rights reserved", 2),
    *[Notice(name, name) for name in _CREATIVE_COMMONS],
    *[Notice(name, f"licensed under {name}", 2) for name in _CREATIVE_COMMONS],
)

# When ranking overlapping matches, each edit costs this many matched characters.
_EDIT_PENALTY = 4
_NOTICE_MATCHES_TYPE = (
    "array<struct<label: string, phrase: string, edits: int, similarity: double, first_word: bigint, "
    "start: bigint, end: bigint, superseded: boolean>>"
)


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Add ``n_words`` and the matched ``notices``, in text order, without a shuffle.

    Texts and phrases are compared as whole words, ignoring ASCII case and punctuation. Each match reports its
    ``edits``, its ``similarity`` from 0 to 1, its first word's index and its span as UTF-8 offsets. It is
    ``superseded`` if a better match overlaps it, e.g. "general public license" when preceded by "lesser". A null or
    empty text has no words and no notices. Each row's result depends only on its own text.
    """
    notices = [
        notice._replace(phrase=_normalize_and_pad(notice.phrase.encode()).strip(" "))
        for notice in notices
    ]
    if not notices or any(
        not 0 <= notice.max_edits < len(notice.phrase) for notice in notices
    ):
        raise ValueError(
            "Give at least one notice, each with more characters than edits"
        )

    def scan_batch(texts: list[bytes]) -> list[tuple]:
        return list(map(_Scanner(notices).scan, texts))

    return annotate_batches(
        docs,
        scan_batch,
        f"n_words bigint, notices {_NOTICE_MATCHES_TYPE}",
        to_utf8_bytes("text"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact matches of the three base licenses, and all licenses found by fuzzy matching."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    base_phrases = [notice.phrase for notice in BASE_NOTICES]
    base_matches = F.filter(
        "notices",
        lambda match: match["phrase"].isin(base_phrases) & (match["edits"] == 0),
    )
    return scan_licenses(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(
            F.concat(
                base_matches, F.filter("notices", lambda match: ~match["superseded"])
            )
        ).alias("labels"),
        F.coalesce(F.array_max("notices.similarity"), F.lit(0.0)).alias("score"),
        F.to_json("notices").alias("notices"),
    )


class _Match(NamedTuple):
    start: int
    end: int
    edits: int
    notice: Notice

    @property
    def strength(self) -> int:
        return len(self.notice.phrase) - _EDIT_PENALTY * self.edits


class _Scanner:
    def __init__(self, notices: Sequence[Notice]):
        self._seeds = ahocorasick.Automaton()
        self._patterns = {}
        for notice in notices:
            _, phrase, max_edits = notice
            boundaries = [
                len(phrase) * i // (max_edits + 1) for i in range(max_edits + 2)
            ]
            for start, end in zip(boundaries, boundaries[1:]):
                seed = phrase[start:end]
                self._seeds.add_word(seed, [*self._seeds.get(seed, []), (notice, end)])
            self._patterns[notice] = regex.compile(
                f" (?:{regex.escape(phrase)}){{e<={max_edits}}} ", regex.BESTMATCH
            )
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        padded = _normalize_and_pad(text)
        matches = sorted(set(self._verified(padded)))
        if not matches:
            return padded.count(" ") - 1, []
        word_starts, word_ends = find_word_boundaries(
            text.translate(WORD_NORMALIZATION_TABLE)
        )
        space_offsets = lengths_to_offsets(
            [len(word) + 1 for word in padded[1:-1].split(" ")]
        )
        results = []
        for (start, end, edits, (label, phrase, _)), superseded in zip(
            matches, _flag_superseded_matches(matches)
        ):
            first_word, end_word = np.searchsorted(space_offsets, [start, end]).tolist()
            span = word_starts[first_word], word_ends[end_word - 1]
            results.append(
                (
                    label,
                    phrase,
                    edits,
                    1 - edits / len(phrase),
                    first_word,
                    *span,
                    superseded,
                )
            )
        return len(word_starts), results

    def _verified(self, padded: str) -> Iterator[_Match]:
        """Yield the best space-delimited match around each candidate start position implied by a seed hit."""
        candidates = {
            (notice, last + 1 - end)
            for last, entries in self._seeds.iter(padded)
            for notice, end in entries
        }
        for notice, start in candidates:
            margin = notice.max_edits + 1
            match = self._patterns[notice].search(
                padded, max(start - margin, 0), start + len(notice.phrase) + margin
            )
            if match:
                yield _Match(
                    match.start(), match.end() - 1, sum(match.fuzzy_counts), notice
                )


def _normalize_and_pad(text: bytes) -> str:
    """Join the normalized words with single spaces, adding a leading and a trailing space."""
    return b" ".join(
        [b"", *text.translate(WORD_NORMALIZATION_TABLE).split(), b""]
    ).decode(errors="replace")


def _flag_superseded_matches(matches: Sequence[_Match]) -> list[bool]:
    superseded, overlapping = [False] * len(matches), []
    for index, match in enumerate(matches):
        overlapping = [
            prev_index
            for prev_index in overlapping
            if matches[prev_index].end > match.start
        ]
        for prev_index in overlapping:
            superseded[prev_index] |= matches[prev_index].strength < match.strength
            superseded[index] |= matches[prev_index].strength > match.strength
        overlapping.append(index)
    return superseded
