"""Test suffix array construction and substring deduplication against brute-force references."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chatlake.llm import substring_dedup
from chatlake.llm.anchors import find_anchor_runs
from chatlake.llm.arrays import lengths_to_offsets
from chatlake.llm.substring_dedup import deduplicate_substrings, substring_dedup_report
from chatlake.llm.suffix_array import compute_lyndon_grouping, build_suffix_array
from tests.llm.corpora import (
    make_df,
    edge_case_documents,
    random_text,
    read_table_rows,
    write_corpus,
)

SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"b", b"ab", b"aaaa", b"\xff"]), max_size=60
).map(b"".join)


def brute_force_dedup(docs, window=50):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    min_doc_id_by_window = {}
    for doc_id, text in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(text) - window + 1):
            min_doc_id_by_window.setdefault(text[start : start + window], doc_id)
    for doc_id, text in encoded_docs:
        removal_mask = [False] * len(text)
        for start in range(len(text) - window + 1):
            if (
                doc_id is not None
                and min_doc_id_by_window[text[start : start + window]] < doc_id
            ):
                removal_mask[start : start + window] = [True] * window
        yield doc_id, removal_mask, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def expected_report(docs):
    return Counter(
        (
            doc_id,
            len(removal_mask),
            sum(removal_mask),
            sum(is_removed for is_removed, _ in groupby(removal_mask)),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, removal_mask, kept_bytes in brute_force_dedup(docs)
    )


@settings(max_examples=500, deadline=None, database=None)
@given(SMALL_ALPHABET_BYTES | st.binary())
def test_suffix_array_matches_naive_sort(text):
    assert build_suffix_array(text).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_groups_are_ranked_by_lyndon_prefix():
    prefixes = ["m", "iss", "s", "s", "iss", "s", "s", "ipp", "p", "p", "i"]
    grouping = compute_lyndon_grouping(b"mississippi")
    ranks = [grouping.first_rank[group] for group in grouping.group_of[: len(prefixes)]]
    assert ranks == [sorted(prefixes).index(prefix) for prefix in prefixes]


@settings(deadline=None, database=None)
@given(SMALL_ALPHABET_BYTES)
def test_each_suffix_points_to_previous_smaller_suffix(text):
    smaller_suffix_starts = [
        [left for left in range(start) if text[left:] < text[start:]]
        for start in range(len(text) + 1)
    ]
    assert compute_lyndon_grouping(text).previous_smaller == [
        max(starts, default=-1) for starts in smaller_suffix_starts
    ]


def test_suffix_array_scales_to_long_periodic_text():
    size = 1_000_000
    assert build_suffix_array(b"ab" * (size // 2)).tolist() == [
        *range(size - 2, -1, -2),
        *range(size - 1, 0, -2),
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(SMALL_ALPHABET_BYTES.filter(bool), min_size=1, max_size=3),
    st.sampled_from([16, 17, 50]),
)
def test_each_window_has_one_content_defined_anchor(parts, window):
    parts = [*parts, b"shifted" + b"".join(parts)]
    text = b"".join(parts)
    offsets = lengths_to_offsets([len(part) for part in parts])
    start_anchor_pairs = [
        (start, anchor)
        for *span, anchor in zip(*find_anchor_runs(text, offsets, window))
        for start in range(*span)
    ]
    assert [start for start, _ in start_anchor_pairs] == [
        start
        for i, j in zip(offsets, offsets[1:])
        for start in range(i, j - window + 1)
    ]
    anchor_by_window = {
        text[start : start + window]: anchor for start, anchor in start_anchor_pairs
    }
    assert all(
        anchor_by_window[text[start : start + window]] == anchor
        for start, anchor in start_anchor_pairs
    )


def test_report_matches_brute_force_on_typical_and_edge_case_documents(
    spark, small_dir, tmp_path
):
    docs = read_table_rows(small_dir) + edge_case_documents()
    report_df = substring_dedup_report(spark, write_corpus(tmp_path, documents=docs))
    assert Counter(report_df.collect()) == expected_report(docs)


def test_removal_requires_fifty_byte_match_within_one_source_document(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=200))
    docs = [
        (1, text[:100]),
        (2, text[100:]),
        (3, f"[{text[:49]}]"),
        (4, f"<{text[:50]}>"),
        (5, text[70:130]),
    ]
    spans = dict(
        deduplicate_substrings(make_df(spark, docs))
        .select("doc_id", "removed_spans")
        .collect()
    )
    assert spans == {1: [], 2: [], 3: [], 4: [(1, 51)], 5: []}


@pytest.mark.parametrize("window", [21, 50])
def test_deduplicates_frequent_passage_across_split_shards(
    spark, cluster_like, monkeypatch, window
):
    for name, size in {
        "SECTION_BYTES": 200,
        "SHARD_BYTES": 1000,
        "BLOCK_BYTES": 3000,
    }.items():
        monkeypatch.setattr(substring_dedup, name, size)
    rng = random.Random(window)
    shared_text = random_text("shared", 40)
    docs = [
        (
            doc_id,
            random_text(rng.randrange(60), 6)
            + shared_text[rng.randrange(30) :]
            + random_text(rng.randrange(60), 6),
        )
        for doc_id in rng.sample(range(-500, 500), 150)
    ]
    result_df = deduplicate_substrings(make_df(spark, docs), window).select(
        "doc_id", "kept_bytes"
    )
    assert dict(result_df.collect()) == {
        doc_id: kept_bytes for doc_id, _, kept_bytes in brute_force_dedup(docs, window)
    }
