"""Tests for tokenization against the reference tokenizer, and for packing against its invariants and known optima."""

import zlib
from collections import Counter
from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from tokenizers import normalizers

from chatlake.llm import frames, tokens
from chatlake.llm.bin_evolution import Island
from chatlake.llm.packing import (
    VOCABULARY,
    assemble_sequences,
    pack_pieces,
    packing_report,
)
from chatlake.llm.tokens import load_tokenizer, tokenize_into_pieces
from tests.llm.corpora import (
    make_df,
    edge_case_documents,
    random_text,
    read_table_rows,
    write_corpus,
)

TRICKY_TEXT = "It's ~ a~b <|endoftext|>x é ́e ΟΔΟΣ İ\x1c12.5\r\n  'll"


def triplet_lengths(num_bins):
    """Generate triplets of lengths that exactly fill ``num_bins`` bins of 1000, a hard case for best-fit decreasing."""
    rng = np.random.default_rng(1)
    first = rng.integers(380, 490, num_bins)
    second = rng.integers(250, (1000 - first) // 2)
    return np.sort(np.concatenate([first, second, 1000 - first - second]))[::-1]


def build_sequences(pieces, capacity):
    sorted_pieces = sorted(pieces, key=lambda row: (row.sequence_id, row.offset))
    sequences = [
        list(rows) for _, rows in groupby(sorted_pieces, lambda row: row.sequence_id)
    ]
    for rows in sequences:
        end_offsets = np.cumsum([row.length for row in rows]).tolist()
        assert [row.offset for row in rows] == [0, *end_offsets[:-1]] and end_offsets[
            -1
        ] <= capacity
    return sequences


def test_report_handles_sample_and_edge_case_documents(spark, medium_dir, tmp_path):
    docs = [
        *read_table_rows(medium_dir),
        *edge_case_documents(),
        (5000, TRICKY_TEXT),
        (5001, "a " * 4095),
        (5002, "a " * 4096),
    ]
    tokenizer = load_tokenizer(VOCABULARY)
    expected = Counter()
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), 4096):
            piece = ids[start : start + 4096]
            expected[doc_id, start // 4096, start, len(piece), zlib.crc32(piece)] += 1
    pieces = packing_report(spark, write_corpus(tmp_path, documents=docs)).collect()
    assert Counter(row[:5] for row in pieces) == expected
    assert (
        len(build_sequences(pieces, 4096))
        <= sum(row.length for row in pieces) / 4096 + 2
    )


@pytest.mark.parametrize("vocabulary", [VOCABULARY, "byte_bpe_50k.json"])
def test_document_tokens_round_trip_through_assembled_sequences(spark, vocabulary):
    tokenizer = load_tokenizer(vocabulary)
    docs = [
        (0, TRICKY_TEXT),
        *[(size, random_text(size, size)) for size in range(1, 15)],
    ]
    packed = pack_pieces(
        tokenize_into_pieces(make_df(spark, docs), tokenizer, 7, 128), 128, pool_size=5
    )
    actual = {}
    for row in assemble_sequences(packed).collect():
        actual |= zip(
            row.doc_ids,
            map(list, np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])),
        )
    assert actual == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 7]
        for doc_id, text in docs
    }


def test_full_word_cache_does_not_affect_token_ids(spark, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_KNOWN_WORDS", 100)
    monkeypatch.setattr(frames, "BATCH_BYTES", 1)
    tokenizer = load_tokenizer(VOCABULARY)
    docs = [(size, random_text(size, size % 20)) for size in range(60)]
    pieces = tokenize_into_pieces(make_df(spark, docs), tokenizer, 7, 4096).collect()
    actual = {row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in pieces}
    assert actual == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 7]
        for doc_id, text in docs
    }


def test_word_variants_are_encoded_once_and_bypass_normalizer(spark, monkeypatch):
    normalized_count = spark.sparkContext.accumulator(0)
    direct_count = spark.sparkContext.accumulator(0)
    original_encode = tokens._encode

    def encode_and_count(tokenizer, text):
        (normalized_count if tokenizer.normalizer else direct_count).add(
            len(text.split())
        )
        return original_encode(tokenizer, text)

    monkeypatch.setattr(tokens, "_encode", encode_and_count)
    tokenizer = load_tokenizer(VOCABULARY)
    stems = list(map("".join, product(["ba", "ke", "mü", "ло"], repeat=5)))
    text = " ".join(
        f"{stem} {stem.title()} {stem}, {stem.upper()}! {stem}'s" for stem in stems
    )
    pieces = tokenize_into_pieces(make_df(spark, [(0, text)]), tokenizer, 7, 100_000)
    # Reset the count to exclude the probe words encoded during planning.
    normalized_count.value = 0
    (piece,) = pieces.collect()
    assert np.frombuffer(piece.ids, "<u4").tolist() == [
        *tokenizer.encode(text, add_special_tokens=False).ids,
        7,
    ]
    assert normalized_count.value < 10 and direct_count.value == len(stems)


def test_word_splitting_preserves_token_ids_across_unicode_characters():
    # Synthetic words: each character next to letters, symbols and punctuation, plus words differing only near byte 16.
    texts = [
        f"{c} A{c} {c}b's Ja{c}{c}, a<{c} a{c}<|endoftext|>"
        for c in map(chr, range(0x3100))
    ]
    texts += [
        char * size + suffix
        for char in "aé\0"
        for size in range(20)
        for suffix in ["", "\0", "b"]
    ]
    tokenizer = load_tokenizer(VOCABULARY)
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    encoder = tokens._WordEncoder(tokenizer, by_stems=True)
    for _ in range(2):
        actual = encoder.encode([text.encode() for text in texts])
        assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == expected


def test_respects_custom_normalizer_and_added_tokens(spark):
    cased = load_tokenizer(VOCABULARY)
    extended = load_tokenizer(VOCABULARY)
    text = "Bake bakelo, BAKELO bakelos"
    cased.normalizer = normalizers.NFC()
    extended.add_tokens(["bakelo"])
    for tokenizer in (cased, extended):
        (piece,) = tokenize_into_pieces(
            make_df(spark, [(0, text)]), tokenizer, 7, 128
        ).collect()
        assert np.frombuffer(piece.ids, "<u4").tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            7,
        ]


def test_genetic_algorithm_outperforms_best_fit_decreasing(spark):
    greedy = Island(triplet_lengths(20), 1000, size=1, seed=[0])
    greedy.populate()
    pieces = spark.createDataFrame(pa.table({"length": triplet_lengths(20)}))
    sequences = build_sequences(pack_pieces(pieces, 1000, children=200).collect(), 1000)
    assert sum(map(len, sequences)) == 60
    assert len(sequences) <= 21 < greedy.cost(greedy.packings[0])[0]


def test_crossover_assigns_every_item_once_and_inherits_whole_bins():
    def get_bins(packing):
        return {
            frozenset(np.flatnonzero(packing == bin_id))
            for bin_id in range(packing.max() + 1)
        }

    island = Island(triplet_lengths(40), 1000, size=4, seed=[0])
    island.populate()
    receiver, *_, donor = island.packings
    for _ in range(20):
        child = island.cross(receiver, donor)
        assert child.min() == 0 and all(
            0 < island.lengths[list(items)].sum() <= 1000 for items in get_bins(child)
        )
        assert get_bins(child) & get_bins(donor)


@pytest.mark.parametrize("length", [None, 11])
def test_rejects_null_or_oversized_piece_length(spark, length):
    with pytest.raises(PySparkException, match="length must be 1 to 10"):
        pack_pieces(
            spark.createDataFrame(pa.table({"length": [3, length]})), 10
        ).collect()
