"""Document tokenization, with token ids split into pieces that fit a training sequence."""

import json
import os
from collections.abc import Callable, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers
from xxhash import xxh3_128_digest

from chatlake.llm.arrays import to_binary_array, lengths_to_offsets
from chatlake.llm.frames import annotate_batches, to_utf8_bytes

ID_BYTES = 4
MAX_KNOWN_WORDS = 1_500_000

_WORDS_PER_CALL = 128
_SEPARATOR = "~"
_KEY_BYTES = 16
_SLOT_HASH_MULTIPLIERS = np.array(
    [0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63],
    np.uint64,
)

_WORD_END = "</w>"
# CLIP tokenizer config, under which each run of letters is lowercased and passed to the model separately.
_LETTER_RULES = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# Latin, Greek and Cyrillic letters that are unchanged by NFC and lowercase to one letter regardless of context.
_LETTER = "[A-Za-zÀ-ÖØ-öø-įı-ɏΎ-ΡΤ-ώЀ-ҁ]"
# A stem must end where no combining mark can attach: at the end of the word or before a non-letter ASCII character.
_STEM_AND_REST = rf"^(?P<stem>{_LETTER}+)(?P<rest>(?:[!-@\[-`{{-~].*)?)$"


def load_tokenizer(name: str, directory: str | None = None) -> Tokenizer:
    """Load a ``tokenizers`` file from ``directory``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Tokenizer.from_file(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of ``max_length``; the last may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (packed little-endian uint32). A null or empty text yields one piece containing only ``end_id``. Every row is
    tokenized, including duplicates and rows with a null id.
    """
    # Each Python worker deserializes a broadcast once, so its word cache is reused across all of its tasks.
    broadcast_state = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer})
    by_words = _ignores_white_space(tokenizer)
    packed_end_id = _pack_ids([end_id])
    piece_bytes = max_length * ID_BYTES
    by_stems = by_words and _isolates_letters(tokenizer)

    def split_into_pieces(ids: bytes) -> tuple[list[bytes]]:
        return (
            [
                ids[start : start + piece_bytes]
                for start in range(0, len(ids), piece_bytes)
            ],
        )

    def tokenize(texts: list[bytes]) -> list[tuple[list[bytes]]]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        worker_state = broadcast_state.value
        if not by_words:
            return [
                split_into_pieces(
                    _encode(worker_state["tokenizer"], text) + packed_end_id
                )
                for text in texts
            ]
        if "words" not in worker_state:
            worker_state["words"] = _WordEncoder(worker_state["tokenizer"], by_stems)
        return [
            split_into_pieces(ids + packed_end_id)
            for ids in worker_state["words"].encode(texts)
        ]

    tokenized = annotate_batches(
        docs.select("doc_id", "text"),
        tokenize,
        "pieces array<binary>",
        to_utf8_bytes("text"),
    )
    return tokenized.select(
        "doc_id", F.posexplode("pieces").alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("bigint") * max_length).alias("start"),
        (F.length("ids") / ID_BYTES).cast("bigint").alias("length"),
        "ids",
    )


def _ignores_white_space(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer encodes words independently and the separator as a single token."""
    probe = f" It's one,\ttwo  {_SEPARATOR} 34\r\nfive. ".encode()
    per_word_ids = b"".join(_encode(tokenizer, word) for word in probe.split())
    return (
        _encode(tokenizer, probe) == per_word_ids
        and len(_encode(tokenizer, _SEPARATOR.encode())) == ID_BYTES
    )


def _isolates_letters(tokenizer: Tokenizer) -> bool:
    """Check whether a word's leading letters are encoded separately and end in a token with the end-of-word suffix."""
    config = json.loads(tokenizer.to_str())
    return (
        all(config[step] == expected for step, expected in _LETTER_RULES.items())
        and all(
            token["content"].startswith("<") and not token["single_word"]
            for token in config["added_tokens"]
        )
        and config["model"].get("end_of_word_suffix") == _WORD_END
        and all(
            byte + _WORD_END in config["model"]["vocab"]
            for byte in pre_tokenizers.ByteLevel.alphabet()
        )
    )


class _StemEncoder:
    """Encodes lowercase stems directly with the tokenizer's model, skipping the costlier normalization and splitting."""

    def __init__(self, tokenizer: Tokenizer):
        self._model_only = Tokenizer(tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._model_only.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), byte_level]
        )
        vocabulary = self._model_only.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(_WORD_END)
            ]
        ] = True

    def encode(self, stems: pa.Array) -> pa.Array:
        texts = stems.cast(pa.binary()).to_numpy(zero_copy_only=False)
        packed = b"".join(
            _encode(self._model_only, b" ".join(batch))
            for batch in batched(texts, _WORDS_PER_CALL)
        )
        word_offsets = (
            np.append(
                0, np.flatnonzero(self._ends_word[np.frombuffer(packed, "<u4")]) + 1
            )
            * ID_BYTES
        )
        return to_binary_array(
            packed,
            word_offsets[lengths_to_offsets(pc.binary_length(stems).to_numpy() > 0)],
        )


class _WordEncoder:
    """Caches token ids per distinct word, making encoding several times faster. The cache stays under 80 MB.

    Each word's key hashes to a slot that points to the first word cached there; comparing full keys confirms a hit.
    With ``by_stems``, an uncached word is split into its leading letters and the remainder, each cached like a
    word, so that "Chat", "chat," and "chat's" reuse the same stem entry.
    """

    def __init__(self, tokenizer: Tokenizer, by_stems: bool):
        self._tokenizer = tokenizer
        self._stems = _StemEncoder(tokenizer) if by_stems else None
        self._entry_in_slot = np.zeros(3 * MAX_KNOWN_WORDS, np.int32)
        self._keys = np.zeros((MAX_KNOWN_WORDS, 2), np.uint64)
        self._offsets = np.zeros(MAX_KNOWN_WORDS + 1, np.int32)
        self._ids = np.zeros(MAX_KNOWN_WORDS * 5 * ID_BYTES, np.uint8)
        # Entry 0 is the sentinel for an empty slot.
        self._entries = 1

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(
            pa.array([text.decode(errors="replace") for text in texts], pa.string())
        )
        ids = self._ids_of(
            word_lists.values,
            self._encode_in_parts if self._stems else self._encode_whole,
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()

    def _encode_in_parts(self, words: pa.Array) -> pa.Array:
        stems, suffixes = pc.extract_regex(words, _STEM_AND_REST).flatten()
        stem_ids = self._ids_of(pc.utf8_lower(stems.fill_null("")), self._stems.encode)
        return pc.binary_join_element_wise(
            stem_ids,
            self._ids_of(pc.coalesce(suffixes, words), self._encode_whole),
            b"",
        )

    def _encode_whole(self, words: pa.Array) -> pa.Array:
        batches = batched(
            words.cast(pa.binary()).to_numpy(zero_copy_only=False), _WORDS_PER_CALL
        )
        return pa.array(
            [ids for batch in batches for ids in _encode_words(self._tokenizer, batch)],
            pa.binary(),
        )

    def _ids_of(
        self, words: pa.Array, encode_misses: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        keys = _word_keys(dict_encoded.dictionary)
        slots = (
            (keys.view(np.uint32) @ _SLOT_HASH_MULTIPLIERS >> 32)
            * len(self._entry_in_slot)
            >> 32
        ).view(np.int64)
        entries = self._entry_in_slot[slots]
        key_mismatch = self._keys.take(entries, axis=0) != keys
        is_miss = key_mismatch[:, 0] | key_mismatch[:, 1] | (entries == 0)
        new_ids = encode_misses(dict_encoded.dictionary.filter(is_miss))
        slots, keys = slots[is_miss], keys[is_miss]
        # Recheck the slots: encoding the misses may have filled some with their stems and suffixes.
        is_free = self._entry_in_slot[slots] == 0
        self._remember(
            slots[is_free],
            keys[is_free],
            new_ids.filter(is_free).to_numpy(zero_copy_only=False),
        )
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._ids)]
        cached_ids = pa.Array.from_buffers(pa.binary(), self._entries, buffers)
        return pc.replace_with_mask(cached_ids.take(entries), is_miss, new_ids).take(
            dict_encoded.indices
        )

    def _remember(self, slots: np.ndarray, keys: np.ndarray, ids: np.ndarray) -> None:
        start = self._entries
        stop = self._entries + len(ids)
        offsets = self._offsets[start] + lengths_to_offsets(list(map(len, ids)))
        if stop <= len(self._keys) and offsets[-1] <= len(self._ids):
            self._ids[offsets[0] : offsets[-1]] = np.frombuffer(b"".join(ids), np.uint8)
            self._offsets[start : stop + 1], self._keys[start:stop] = offsets, keys
            self._entry_in_slot[slots], self._entries = np.arange(start, stop), stop


def _word_keys(words: pa.Array) -> np.ndarray:
    """Return each word's cache key as two uint64 values: its space-padded bytes, or their hash if too long."""
    padded = pc.ascii_rpad(words, _KEY_BYTES).cast(pa.binary())
    is_long = pc.greater(pc.binary_length(padded), _KEY_BYTES)
    hashes = pa.array(
        map(xxh3_128_digest, padded.filter(is_long).to_pylist()), pa.binary()
    )
    keys = pc.replace_with_mask(padded, is_long, hashes)
    return np.frombuffer(keys.buffers()[2], np.uint64, 2 * len(keys)).reshape(-1, 2)


def _encode_words(tokenizer: Tokenizer, words: Sequence[bytes]) -> list[bytes]:
    """Return each word's token ids, using one tokenizer call on the separator-joined words.

    Falls back to one call per word if any word's tokens include the separator id.
    """
    separator = f" {_SEPARATOR} ".encode()
    packed = _encode(tokenizer, separator.join([*words, b""]))
    ids = np.frombuffer(packed, "<u4")
    ends = (np.flatnonzero(ids == ids[-1:]) * ID_BYTES).tolist()
    if len(ends) != len(words):
        return [_encode(tokenizer, word) for word in words]
    return [
        packed[prev_end + ID_BYTES : end]
        for prev_end, end in zip([-ID_BYTES, *ends], ends)
    ]


def _encode(tokenizer: Tokenizer, text: bytes) -> bytes:
    return _pack_ids(
        tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )[0].ids
    )


def _pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()
