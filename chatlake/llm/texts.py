"""Word boundary and byte span utilities for UTF-8 text."""

from collections.abc import Iterable

import numpy as np

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# For ``bytes.translate``: lowercases A-Z and replaces non-alphanumeric ASCII with spaces, preserving byte offsets.
WORD_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else 32 for byte in range(256)
).lower()


def find_word_boundaries(normalized_text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the space-separated words."""
    in_word = np.frombuffer(b" " + normalized_text + b" ", np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    return boundaries[::2], boundaries[1::2]


def remove_spans(text: bytes, spans: Iterable[tuple[int, int]]) -> bytes:
    """Return the text with the given spans removed. Spans must be sorted and non-overlapping."""
    segments, position = [], 0
    for start, end in spans:
        segments.append(text[position:start])
        position = end
    return b"".join([*segments, text[position:]])
