"""Anchor selection: sparse substring sampling in which identical windows always select the same anchor.

Implements mod-sampling (Groot Koerkamp and Pibiri, 2024). A window's anchor starts at the position of its minimum-hash
n-gram, modulo half the number of n-grams. For 50-byte windows, an anchor is 29 bytes and covers about 15 windows.
"""

from typing import NamedTuple

import numpy as np

from chatlake.llm.arrays import is_run_start

MIN_WINDOW = 16
MAX_TEXT_BYTES = 1 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(MAX_TEXT_BYTES - 1)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor. Each run's windows start at offsets in ``[start, stop)``."""

    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray


def find_anchor_runs(text: bytes, offsets: np.ndarray, window: int) -> AnchorRuns:
    """Return anchor runs covering every window that fits within one of the text segments delimited by ``offsets``."""
    gram_size = 7 + window % 2
    num_grams = window - gram_size + 1
    words = sliding_uint64_words(text + bytes(window + 7))
    positions = np.arange(len(words), dtype=np.uint64)
    sort_keys = (
        words << np.uint64(64 - 8 * gram_size)
    ) * _HASH_MULTIPLIER & ~_POSITION_MASK | positions
    min_pos = (sliding_min(sort_keys, num_grams)[: len(text)] & _POSITION_MASK).astype(
        np.int32
    )
    in_second_half = min_pos - np.arange(len(text), dtype=np.int32) >= num_grams // 2
    anchor_pos = min_pos - in_second_half * np.int32(num_grams // 2)

    is_start = is_run_start(anchor_pos)
    is_start[offsets[:-1]] = True
    start = np.flatnonzero(is_start)
    last_window_start = offsets[np.searchsorted(offsets, start, "right")] - window
    stop = np.minimum(np.append(start[1:], len(text)), last_window_start + 1)
    start, stop = start[start < stop], stop[start < stop]

    anchor_hash = np.zeros(len(start), np.uint64)
    anchor_pos = anchor_pos[start]
    for word_offset in covering_word_offsets(window - num_grams // 2 + 1):
        anchor_hash = (anchor_hash ^ words[anchor_pos + word_offset]) * _HASH_MULTIPLIER
        anchor_hash ^= anchor_hash >> np.uint64(29)
    return AnchorRuns(start, stop, anchor_hash)


def sliding_uint64_words(text: bytes) -> np.ndarray:
    """Read the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray(len(text) - 7, "<u8", text, strides=(1,)).copy()


def covering_word_offsets(length: int) -> list[int]:
    """Return the offsets of eight-byte words that together cover exactly ``length`` bytes."""
    return [*range(0, length - 8, 8), length - 8]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
