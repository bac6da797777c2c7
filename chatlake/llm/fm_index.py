"""FM-index over integer symbols (Ferragina and Manzini, 2000) with vectorized multi-pattern search."""

import numpy as np

from chatlake.llm.arrays import is_run_start, lengths_to_offsets

SAMPLE_RATE = 16


class BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
            & np.uint64(1)
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )


class WaveletTree:
    """A balanced, pointerless wavelet tree: one bit vector per level, left children before right children."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for shift in reversed(range((alphabet_size - 1).bit_length())):
            goes_right = symbols & (1 << shift) != 0
            self._levels.append((shift, BitVector(goes_right)))
            symbols = np.concatenate(
                [symbols.compress(~goes_right), symbols.compress(goes_right)]
            )
        starts = np.flatnonzero(is_run_start(symbols))
        self._leaf_start = np.full(alphabet_size, -1)
        self._leaf_start[symbols[starts]] = starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        for shift, bits in self._levels:
            positions = self._descend(bits, positions, symbols >> shift & 1)
        leaf_start = self._leaf_start[symbols]
        return np.where(leaf_start < 0, 0, positions - leaf_start)

    def access(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (the number of earlier occurrences)."""
        symbols = np.zeros_like(positions)
        for _, bits in self._levels:
            goes_right = bits.at(positions)
            symbols = symbols << 1 | goes_right
            positions = self._descend(bits, positions, goes_right)
        return symbols, positions - self._leaf_start[symbols]

    @staticmethod
    def _descend(
        bits: BitVector, positions: np.ndarray, goes_right: np.ndarray
    ) -> np.ndarray:
        ones = bits.rank(positions)
        return np.where(goes_right, bits.zeros + ones, positions - ones)


class FMIndex:
    """The Burrows-Wheeler transform of symbols from 1 to ``alphabet_size - 1``, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffix_array = _sort_suffixes(symbols)
        self._first_row = lengths_to_offsets(
            np.bincount(symbols, minlength=alphabet_size)
        )
        self._transform = WaveletTree(symbols[suffix_array - 1], alphabet_size)
        is_sampled = suffix_array % SAMPLE_RATE == 0
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run backward search for each ``symbols[start : start + length]``; return its first row and match count."""
        bounds = np.repeat([[0], [self._first_row[-1]]], len(starts), axis=1)
        active = np.flatnonzero(lengths)
        matched_length = 0
        while len(active):
            matched_length += 1
            targets = symbols[starts[active] + lengths[active] - matched_length]
            low, high = bounds[:, active] = self._first_row[
                targets
            ] + self._transform.rank(targets, bounds[:, active])
            active = active[(low < high) & (lengths[active] > matched_length)]
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text offset of each row's suffix by following the LF mapping back to a sampled position."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_RATE):
            is_sampled = self._is_sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._transform.access(rows[~is_sampled])
            rows = self._first_row[symbols] + ranks
            pending = pending[~is_sampled]
        return positions


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only ties. Input must end with a unique zero sentinel."""
    suffix_array = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    rank = symbols.astype(np.int64)
    prefix_length = 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys = rank[suffixes] << 32 | rank.take(suffixes + prefix_length, mode="clip")
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffixes[sort_order]
        is_group_start = is_run_start(keys[sort_order])
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied.compress(~(is_group_start & np.roll(is_group_start, -1)))
        prefix_length *= 2
    return suffix_array
