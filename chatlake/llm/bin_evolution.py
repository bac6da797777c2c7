"""Grouping genetic algorithm for bin packing (Falkenauer, 1996), for a single island of an island model.

A packing maps each item to its bin. Bin ids are contiguous from 0, and items are indexed by descending length.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np

_UNPLACED = -1
_BIN_BITS = 32
# Maximum number of bins injected per crossover, and number of bins emptied per mutation.
_MAX_INJECTED, _DISSOLVED = 24, 4


class Island:
    """A population of packings of the same items, sorted by ascending cost."""

    def __init__(
        self, lengths: np.ndarray, capacity: int, size: int, seed: Sequence[int]
    ):
        self.lengths = lengths
        self.capacity = capacity
        self.size = size
        self._random = np.random.default_rng(seed)
        self._ranked: list[tuple[tuple[int, int], bytes]] = []
        self._fewest_bins = max(
            -(-int(lengths.sum()) // capacity), int((2 * lengths > capacity).sum())
        )

    @property
    def packings(self) -> list[np.ndarray]:
        """The population, best first."""
        return [np.frombuffer(packing, np.int32) for _, packing in self._ranked]

    @property
    def is_solved(self) -> bool:
        """Whether the best packing has reached the lower bound on the number of bins."""
        return bool(self._ranked) and self._ranked[0][0][0] <= self._fewest_bins

    def admit(self, packing: np.ndarray) -> None:
        """Add a packing unless it is a duplicate, evicting the worst one if the population exceeds its size."""
        entry = (self.cost(packing), packing.astype(np.int32).tobytes())
        if entry not in self._ranked:
            insort(self._ranked, entry)
            del self._ranked[self.size :]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a sort key that prefers fewer bins, then more uneven loads, which are closer to freeing a bin."""
        loads = self._loads(packing)
        return len(loads), -int((loads * loads).sum())

    def populate(self) -> None:
        """Initialize the population with best-fit decreasing, then best fit on increasingly noisy item orders."""
        for noise in np.linspace(0, 0.3, self.size):
            if not self.is_solved:
                self.admit(self._best_fit(np.full(len(self.lengths), _UNPLACED), noise))

    def evolve(self, num_offspring: int) -> None:
        """Generate up to ``num_offspring`` packings using tournament selection, stopping early once solved."""
        for _ in range(num_offspring):
            if self.is_solved:
                return
            packings = self.packings
            receiver, donor = (
                packings[self._random.integers(len(packings), size=2).min()]
                for _ in range(2)
            )
            self.admit(self.mutate(self.cross(receiver, donor)))

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins, drop receiver bins that share items with them, and reinsert unplaced items."""
        fullest_bins = np.argsort(self._loads(donor), kind="stable")[
            (donor.max() + 1) // 2 :
        ]
        injected = np.isin(
            donor,
            self._random.choice(
                fullest_bins, self._random.integers(1, _MAX_INJECTED + 1)
            ),
        )
        child = np.where(np.isin(receiver, receiver[injected]), _UNPLACED, receiver)
        child[injected] = donor[injected] + receiver.max() + 1
        return self._best_fit(child, noise=0)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Empty a few bins, sampled in proportion to their unused capacity, and reinsert their items."""
        waste = self.capacity - self._loads(packing) + 0.1
        bins_to_empty = self._random.choice(
            len(waste),
            min(_DISSOLVED, len(waste)),
            replace=False,
            p=waste / waste.sum(),
        )
        return self._best_fit(
            np.where(np.isin(packing, bins_to_empty), _UNPLACED, packing), noise=0.2
        )

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self.lengths).astype(np.int64)

    def _best_fit(self, packing: np.ndarray, noise: float) -> np.ndarray:
        """Assign each unplaced item to the fullest bin it fits in, longest first. ``noise`` perturbs that order."""
        placed = packing != _UNPLACED
        items = np.flatnonzero(packing == _UNPLACED)
        packing[placed] = (np.cumsum(np.bincount(packing[placed]) > 0) - 1)[
            packing[placed]
        ]
        slack = self.capacity - np.bincount(
            packing[placed], self.lengths[placed]
        ).astype(np.int64)
        items = items[
            np.argsort(
                -self.lengths[items] * self._random.lognormal(0, noise, len(items)),
                kind="stable",
            )
        ]

        # Encode each bin's remaining capacity and id in one integer key, so that keys sort by remaining capacity.
        bin_keys = np.sort(
            (slack << _BIN_BITS | np.arange(len(slack)))[slack > 0]
        ).tolist()
        num_bins = len(slack)
        assignments = []
        for item_key in (self.lengths[items] << _BIN_BITS).tolist():
            best_index = bisect_left(bin_keys, item_key)
            if best_index < len(bin_keys):
                bin_key = bin_keys.pop(best_index)
            else:
                bin_key = self.capacity << _BIN_BITS | num_bins
                num_bins = num_bins + 1
            assignments.append(bin_key % (1 << _BIN_BITS))
            insort(bin_keys, bin_key - item_key)
        packing[items] = assignments
        return packing
