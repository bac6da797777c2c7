"""Linear-time suffix array construction by grouping, without recursion or comparisons (GSACA; Baier, 2016).

A suffix's Lyndon prefix extends to the next smaller suffix. Phase one sorts the suffixes into groups with equal
Lyndon prefixes. Phase two sorts each group by the suffix after that prefix, which is in an already sorted group.
"""

from typing import NamedTuple

import numpy as np

_BYTE_VALUES = 256


class LyndonGrouping(NamedTuple):
    """The suffixes of a text, grouped by Lyndon prefix.

    ``group_of`` and ``previous_smaller`` are indexed by suffix; the latter is -1 if no smaller suffix starts earlier.
    ``first_rank`` is indexed by group and gives the group's start position in the suffix array.
    """

    group_of: list[int]
    previous_smaller: list[int]
    first_rank: list[int]


def build_suffix_array(text: bytes) -> np.ndarray:
    """Return the start offsets of all suffixes, in lexicographic order of the suffixes.

    The array is scanned as it is filled, starting from the empty suffix. Each suffix induces those whose Lyndon prefix
    ends where it starts: they form a chain of previous-smaller pointers, and each takes its group's next free rank.
    """
    group_of, previous_smaller, free_rank = compute_lyndon_grouping(text)
    suffix_array = [len(text)] * (len(text) + 1)
    for suffix in suffix_array:
        start, stop = suffix - 1, previous_smaller[suffix]
        while start != stop:
            group = group_of[start]
            rank = free_rank[group] = free_rank[group] + 1
            suffix_array[rank] = start
            start = previous_smaller[start]
    return np.fromiter(suffix_array, np.int64, len(suffix_array))[1:]


def compute_lyndon_grouping(text: bytes) -> LyndonGrouping:
    """Group suffixes by Lyndon prefix, finalizing the groups in descending prefix order.

    Suffixes are initially grouped by first byte. The highest unprocessed group is always final. Its prefix is appended
    to that of each member's previous smaller suffix, which moves to a new group immediately after its old one.
    """
    data = np.frombuffer(text, np.uint8)
    starts_by_byte = np.split(
        np.argsort(data, kind="stable"),
        np.cumsum(np.bincount(data, minlength=_BYTE_VALUES))[:-1],
    )
    # Group 0 holds the sentinel position before the text and is never processed; group b + 1 starts with byte b.
    members = [[], *[starts.tolist() for starts in starts_by_byte]]
    group_of = [*(data.astype(np.int16) + 1).tolist(), 0]
    prefix_lengths = [1] * len(members)
    first_rank = [0] * (len(members) + len(text))
    next_group = list(range(1, len(members) + 1))
    prev_group = list(range(-1, len(members) - 1))
    previous_smaller = list(range(-1, len(text)))

    group, num_remaining = _BYTE_VALUES, len(text)
    while num_remaining:
        prefix_length = prefix_lengths[group]
        split_groups = {}
        for start in members[group]:
            if group_of[start] != group:
                continue
            num_remaining -= 1
            parent = previous_smaller[start + prefix_length] = previous_smaller[start]
            old_group = group_of[parent]
            if old_group in split_groups:
                new_group = group_of[parent] = split_groups[old_group]
                members[new_group].append(parent)
            else:
                new_group = group_of[parent] = split_groups[old_group] = len(members)
                members.append([parent])
                prefix_lengths.append(prefix_lengths[old_group] + prefix_length)
                next_group.append(next_group[old_group])
                prev_group.append(old_group)
                prev_group[next_group[old_group]] = new_group
                next_group[old_group] = new_group
        members[group], first_rank[group] = None, num_remaining
        group = prev_group[group]
    return LyndonGrouping(group_of, previous_smaller, first_rank)
