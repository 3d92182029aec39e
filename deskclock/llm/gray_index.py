"""A Hamming-distance index over 64-bit codes in Gray order.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over
MapReduce", 2015. Adjacent codes in Gray order share many bits. Each tree node stores the bits that
are common to all codes in its subtree and not already stored by an ancestor, so a search can
accumulate the distance as it descends and prune a subtree once the threshold is exceeded.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FANOUT = 4

# Maximum number of (query, node) pairs a search processes at once, regardless of code density.
MAX_FRONTIER = 1 << 15


class _Level(NamedTuple):
    pattern: np.ndarray
    mask: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each code in the reflected Gray code sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """An index over one or more distinct codes, stored in ``codes`` in Gray order."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes[np.argsort(gray_rank(codes))]
        self._levels: list[_Level] = []
        and_bits = or_bits = self.codes
        while len(and_bits) > 1:
            pattern = and_bits
            common_mask = ~(and_bits ^ or_bits)
            group_starts = np.arange(0, len(pattern), FANOUT)
            and_bits = np.bitwise_and.reduceat(and_bits, group_starts)
            or_bits = np.bitwise_or.reduceat(or_bits, group_starts)
            parent_diff_mask = np.repeat(and_bits ^ or_bits, FANOUT)[: len(pattern)]
            self._levels.append(_Level(pattern, common_mask & parent_diff_mask))
        self._levels.append(_Level(and_bits, ~(and_bits ^ or_bits)))

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (later, earlier) indices of code pairs within ``max_distance`` bits."""
        queries = np.arange(1, len(self.codes))
        zeros = np.zeros_like(queries)
        stack = [(len(self._levels) - 1, queries, zeros, zeros.astype(np.uint8))]
        while stack:
            height, query, node, distance = stack.pop()
            if len(query) > MAX_FRONTIER:
                halves = zip(
                    *(np.array_split(array, 2) for array in (query, node, distance))
                )
                stack.extend((height, *half) for half in halves)
                continue
            pattern, mask = self._levels[height]
            distance = distance + np.bitwise_count(
                (self.codes[query] ^ pattern[node]) & mask[node]
            )
            in_range = np.flatnonzero(distance <= max_distance)
            query, node, distance = query[in_range], node[in_range], distance[in_range]
            if height == 0:
                yield query, node
                continue
            children = node[:, None] * FANOUT + np.arange(FANOUT)
            has_earlier_codes = children * FANOUT ** (height - 1) < query[:, None]
            parent = np.nonzero(has_earlier_codes)[0]
            stack.append(
                (
                    height - 1,
                    query[parent],
                    children[has_earlier_codes],
                    distance[parent],
                )
            )
