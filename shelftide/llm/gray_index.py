"""A hierarchical index over 64-bit codes in Gray order, for Hamming distance search.

Codes that are close in Gray order share most of their leading bits. Each node covers a few
consecutive child nodes and stores the bits common to all of them, excluding those already stored
by an ancestor. A search accumulates differing bits as it descends and prunes a subtree as soon as
the distance exceeds the limit. Based on Tang et al., "Efficient Processing of Hamming-Distance-Based
Similarity-Search Queries Over MapReduce" (2015).
"""

from collections.abc import Iterator

import numpy as np

_FANOUT = 4
_PAIRS_PER_CHUNK = 1 << 16
_ALL_BITS = np.uint64(2**64 - 1)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each code in the reflected binary Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """An index over leaves sorted in Gray order. A leaf is a single code or a masked pattern shared by many codes."""

    def __init__(self, patterns: np.ndarray, masks: np.ndarray | None = None):
        masks = np.full(len(patterns), _ALL_BITS) if masks is None else masks
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        while len(patterns) > 1:
            group_starts = np.arange(0, len(patterns), _FANOUT)
            common_ones = np.bitwise_and.reduceat(patterns & masks, group_starts)
            common_mask = common_ones | np.bitwise_and.reduceat(
                ~patterns & masks, group_starts
            )
            self._levels.append(
                (patterns, masks & ~common_mask[np.arange(len(patterns)) // _FANOUT])
            )
            patterns, masks = common_ones, common_mask
        self._levels.append((patterns, masks))

    def search(
        self, queries: np.ndarray, max_dist: int, max_upper_dist: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the (query, leaf) index pairs within ``max_dist`` overall and ``max_upper_dist`` in the upper 32 bits.

        Pairs are yielded in chunks of bounded size, regardless of the number of matches.
        """
        count = len(queries)
        stack = [
            (
                len(self._levels) - 1,
                np.arange(count),
                np.zeros(count, int),
                np.zeros(count, np.uint64),
            )
        ]
        while stack:
            level, query_idx, node_idx, diff_bits = stack.pop()
            patterns, masks = self._levels[level]
            diff_bits = diff_bits | (
                (queries[query_idx] ^ patterns[node_idx]) & masks[node_idx]
            )
            upper_bits = diff_bits >> np.uint64(32)
            in_range = (np.bitwise_count(diff_bits) <= max_dist) & (
                np.bitwise_count(upper_bits) <= max_upper_dist
            )
            if level == 0:
                yield query_idx[in_range], node_idx[in_range]
                continue
            parents = np.repeat(np.flatnonzero(in_range), _FANOUT)
            children = node_idx[parents] * _FANOUT + np.arange(len(parents)) % _FANOUT
            exists = children < len(self._levels[level - 1][0])
            parents = parents[exists]
            children = children[exists]
            for start in range(0, len(children), _PAIRS_PER_CHUNK):
                chunk = slice(start, start + _PAIRS_PER_CHUNK)
                stack.append(
                    (
                        level - 1,
                        query_idx[parents[chunk]],
                        children[chunk],
                        diff_bits[parents[chunk]],
                    )
                )
