"""A hierarchical Hamming index over the 64-bit fingerprints of a single task.

See Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce" (2015).
Neighbours in Gray code order share most of their leading bits, even across boundaries where binary order flips them
all. Each tree node stores only the bits that are common to its subtree and not already stored by an ancestor. A search
accumulates the Hamming distance as it descends and prunes a subtree as soon as the distance exceeds the threshold.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Maximum number of (fingerprint, node) pairs compared at once, which bounds the memory used by a search.
_MAX_FRONTIER_SIZE = 2**15


class Level(NamedTuple):
    """The nodes at one level of the tree. Node ``n`` has children ``2n`` and ``2n + 1``."""

    masks: np.ndarray
    patterns: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned 64-bit code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class GrayIndex:
    """A binary tree over ``fingerprints`` sorted in Gray code order, with ``levels`` ordered from leaves to root."""

    def __init__(self, fingerprints: np.ndarray):
        self.fingerprints = fingerprints[np.argsort(gray_rank(fingerprints))]
        self.levels: list[Level] = []
        and_bits = or_bits = self.fingerprints
        shared_masks = ~(and_bits ^ or_bits)
        while len(and_bits) > 1:
            patterns = and_bits
            pair_starts = np.arange(0, len(and_bits), 2)
            and_bits = np.bitwise_and.reduceat(and_bits, pair_starts)
            or_bits = np.bitwise_or.reduceat(or_bits, pair_starts)
            node_masks = (
                shared_masks & np.repeat(and_bits ^ or_bits, 2)[: len(shared_masks)]
            )
            self.levels.append(Level(node_masks, patterns & node_masks))
            shared_masks = ~(and_bits ^ or_bits)
        self.levels.append(Level(shared_masks, and_bits))

    def links(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs for fingerprints within Hamming distance ``max_distance``, each pair once."""
        count = len(self.fingerprints)
        stack = [
            (
                len(self.levels) - 1,
                np.arange(count),
                np.zeros(count, int),
                np.zeros(count, np.uint8),
            )
        ]
        while stack:
            height, query_indices, nodes, distances = stack.pop()
            masks, patterns = self.levels[height]
            distances = distances + np.bitwise_count(
                (self.fingerprints[query_indices] & masks[nodes]) ^ patterns[nodes]
            )
            # Compare each fingerprint only with earlier ones to avoid duplicate pairs.
            candidates = np.flatnonzero(
                (distances <= max_distance) & (nodes << height < query_indices)
            )
            if not height:
                yield nodes[candidates], query_indices[candidates]
                continue
            for start in range(0, len(candidates), _MAX_FRONTIER_SIZE // 2):
                parents = np.repeat(
                    candidates[start : start + _MAX_FRONTIER_SIZE // 2], 2
                )
                children = 2 * nodes[parents]
                children[1::2] += 1
                in_bounds = children < len(self.levels[height - 1].masks)
                stack.append(
                    (
                        height - 1,
                        query_indices[parents[in_bounds]],
                        children[in_bounds],
                        distances[parents[in_bounds]],
                    )
                )

    def roots(self, max_distance: int) -> np.ndarray:
        """Map each fingerprint to the first one in its connected component, using incremental union-find."""
        roots = np.arange(len(self.fingerprints))
        for left, right in self.links(max_distance):
            while (roots_differ := roots[left] != roots[right]).any():
                left = roots[left[roots_differ]]
                right = roots[right[roots_differ]]
                np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
                while (roots != (grandparents := roots[roots])).any():
                    roots = grandparents
        return self.fingerprints[roots]
