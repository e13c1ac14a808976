"""Build a sequence packing plan from a histogram of chunk lengths.

See Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The plan's size and cost depend
only on the window size, not on the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class Run(NamedTuple):
    """Consecutively ranked chunks of one length, assigned ``per_sequence`` at a time to consecutive sequences."""

    length: int
    first_rank: int
    pieces: int
    per_sequence: int
    first_sequence: int
    first_offset: int


class _Block(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    sequences: int


def plan_sequences(
    histogram: Mapping[int, int], window: int, classes: int, depth: int
) -> list[Run]:
    """Assign a sequence and offset to every chunk in the histogram.

    Lengths are rounded up into at most ``classes`` size classes. Each combination of up to ``depth`` classes that fills
    the window is repeated according to the rounded least-squares fit to the histogram, capped by the available chunks.
    The remaining chunks are packed by best-fit decreasing, opening new sequences as needed.
    """
    width = -(-window // classes)
    capacity = window // width
    class_lengths = [
        range(size * width, (size - 1) * width, -1) for size in range(capacity + 1)
    ]
    state = _PackingState(histogram, window)

    combinations = enumerate_exact_fits(capacity, depth)
    repeats = np.rint(
        solve_repeats(
            combinations,
            np.array([state.available(lengths) for lengths in class_lengths]),
        )
    )
    for index in sorted(np.flatnonzero(repeats), key=lambda i: -repeats[i]):
        sizes = [size for size in combinations[index].tolist() if size]
        count = min(
            int(repeats[index]),
            *(
                state.available(class_lengths[size]) // sizes.count(size)
                for size in sizes
            ),
        )
        if count:
            state.repeat([class_lengths[size] for size in sizes], count)

    for length in sorted(histogram, reverse=True):
        state.fit_tightest(length)
    return state.runs


def enumerate_exact_fits(capacity: int, depth: int) -> np.ndarray:
    """Return all integer partitions of ``capacity`` into up to ``depth`` parts, as descending, zero-padded rows."""

    def generate_partitions(
        remaining: int, terms: int, max_size: int
    ) -> Iterator[tuple[int, ...]]:
        if terms == 1:
            yield (remaining,)
            return
        for size in range(-(-remaining // terms), min(remaining, max_size) + 1):
            yield from (
                (size, *tail)
                for tail in generate_partitions(remaining - size, terms - 1, size)
            )

    return np.array(list(generate_partitions(capacity, depth, capacity)))


def solve_repeats(combinations: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Solve for the non-negative repeat counts of the combinations that best match ``counts[size]`` for every size.

    Residuals are weighted by size, since short chunks are easy to place afterwards. Uses the Lawson-Hanson
    active-set method, which keeps the solution sparse and therefore robust to rounding. The inverse Gram matrix is
    updated incrementally as combinations enter and leave the basis.
    """
    weights = np.sqrt(np.arange(len(counts)) / len(counts))
    scale = max(counts.max(), 1)
    target = weights * counts / scale
    support, coeffs = np.zeros(0, int), np.zeros(0)
    basis, gram_inv = np.zeros((0, len(counts))), np.zeros((0, 0))

    for _ in range(10 * len(counts)):
        gains = sum(
            (weights * (target - coeffs @ basis))[sizes] for sizes in combinations.T
        )
        best = gains.argmax()
        entering = weights * np.bincount(combinations[best], minlength=len(counts))
        border = np.append(gram_inv @ (basis @ entering), -1)
        schur_complement = entering @ (entering - border[:-1] @ basis)
        if gains[best] < 1e-9 or schur_complement < 1e-12:
            break
        gram_inv = np.pad(gram_inv, (0, 1)) + np.outer(
            border, border / schur_complement
        )
        support, coeffs, basis = (
            np.append(support, best),
            np.append(coeffs, 0),
            np.vstack([basis, entering]),
        )

        while (unconstrained := gram_inv @ (basis @ target)).min() < 0:
            negative = np.flatnonzero(unconstrained < 0)
            steps = coeffs[negative] / (coeffs[negative] - unconstrained[negative])
            leaving = negative[steps.argmin()]
            coeffs += steps.min() * (unconstrained - coeffs)
            gram_inv -= np.outer(
                gram_inv[leaving], gram_inv[leaving] / gram_inv[leaving, leaving]
            )
            mask = np.arange(len(support)) != leaving
            support, coeffs, basis, gram_inv = (
                support[mask],
                coeffs[mask],
                basis[mask],
                gram_inv[mask][:, mask],
            )
        coeffs = unconstrained

    return np.bincount(support, coeffs * scale, minlength=len(combinations))


class _PackingState:
    """Tracks planned runs, unassigned chunks and sequences with remaining capacity."""

    def __init__(self, histogram: Mapping[int, int], window: int):
        self.runs: list[Run] = []
        self._histogram = histogram
        self._window = window
        self._left = Counter(histogram)
        self._open: list[_Block] = []
        self._sequences = 0

    def available(self, lengths: range) -> int:
        return sum(self._left[length] for length in lengths)

    def repeat(self, combination: list[range], count: int) -> None:
        """Open ``count`` sequences, each with one chunk from every length range."""
        blocks = [self._start(count)]
        for lengths in combination:
            pending, blocks = blocks, []
            while pending:
                filled, unfilled = self._place(
                    pending.pop(), next(filter(self._left.get, lengths)), 1
                )
                blocks.append(filled)
                if unfilled.sequences:
                    pending.append(unfilled)
        self._keep_open(*blocks)

    def fit_tightest(self, length: int) -> None:
        """Place all remaining chunks of the given length by best fit."""
        while remaining := self._left[length]:
            best_fit_index = bisect_left(self._open, (length,))
            if best_fit_index < len(self._open):
                block = self._open.pop(best_fit_index)
            else:
                block = self._start(max(remaining // (self._window // length), 1))
            self._keep_open(
                *self._place(block, length, min(block.room // length, remaining))
            )

    def _start(self, count: int) -> _Block:
        self._sequences += count
        return _Block(self._window, self._sequences - count, count)

    def _place(
        self, block: _Block, length: int, per_sequence: int
    ) -> tuple[_Block, _Block]:
        """Add chunks to as many of a block's sequences as possible; return the updated and unchanged sub-blocks."""
        filled = min(block.sequences, self._left[length] // per_sequence)
        rank = self._histogram[length] - self._left[length]
        self.runs.append(
            Run(
                length,
                rank,
                filled * per_sequence,
                per_sequence,
                block.first,
                self._window - block.room,
            )
        )
        self._left[length] -= filled * per_sequence
        return (
            _Block(block.room - per_sequence * length, block.first, filled),
            _Block(block.room, block.first + filled, block.sequences - filled),
        )

    def _keep_open(self, *blocks: _Block) -> None:
        for block in blocks:
            if block.room and block.sequences:
                insort(self._open, block)
