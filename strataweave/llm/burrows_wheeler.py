"""Duplicate window detection in a task's text block using the Burrows-Wheeler transform (BWT).

Implements Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based
on the Burrows-Wheeler transform" (2013), with prefix lengths capped at the window width. The block
is treated as a circular string, so it needs no sentinel and may contain arbitrary bytes.
"""

from collections.abc import Sequence

import numpy as np

from strataweave.llm.buffers import sliding_uint64, lengths_to_offsets, is_run_start


def build_suffix_array(data: bytes, depth: int) -> np.ndarray:
    """Build a circular suffix array by prefix doubling, sorted on at least `depth` leading bytes."""
    size = len(data)
    keys = sliding_uint64(data + (data[:7] * 7)[:7], ">u8")[:size].astype(np.uint64)
    suffixes = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    tied_rows = starts = np.arange(size)
    prefix_length = 8
    while True:
        order = np.argsort(keys)
        suffixes[tied_rows] = starts = starts[order]
        if prefix_length >= depth:
            return suffixes
        is_start = is_run_start(keys[order])
        rank[starts] = np.maximum.accumulate(tied_rows * is_start)
        tied = np.flatnonzero(~(is_start & np.roll(is_start, -1)))
        tied_rows, starts = tied_rows[tied], starts[tied]
        keys = rank[starts] * size + rank.take(starts + prefix_length, mode="wrap")
        prefix_length *= 2


class BackwardSearchIndex:
    """Maps a string's suffix array interval to the intervals of its one-byte left extensions.

    The BWT is stored as a wavelet matrix, least significant bit first. Each level is a radix sort
    pass, so mapping an interval through all levels yields the intervals of its extensions.
    """

    def __init__(self, bwt: np.ndarray):
        self._run = np.cumsum(is_run_start(bwt), dtype=np.int32)
        self._last_to_first = np.empty(len(bwt), np.int32)
        self._last_to_first[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))
        self._zeros_before = np.zeros((8, len(bwt) + 1), np.int32)
        for bit, zeros_before in enumerate(self._zeros_before):
            is_zero = (bwt & (1 << bit)) == 0
            np.cumsum(is_zero, dtype=np.int32, out=zeros_before[1:])
            bwt = np.concatenate([bwt.compress(is_zero), bwt.compress(~is_zero)])

    def extend(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all non-empty left extensions of the half-open intervals."""
        # Fast path: most intervals lie within a run of identical bytes and have a single extension.
        is_single_run = self._run.take(low) == self._run.take(high - 1)
        single_low = self._last_to_first.take(low.compress(is_single_run))
        single_high = single_low + (high - low).compress(is_single_run)

        bounds = np.stack([low.compress(~is_single_run), high.compress(~is_single_run)])
        for zeros_before in self._zeros_before:
            zeros = zeros_before.take(bounds)
            bounds = np.concatenate([zeros, bounds - zeros + zeros_before[-1]], axis=1)
            bounds = bounds.compress(bounds[0] < bounds[1], axis=1)
        return np.concatenate([single_low, bounds[0]]), np.concatenate(
            [single_high, bounds[1]]
        )


def build_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Compute each sorted suffix's longest common prefix (LCP) with its predecessor, up to `limit`.

    Intervals are extended breadth-first. The first interval to end at a row corresponds to the
    shortest string that distinguishes the row from its predecessor, so LCP values are found in
    ascending order. Only intervals that set a new value are extended further: at most one per row.
    """
    index = BackwardSearchIndex(bwt)
    lcp = np.full(len(bwt) + 1, limit, np.min_scalar_type(limit))
    lcp[[0, -1]] = 0
    low = np.array([0], np.int32)
    high = np.array([len(bwt)], np.int32)
    for length in range(limit):
        low, high = index.extend(low, high)
        is_new = lcp.take(high) == limit
        low = low.compress(is_new)
        high = high.compress(is_new)
        lcp[high] = length
        if not len(high):
            break
    return lcp[:-1]


def find_first_occurrences(
    fragments: Sequence[bytes], width: int
) -> tuple[np.ndarray, ...]:
    """Find runs of windows that do not duplicate an earlier window, in fragment order.

    Returns each run's fragment index and its half-open range of window offsets in that fragment.
    `width` must be at least 2, and every fragment must be at least `width` bytes long.
    """
    data = b"".join(fragments)
    offsets = lengths_to_offsets([len(fragment) for fragment in fragments])
    suffixes = build_suffix_array(data, width)
    bwt = np.frombuffer(data, np.uint8)[suffixes - 1]
    group_starts = np.flatnonzero(build_lcp_array(bwt, width) < width)

    # Exclude windows that cross a fragment boundary by giving them an out-of-range offset.
    is_window = np.ones(len(data), bool)
    is_window[offsets[1:, None] - np.arange(1, width)] = False
    earliest = np.minimum.reduceat(
        np.where(is_window[suffixes], suffixes, len(data)), group_starts
    )
    is_first = np.zeros(len(data) + 1, bool)
    is_first[earliest] = True

    boundaries = np.flatnonzero(np.diff(is_first[:-1], prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    fragment_ids = np.searchsorted(offsets, starts, side="right") - 1
    return fragment_ids, starts - offsets[fragment_ids], ends - offsets[fragment_ids]
