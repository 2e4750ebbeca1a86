"""Bitmap tree index for a similarity self-join over the shingle sets in one cell."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from strataweave.llm.shingles import SimilarityConfig

FANOUT = 4
BITS_PER_SHINGLE = 8
# Number of bitmap words compared per traversal step, which bounds memory usage.
WORDS_PER_STEP = 1 << 18


class _Level(NamedTuple):
    """The nodes at one tree level. Each node aggregates the sets in its subtree."""

    bitmaps: np.ndarray  # bitwise OR of the sets' bitmaps
    smallest: np.ndarray  # minimum set size
    largest: np.ndarray  # maximum set size, excluding shingles unique to one set
    hidden: np.ndarray  # maximum number of bit collisions within a single set

    def parents(self) -> "_Level":
        starts = np.arange(0, len(self.bitmaps), FANOUT)
        reducers = (np.bitwise_or, np.minimum, np.maximum, np.maximum)
        return _Level(
            *(op.reduceat(field, starts) for op, field in zip(reducers, self))
        )

    def most_overlap(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return an upper bound on the overlap between sets in each pair of subtrees."""
        common_bits = np.bitwise_count(self.bitmaps[left] & self.bitmaps[right])
        bitmap_bound = common_bits.sum(axis=1, dtype=np.int64)
        bitmap_bound += np.minimum(self.hidden[left], self.hidden[right])
        return np.minimum(
            bitmap_bound, np.minimum(self.largest[left], self.largest[right])
        )


def _build_leaf_level(sets: Sequence[np.ndarray]) -> _Level:
    """Build the leaf bitmaps from shingles that occur in at least two sets.

    Each such shingle gets its own bit until the bitmap width is exhausted, then bits are reused.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    _, tokens, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    shared_ids = np.cumsum(counts > 1)
    n_bits = (min(shared_ids[-1], BITS_PER_SHINGLE * sizes.max()) // 64 + 1) * 64
    is_shared = counts[tokens] > 1
    set_indices = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    flags = np.zeros((len(sets), n_bits), bool)
    flags[set_indices, shared_ids[tokens[is_shared]] % n_bits] = True
    shared_counts = np.bincount(set_indices, minlength=len(sets))
    bitmaps = np.packbits(flags, axis=1).view(np.uint64)
    return _Level(
        bitmaps, sizes, shared_counts, shared_counts - np.count_nonzero(flags, axis=1)
    )


class SignatureTree:
    """Finds similar pairs among non-empty sets using a dual-tree traversal.

    A node pair is pruned when the overlap bound from its bitmaps and sizes cannot meet the
    similarity threshold. The remaining leaf pairs are verified against the actual sets.
    """

    def __init__(
        self,
        sets: Sequence[np.ndarray],
        labels: np.ndarray,
        similarity: SimilarityConfig,
    ):
        # Similar sets tend to share their minimum hash, so sorting by it puts them in one subtree.
        order = sorted(
            range(len(sets)), key=lambda index: (sets[index][0], len(sets[index]))
        )
        self._sets = [sets[index] for index in order]
        self._labels = labels[order]
        self._similarity = similarity
        self._levels = [_build_leaf_level(self._sets)]
        while len(self._levels[-1].bitmaps) > 1:
            self._levels.append(self._levels[-1].parents())

    def all_links(self) -> Iterator[tuple[int, int, int, int]]:
        """Yield both labels, overlap and union size for each similar pair with different labels."""
        for left, right in self._leaf_pairs():
            low, high = sorted((self._labels[left], self._labels[right]))
            if low != high:
                left_set = self._sets[left]
                right_set = self._sets[right]
                overlap = len(np.intersect1d(left_set, right_set, assume_unique=True))
                if self._similarity.reached(overlap, len(left_set) + len(right_set)):
                    yield low, high, overlap, len(left_set) + len(right_set) - overlap

    def spanning_links(self) -> Iterator[tuple[int, int, int, int]]:
        """Yield a spanning forest with the same connected components as `all_links`.

        Labels are merged as soon as they are linked, so the traversal quickly prunes whole cliques.
        """
        for link in self.all_links():
            self._labels[self._labels == link[1]] = link[0]
            yield link

    def _under_one_label(
        self, height: int, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        starts = np.arange(0, len(self._labels), FANOUT**height)
        minima, maxima = (
            op.reduceat(self._labels, starts) for op in (np.minimum, np.maximum)
        )
        return (minima[left] == maxima[right]) & (maxima[left] == minima[right])

    def _leaf_pairs(self) -> Iterator[tuple[int, int]]:
        """Yield candidate leaf pairs, traversing node pairs depth-first in batches."""
        batch_size = max(
            WORDS_PER_STEP // self._levels[0].bitmaps.shape[1] // FANOUT**2, 1
        )
        child_offsets = np.indices((FANOUT, FANOUT)).reshape(2, 1, -1)
        stack = [(len(self._levels) - 1, np.zeros((2, 1), np.int64))]
        while stack:
            height, pairs = stack.pop()
            level = self._levels[height]
            pairs = pairs[:, ~self._under_one_label(height, *pairs)]
            min_total_sizes = level.smallest[pairs].sum(axis=0)
            pairs = pairs[
                :, self._similarity.reached(level.most_overlap(*pairs), min_total_sizes)
            ]
            if height == 0:
                yield from zip(*pairs.tolist())
                continue
            children = (pairs[:, :, None] * FANOUT + child_offsets).reshape(2, -1)
            n_nodes = len(self._levels[height - 1].bitmaps)
            children = children[
                :, (children[0] <= children[1]) & (children[1] < n_nodes)
            ]
            for start in range(0, children.shape[1], batch_size):
                stack.append((height - 1, children[:, start : start + batch_size]))
