"""Word shingle sets and partition signatures for candidate generation with no false negatives.

Two sets with a Jaccard similarity of at least t differ in at most d = s (1 - t) / t elements, where
s is the smaller size. If the hash space is split into more than d partitions, the sets match in all
but at most d of them. They therefore share a signature among the first d + 1 partitions in any
common ordering. A partition holds several shingles, so its signature is far more selective than a
single shingle. Sets of similar size use the same partitioning, determined by their size class.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

from strataweave.llm.buffers import (
    HASH_MULTIPLIER,
    build_translation_table,
    hash_words,
    mix64,
    slice_batches,
)

PROFILE_SCHEMA = """doc_id long, variant long, n_shingles long, digest binary,
    cuts array<struct<size_class: int, spare: int, signatures: array<long>>>"""

_PARTITIONING_TYPE = pa.struct(
    {"size_class": pa.int32(), "spare": pa.int32(), "signatures": pa.list_(pa.int64())}
)
_WORD_TRANSLATION_TABLE = build_translation_table(b" \t\n\x0b\x0c\r")
_SIZE_CLASS_GROWTH = 1.5
# Extra partitions let a set skip its most frequently shared signatures.
_PARTS_PER_DIFFERENCE = 1.25


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length in `words` and minimum Jaccard similarity in `percent` for texts to match."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive, and percent from 1 to 100")

    def reached(
        self, overlap: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether two sets meet the threshold, given their overlap and summed sizes."""
        return 100 * overlap >= self.percent * (total_size - overlap)

    def most_differences(self, smaller_size: int) -> int:
        return smaller_size * (100 - self.percent) // self.percent


def compute_shingle_sets(texts: Sequence[bytes], shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer than `shingle_size` words forms a single shingle.
    """
    hashes, offsets = hash_words(texts, _WORD_TRANSLATION_TABLE)
    remaining_words = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(hashes))
    shingles = np.zeros_like(hashes)
    for shift in range(shingle_size):
        shingles = shingles * HASH_MULTIPLIER + np.roll(hashes, -shift) * (
            remaining_words > shift
        )
    shingles = mix64(shingles)

    sets = []
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        ordered = np.sort(
            shingles[start : min(end, max(end - shingle_size, start) + 1)]
        )
        sets.append(
            np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
        )
    return sets


def _size_classes(min_size: int, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield the index and upper bound of each size class that overlaps the inclusive range."""
    size_class, lower_bound = 0, 1
    while lower_bound <= max_size:
        upper_bound = int(lower_bound * _SIZE_CLASS_GROWTH)
        if upper_bound >= min_size:
            yield size_class, upper_bound
        size_class = size_class + 1
        lower_bound = upper_bound + 1


def compute_partition_signatures(
    shingles: np.ndarray, similarity: SimilarityConfig
) -> list[dict]:
    """Compute `signatures` for each `size_class` that could hold the smaller set of a similar pair.

    The last `spare` signatures in the common ordering can be skipped without missing a match.
    """
    size, partitionings = len(shingles), []
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
    for size_class, upper_bound in _size_classes(
        -(-size * similarity.percent // 100), size
    ):
        n_partitions = int(
            _PARTS_PER_DIFFERENCE * (similarity.most_differences(upper_bound) + 1)
        )
        n_required = similarity.most_differences(min(size, upper_bound)) + 1
        if n_required == 1:
            # Only an identical set could match, and exact duplicates are detected by digest.
            continue
        lower_bounds = np.arange(n_partitions, dtype=np.uint64) * np.uint64(
            (1 << 64) // n_partitions
        )
        hash_sums = np.diff(
            prefix_sums[np.append(np.searchsorted(shingles, lower_bounds), size)]
        )
        signatures = (
            hash_sums + (lower_bounds + np.uint64(size_class)) * HASH_MULTIPLIER
        )
        partitionings.append(
            {
                "size_class": size_class,
                "spare": n_partitions - n_required,
                "signatures": signatures.view(np.int64),
            }
        )
    return partitionings


def emit_profiles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Convert batches of `doc_id`, `variant` and `bytes` to batches matching `PROFILE_SCHEMA`."""
    for docs in slice_batches(batches, "bytes"):
        sets = compute_shingle_sets(docs["bytes"].to_pylist(), similarity.words)
        partitionings = [
            compute_partition_signatures(shingles, similarity) for shingles in sets
        ]
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "variant": docs["variant"],
                "n_shingles": [len(shingles) for shingles in sets],
                "digest": [
                    blake2b(shingles, digest_size=16).digest() for shingles in sets
                ],
                "cuts": pa.array(partitionings, pa.list_(_PARTITIONING_TYPE)),
            }
        )
