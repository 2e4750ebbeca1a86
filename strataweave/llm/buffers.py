"""Array helpers for tasks that process Arrow batches of text."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text processed per slice. Derived arrays are about 20 times as large.
SLICE_BYTES = 1 << 20

SPACE = 0x20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any key changes."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def sliding_uint64(data: bytes, dtype: str = "<u8") -> np.ndarray:
    """Read the eight bytes at each offset as a uint64, zero-padding the end of the data."""
    return np.ndarray(len(data), dtype, data + bytes(8), strides=(1,))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices with about `target_bytes` in a string or binary column."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
        boundaries = [
            *np.flatnonzero(is_run_start(offsets // target_bytes)),
            len(batch),
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, column: str, target_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by `key` into tables of about `target_bytes` without splitting groups."""
    buffer, buffered_bytes, last_key = [], 0, None
    for batch in slice_batches(batches, column, max(target_bytes // 8, 1)):
        keys = batch[key].to_numpy()
        if buffered_bytes >= target_bytes and keys[-1] != last_key:
            split_index = int(np.argmax(keys != last_key))
            yield pa.Table.from_batches([*buffer, batch.slice(0, split_index)])
            buffer = []
            buffered_bytes = 0
            batch = batch.slice(split_index)
        buffer.append(batch)
        buffered_bytes += pc.sum(pc.binary_length(batch[column])).as_py()
        last_key = keys[-1]
    if buffer:
        yield pa.Table.from_batches(buffer)


def build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps each separator to a space."""
    return bytes(
        SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


def hash_words(
    texts: Sequence[bytes], translation_table: bytes, stem_bytes: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, and each text's offset into the hash array.

    If `stem_bytes` is set, words are truncated to that many bytes before hashing.
    """
    data = b" ".join([b"", *texts, b""]).translate(translation_table)
    is_space = np.frombuffer(data, np.uint8) == SPACE
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    if stem_bytes:
        ends = np.minimum(ends, starts + stem_bytes)
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])

    # Split each word into 8-byte blocks and sum their position-dependent hashes.
    block_counts = (ends - starts + 7) >> 3
    block_indices = concat_ranges(np.zeros_like(starts), block_counts)
    offsets = np.repeat(starts, block_counts) + 8 * block_indices
    blocks = (
        sliding_uint64(data)[offsets]
        & _LOW_BYTE_MASKS[np.minimum(np.repeat(ends, block_counts) - offsets, 8)]
    )
    block_hashes = mix64(blocks + block_indices.astype(np.uint64) * HASH_MULTIPLIER)
    sums = np.add.reduceat(block_hashes, lengths_to_offsets(block_counts)[:-1])
    return mix64(sums + (ends - starts).astype(np.uint64)), np.searchsorted(
        starts, text_starts
    )
