"""Content-defined anchors for matching identical text windows across tasks.

An anchor is a substring about half as wide as its window, selected from the window's content as in
winnowing. Identical windows therefore have the same anchor, and adjacent windows usually share one.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from strataweave.llm.buffers import (
    HASH_MULTIPLIER,
    sliding_uint64,
    lengths_to_offsets,
    is_run_start,
    mix64,
    slice_batches,
)

RUN_SCHEMA = (
    "doc_id long, variant long, anchor long, start int, windows int, sightings int"
)

# Runs of windows are split by the text region they start in, which bounds the fragment size.
REGION_BYTES = 4096
# Windows per chunk during anchor selection, sized so that the arrays fit in the CPU cache.
_MINIMIZER_CHUNK_SIZE = 1 << 15
_COUNTER_BUCKETS = 1 << 21


def _find_minimizer_offsets(
    prefixes: np.ndarray, span: int, prefix_bytes: int
) -> np.ndarray:
    """Return the offset with the minimum hash in each sliding window of `span` offsets."""
    minimizers = np.empty(max(len(prefixes) - span + 1, 0), np.int32)
    positions = np.arange(_MINIMIZER_CHUNK_SIZE + span, dtype=np.uint64)
    position_mask = np.uint64((1 << len(positions).bit_length()) - 1)
    # Scaling the multiplier by a power of 256 shifts out bytes past the end of a short anchor.
    multiplier = HASH_MULTIPLIER << np.uint64(8 * (8 - prefix_bytes))
    for start in range(0, len(minimizers), _MINIMIZER_CHUNK_SIZE):
        chunk = prefixes[start : start + _MINIMIZER_CHUNK_SIZE + span - 1]
        minima = ((chunk * multiplier) & ~position_mask) | positions[: len(chunk)]
        covered = 1
        while covered < span:
            step = min(covered, span - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        minimizers[start : start + len(minima)] = (minima & position_mask) + np.uint64(
            start
        )
    return minimizers


def find_anchor_runs(texts: Sequence[bytes], width: int) -> dict[str, np.ndarray]:
    """Group consecutive windows of each text into runs that share an anchor.

    Returns each run's text index (`text`), anchor hash (`anchor`), offset (`start`), window count
    (`windows`) and anchor occurrence count (`sightings`), which exceeds one in periodic text.
    """
    anchor_bytes = max(width // 16 * 8, min(width, 8))
    prefixes = sliding_uint64(b"".join(texts))
    minimizers = _find_minimizer_offsets(
        prefixes, width - anchor_bytes + 1, min(anchor_bytes, 8)
    )

    offsets = lengths_to_offsets([len(text) for text in texts])
    is_start = is_run_start(minimizers)
    is_start[offsets[offsets < len(minimizers)]] = True
    starts = np.flatnonzero(is_start)
    text_ids = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.minimum(
        starts + np.diff(starts, append=len(minimizers)),
        offsets[text_ids + 1] - width + 1,
    )
    in_bounds = starts < ends
    starts, window_counts, text_ids = (
        starts[in_bounds],
        (ends - starts)[in_bounds],
        text_ids[in_bounds],
    )

    anchors = np.zeros(len(starts), np.uint64)
    anchor_starts = minimizers[starts].astype(np.int64)
    for limb in range(0, anchor_bytes, 8):
        anchors = mix64(
            anchors + (prefixes[anchor_starts + limb] << 8 * max(8 - anchor_bytes, 0))
        )

    starts -= offsets[text_ids]
    run_starts = np.flatnonzero(is_run_start(anchors, text_ids, starts // REGION_BYTES))
    return {
        "text": text_ids[run_starts],
        "anchor": anchors[run_starts],
        "start": starts[run_starts],
        "windows": np.add.reduceat(window_counts, run_starts),
        "sightings": np.diff(run_starts, append=len(starts)),
    }


class _FrequentAnchorSalter:
    """Salts anchors that occur more than `limit` times within a single task, to reduce skew.

    A salted run's own count marks it as frequent, so it need not be co-located with the anchor's
    other runs. One run stays unsalted so that those runs are flagged too. Anchors share counter
    buckets; a collision can only misclassify a rare anchor as frequent, which does not affect the
    result.
    """

    def __init__(self, limit: int):
        self._limit = limit
        self._seen = np.zeros(_COUNTER_BUCKETS, np.int64)
        self._announced: set[int] = set()
        self._runs = 0

    def scatter(self, anchors: np.ndarray, counts: np.ndarray) -> None:
        if self._runs > 4 * _COUNTER_BUCKETS:
            self._seen[:], self._announced, self._runs = 0, set(), 0
        buckets = (anchors % _COUNTER_BUCKETS).astype(np.int64)
        np.add.at(self._seen, buckets, counts)
        frequent_indices = np.flatnonzero(self._seen[buckets] > self._limit)
        counts[frequent_indices] = self._limit + 1

        salts = (frequent_indices + self._runs + 1).astype(np.uint64)
        distinct, first_indices = np.unique(
            anchors[frequent_indices], return_index=True
        )
        salts[
            first_indices[
                [anchor not in self._announced for anchor in distinct.tolist()]
            ]
        ] = 0
        anchors[frequent_indices] += salts * HASH_MULTIPLIER
        self._announced.update(distinct.tolist())
        self._runs += len(anchors)


def emit_runs(
    batches: Iterator[pa.RecordBatch], width: int, rare_sightings: int
) -> Iterator[pa.RecordBatch]:
    """Convert (`doc_id`, `variant`, `bytes`) rows into anchor runs matching `RUN_SCHEMA`."""
    salter = _FrequentAnchorSalter(rare_sightings)
    for docs in slice_batches(batches, "bytes"):
        runs = find_anchor_runs(docs["bytes"].to_pylist(), width)
        salter.scatter(runs["anchor"], runs["sightings"])
        key_cols = {
            name: docs[name].take(runs["text"]) for name in ("doc_id", "variant")
        }
        run_cols = {
            name: runs[name].astype(np.int32)
            for name in ("start", "windows", "sightings")
        }
        yield pa.record_batch(
            key_cols | {"anchor": runs["anchor"].view(np.int64)} | run_cols
        )
