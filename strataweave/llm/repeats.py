"""Exact substring deduplication using suffix arrays over blocks of bounded size.

A *window* is a substring of `min_bytes` bytes within one text. A suffix array over the full corpus
does not fit on one machine, so windows are partitioned into blocks that co-locate duplicates:

1. Every window has an anchor (see `anchors`). A window with a unique anchor cannot be a duplicate.
2. All windows with the same rare anchor share a partition key, `home`, which identifies a text
   region containing that anchor. The anchors of a copied passage get the same key, so the passage
   is shuffled as one fragment.
3. Identical fragments are deduplicated. Tasks pack whole `home` groups into blocks and find the
   first occurrence of each distinct window by interval expansion on the block's Burrows-Wheeler
   transform (see `burrows_wheeler`).
4. A frequent anchor would cause skew, so its fragments are scattered across all blocks. Their
   per-block first occurrences are then deduplicated globally by SHA-256 digest.

Every window from step 2 or 4 that is not a first occurrence is a duplicate.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strataweave.llm.anchors import REGION_BYTES, RUN_SCHEMA, emit_runs
from strataweave.llm.buffers import rebatch_by_key
from strataweave.llm.burrows_wheeler import find_first_occurrences
from strataweave.llm.columns import let, null_to_empty
from strataweave.llm.execution import repartition_small_input, staged_work, text_variant
from strataweave.session import get_shuffle_partitions
from strataweave.sinks.scratch import materialize

_TEXT_KEY = ("doc_id", "variant")
_POSITION_KEY = (*_TEXT_KEY, "start")
_FIRST_OCCURRENCE_SCHEMA = (
    "doc_id long, variant long, start int, end int, contested binary"
)
_MAX_ID = (1 << 63) - 1


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Settings for finding duplicate substrings of at least `min_bytes` bytes.

    An anchor is rare if it occurs at most `rare_sightings` times. Each suffix array covers about
    `block_bytes` of text and uses roughly 100 times that in memory. Neither of these two settings
    affects the result.
    """

    min_bytes: int = 100
    rare_sightings: int = 64
    block_bytes: int = 1 << 18

    def __post_init__(self) -> None:
        if self.min_bytes < 2 or self.rare_sightings < 1:
            raise ValueError(
                "min_bytes must be at least 2, and rare_sightings at least 1"
            )


def _find_candidate_spans(texts: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Find ranges of possibly duplicate windows and their `home` (null for frequent anchors)."""
    emit = partial(
        emit_runs, width=config.min_bytes, rare_sightings=config.rare_sightings
    )
    anchor_window = Window.partitionBy("anchor")
    region = F.xxhash64(*_TEXT_KEY, F.floor(F.col("start") / REGION_BYTES))
    # Sort to keep task retries deterministic: which runs are scattered depends on input order.
    runs = (
        texts.sortWithinPartitions(*_TEXT_KEY)
        .mapInArrow(emit, RUN_SCHEMA)
        .select(
            *_POSITION_KEY,
            "windows",
            F.sum("sightings").over(anchor_window).alias("sightings"),
            F.min(region).over(anchor_window).alias("region"),
        )
        .filter(F.col("sightings") > 1)
        .select(
            *_POSITION_KEY,
            (F.col("start") + F.col("windows")).alias("end"),
            F.when(F.col("sightings") <= config.rare_sightings, F.col("region")).alias(
                "home"
            ),
        )
    )
    doc_window = Window.partitionBy(*_TEXT_KEY).orderBy("start")
    extends_previous = (F.lag("end").over(doc_window) == F.col("start")) & (
        F.lag("home").over(doc_window) == F.col("home")
    )
    is_duplicate_row = F.lag("start").over(doc_window) == F.col("start")
    return (
        runs.withColumn(
            "opens", F.when(extends_previous | is_duplicate_row, 0).otherwise(1)
        )
        .withColumn("stretch", F.sum("opens").over(doc_window))
        .groupBy(*_TEXT_KEY, "stretch", "home")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*_TEXT_KEY)
        .agg(F.collect_list(F.struct("start", "end", "home")).alias("stretches"))
    )


def _deduplicate_fragments(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Extract each candidate span's `bytes` and keep their earliest occurrence per `home`."""

    def extract_fragment(data: Column, span: Column) -> Column:
        length = span["end"] - span["start"] + width - 1
        return span.withField("bytes", F.substring(data, span["start"] + 1, length))

    fragments = let(
        F.col("bytes"),
        lambda data: F.transform("stretches", partial(extract_fragment, data)),
    )
    return (
        texts.join(candidates, list(_TEXT_KEY))
        .select(*_TEXT_KEY, F.inline(fragments))
        .groupBy("home", "bytes")
        .agg(F.min(F.struct(*_POSITION_KEY)).alias("earliest"))
        .select("home", "bytes", "earliest.*")
    )


def _emit_first_occurrences(
    batches: Iterator[pa.RecordBatch], width: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's runs of first-occurrence windows, with bytes for scattered runs."""
    for batch in rebatch_by_key(batches, "route", "bytes", block_bytes):
        block = batch.sort_by([(name, "ascending") for name in _POSITION_KEY])
        fragments, scattered = (
            block["bytes"].to_pylist(),
            block["scattered"].to_pylist(),
        )
        row_indices, starts, ends = find_first_occurrences(fragments, width)
        scattered_bytes = [
            fragments[row][start : end + width - 1] if scattered[row] else None
            for row, start, end in zip(
                row_indices.tolist(), starts.tolist(), ends.tolist()
            )
        ]
        fragment_offsets = block["start"].to_numpy()[row_indices]
        yield pa.record_batch(
            {
                **{name: block[name].to_numpy()[row_indices] for name in _TEXT_KEY},
                "start": (fragment_offsets + starts).astype(np.int32),
                "end": (fragment_offsets + ends).astype(np.int32),
                "contested": pa.array(scattered_bytes, pa.binary()),
            }
        )


def _find_block_first_occurrences(
    fragments: DataFrame, config: RepeatSearchConfig
) -> DataFrame:
    keyed = fragments.select(
        *_POSITION_KEY,
        "bytes",
        F.isnull("home").alias("scattered"),
        F.coalesce("home", F.xxhash64("bytes")).alias("route"),
    )
    emit = partial(
        _emit_first_occurrences, width=config.min_bytes, block_bytes=config.block_bytes
    )
    partitioned = keyed.repartition(
        get_shuffle_partitions(fragments.sparkSession), "route"
    )
    return partitioned.sortWithinPartitions("scattered", "route").mapInArrow(
        emit, _FIRST_OCCURRENCE_SCHEMA
    )


def _find_global_first_occurrences(block_runs: DataFrame, width: int) -> DataFrame:
    """Reduce per-block runs of first-occurrence windows to corpus-wide first occurrences."""
    offsets = F.explode(F.sequence(F.lit(0), F.col("end") - F.col("start") - 1))
    window = F.substring("contested", F.col("offset") + 1, F.lit(width))
    position = F.struct(*_TEXT_KEY, (F.col("start") + F.col("offset")).alias("start"))
    deduplicated = (
        block_runs.filter(F.isnotnull("contested"))
        .withColumn("offset", offsets)
        .select(
            F.substring(F.unhex(F.sha2(window, 256)), 1, 16).alias("digest"),
            position.alias("at"),
        )
        .groupBy("digest")
        .agg(F.min("at").alias("at"))
        .select("at.*", (F.col("at.start") + 1).alias("end"))
    )
    return (
        block_runs.filter(F.isnull("contested"))
        .drop("contested")
        .unionByName(deduplicated)
    )


def _compute_duplicate_spans(
    candidates: DataFrame, first_occurrences: DataFrame, width: int
) -> DataFrame:
    """Merge each text's candidate windows, except first occurrences, into maximal byte `spans`."""

    def to_deltas(runs: DataFrame, sign: int) -> DataFrame:
        deltas = F.stack(F.lit(2), "start", F.lit(sign), "end", F.lit(-sign))
        return runs.select(*_TEXT_KEY, deltas.alias("at", "step"))

    # Offsets with a nonzero net delta alternate between the start and end of a duplicate run.
    boundaries = (
        to_deltas(candidates.select(*_TEXT_KEY, F.inline("stretches")), 1)
        .unionByName(to_deltas(first_occurrences, -1))
        .repartition(*_TEXT_KEY)
        .groupBy(*_TEXT_KEY, "at")
        .agg(F.sum("step").alias("step"))
        .filter(F.col("step") != 0)
    )
    doc_window = Window.partitionBy(*_TEXT_KEY).orderBy("at")
    extends_previous = F.lag("at").over(doc_window) + width - 1 >= F.col("at")
    return (
        boundaries.withColumn("end", F.lead("at").over(doc_window) + width - 1)
        .withColumn("opens", F.when(extends_previous, 0).otherwise(1))
        .filter(F.col("step") > 0)
        .withColumn("span", F.sum("opens").over(doc_window))
        .groupBy(*_TEXT_KEY, "span")
        .agg(
            F.struct(F.min("at").alias("start"), F.max("end").alias("end")).alias(
                "extent"
            )
        )
        .groupBy(*_TEXT_KEY)
        .agg(F.sort_array(F.collect_list("extent")).alias("spans"))
    )


def _with_spans(docs: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Return each document's `spans`, nesting its columns in `row` to avoid name collisions."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    key = F.struct(doc_id.alias("doc_id"), text_variant(docs).alias("variant"))
    keyed = docs.select(F.struct("*").alias("row"), key.alias("key")).select(
        "row", "key.*"
    )
    texts = repartition_small_input(
        keyed.select(
            *_TEXT_KEY, null_to_empty("row.text").cast("binary").alias("bytes")
        )
    )
    with staged_work(docs.sparkSession) as scratch:
        candidates = scratch.materialize(_find_candidate_spans(texts, config))
        fragments = _deduplicate_fragments(texts, candidates, config.min_bytes)
        block_runs = scratch.materialize(
            _find_block_first_occurrences(fragments, config)
        )
        first_occurrences = _find_global_first_occurrences(block_runs, config.min_bytes)
        spans = materialize(
            _compute_duplicate_spans(candidates, first_occurrences, config.min_bytes)
        )
    joined = keyed.join(spans, list(_TEXT_KEY), "left")
    return joined.select("row", F.coalesce("spans", F.array()).alias("spans"))


def mark_repeats(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Add a `repeated_spans` column with the maximal byte ranges that duplicate earlier text.

    A byte is in a span if a window covering it also occurs earlier, either in a document with a
    smaller `doc_id` or at a lower offset in the same document. Spans are sorted and use zero-based
    UTF-8 byte offsets with an exclusive `end`. An existing `repeated_spans` column is replaced, and
    all other columns are preserved.

    Null, empty and short texts have no spans. Null ids sort last. Rows with the same id and text
    count as one document and get the same spans; different texts with the same id are ordered by
    hash. Texts are never truncated.
    """
    marked = F.col("row").withField("repeated_spans", F.col("spans"))
    return _with_spans(docs, config).select(marked.alias("row")).select("row.*")


def _align_to_char_boundary(data: Column, offset: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary to `offset` in the given direction."""

    def is_continuation_byte(pos: Column) -> Column:
        return F.substring(data, pos + 1, F.lit(1)).between(
            F.lit(b"\x80"), F.lit(b"\xbf")
        )

    candidates = [offset + direction * step for step in range(4)]
    return F.coalesce(
        *(F.when(~is_continuation_byte(pos), pos) for pos in candidates), offset
    )


def remove_spans(
    text_col: str, spans_col: str, whole_characters: bool = True
) -> Column:
    """Return the bytes of the text with the given spans removed.

    A span may start or end inside a multi-byte character. If `whole_characters` is set, the entire
    character is removed so that the result is valid UTF-8.
    """

    def concat_gaps(data: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            if whole_characters:
                start = _align_to_char_boundary(data, start, 1)
                end = _align_to_char_boundary(data, end, -1)
            return F.substring(data, start + 1, end - start).cast("string")

        starts = F.array_prepend(F.col(spans_col)["end"], 0)
        ends = F.array_append(F.col(spans_col)["start"], F.length(data))
        return F.array_join(F.zip_with(starts, ends, extract_gap), "").cast("binary")

    return let(null_to_empty(text_col).cast("binary"), concat_gaps)


def remove_repeats(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove the spans identified by `mark_repeats` from each document's `text`.

    Documents whose text is entirely removed are dropped. Documents without spans are unchanged,
    even if their text is null.
    """
    has_no_spans = F.size("spans") == 0
    cleaned = remove_spans("row.text", "spans").cast("string")
    updated = F.col("row").withField(
        "text", F.when(has_no_spans, F.col("row.text")).otherwise(cleaned)
    )
    remaining = _with_spans(docs, config).filter(has_no_spans | (cleaned != ""))
    return remaining.select(updated.alias("row")).select("row.*")
