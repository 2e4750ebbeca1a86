"""Pack tokenized documents into fixed-length training sequences with little padding.

A document is split only if it exceeds the sequence length, giving full sequences and a shorter
remainder. Each task buffers its short pieces in bounded pools and bin-packs each pool into
sequences using Karmarkar-Karp differencing, so tokens are never shuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataweave.llm.buffers import lengths_to_offsets, slice_batches
from strataweave.llm.columns import sanitize_texts
from strataweave.llm.differencing import pack
from strataweave.llm.execution import repartition_small_input
from strataweave.llm.tokens import Encoder, Vocabulary

ID_BYTES = 4

_INTEGER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECE_SCHEMA = pa.schema(
    {**dict.fromkeys(_INTEGER_COLUMNS, pa.int64()), "ids": pa.binary()}
)
# Bytes of text per encoder call. Keep this large, since each call scans all known words.
_ENCODE_BATCH_BYTES = 4 << 20
# Low bits of a sequence id used for the per-task counter. The high bits hold the partition id.
_SEQUENCE_BITS = 32


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: sequences hold `capacity` tokens, and `end_id` terminates each document.

    Each task packs `pool_pieces` pieces at a time, which bounds its memory use.
    """

    capacity: int = 2048
    end_id: int = 1
    pool_pieces: int = 2048


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes


def _tokenize_and_split(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, packing: PackingConfig
) -> Iterator[_Piece]:
    encoder = Encoder(vocabulary)
    for docs in slice_batches(batches, "text", _ENCODE_BATCH_BYTES):
        for doc_id, text_ids in zip(
            docs["doc_id"].to_pylist(), encoder.encode(docs["text"])
        ):
            token_ids = np.append(text_ids, packing.end_id).astype("<u4")
            for start in range(0, len(token_ids), packing.capacity):
                piece_tokens = token_ids[start : start + packing.capacity]
                yield _Piece(doc_id, start, len(token_ids), piece_tokens.tobytes())


def _assign_to_sequences(
    pool: list[_Piece], capacity: int, sequence_ids: Iterator[int]
) -> Iterator[tuple]:
    lengths = [len(piece.ids) // ID_BYTES for piece in pool]
    short_indices = [index for index, length in enumerate(lengths) if length < capacity]
    full_sequences = (
        [index] for index, length in enumerate(lengths) if length == capacity
    )
    bins = pack([lengths[index] for index in short_indices], capacity)
    sequences = chain(
        full_sequences, ([short_indices[item] for item in items] for items in bins)
    )
    for sequence, sequence_id in zip(sequences, sequence_ids):
        for index, offset in zip(
            sequence, lengths_to_offsets([lengths[index] for index in sequence])
        ):
            doc_id, start, doc_tokens, token_ids = pool[index]
            yield doc_id, start, lengths[
                index
            ], doc_tokens, sequence_id, offset, token_ids


def _emit_pieces(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, packing: PackingConfig
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    sequence_ids = count(first_batch["task"][0].as_py() << _SEQUENCE_BITS)
    pieces = _tokenize_and_split(chain([first_batch], batches), vocabulary, packing)
    while pool := list(islice(pieces, packing.pool_pieces)):
        yield pa.record_batch(
            list(zip(*_assign_to_sequences(pool, packing.capacity, sequence_ids))),
            _PIECE_SCHEMA,
        )


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its sequence assignment.

    A piece covers `length` tokens from position `start` of document `doc_id`, which has `doc_tokens`
    tokens in total. It is placed at `offset` in sequence `sequence_id`. Sequence ids are unique but
    not consecutive. `ids` holds the token ids as little-endian 32-bit integers.

    Every row is a separate document, including duplicates and rows with a null id. Null or empty
    text produces only the end token. Rows are sorted within each partition so that a retried task
    produces the same packing.
    """
    sorted_docs = repartition_small_input(sanitize_texts(docs)).sortWithinPartitions(
        F.xxhash64("doc_id", "text")
    )
    map_fn = partial(_emit_pieces, vocabulary=vocabulary, packing=packing)
    schema = "".join(f"{name} long, " for name in _INTEGER_COLUMNS) + "ids binary"
    return sorted_docs.withColumn("task", F.spark_partition_id()).mapInArrow(
        map_fn, schema
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` padded to `capacity` and its piece `lengths`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        token_ids, capacity * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id", padded.alias("ids"), F.expr("pieces.length AS lengths")
    )
