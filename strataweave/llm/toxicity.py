"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a weight and a short latent vector, and each pair of terms in a text contributes the
dot product of their vectors. This lets the model learn interactions, such as a word that is only
an insult when it co-occurs with a mention of a group.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataweave.llm.buffers import build_translation_table, hash_words, slice_batches
from strataweave.llm.columns import sanitize_texts
from strataweave.llm.execution import repartition_small_input
from strataweave.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
    fit_factorization_machine,
)

HASH_BITS = 20
# Prefixes of these lengths are added as stems so that the model generalizes to unseen inflections.
STEM_BYTES = (4, 6)
TRAINING_ROWS = 20_000
TRAINING_BYTES = 32 << 20

_TERM_TRANSLATION_TABLE = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def compute_term_vectors(texts: Sequence[bytes]) -> SparseRows:
    """Compute a sparse vector per text with the square root of each term's relative frequency.

    Each vector has unit L2 norm or is empty. Terms are hashed words and their stems, with words
    delimited by non-alphanumeric ASCII characters.
    """
    words, offsets = hash_words(texts, _TERM_TRANSLATION_TABLE)
    row_ids = np.arange(len(offsets))
    row_prefixes = np.repeat(row_ids[:-1], np.diff(offsets)) << HASH_BITS

    def to_flat_index(hashes: np.ndarray) -> np.ndarray:
        return row_prefixes | (hashes >> (64 - HASH_BITS)).view(np.int64)

    stem_hashes = (
        hash_words(texts, _TERM_TRANSLATION_TABLE, size)[0] for size in STEM_BYTES
    )
    terms = [
        to_flat_index(words),
        *(to_flat_index(stems)[stems != words] for stems in stem_hashes),
    ]
    flat_indices, counts = np.unique(np.concatenate(terms), return_counts=True)
    rows, columns = np.divmod(flat_indices, 1 << HASH_BITS)
    values = np.sqrt(counts / np.bincount(rows, counts)[rows], dtype=np.float32)
    return SparseRows(np.searchsorted(rows, row_ids), columns.astype(np.int32), values)


def _vectorize_documents(docs: pa.RecordBatch) -> SparseRows:
    return compute_term_vectors(
        pc.utf8_lower(docs["text"]).cast(pa.large_binary()).to_pylist()
    )


def _emit_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in slice_batches(batches, "text"):
        features = _vectorize_documents(docs)
        to_lists = partial(pa.ListArray.from_arrays, features.offsets)
        vectors = {
            "columns": to_lists(features.columns),
            "values": to_lists(features.values),
        }
        yield pa.record_batch({"lot": docs["lot"], "label": docs["label"], **vectors})


def _emit_scores(
    batches: Iterator[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    classifier = FactorizationMachine(*model.value)
    for docs in slice_batches(batches, "text"):
        scores = classifier.probabilities(_vectorize_documents(docs))
        yield pa.record_batch({"doc_id": docs["doc_id"], "score": scores})


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample labelled texts in hash (`lot`) order, up to `max_rows` and `max_bytes` in total."""
    texts = sanitize_texts(docs).withColumn("lot", F.xxhash64("doc_id", "text"))
    doc_labels = (
        labels.groupBy("doc_id").agg(F.max(F.col("label") != 0).alias("label")).dropna()
    )
    text_sizes = texts.select(
        "doc_id", "lot", F.octet_length("text").alias("size")
    ).distinct()
    sampled = (
        text_sizes.join(doc_labels, "doc_id")
        .orderBy("lot")
        .limit(max_rows)
        .withColumn("size", F.expr("sum(size) OVER (ORDER BY lot)"))
        .filter(F.col("size") <= max_bytes)
    )
    return texts.join(F.broadcast(sampled), ["doc_id", "lot"]).dropDuplicates(["lot"])


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    training_rows: int = TRAINING_ROWS,
    training_bytes: int = TRAINING_BYTES,
    config: TrainingConfig = TrainingConfig(),
) -> FactorizationMachine:
    """Train a toxicity model on `labels`, with columns `doc_id` and `label` (0 for non-toxic).

    Training uses a deterministic random sample of untruncated labelled texts, limited to
    `training_rows` rows and `training_bytes` in total. Null labels and labels for unknown documents
    are ignored. Conflicting labels resolve to toxic, and duplicate rows count once.
    """
    sample = _sample_training_data(docs, labels, training_rows, training_bytes)
    schema = "lot long, label boolean, columns array<int>, values array<float>"
    examples = sample.mapInArrow(_emit_examples, schema).toArrow().sort_by("lot")
    columns, values = (
        examples[name].combine_chunks() for name in ("columns", "values")
    )
    csr_arrays = (columns.offsets, columns.values, values.values)
    features = SparseRows(*(array.to_numpy() for array in csr_arrays))
    return fit_factorization_machine(
        features, examples["label"].to_numpy().astype(float), 1 << HASH_BITS, config
    )


def score_toxicity(docs: DataFrame, classifier: FactorizationMachine) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability that its full text is toxic.

    The score depends only on the text. Null and empty texts are scored from the model's bias alone.
    No shuffle is required, and the broadcast model has a fixed size (20 MB with four factors).
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(classifier))
    emit = partial(_emit_scores, model=broadcast_model)
    return repartition_small_input(sanitize_texts(docs)).mapInArrow(
        emit, "doc_id long, score double"
    )
