"""An exact Jaccard self-join on word shingles, using signature trees over cells of bounded size.

1. Each text is reduced to a digest of its shingle set and to partition signatures (see `shingles`).
   Identical sets are deduplicated, so each group of duplicates is processed as one row.
2. Signatures are counted across the corpus. Each set is routed to the buckets of its rarest
   signatures, keyed by `home`, the minimum `doc_id` with that signature. Similar sets are
   guaranteed to share a bucket, and a set whose rarest signatures are unique is not routed to any.
3. A bucket too large for one cell is split into blocks. A cell is one block or a pair of blocks,
   and a task joins the sets in a cell with a dual-tree traversal (see `signature_tree`).

Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size yields
one shingle; null or blank text yields none and is never linked. Rows with a null id are never
linked either. Rows that share an id are treated as one document, with the links of all its texts.
Shingles are compared by 64-bit hashes, and texts are never truncated.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strataweave.llm.buffers import (
    SLICE_BYTES,
    is_run_start,
    slice_batches,
    rebatch_by_key,
)
from strataweave.llm.columns import null_to_empty
from strataweave.llm.components import find_connected_components
from strataweave.llm.execution import repartition_small_input, staged_work, text_variant
from strataweave.llm.shingles import (
    PROFILE_SCHEMA,
    SimilarityConfig,
    emit_profiles,
    compute_shingle_sets,
)
from strataweave.llm.signature_tree import SignatureTree
from strataweave.operators.joins import lookup_join
from strataweave.session import get_shuffle_partitions
from strataweave.sinks.scratch import Scratch, materialize

# A block's load is its total shingle count, plus a fixed cost per set to bound the number of sets.
MAX_SHINGLES_PER_BLOCK = 1 << 19
_LOAD_PER_SET = 128

_TEXT_KEY = ["doc_id", "variant"]
_LINK_COLUMNS = ("a", "b", "n_common", "n_union")


def _emit_links(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig, spanning: bool
) -> Iterator[pa.RecordBatch]:
    """Self-join the texts within each `cell` and yield links between their `label` values."""
    for table in rebatch_by_key(batches, "cell", "bytes", SLICE_BYTES):
        shingle_sets = [
            shingles
            for batch in slice_batches(table.combine_chunks().to_batches(), "bytes")
            for shingles in compute_shingle_sets(
                batch["bytes"].to_pylist(), similarity.words
            )
        ]
        labels, links = table["label"].to_numpy(), []
        boundaries = [
            *np.flatnonzero(is_run_start(table["cell"].to_numpy())),
            len(shingle_sets),
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            tree = SignatureTree(shingle_sets[start:end], labels[start:end], similarity)
            cell_links = tree.spanning_links() if spanning else tree.all_links()
            links.append(
                np.fromiter(cell_links, np.dtype((np.int64, len(_LINK_COLUMNS))))
            )
        yield pa.record_batch(dict(zip(_LINK_COLUMNS, np.concatenate(links).T)))


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Keep the lowest-id profile for each non-empty set, with its occurrence count in `copies`."""
    first = F.min(F.struct(*_TEXT_KEY, "n_shingles", "cuts")).alias("first")
    linkable = profiles.filter(F.isnotnull("doc_id") & (F.col("n_shingles") > 0))
    deduplicated = linkable.groupBy("digest").agg(first, F.count("*").alias("copies"))
    return deduplicated.select("first.*", "digest", "copies")


def _route_sets(sets: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each set's buckets (`home`), `load` and total signature frequency (`typical`)."""
    postings = sets.select(*_TEXT_KEY, "n_shingles", F.inline("cuts")).select(
        *_TEXT_KEY,
        "n_shingles",
        "size_class",
        "spare",
        F.explode("signatures").alias("signature"),
    )
    shared_signatures = scratch.materialize(
        postings.groupBy("signature")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("home"))
        .filter(F.col("holders") > 1)
    )
    size_class_window = Window.partitionBy(*_TEXT_KEY, "size_class")
    frequency_window = size_class_window.orderBy(F.desc("holders"), "home", "signature")
    return (
        lookup_join(postings, shared_signatures, "signature")
        .repartition(*_TEXT_KEY)
        .withColumn("rank", F.row_number().over(frequency_window))
        .withColumn("typical", F.sum("holders").over(size_class_window))
        .filter(F.col("rank") > F.col("spare"))
        .groupBy(
            *_TEXT_KEY, "home", (F.col("n_shingles") + _LOAD_PER_SET).alias("load")
        )
        .agg(F.max("typical").alias("typical"))
    )


def _index_range(count: Column | str) -> Column:
    """Return an array of the integers in the range [0, count)."""
    return F.slice(F.sequence(F.lit(0), count), 1, count)


class _JaccardJoin:
    """Materializes the intermediate tables of a Jaccard self-join and computes links from them."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig,
        block_load: int,
        scratch: Scratch,
    ) -> None:
        self._similarity = similarity
        self._block_load = block_load
        self._scratch = scratch
        texts = docs.select(
            F.col("doc_id").cast("long"),
            text_variant(docs).alias("variant"),
            null_to_empty("text").cast("binary").alias("bytes"),
        )
        profile_fn = partial(emit_profiles, similarity=similarity)
        with Scratch(docs.sparkSession) as temp_scratch:
            profiles = temp_scratch.materialize(
                repartition_small_input(texts).mapInArrow(profile_fn, PROFILE_SCHEMA)
            )
            self._sets = scratch.materialize(_deduplicate_sets(profiles))
            self.profiles = scratch.materialize(profiles.drop("cuts"))
        assignments = scratch.materialize(_route_sets(self._sets, scratch))
        buckets = assignments.groupBy("home").agg(
            F.count("*").alias("visitors"),
            self._blocks(F.lit(True)).alias("blocks"),
            F.max(F.struct("typical", "doc_id"))["doc_id"].alias("leader"),
        )
        self.members = scratch.materialize(
            lookup_join(assignments, buckets.filter("visitors > 1"), "home")
        )
        candidate_texts = texts.join(self.members, _TEXT_KEY, "semi")
        self._texts = scratch.materialize(candidate_texts.dropDuplicates(_TEXT_KEY))

    def _blocks(self, condition: Column) -> Column:
        load = F.sum(F.when(condition, F.col("load")).otherwise(0))
        return F.ceil(load / self._block_load).cast("int")

    def _links(self, members: DataFrame, cells: Column, spanning: bool) -> DataFrame:
        """Replicate each member's text to the given `cells` of its bucket and join each cell."""
        assignments = members.select(
            *_TEXT_KEY, "label", "home", F.explode(cells).alias("cell")
        )
        cell_texts = assignments.join(self._texts, _TEXT_KEY).select(
            F.xxhash64("home", "cell").alias("cell"), "label", "bytes"
        )
        partitioned = cell_texts.repartition(
            get_shuffle_partitions(cell_texts.sparkSession), "cell"
        )
        link_fn = partial(_emit_links, similarity=self._similarity, spanning=spanning)
        schema = ", ".join(f"{name} long" for name in _LINK_COLUMNS)
        return partitioned.sortWithinPartitions("cell").mapInArrow(link_fn, schema)

    def copy_links(self) -> DataFrame:
        """Link each duplicate to the lowest-id document with the same shingle set."""
        canonical = self._sets.filter("copies > 1").select(
            "digest", F.col("doc_id").alias("a")
        )
        duplicates = lookup_join(self.profiles, canonical, "digest").filter(
            "a < doc_id"
        )
        return duplicates.select("a", "doc_id", "n_shingles", "n_shingles").toDF(
            *_LINK_COLUMNS
        )

    def links_across_blocks(self, members: DataFrame, spanning: bool) -> DataFrame:
        """Compare every pair of members in a bucket, unless both are `settled`."""
        members = self._scratch.materialize(members)
        settled = F.col("settled")
        open_blocks = F.col("open_blocks")
        block_counts = members.groupBy("home").agg(
            self._blocks(~settled).alias("open_blocks"),
            self._blocks(settled).alias("later_blocks"),
        )
        key_hash = F.hash(*_TEXT_KEY)
        own_block = F.when(
            settled, open_blocks + F.pmod(key_hash, "later_blocks")
        ).otherwise(F.pmod(key_hash, open_blocks))
        num_pairs = F.when(settled, open_blocks).otherwise(
            open_blocks + F.col("later_blocks")
        )
        cells = F.transform(
            _index_range(num_pairs),
            lambda other_block: F.sort_array(F.array(own_block, other_block)),
        )
        return self._links(lookup_join(members, block_counts, "home"), cells, spanning)

    def spanning_links(self) -> DataFrame:
        """Return links that connect all similar sets, without joining a clique's blocks pairwise.

        Each block is first joined on its own, together with the bucket's leader (the member with
        the highest signature frequency). Members connected to the leader are marked `settled`;
        only the rest are compared against all blocks.
        """
        is_leader = F.col("doc_id") == F.col("leader")
        own_block = F.array(F.pmod(F.hash(*_TEXT_KEY), "blocks"))
        cells = F.when(is_leader, _index_range("blocks")).otherwise(own_block)
        members = self.members.withColumn("label", F.col("doc_id"))
        links = self._links(members, cells, spanning=True)
        multi_block_members = self.members.filter("blocks > 1")
        if multi_block_members.isEmpty():
            return links

        links = self._scratch.materialize(links)
        components = find_connected_components(links, self._scratch).toDF(
            "doc_id", "component"
        )
        labelled = multi_block_members.join(components, "doc_id", "left").withColumn(
            "label", F.coalesce("component", "doc_id")
        )
        leader_labels = labelled.filter(is_leader).select(
            "home", F.col("label").alias("leading")
        )
        flagged = lookup_join(
            labelled, leader_labels.distinct(), "home", keys_like=multi_block_members
        ).withColumn("settled", F.col("label") == F.col("leading"))
        return links.unionByName(self.links_across_blocks(flagged, spanning=True))


def find_jaccard_links(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_load: int = MAX_SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return similar pairs as ids `a` < `b`, with their shingle counts `n_common` and `n_union`.

    Documents with identical sets are represented by the lowest id, and the others link only to that
    document. All links between distinct sets are returned, so the output can be quadratic in the
    size of a near-duplicate cluster. `find_jaccard_components` avoids this.
    """
    with staged_work(docs.sparkSession) as scratch:
        join = _JaccardJoin(docs, similarity, block_load, scratch)
        members = join.members.withColumns(
            {"label": F.col("doc_id"), "settled": F.lit(False)}
        )
        links = join.links_across_blocks(members, spanning=False)
        return materialize(links.unionByName(join.copy_links()).distinct())


def find_jaccard_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_load: int = MAX_SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's lowest id).

    `block_load` limits how many shingles a task joins at once and does not affect the result.
    """
    with staged_work(docs.sparkSession) as scratch:
        join = _JaccardJoin(docs, similarity, block_load, scratch)
        links = scratch.materialize(
            join.spanning_links().unionByName(join.copy_links())
        )
        components = find_connected_components(links, scratch).toDF(
            "doc_id", "component"
        )
        labelled = join.profiles.select("doc_id", "n_shingles").join(
            components, "doc_id", "left"
        )
        component_id = F.coalesce("component", "doc_id").alias("component_id")
        return materialize(labelled.select("doc_id", "n_shingles", component_id))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id document in each connected component, with all its columns.

    Rows with the same id and text are also deduplicated.
    """
    duplicates = find_jaccard_components(docs, similarity).filter(
        "doc_id != component_id"
    )
    canonical_docs = docs.join(duplicates.select("doc_id"), "doc_id", "anti")
    return canonical_docs.dropDuplicates(["doc_id", "text"]).select(docs["*"])
