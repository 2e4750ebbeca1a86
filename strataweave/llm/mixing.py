"""Mixing sources to target weights, into shuffled output shards. Built-in functions only.

1. Each source gets a target in words: its share of the budget by weight, but no more than a number
   of passes over its documents. What it cannot supply is shared among the others.
2. Its documents, in random order and pass after pass, form a stream that ends at the target. The
   stream is cut into blocks of equal words, and a document belongs to the block of its midpoint.
3. The quotas of blocks are divided among the shards by a tree of hypergeometric draws (see
   `quota_tree`). A shard takes its count from its own range of the source's permuted blocks.
4. The documents of each shard are shuffled.

Documents are taken whole, so a source misses its target by at most half of one document. All the
planning is done on ids and sizes; texts move only in `mix_sources`.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strataweave.llm.columns import WORD_PATTERN, null_to_empty
from strataweave.llm.execution import staged_work
from strataweave.llm.quota_tree import split_quotas
from strataweave.session import get_shuffle_partitions
from strataweave.sinks.scratch import materialize

# From a source's name and its place from 0 among all names, null last, to its weight.
WeightFunction = Callable[[Column, Column], Column]

_ROW_KEY = ("doc_id", "lot")
_ROWS_PER_RANGE = 1 << 18
# A prime above any quota, so that multiplying by it permutes the remainders of every quota.
_PRIME = 6_364_136_223_846_793_061


@dataclass(frozen=True)
class MixConfig:
    """The mix has `budget` times the words of the corpus, and reads no source over `passes` times.

    A shard holds up to `shard_blocks` blocks of `block_words` words.
    """

    budget: float = 1.0
    passes: int = 2
    block_words: int = 512
    shard_blocks: int = 512
    seed: int = 0


def _seeded_row_hash(docs: DataFrame, seed: int) -> Column:
    """A random number that equal rows share. Maps and variants have no hash and are left out."""
    hashable = (
        name
        for name, kind in docs.dtypes
        if "map<" not in kind and "variant" not in kind
    )
    quoted = ["`" + name.replace("`", "``") + "`" for name in hashable]
    return F.xxhash64(F.lit(seed), *quoted, *map(F.isnull, quoted))


def _compute_source_weights(sized: DataFrame, weigh: WeightFunction) -> DataFrame:
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.greatest(
        weigh(F.col("source"), F.col("source_no")).cast("double"), F.lit(0.0)
    )
    return sources.withColumn("source_no", place).withColumn("weight", weight)


def _with_targets(sources: DataFrame, mix: MixConfig) -> DataFrame:
    """Raise the words per unit of weight until the sources that are not used up fill the budget."""
    size = F.col("source_size")
    weight = F.col("weight")
    supply, level = size * mix.passes, 0.0
    while True:
        is_used_up = supply <= weight * level
        wanted = F.sum(size) * mix.budget - F.sum(
            F.when(is_used_up, supply).otherwise(0)
        )
        raised = sources.agg(
            F.try_divide(wanted, F.sum(F.when(~is_used_up, weight)))
        ).first()[0]
        if raised is None or raised <= level:
            break
        level = raised
    target = F.least(supply, weight * level)
    return sources.withColumns(
        {"target": target, "quota": F.ceil(target / mix.block_words)}
    )


def _with_stream_offsets(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Each row with its source's columns, and the words `before` it in order of the lots.

    The order is cut into ranges of lots, so that no task gets a whole source.
    """
    ranges = max(
        4 * get_shuffle_partitions(sized.sparkSession), sized.count() // _ROWS_PER_RANGE
    )
    stretch = F.struct(
        "source", F.shiftright("lot", 64 - ranges.bit_length()).alias("range")
    )
    ranged = sized.select(*_ROW_KEY, "size", stretch.alias("stretch"))

    earlier = (Window.unboundedPreceding, -1)
    across = Window.partitionBy("source").orderBy("stretch.range").rowsBetween(*earlier)
    carried = (
        ranged.groupBy("stretch")
        .agg(F.sum("size").alias("words"))
        .join(sources, F.col("stretch.source").eqNullSafe(F.col("source")))
        .withColumn("before", F.zeroifnull(F.sum("words").over(across)))
    )
    inside = Window.partitionBy("stretch").orderBy("lot", "doc_id")
    before = F.col("before") + F.zeroifnull(
        F.sum("size").over(inside.rowsBetween(*earlier))
    )
    twin = F.row_number().over(inside) - F.rank().over(inside)
    return ranged.join(carried, "stretch").withColumns({"before": before, "twin": twin})


def _assign_blocks_to_shards(sources: DataFrame, mix: MixConfig) -> DataFrame:
    """The `shard` of each `block` of each `source_no`."""
    quotas = sources.select("source_no", "quota")
    blocks = quotas.agg(F.zeroifnull(F.sum("quota"))).first()[0]
    shares = split_quotas(
        quotas, blocks, max(math.ceil(blocks / mix.shard_blocks), 1), mix.seed
    )
    numbers = F.explode(F.sequence("first", F.col("first") + F.col("count") - 1))
    shift = F.xxhash64(F.lit(mix.seed), "source_no")
    permuted = F.pmod(F.col("number").cast("decimal(18, 0)") * _PRIME + shift, "quota")
    numbered = shares.join(quotas, "source_no").withColumn("number", numbers)
    return numbered.select("source_no", permuted.cast("long").alias("block"), "shard")


def plan_mix(
    docs: DataFrame, weigh: WeightFunction, mix: MixConfig = MixConfig()
) -> DataFrame:
    """One row per row of `docs` and `pass_no`, with the `shard` that takes it; null if none does.

    The other columns are `doc_id`, `source`, the `size` in words, `source_size` and `target`, and
    `lot` and `twin`, which with the id tell the rows of `docs` apart.

    A null source is a source like any other, and a null or negative weight is 0. A null text has
    size 0; it is taken or not as its place in the stream decides. Repeated rows count separately.
    If all sources are used up, the mix stays below its budget. The plan depends on the rows and the
    seed alone, not on how they are partitioned.
    """
    size = (
        F.regexp_count(null_to_empty("text"), F.lit(WORD_PATTERN))
        .cast("long")
        .alias("size")
    )
    with staged_work(docs.sparkSession) as scratch:
        lot = _seeded_row_hash(docs, mix.seed).alias("lot")
        sized = scratch.materialize(docs.select("doc_id", lot, "source", size))
        sources = _with_targets(
            scratch.materialize(_compute_source_weights(sized, weigh)), mix
        )
        midpoint = (
            F.col("pass_no") * F.col("source_size")
            + F.col("before")
            + F.col("size") / 2
        )
        block = F.when(midpoint < F.col("target"), F.floor(midpoint / mix.block_words))
        draws = (
            _with_stream_offsets(sized, sources)
            .withColumn(
                "pass_no", F.explode(F.sequence(F.lit(0), F.lit(mix.passes - 1)))
            )
            .withColumn("block", block)
        )
        # Rows that are not taken get a key of their own, lest they all meet in one task.
        spread_out = F.coalesce("block", -1 - F.shiftrightunsigned("lot", 1))
        placed = draws.withColumn("block", spread_out).join(
            _assign_blocks_to_shards(sources, mix), ["source_no", "block"], "left"
        )
        shown = ("twin", "source", "size", "source_size", "target", "pass_no", "shard")
        return materialize(placed.select(*_ROW_KEY, *shown))


def mix_sources(
    docs: DataFrame, weigh: WeightFunction, mix: MixConfig = MixConfig()
) -> DataFrame:
    """The mix of `plan_mix`: `shard`, `position` in it from 1, and the whole row as struct `doc`.

    Each shard lies in one partition, in order, also for a caller that selects only `doc`.
    """
    taken = plan_mix(docs, weigh, mix).filter(F.isnotnull("shard"))
    draws = taken.select(F.struct(*_ROW_KEY).alias("key"), "twin", "pass_no", "shard")
    key = F.struct("doc_id", _seeded_row_hash(docs, mix.seed).alias("lot"))
    whole = docs.select(key.alias("key"), F.struct("*").alias("doc")).dropDuplicates(
        ["key"]
    )
    shuffled = Window.partitionBy("shard").orderBy(F.xxhash64("key", "twin", "pass_no"))
    position = F.row_number().over(shuffled).alias("position")
    sharded = (
        draws.join(whole, "key").repartition("shard").select("shard", position, "doc")
    )
    return sharded.sortWithinPartitions("shard", "position")
