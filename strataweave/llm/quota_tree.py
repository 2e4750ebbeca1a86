"""Allocate exact block quotas to shards, distributed as in a uniform random shuffle of all blocks.

The root of a binary tree covers all shards and quotas. Each node samples enough blocks, without
replacement, to fill the shards of its left child (a multivariate hypergeometric draw). This meets
every quota and shard size exactly without materializing the full list of blocks. Randomness is
hash-based, so task retries are deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataweave.llm.columns import let, total

# Outcomes beyond this many standard deviations from the mean are negligible at double precision.
_MAX_STDDEVS = 10
# Number of tree levels to expand before repartitioning the nodes across tasks.
_LEVELS_PER_SHUFFLE = 5


def _gumbel(*seed: Column) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(*seed), 12) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def sample_hypergeometric(
    successes: Column, population: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in `draws` draws from a population without replacement.

    Uses the Gumbel-max trick: compute each outcome's log probability by recurrence, add Gumbel
    noise and take the argmax, which selects each outcome with exactly its probability.
    """
    p = successes / F.greatest(population, F.lit(1))
    margin = _MAX_STDDEVS * (F.sqrt(draws * p * (1 - p)) + 2)
    excess_failures = population - successes - draws
    lower_bound = F.greatest(F.lit(0), -excess_failures, F.floor(draws * p - margin))
    upper_bound = F.least(successes, draws, F.ceil(draws * p + margin))

    def make_state(log_mass: Column, score: Column, outcome: Column) -> Column:
        best = F.struct(score.alias("score"), outcome.alias("outcome"))
        return F.struct(log_mass.alias("log_mass"), best.alias("best"))

    def update_state(acc: Column, k: Column) -> Column:
        candidate = make_state(acc["log_mass"], acc["log_mass"] + _gumbel(seed, k), k)
        next_k = k + 1
        ratio = (successes - k) / next_k * (draws - k) / (excess_failures + next_k)
        return F.struct(
            (acc["log_mass"] + F.log(ratio)).alias("log_mass"),
            F.greatest(acc["best"], candidate["best"]).alias("best"),
        )

    initial = make_state(F.lit(0.0), F.lit(float("-inf")), lower_bound)
    return F.aggregate(F.sequence(lower_bound, upper_bound), initial, update_state)[
        "best"
    ]["outcome"]


def _sample_multivariate_hypergeometric(
    counts: Column, draws: Column, seed: Column
) -> Column:
    """Sample a count for each category in turn, conditioned on the preceding categories."""

    def make_state(population: Column, remaining: Column, drawn: Column) -> Column:
        return F.struct(
            population.alias("left"), remaining.alias("wanted"), drawn.alias("drawn")
        )

    def sample_category(acc: Column, count: Column) -> Column:
        def update_state(sampled: Column) -> Column:
            drawn = F.array_append(acc["drawn"], sampled)
            return make_state(acc["left"] - count, acc["wanted"] - sampled, drawn)

        category_seed = F.xxhash64(seed, F.size(acc["drawn"]))
        return let(
            sample_hypergeometric(count, acc["left"], acc["wanted"], category_seed),
            update_state,
        )

    initial = make_state(total(counts), draws, F.array().cast("array<bigint>"))
    return F.aggregate(counts, initial, sample_category)["drawn"]


def split_quotas(
    quotas: DataFrame, n_blocks: int, n_shards: int, seed: int
) -> DataFrame:
    """Split each `source_no`'s `quota` across shards whose sizes differ by at most one block.

    `n_blocks` is the sum of the quotas. Each output row assigns `count` blocks of a source,
    starting at index `first`, to a `shard`. Each tree node is one row that takes 24 bytes per
    source it contains.
    """

    def shard_offset(shard: Column) -> Column:
        return shard * (n_blocks // n_shards) + F.least(
            shard, F.lit(n_blocks % n_shards)
        )

    def make_node(low: Column, high: Column, shares: Column) -> Column:
        non_empty = F.filter(shares, lambda share: share["count"] > 0)
        return F.struct(low.alias("low"), high.alias("high"), non_empty.alias("shares"))

    def take_blocks(share: Column, count: Column) -> Column:
        return share.withField("count", count)

    def skip_blocks(share: Column, count: Column) -> Column:
        return take_blocks(share, share["count"] - count).withField(
            "first", share["first"] + count
        )

    low = F.col("low")
    high = F.col("high")
    middle = F.col("middle")
    zero = F.lit(0).cast("long")
    left_counts = _sample_multivariate_hypergeometric(
        F.col("shares.count"),
        shard_offset(middle) - shard_offset(low),
        F.xxhash64(F.lit(seed), low, high),
    )
    children = F.array(
        make_node(low, middle, F.zip_with("shares", "left", take_blocks)),
        make_node(middle, high, F.zip_with("shares", "left", skip_blocks)),
    )
    full_share = F.struct(
        "source_no", zero.alias("first"), F.col("quota").alias("count")
    )
    root = make_node(
        zero, F.lit(n_shards).cast("long"), F.sort_array(F.collect_list(full_share))
    )
    nodes = quotas.agg(root.alias("root")).select("root.*")
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = (
            nodes.withColumn("middle", F.shiftright(low + high, 1))
            .withColumn("left", left_counts)
            .select(F.inline(children))
            .filter(low < high)
        )
        if level % _LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition("low")
    return nodes.select(low.alias("shard"), F.inline("shares"))
