"""Cluster users into segments with similar preferences, and rank each user's unseen items.

This is a mixture model: a user belongs to one segment, and a segment is a distribution over items.
It is fitted by expectation maximization (EM), where each iteration is two joins and two sums over
the interactions. No step needs a user-item or item-item cross join.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataweave.operators.joins import lookup_join
from strataweave.operators.ranking import top_k, top_k_per_group
from strataweave.operators.sequences import number_in_order
from strataweave.sinks.scratch import Scratch

# Each segment's prior pseudo-count per item, distributed in proportion to overall popularity.
PRIOR_PER_ITEM = 0.5
RANKS_PER_ARRAY = 4096


@dataclass(frozen=True)
class PreferenceModel:
    """`users` has `user` and 0-based `segment`; `items` has `item` and per-segment `affinity`."""

    users: DataFrame
    items: DataFrame


def _normalize_scores(scores_df: DataFrame, segment_cols: list[str]) -> DataFrame:
    total = reduce(operator.add, map(F.col, segment_cols))
    # Single precision halves the shuffle size and masks differences caused by summation order.
    probabilities = [
        F.expr(f"float({name} / total) AS {name}") for name in segment_cols
    ]
    return scores_df.withColumn("total", total).select("user", *probabilities)


def _initialize_memberships(
    interactions_df: DataFrame, segment_cols: list[str]
) -> DataFrame:
    """Seed each segment with the users of one of the most popular items."""
    popularity_df = interactions_df.groupBy("item").agg(
        F.sum("weight").alias("popularity")
    )
    seeds_df = top_k(popularity_df, [F.desc("popularity"), "item"], len(segment_cols))
    weights = [
        F.expr(f"sum(IF(position = {position}, weight, 0)) AS {name}")
        for position, name in enumerate(segment_cols, start=1)
    ]
    return _normalize_scores(
        interactions_df.join(F.broadcast(seeds_df), "item")
        .groupBy("user")
        .agg(*weights),
        segment_cols,
    )


def _distribute_weights(
    interactions_df: DataFrame, memberships_df: DataFrame, segment_cols: list[str]
) -> DataFrame:
    """Split each interaction's weight across segments by its user's membership probabilities."""
    segment_weights = {
        name: F.expr(f"float(coalesce({name} * weight, 0))") for name in segment_cols
    }
    return lookup_join(interactions_df, memberships_df, "user", "left").withColumns(
        segment_weights
    )


def _smoothed_weight_sums(segment_cols: list[str], prior: float) -> list[Column]:
    return [F.expr(f"sum({name}) + sum(weight) * {prior!r}D") for name in segment_cols]


def _compute_affinities(
    weights_df: DataFrame, segment_cols: list[str], prior: float
) -> DataFrame:
    """Return each item's total weight per segment, including the prior, as the `affinity` array."""
    return weights_df.groupBy("item").agg(
        F.array(*_smoothed_weight_sums(segment_cols, prior)).alias("affinity")
    )


def _update_memberships(
    weights_df: DataFrame, segment_cols: list[str], prior: float
) -> DataFrame:
    """Compute segment probabilities per user, leaving their own weights out of the affinities."""
    segment_totals = weights_df.agg(*_smoothed_weight_sums(segment_cols, prior)).first()
    log_likelihoods = [
        F.expr(f"sum(weight * ln((affinity[{index}] - {name}) / {total or 1.0!r}D))")
        for index, (name, total) in enumerate(zip(segment_cols, segment_totals))
    ]
    scored_df = lookup_join(
        weights_df, _compute_affinities(weights_df, segment_cols, prior), "item"
    )
    log_likelihoods_df = scored_df.groupBy("user").agg(
        F.array(*log_likelihoods).alias("fit")
    )
    odds = {
        name: F.expr(f"exp(fit[{index}] - array_max(fit))")
        for index, name in enumerate(segment_cols)
    }
    return _normalize_scores(log_likelihoods_df.withColumns(odds), segment_cols)


def fit_preference_model(
    interactions_df: DataFrame, num_segments: int, passes: int, scratch: Scratch
) -> PreferenceModel:
    """Fit the mixture model to distinct (`user`, `item`) pairs, each with a positive `weight`."""
    segment_cols = [f"segment_{index}" for index in range(num_segments)]
    num_items, total_weight = interactions_df.agg(
        F.count_distinct("item"), F.sum("weight")
    ).first()
    prior = PRIOR_PER_ITEM * num_items / (total_weight or 1.0)
    with Scratch(interactions_df.sparkSession) as em_scratch:
        memberships_df = _initialize_memberships(interactions_df, segment_cols)
        for _ in range(passes):
            weights_df = em_scratch.materialize(
                _distribute_weights(interactions_df, memberships_df, segment_cols)
            )
            memberships_df = _update_memberships(weights_df, segment_cols, prior)
        memberships_df = scratch.materialize(memberships_df)
    probabilities = F.array(*segment_cols)
    best_segment = (
        F.array_position(probabilities, F.array_max(probabilities)) - 1
    ).cast("int")
    return PreferenceModel(
        users=memberships_df.select("user", best_segment.alias("segment")),
        items=_compute_affinities(
            _distribute_weights(interactions_df, memberships_df, segment_cols),
            segment_cols,
            prior,
        ),
    )


def recommend_unseen_items(
    users: DataFrame, scores_df: DataFrame, seen_df: DataFrame, k: int, scratch: Scratch
) -> DataFrame:
    """Return the exact top `k` items of each user's `segment`, excluding those in `seen_df`.

    `scores_df` has `segment`, `item`, `score` and any pass-through columns; `seen_df` has distinct
    (`user`, `item`) pairs. A user who has seen n items only needs the first n + k ranks, so only
    these are fetched and the cost scales with the number of interactions. Pass-through columns are
    joined last to avoid shuffling them with every candidate.
    """
    depths_df = scratch.materialize(
        users.join(seen_df.groupBy("user").count(), "user", "left").select(
            "user", "segment", (F.zeroifnull("count") + k).alias("depth")
        )
    )
    max_depths_df = depths_df.groupBy("segment").agg(F.max("depth").alias("depth"))
    numbered_df = number_in_order(scores_df, ["segment", F.desc("score"), "item"])
    segment_starts_df = numbered_df.groupBy("segment").agg(
        F.min("position").alias("start")
    )
    ranked_df = scratch.materialize(
        numbered_df.join(F.broadcast(segment_starts_df), "segment")
        .join(F.broadcast(max_depths_df), "segment")
        .withColumn("rank", F.col("position") - F.col("start") + 1)
        .filter("rank <= depth")
        .drop("position", "start", "depth")
    )

    chunk_starts = F.sequence(F.lit(1), "depth", F.lit(RANKS_PER_ARRAY))
    chunk_ranks = F.sequence(
        "rank", F.least(F.col("rank") + RANKS_PER_ARRAY - 1, "depth")
    )
    chunks_df = depths_df.withColumn("rank", F.explode(chunk_starts))
    candidate_ranks_df = chunks_df.select(
        "user", "segment", F.explode(chunk_ranks).alias("rank")
    )
    join_keys = ["segment", "rank"]
    candidates_df = lookup_join(
        candidate_ranks_df, ranked_df.select(*join_keys, "item"), join_keys
    )
    unseen_df = candidates_df.join(seen_df, ["user", "item"], "anti").drop("item")
    top_df = top_k_per_group(unseen_df, "user", ["rank"], k)
    return lookup_join(top_df, ranked_df, join_keys, keys_like=candidate_ranks_df).drop(
        "rank"
    )
