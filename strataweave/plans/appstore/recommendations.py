"""Recommend apps to shops by collaborative filtering on the ratings of similar shops."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strataweave.operators.joins import lookup_join
from strataweave.operators.sequences import number_in_order
from strataweave.operators.tastes import recommend_unseen_items, fit_preference_model
from strataweave.sinks.scratch import Scratch, materialize
from strataweave.sources.tables import read_table

LOWEST_RATING, HIGHEST_RATING = 1, 5
# An app's expected rating is a Bayesian average, with the global mean weighted as this many reviews.
PRIOR_REVIEWS = 3

SUGGESTIONS, SEGMENTS, PASSES = 10, 12, 3


def _normalize_rating(rating_col: str) -> Column:
    """Scale a rating column to the range [0, 1]."""
    return (F.col(rating_col) - LOWEST_RATING) / (HIGHEST_RATING - LOWEST_RATING)


def _index_apps(apps: DataFrame) -> DataFrame:
    """Assign each app a numeric `item` index that sorts like its id and is cheaper to shuffle."""
    numbered = number_in_order(
        apps.selectExpr("id AS app_id", "title AS app_title"), ["app_id"]
    )
    item_index = F.min("position").over(Window.partitionBy("app_id"))
    return numbered.select(item_index.alias("item"), "app_id", "app_title")


def _get_latest_ratings(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the latest valid rating per shop and app. `item` is null for apps not in `catalog`."""
    is_valid_rating = F.col("rating").between(LOWEST_RATING, HIGHEST_RATING)
    latest_ratings = (
        reviews.filter(F.trim("author") != "")
        .groupBy(F.col("author").alias("user"), "app_id")
        .agg(
            F.max_by("rating", F.when(is_valid_rating, F.col("row_no"))).alias("rating")
        )
    )
    item_lookup = catalog.select("app_id", "item")
    return lookup_join(latest_ratings, item_lookup, "app_id", "left", reviews).drop(
        "app_id"
    )


def _with_expected_rating(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    global_mean = (
        ratings.agg(F.avg("rating")).first()[0] or (LOWEST_RATING + HIGHEST_RATING) / 2
    )
    item_stats = ratings.groupBy("item").agg(
        F.sum("rating").alias("stars"), F.count("*").alias("votes")
    )
    smoothed_sum = F.zeroifnull("stars") + PRIOR_REVIEWS * global_mean
    expected_rating = F.round(smoothed_sum / (F.zeroifnull("votes") + PRIOR_REVIEWS), 3)
    return catalog.join(item_stats, "item", "left").withColumn(
        "expected_rating", expected_rating
    )


def suggest_apps(
    reviews: DataFrame,
    apps: DataFrame,
    scratch: Scratch,
    limit: int = SUGGESTIONS,
    segments: int = SEGMENTS,
    passes: int = PASSES,
) -> DataFrame:
    """For each non-blank author, return the top-scoring apps they have not reviewed.

    `score` is the affinity of the shop's segment for the app, discounted for a low
    `expected_rating`. Cold-start shops with no positive feedback fall back to the global ranking.
    """
    catalog = scratch.materialize(_index_apps(apps))
    latest_ratings = scratch.materialize(_get_latest_ratings(reviews, catalog))
    valid_ratings = latest_ratings.filter("item IS NOT NULL AND rating IS NOT NULL")
    interactions = valid_ratings.select(
        "user", "item", _normalize_rating("rating").alias("weight")
    ).filter("weight > 0")
    model = fit_preference_model(interactions, segments, passes, scratch)

    affinities = F.coalesce("affinity", F.array_repeat(F.lit(0.0), segments))
    mean_affinity = F.aggregate(
        affinities, F.lit(0.0), lambda acc, x: acc + x / segments
    )
    exploded_affinities = F.posexplode(F.array_append(affinities, mean_affinity)).alias(
        "segment", "pull"
    )
    scores = (
        _with_expected_rating(catalog, valid_ratings)
        .join(model.items, "item", "left")
        .select("item", "app_id", "app_title", "expected_rating", exploded_affinities)
        .withColumn(
            "score",
            F.round(F.col("pull") * _normalize_rating("expected_rating") ** 2, 4),
        )
        .drop("pull")
    )

    shops = latest_ratings.select("user").distinct().join(model.users, "user", "left")
    seen_items = latest_ratings.filter("item IS NOT NULL").select("user", "item")
    recommendations = recommend_unseen_items(
        shops.fillna({"segment": segments}), scores, seen_items, limit, scratch
    )
    return recommendations.selectExpr(
        "user AS author", "position", "app_id", "app_title", "score", "expected_rating"
    )


def recommend_apps(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = SUGGESTIONS,
    segments: int = SEGMENTS,
    passes: int = PASSES,
) -> DataFrame:
    """Recommend to each reviewing shop apps it has not reviewed and is likely to rate highly."""
    reviews = read_table(spark, data_dir, "app_reviews")
    apps = read_table(spark, data_dir, "apps")
    with Scratch(spark) as scratch:
        return materialize(
            suggest_apps(reviews, apps, scratch, limit, segments, passes)
        )
