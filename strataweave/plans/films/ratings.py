"""Jobs that combine delivered files with the stored ratings.

Delivered files are read from `delivery_dir`, which defaults to `data_dir`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataweave.functions.matching import has_field
from strataweave.operators.changes import upsert
from strataweave.operators.joins import lookup_join
from strataweave.operators.ranking import latest_per_key
from strataweave.plans.films.feeds import TITLE_EPISODE, TITLE_RATINGS
from strataweave.plans.films.staging import stage
from strataweave.sinks.layers import Warehouse
from strataweave.sources.deliveries import Delivery
from strataweave.sources.intake import ingest_feeds
from strataweave.sources.tables import read_table


def series_episode_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Load the episode file and aggregate episodes, ratings and votes by series and season."""
    staging = stage(
        Warehouse(spark, output_dir), delivery_dir or data_dir, [TITLE_EPISODE]
    )
    season_keys = ["parent_tconst", "season_number"]
    episodes = staging.table(TITLE_EPISODE.name).filter(
        has_field("tconst", "parent_tconst")
    )
    ratings = read_table(spark, data_dir, "title_ratings")
    distinct_episodes = episodes.select(*season_keys, "tconst").distinct()
    season_stats = (
        lookup_join(distinct_episodes, ratings, "tconst", "left", keys_like=episodes)
        .groupBy(*season_keys)
        .agg(
            F.count("*").alias("episodes"),
            F.count("average_rating").alias("rated_episodes"),
            F.avg("average_rating").alias("mean_rating"),
            F.zeroifnull(F.sum("num_votes")).alias("total_votes"),
        )
    )
    series = read_table(spark, data_dir, "title_basics").selectExpr(
        "tconst AS parent_tconst", "primary_title AS series_title"
    )
    enriched = lookup_join(
        season_stats, series, "parent_tconst", "left", keys_like=episodes
    )
    return enriched.select(
        *season_keys, "series_title", *season_stats.drop(*season_keys).columns
    )


def merge_rating_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Upsert delivered ratings into the stored ratings, keeping the last line for each title.

    `outcome` records how the latest merge affected each row. Rejected files are listed in the
    layer's file log.
    """
    name = TITLE_RATINGS.name
    layer = Warehouse(spark, output_dir).layer(
        "ratings", {name: read_table(spark, data_dir, name)}
    )
    delivery = Delivery(spark, delivery_dir or data_dir)
    with layer.draft() as draft:
        if ingested := ingest_feeds(draft, delivery, [TITLE_RATINGS]):
            updates = latest_per_key(
                ingested[name].filter(has_field("tconst")), "tconst", "line_id"
            )
            stored = layer.table(name).select(*TITLE_RATINGS.columns)
            draft.replace({name: upsert(stored, updates, "tconst")})
    return layer.table(name)
