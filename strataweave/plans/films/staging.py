"""Ingest delivered film files into the staging layer.

Each job reads from the raw lines table in `data_dir`, falling back to the files in that directory.
Malformed lines are quarantined, and each file is loaded only once. Every file in the directory is
recorded in either `file_log` or, with a reason, `skipped_files`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataweave.operators.census import union_with_label
from strataweave.plans.films import feeds
from strataweave.sinks.layers import Layer, Warehouse
from strataweave.sinks.scratch import Scratch, materialize
from strataweave.sources.delimited import Dialect, Feed
from strataweave.sources.deliveries import FILE_KEY, Delivery
from strataweave.sources.inference import infer_feed, infer_schemas
from strataweave.sources.intake import FILE_LOG, MAX_BAD_LINES, stage_feeds


def stage(
    warehouse: Warehouse,
    delivery_dir: str,
    selected_feeds: Sequence[Feed],
    max_bad_lines: int = MAX_BAD_LINES,
) -> Layer:
    """Incrementally load the delivered files for the given feeds into the staging layer."""
    staging = warehouse.layer("staging")
    stage_feeds(
        staging, Delivery(warehouse.spark, delivery_dir), selected_feeds, max_bad_lines
    )
    return staging


def _read_staged_rows(staging: Layer, feed: Feed) -> DataFrame:
    return staging.table(feed.name).select("line_id", *feed.columns)


def stage_film_dumps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_bad_lines: int = MAX_BAD_LINES,
) -> DataFrame:
    """Load the seven TSV catalog feeds into typed tables and return per-file load statistics.

    A file with more than `max_bad_lines` bad lines is fully rejected; other files are unaffected.
    """
    staging = stage(
        Warehouse(spark, output_dir), data_dir, feeds.CATALOG_FEEDS, max_bad_lines
    )
    feed_names = [feed.name for feed in feeds.CATALOG_FEEDS]
    loaded_df = union_with_label(
        {name: staging.table(name).select("file_name") for name in feed_names}, "feed"
    )
    counts_df = loaded_df.groupBy(*FILE_KEY).agg(F.count("*").alias("loaded_rows"))
    file_log_df = (
        staging.table(FILE_LOG)
        .filter(F.col("feed").isin(feed_names))
        .drop("last_line_id")
    )
    return file_log_df.join(counts_df, list(FILE_KEY), "left").fillna(
        {"loaded_rows": 0}
    )


def load_title_dump(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the titles file as typed rows, keeping stray quotes, empty fields and short lines."""
    staging = stage(Warehouse(spark, output_dir), data_dir, [feeds.TITLE_BASICS])
    return _read_staged_rows(staging, feeds.TITLE_BASICS)


def load_crew_by_position(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the crew file as three string columns, mapped by position rather than by header name."""
    staging = stage(Warehouse(spark, output_dir), data_dir, [feeds.TITLE_CREW])
    return _read_staged_rows(staging, feeds.TITLE_CREW)


def load_regional_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the quoted CSV files of regional movies, actors and actresses; return the movies."""
    staging = stage(Warehouse(spark, output_dir), data_dir, feeds.REGIONAL_FEEDS)
    return _read_staged_rows(staging, feeds.MOVIES)


def infer_dump_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each delivered film file to help detect schema drift."""
    with Scratch(spark) as scratch:
        lines_df = Delivery(spark, data_dir).lines(
            [feed.name for feed in feeds.FILM_FEEDS], scratch
        )
        return materialize(infer_schemas(lines_df, feeds.FILM_FEEDS))


def load_detected_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: str = "actresses",
    dialect: str = "comma",
) -> DataFrame:
    """Load any 'tab' or 'comma' delimited feed using a schema inferred from its files.

    The schema is inferred on the first load, and later files are validated against it.
    """
    layer = Warehouse(spark, output_dir).layer("detected")
    delivery = Delivery(spark, data_dir)
    existing_dtypes = (
        layer.table(feed).drop("line_id", "file_name").dtypes if feed in layer else []
    )
    if existing_dtypes:
        inferred_feed = Feed(
            feed, Dialect(dialect), ",".join(map(" ".join, existing_dtypes))
        )
    else:
        with Scratch(spark) as scratch:
            inferred_feed = infer_feed(
                delivery.lines([feed], scratch), feed, Dialect(dialect)
            )
    stage_feeds(layer, delivery, [inferred_feed])
    return _read_staged_rows(layer, inferred_feed)
