"""Validate a delivery without loading it."""

from pyspark.sql import DataFrame, SparkSession

from strataweave.plans.appstore.deliveries import APPS, REVIEWS
from strataweave.plans.films.feeds import FILM_FEEDS
from strataweave.sinks.layers import Warehouse
from strataweave.sources.delimited import bad_lines, validate_lines
from strataweave.sources.deliveries import Delivery
from strataweave.sources.intake import QUARANTINE

DELIMITED_FEEDS = (*FILM_FEEDS, APPS, REVIEWS)


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every delivered line that fails validation, with a reason so it can be fixed."""
    feed_names = [feed.name for feed in DELIMITED_FEEDS]
    with Warehouse(spark, output_dir).layer("delivery").draft() as draft:
        lines_df = Delivery(spark, data_dir).lines(feed_names, draft.scratch)
        rejected_df = bad_lines(validate_lines(lines_df, DELIMITED_FEEDS))
        return draft.replace({QUARANTINE: rejected_df})[QUARANTINE]
