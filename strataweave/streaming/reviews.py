"""Incrementally update review documents and monthly aggregates, including late-arriving data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataweave.operators.joins import split_by_match
from strataweave.plans.appstore.documents import document_id
from strataweave.sinks.layers import Warehouse
from strataweave.sources.tables import read_table, stream_table
from strataweave.streaming.runner import FILES_PER_BATCH, StreamingUpsertTable

_LATEST_REVIEWS = """
    SELECT id, latest.*, versions
    FROM (
        SELECT id, sum(versions) AS versions,
            max_by(struct(row_no, app_id, author, rating, posted_at), row_no) AS latest
        FROM {rows}
        GROUP BY id)"""

_MONTHLY_SUMS = """
    SELECT app_id, month_start, sum(review_count) AS review_count, sum(rated_count) AS rated_count,
        sum(rating_sum) AS rating_sum, try_divide(sum(rating_sum), sum(rated_count)) AS mean_rating
    FROM {rows}
    GROUP BY app_id, month_start"""


def _assign_review_ids(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    review_id = document_id("reviews")
    keyed_df = reviews.select(review_id.alias("id"), "*", F.lit(1).alias("versions"))
    return keyed_df.filter(F.isnotnull("id")), reviews.filter(review_id.isNull())


def stream_review_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert reviews by app and author, keeping the highest `row_no` regardless of arrival order."""
    layer = Warehouse(spark, output_dir).layer("review_stream")
    reviews_table = StreamingUpsertTable(
        layer, "reviews", _assign_review_ids, _LATEST_REVIEWS
    )
    return reviews_table.follow(
        stream_table(spark, data_dir, "app_reviews", files_per_batch)
    )


def stream_monthly_app_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update monthly review counts and mean ratings per app; quarantine reviews of unknown apps."""
    app_ids_df = read_table(spark, data_dir, "apps").select(F.col("id").alias("app_id"))

    def prepare_batch(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
        matched_df, unmatched_df = split_by_match(reviews, app_ids_df, "app_id")
        partial_aggregates_df = matched_df.select(
            "app_id",
            F.trunc("posted_at", "month").alias("month_start"),
            F.lit(1).alias("review_count"),
            F.isnotnull("rating").cast("int").alias("rated_count"),
            F.col("rating").cast("double").alias("rating_sum"),
        )
        return partial_aggregates_df, unmatched_df

    layer = Warehouse(spark, output_dir).layer("monthly_stream")
    monthly_table = StreamingUpsertTable(
        layer, "monthly_reviews", prepare_batch, _MONTHLY_SUMS
    )
    totals_df = monthly_table.follow(
        stream_table(spark, data_dir, "app_reviews", files_per_batch)
    )
    return totals_df.select("app_id", "month_start", "review_count", "mean_rating")
