"""Ingest delivered CSV files of apps and reviews into the store.

A delivery is either a table of lines or a set of files. It is read from `delivery_dir`, which
defaults to `data_dir`. Each file is validated only once, so a corrected file needs a new name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataweave.operators.joins import lookup_join
from strataweave.operators.sequences import number_in_order
from strataweave.plans.appstore.store import get_max_row_no, open_store
from strataweave.sinks.layers import Layer
from strataweave.sinks.scratch import Scratch
from strataweave.sources.delimited import Dialect, Feed, bad_lines, summarize_files
from strataweave.sources.deliveries import Delivery
from strataweave.sources.intake import (
    QUARANTINE,
    validate_and_materialize,
    ingest_feeds,
    select_valid_rows,
)
from strataweave.sources.tables import SCHEMAS

APPS = Feed("apps", Dialect.COMMA, SCHEMAS["apps"])
REVIEWS = Feed(
    "reviews",
    Dialect.COMMA,
    "app_id string, author string, rating bigint, posted_at date",
)

BATCH_LOG = "app_batches"


def validate_batches(
    files_df: DataFrame, incoming_df: DataFrame, apps_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add `refusal` (the rejection reason, or null) and `rows_inserted` to each file's summary.

    A file is rejected for an invalid line ('bad_line'), a null ID ('missing_id'), the ID of an
    existing app ('id_taken'), or an ID duplicated anywhere in the incoming rows ('id_repeated').
    """
    id_counts_df = scratch.materialize(incoming_df.groupBy("id", "file_name").count())
    existing_ids_df = apps_df.select("id", F.lit(True).alias("taken"))
    id_stats_df = (
        id_counts_df.groupBy("id")
        .agg(F.sum("count").alias("offers"))
        .join(existing_ids_df, "id", "left")
    )
    first_violation = (
        F.when(F.bool_or(F.isnull("id")), "missing_id")
        .when(F.bool_or("taken"), "id_taken")
        .when(F.max("offers") > 1, "id_repeated")
    )
    flagged_df = lookup_join(id_counts_df, id_stats_df, "id", "left")
    key_violations_df = flagged_df.groupBy("file_name").agg(
        first_violation.alias("refusal")
    )
    rejection_reason = F.when(F.col("bad_lines") > 0, "bad_line").otherwise(
        F.col("refusal")
    )
    return (
        files_df.join(key_violations_df, "file_name", "left")
        .withColumn("refusal", rejection_reason)
        .withColumn(
            "rows_inserted",
            F.when(F.isnull("refusal"), F.col("data_lines")).otherwise(0),
        )
    )


def bulk_insert_apps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Append each delivered app file atomically, logging its outcome in the `app_batches` table."""
    store = open_store(spark, data_dir, output_dir)
    delivery = Delivery(spark, delivery_dir or data_dir)
    with store.draft() as draft:
        if (
            lines_df := delivery.unseen_lines(draft, BATCH_LOG, [APPS.name])
        ) is not None:
            validated_df = validate_and_materialize(draft.scratch, lines_df, [APPS])
            files_df = summarize_files(validated_df)
            incoming_df = select_valid_rows(validated_df, APPS)
            batch_log_df = validate_batches(
                files_df, incoming_df, store.table("apps"), draft.scratch
            )
            appended = draft.append(
                {BATCH_LOG: batch_log_df, QUARANTINE: bad_lines(validated_df)}
            )
            accepted_files_df = (
                appended[BATCH_LOG].filter(F.isnull("refusal")).select("file_name")
            )
            new_apps_df = lookup_join(
                incoming_df, accepted_files_df, "file_name", "semi"
            )
            draft.append(
                {
                    "apps": new_apps_df.selectExpr(
                        *APPS.columns, "file_name AS source_file"
                    )
                }
            )
    return store.table("apps")


def append_reviews(store: Layer, delivery: Delivery, step: str | None = None) -> int:
    """Append unprocessed review files, once per `step` if given, and return the version number.

    New rows are numbered in line order, starting after the highest existing row number.
    """
    if not store.has_finished(step):
        with store.draft(step) as draft:
            if ingested := ingest_feeds(draft, delivery, [REVIEWS]):
                numbered_df = number_in_order(
                    ingested[REVIEWS.name].drop("file_name"), ["line_id"]
                )
                row_no = F.col("position") + get_max_row_no(store.tables())
                new_reviews_df = numbered_df.withColumn("row_no", row_no).drop(
                    "position"
                )
                draft.report["rows"] = draft.append({"reviews": new_reviews_df})[
                    "reviews"
                ].count()
    return store.current.steps.get(step, store.current.number)


def append_review_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Append the valid lines of delivered review files, and return all reviews with their source.

    Reviews ingested from a file are identified by `line_id`, and all others by `row_no`.
    """
    store = open_store(spark, data_dir, output_dir)
    append_reviews(store, Delivery(spark, delivery_dir or data_dir))
    row_no = F.when(F.isnull("line_id"), F.col("row_no")).alias("row_no")
    return store.table("reviews").select(row_no, "line_id", *REVIEWS.columns)
