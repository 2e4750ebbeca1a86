"""Apply product changes as new warehouse versions, leaving the input data unmodified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataweave.functions.json_text import parse_string_object
from strataweave.functions.matching import not_equals, equals, matches_any
from strataweave.operators.change_feed import (
    OPERATIONS,
    OUTCOMES,
    apply_classified_changes,
    classify_changes,
)
from strataweave.operators.changes import ChangeSet
from strataweave.operators.normalize import with_computed_once
from strataweave.sinks.commits import commit_changes
from strataweave.sinks.layers import Layer, Warehouse
from strataweave.sources.deliveries import (
    FILE_KEY,
    LINE_COLUMNS,
    Delivery,
    last_line_id,
)
from strataweave.sources.intake import FILE_LOG, QUARANTINE
from strataweave.sources.tables import read_table

CHANGE_FEED = "product_changes"
CHANGE_FIELDS = ("op", "product_id", "code", "product_name", "creator", "brands")
CHANGE_LOG = "change_log"


def open_products(spark: SparkSession, data_dir: str, output_dir: str | None) -> Layer:
    """Open the writable products layer, seeded from the stored products table."""
    source_df = read_table(spark, data_dir, "food_products")
    return Warehouse(spark, output_dir).layer("products", {"products": source_df})


def parse_changes(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse JSON lines into valid changes with their `line_id` and rejects with a `reason`."""
    reason = (
        F.when(F.isnull("change"), "not_an_object_of_texts")
        .when(F.isnull("change.product_id"), "missing_id")
        .when(~matches_any("change.op", *OPERATIONS), "unknown_op")
    )
    parsed_df = with_computed_once(
        lines_df, "change", parse_string_object(F.col("line"), CHANGE_FIELDS)
    )
    valid_df = parsed_df.filter(reason.isNull()).select("line_id", "change.*")
    return valid_df, parsed_df.filter(reason.isNotNull()).select(
        *LINE_COLUMNS, reason.alias("reason")
    )


def apply_product_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Apply a change feed of inserts, full replacements and deletes in arrival order.

    The `change_log` table records each change and its outcome, and the version report holds the
    count per outcome. Files processed by an earlier run are skipped.
    """
    layer = open_products(spark, data_dir, output_dir)
    delivery = Delivery(spark, delivery_dir or data_dir)
    products_df = layer.table("products")
    with layer.draft() as draft:
        if (
            lines_df := delivery.unseen_lines(draft, FILE_LOG, [CHANGE_FEED])
        ) is not None:
            changes_df, rejected_df = parse_changes(lines_df)
            logs = {
                CHANGE_LOG: classify_changes(
                    products_df, changes_df, "product_id", "line_id"
                ),
                QUARANTINE: rejected_df,
                FILE_LOG: lines_df.groupBy(*FILE_KEY).agg(last_line_id()),
            }
            classified_df = draft.append(logs)[CHANGE_LOG]
            draft.replace(
                {
                    "products": apply_classified_changes(
                        products_df, classified_df, "product_id", "line_id"
                    )
                }
            )
            outcome_counts = classified_df.groupBy("outcome").count().collect()
            draft.report = dict.fromkeys(OUTCOMES, 0) | dict(outcome_counts)
    return layer.table("products")


def remove_matching_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    creator: str = "bulk-import",
    spared_packaging: str = "Plastic",
) -> DataFrame:
    """Delete a creator's products, except those with the given packaging; return remaining rows."""

    def build_changes(changes: ChangeSet) -> None:
        condition = equals("creator", creator) & not_equals(
            "packaging", spared_packaging
        )
        changes.delete("products", condition)

    layer = open_products(spark, data_dir, output_dir)
    commit_changes(layer, f"remove {creator} from {layer.label}", build_changes)
    remaining_df = layer.table("products")
    return remaining_df.select(
        "product_id", "code", "creator", "product_name", "packaging"
    )
