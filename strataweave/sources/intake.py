"""Ingest delimited files into a layer exactly once, subject to a per-file bad-line threshold."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataweave.operators.joins import lookup_join
from strataweave.session import create_local_df
from strataweave.sinks.layers import Draft, Layer
from strataweave.sinks.scratch import Scratch
from strataweave.sources.delimited import (
    Feed,
    bad_lines,
    validate_lines,
    summarize_files,
)
from strataweave.sources.deliveries import FILE_KEY, Delivery

MAX_BAD_LINES = 10_000

FILE_LOG = "file_log"
QUARANTINE = "quarantine"


def validate_and_materialize(
    scratch: Scratch,
    lines_df: DataFrame,
    feeds: Sequence[Feed],
    keys: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Split and validate each line once, and materialize the result partitioned by feed for reuse.

    `keys` lists each feed's required columns. `lacks_key` flags valid lines where any is null.
    """
    has_null_key = F.lit(False)
    for feed in feeds:
        for column in (keys or {}).get(feed.name, ()):
            value = feed.text_at(list(feed.columns).index(column))
            has_null_key |= (F.col("feed") == feed.name) & value.isNull()
    is_valid = F.col("is_data") & F.isnull("reason")
    is_loadable = is_valid & ~has_null_key
    result_cols = {
        "lacks_key": is_valid & has_null_key,
        "fields": F.when(is_loadable, F.col("fields")),
        "line": F.when(~is_loadable, F.col("line")),
    }
    return scratch.materialize(
        validate_lines(lines_df, feeds).withColumns(result_cols).drop("rules"), "feed"
    )


def select_valid_rows(validated_df: DataFrame, feed: Feed) -> DataFrame:
    """Select a feed's valid rows from the output of `validate_and_materialize`.

    The result has `line_id` and `file_name`, followed by the feed's typed columns.
    """
    valid_df = validated_df.filter((F.col("feed") == feed.name) & F.isnotnull("fields"))
    return valid_df.select("line_id", "file_name", *feed.typed_values())


def ingest_feeds(
    draft: Draft,
    delivery: Delivery,
    feeds: Sequence[Feed],
    max_bad_lines: int = MAX_BAD_LINES,
    keys: Mapping[str, Sequence[str]] | None = None,
) -> dict[str, DataFrame]:
    """Return each feed's typed rows from accepted files that the layer has not yet processed.

    Invalid lines and lines missing one of their `keys` go to the draft's quarantine table, and each
    file's status goes to its file log. The caller's output is committed atomically with that log,
    so no file is processed twice. The result is empty if there are no new files.
    """
    lines_df = delivery.unseen_lines(draft, FILE_LOG, [feed.name for feed in feeds])
    if lines_df is None:
        return {}
    validated_df = validate_and_materialize(draft.scratch, lines_df, feeds, keys)
    log_df = summarize_files(validated_df).withColumn(
        "accepted", F.col("bad_lines") <= max_bad_lines
    )
    reason = F.when(F.col("lacks_key"), "missing_key").otherwise(F.col("reason"))
    quarantine_df = bad_lines(validated_df.withColumn("reason", reason))
    written_tables = draft.append({FILE_LOG: log_df, QUARANTINE: quarantine_df})
    rejected_files_df = (
        written_tables[FILE_LOG].filter(~F.col("accepted")).select(*FILE_KEY)
    )
    draft.report["refused_files"] = rejected_files_df.count()
    if draft.report["refused_files"]:
        validated_df = lookup_join(validated_df, rejected_files_df, FILE_KEY, "anti")
    return {feed.name: select_valid_rows(validated_df, feed) for feed in feeds}


def stage_feeds(
    layer: Layer,
    delivery: Delivery,
    feeds: Sequence[Feed],
    max_bad_lines: int = MAX_BAD_LINES,
) -> None:
    """Append each feed's new files to the layer's table of the same name, creating it if needed."""

    def create_empty_df(feed: Feed) -> DataFrame:
        column_defs = (
            "line_id long",
            "file_name string",
            *map(" ".join, feed.columns.items()),
        )
        return create_local_df(layer.spark, [], ", ".join(column_defs))

    with layer.draft() as draft:
        ingested_tables = ingest_feeds(draft, delivery, feeds, max_bad_lines)
        missing_feeds = (feed for feed in feeds if feed.name not in layer)
        draft.append(
            ingested_tables
            or {feed.name: create_empty_df(feed) for feed in missing_feeds}
        )
