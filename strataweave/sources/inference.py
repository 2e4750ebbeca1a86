"""Infer the schemas of delimited files from a full scan of their lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataweave.functions.typed_text import matches_type
from strataweave.sources.delimited import (
    Dialect,
    Feed,
    is_data_line,
    select_by_dialect,
    split_lines,
)
from strataweave.sources.deliveries import FILE_KEY

# Ordered from narrowest to widest: each type accepts every value of the preceding types.
_WIDENING_TYPES = ["bigint", "double", "string"]


def column_name(header_field: Column | str) -> Column:
    """Sanitize a header by replacing anything but ASCII letters and digits with underscores."""
    return F.regexp_replace(header_field, "[^A-Za-z0-9_]", "_")


def _explode_fields(lines_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return one row per field with its file, `index`, `text` and line's field count (`width`)."""
    return (
        lines_df.select(*FILE_KEY, F.size("fields").alias("width"), "fields")
        .select(*FILE_KEY, "width", F.posexplode("fields").alias("index", "field"))
        .withColumn(
            "text",
            select_by_dialect(feeds, lambda dialect: dialect.text(F.col("field"))),
        )
    )


def infer_schemas(lines_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return `position`, `column_name`, `inferred_type` and `non_null` per file and header field.

    Only the dialect of each feed is used. Lines with malformed quoting or more fields than the
    header are ignored. A file without a complete header produces no rows.
    """

    def has_name(field: Column) -> Column:
        return select_by_dialect(feeds, lambda dialect: dialect.text(field)).isNotNull()

    first_line = F.min_by("line", "line_id").alias("line")
    first_lines_df = lines_df.filter("line_no = 1").groupBy(*FILE_KEY).agg(first_line)
    first_lines_df = split_lines(first_lines_df.filter("line != ''"), feeds)
    headers_df = _explode_fields(
        first_lines_df.filter(F.forall("fields", has_name)), feeds
    ).select(
        *FILE_KEY,
        "index",
        F.col("width").alias("columns"),
        column_name("text").alias("column_name"),
    )

    # Pre-aggregate by field count so the header joins a few rows per file instead of every line.
    text = F.col("text")
    type_rank = (
        F.when(matches_type(text, "bigint"), 0)
        .when(matches_type(text, "double"), 1)
        .otherwise(2)
    )
    field_stats_df = (
        _explode_fields(split_lines(lines_df.filter(is_data_line()), feeds), feeds)
        .filter(text.isNotNull())
        .groupBy(*FILE_KEY, "index", "width")
        .agg(F.max(type_rank).alias("breadth"), F.count("*").alias("cells"))
    )

    fits_header = F.col("width") <= F.col("columns")
    widest_type = F.get(
        F.lit(_WIDENING_TYPES), F.max(F.when(fits_header, F.col("breadth")))
    )
    return (
        headers_df.join(field_stats_df, [*FILE_KEY, "index"], "left")
        .groupBy(*FILE_KEY, (F.col("index") + 1).alias("position"), "column_name")
        .agg(
            F.coalesce(widest_type, F.lit("string")).alias("inferred_type"),
            F.zeroifnull(F.sum(F.when(fits_header, F.col("cells")))).alias("non_null"),
        )
    )


def infer_feed(lines_df: DataFrame, name: str, dialect: Dialect) -> Feed:
    """Infer a feed using its first file's column names and the widest types across all its files.

    Duplicate or reserved column names are suffixed with their position.
    """
    type_rank = F.array_position(F.lit(_WIDENING_TYPES), F.col("inferred_type"))
    widest_type = F.max_by("inferred_type", F.when(F.col("non_null") > 0, type_rank))
    schemas_df = infer_schemas(lines_df, [Feed(name, dialect)])
    merged_df = schemas_df.groupBy("position").agg(
        F.min_by("column_name", "file_name"), widest_type
    )
    used_names = {"line_id", "file_name"}
    column_defs = []
    for position, column, dtype in sorted(merged_df.collect()):
        while not column or column.lower() in used_names:
            column = f"{column}_{position}"
        used_names.add(column.lower())
        column_defs.append(f"{column} {dtype or 'string'}")
    return Feed(name, dialect, ",".join(column_defs))
