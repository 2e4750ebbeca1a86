"""Parse and validate the lines of TSV and CSV files.

Spark's CSV reader cannot distinguish empty fields from nulls, treats short lines as corrupt and
silently repairs malformed quotes. Here every line is either valid or has a rejection reason.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataweave.functions.typed_text import TYPE_PATTERNS, matches_type
from strataweave.operators.normalize import with_computed_once
from strataweave.sources.deliveries import FILE_KEY, LINE_COLUMNS, last_line_id
from strataweave.sources.tables import parse_column_types

NULL_MARKER = r"\N"

# A CSV field is either fully quoted, with inner quotes doubled, or has no quotes or commas.
# Possessive quantifiers prevent a stack overflow on very long lines.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CSV_LINE_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"


class Dialect(Enum):
    """TAB has no quoting, uses a null marker and allows short lines. COMMA is strict CSV."""

    TAB = "tab"
    COMMA = "comma"

    def fields(self, line: Column) -> Column:
        """Split a line into raw fields. Return null if its quoting is malformed."""
        if self is Dialect.TAB:
            return F.split(line, r"\t")
        csv_fields = F.regexp_extract_all(
            F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),")
        )
        return F.when(~line.contains('"'), F.split(line, ",")).when(
            line.rlike(_CSV_LINE_PATTERN), csv_fields
        )

    def text(self, field: Column) -> Column:
        """Decode a raw field into its string value or null."""
        if self is Dialect.TAB:
            return F.nullif(field, F.lit(NULL_MARKER))
        unquoted = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.nullif(
            F.when(field.startswith('"'), unquoted).otherwise(field), F.lit("")
        )


@dataclass(frozen=True)
class Feed:
    """A type of delimited file with a header. Fields map to the `schema` columns by position.

    The schema lists `name type` pairs, where a type is string, bigint, double or date.
    """

    name: str
    dialect: Dialect
    schema: str = ""

    @property
    def columns(self) -> dict[str, str]:
        """Column names mapped to their types, in schema order."""
        return parse_column_types(self.schema)

    def text_at(self, index: int) -> Column:
        """Return the decoded field at `index`, or null if the line has too few fields."""
        return self.dialect.text(F.get("fields", index))

    def typed_fields(self) -> dict[int, str]:
        """Return the types of the non-string fields, keyed by index."""
        return {
            index: dtype
            for index, dtype in enumerate(self.columns.values())
            if dtype != "string"
        }

    def typed_values(self) -> list[Column]:
        """Return the fields of a valid line, cast and aliased to match the schema."""
        columns = enumerate(self.columns.items())
        return [
            self.text_at(index).try_cast(dtype).alias(name)
            for index, (name, dtype) in columns
        ]

    def is_good(self) -> Column:
        """Check that a line has a valid field count and each non-null field matches its type."""
        num_fields = F.array_size("fields")
        num_columns = len(self.columns)
        is_valid = (
            num_fields <= num_columns
            if self.dialect is Dialect.TAB
            else num_fields == num_columns
        )
        for index, dtype in self.typed_fields().items():
            is_valid &= F.coalesce(
                matches_type(self.text_at(index), dtype), F.lit(True)
            )
        return is_valid


def _line_validation_rules(feeds: Sequence[Feed]) -> Column:
    """Look up each line's rules: max (`width`) and min (`fewest`) field count and `typed` fields.

    Encoding the rules as data keeps the generated code small. One branch per feed and field would
    make it too large for the JVM to compile.
    """
    rules = {
        feed.name: {
            "width": len(feed.columns),
            "fewest": 0 if feed.dialect is Dialect.TAB else len(feed.columns),
            "typed": [
                {"index": i, "kind": dtype} for i, dtype in feed.typed_fields().items()
            ],
        }
        for feed in feeds
    }
    rule_schema = "struct<width: int, fewest: int, typed: array<struct<index: int, kind: string>>>"
    return F.from_json(F.lit(json.dumps(rules)), f"map<string, {rule_schema}>")[
        F.col("feed")
    ]


def select_by_dialect(
    feeds: Sequence[Feed], build_expr: Callable[[Dialect], Column]
) -> Column:
    """For each line, select the expression built for its feed's dialect."""
    feed_names: dict[Dialect, list[str]] = {}
    for feed in feeds:
        feed_names.setdefault(feed.dialect, []).append(feed.name)
    return F.coalesce(
        *(
            F.when(F.col("feed").isin(feed_names[dialect]), build_expr(dialect))
            for dialect in feed_names
        )
    )


def is_data_line() -> Column:
    """Return a predicate that excludes headers and empty lines."""
    return F.expr("line_no > 1 AND line != ''")


def filter_lines_by_feed(lines_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return the lines that belong to the given feeds."""
    return lines_df.filter(F.col("feed").isin([feed.name for feed in feeds]))


def split_lines(lines_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Filter to the given feeds and split each line into a raw `fields` array."""
    fields = select_by_dialect(feeds, lambda dialect: dialect.fields(F.col("line")))
    return with_computed_once(filter_lines_by_feed(lines_df, feeds), "fields", fields)


def validate_lines(lines_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Validate the lines of the given feeds in a single pass.

    An invalid line gets the first applicable `reason`: 'quoting', 'field_count', or 'bad_value'
    with the field position in `bad_field`. `is_short` flags valid lines that lack trailing fields.
    """

    def is_malformed(rule: Column) -> Column:
        field = F.get("fields", rule["index"])
        text = select_by_dialect(feeds, lambda dialect: dialect.text(field))
        checks = (
            F.when(rule["kind"] == dtype, matches_type(text, dtype))
            for dtype in TYPE_PATTERNS
        )
        return ~F.coalesce(*checks)

    num_fields = F.array_size("fields")
    first_malformed_position = (
        F.get(F.filter("rules.typed", is_malformed), 0)["index"] + 1
    )
    reason = (
        F.when(~F.col("is_data"), None)
        .when(F.isnull("fields"), "quoting")
        .when(
            ~num_fields.between(F.col("rules.fewest"), F.col("rules.width")),
            "field_count",
        )
        .when(F.isnotnull("bad_field"), "bad_value")
    )
    result_cols = {
        "bad_field": F.when(F.col("reason") == "bad_value", F.col("bad_field")),
        "is_short": F.col("is_data")
        & F.isnull("reason")
        & (num_fields < F.col("rules.width")),
    }
    return (
        split_lines(lines_df, feeds)
        .withColumn("rules", _line_validation_rules(feeds))
        .withColumns({"is_data": is_data_line(), "bad_field": first_malformed_position})
        .withColumn("reason", reason)
        .withColumns(result_cols)
    )


def bad_lines(validated_df: DataFrame) -> DataFrame:
    """Return the rejected lines unchanged, with their `reason` and `bad_field`."""
    return validated_df.filter(F.isnotnull("reason")).select(
        *LINE_COLUMNS, "reason", "bad_field"
    )


def summarize_files(validated_df: DataFrame) -> DataFrame:
    """Return each file's `data_lines`, `bad_lines` and `short_lines` counts and last line ID."""
    return validated_df.groupBy(*FILE_KEY).agg(
        F.count_if("is_data").alias("data_lines"),
        F.count("reason").alias("bad_lines"),
        F.count_if("is_short").alias("short_lines"),
        last_line_id(),
    )


def parse_valid_rows(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's valid lines into typed rows, with `line_id` and `file_name` first."""
    split_df = split_lines(lines_df.filter(is_data_line()), [feed])
    return split_df.filter(feed.is_good()).select(
        "line_id", "file_name", *feed.typed_values()
    )
