"""Normalize wide tables with list columns into narrow tables with one item per row."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strataweave.functions.json_text import parse_string_array
from strataweave.functions.text import lower_text, split_list, strip_chars


def with_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    With a plain `withColumn`, Spark inlines the expression into every downstream filter that uses
    it. A single-element explode prevents this, as those filters cannot be pushed below a generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


@dataclass(frozen=True)
class ListSplit:
    """Defines how a delimited list column is split into rows.

    The characters in `strip` are removed first. Empty and duplicate items are kept, and a null list
    yields one null item, so a list with n separators always yields n + 1 rows and no key is lost.
    """

    keys: Sequence[str]
    column: str
    separator: str = ","
    strip: str = ""
    lower: bool = False
    trim: bool = False

    @property
    def text_schema(self) -> StructType:
        """The declared output schema: the key columns and the item column, all as strings."""
        return StructType(
            [StructField(name, StringType()) for name in (*self.keys, self.column)]
        )

    def items(self) -> Column:
        """Parse the delimited list into an array of items."""
        text = strip_chars(self.column, self.strip)
        items = split_list(lower_text(text) if self.lower else text, self.separator)
        return F.transform(items, lambda item: F.trim(item)) if self.trim else items

    def row_count(self) -> Column:
        """Return the number of output rows that each input row produces."""
        return F.coalesce(
            F.array_size(split_list(self.column, self.separator)), F.lit(1)
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Explode the list into one row per item, keeping the column name. Requires no shuffle."""
        return df.select(*self.keys, F.explode_outer(self.items()).alias(self.column))


def explode_json_list(
    df: DataFrame, keys: Sequence[str], json_col: str, item_col: str
) -> DataFrame:
    """Explode a JSON string array into rows of the keys, 1-based `position`, item and `status`.

    Exploded items have status 'ok'. An input row without items produces a single row with status
    'missing', 'empty' or 'invalid'.
    """
    status = (
        F.when(F.isnull(json_col), "missing")
        .when(F.isnull("_items"), "invalid")
        .when(F.size("_items") == 0, "empty")
        .otherwise("ok")
    )
    return (
        df.withColumn("_items", parse_string_array(F.col(json_col)))
        .select(*keys, "_items", status.alias("status"))
        .select(*keys, "status", F.posexplode_outer("_items").alias("_index", item_col))
        .select(*keys, (F.col("_index") + 1).alias("position"), item_col, "status")
    )
