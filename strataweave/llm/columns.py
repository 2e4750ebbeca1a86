"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def sanitize_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with "" and invalid UTF-8 with U+FFFD."""
    text = F.make_valid_utf8(null_to_empty("text")).alias("text")
    return docs.select(F.col("doc_id").cast("long"), text)


def split_words(text: Column) -> Column:
    """Split text into an array of words, preserving their order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    A named column does not guarantee this: Catalyst may inline its expression into a filter or
    a lambda, where it would be evaluated once per array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)
