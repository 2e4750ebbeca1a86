"""Strict JSON parsing for string columns.

`from_json` coerces numbers to strings and ignores trailing content after the first value, so the
input is validated against the JSON grammar first. All regex quantifiers are possessive, so matching
takes linear time and constant stack space regardless of input length.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_WHITESPACE = r"[ \t\n\r]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_TEXT_MEMBER = f"{_STRING}{_WHITESPACE}:{_WHITESPACE}(?:{_STRING}|null)"


def _container_pattern(opening: str, item: str, closing: str) -> str:
    items = f"(?:{item}{_WHITESPACE}(?:,{_WHITESPACE}{item}{_WHITESPACE})*+)?+"
    return rf"\A{_WHITESPACE}{opening}{_WHITESPACE}{items}{closing}{_WHITESPACE}\z"


def parse_string_array(text: Column) -> Column:
    """Parse a JSON array of strings. Return null for any other input."""
    return F.when(
        text.rlike(_container_pattern(r"\[", _STRING, r"\]")),
        F.from_json(text, "array<string>"),
    )


def parse_string_object(text: Column, fields: Sequence[str]) -> Column:
    """Parse `fields` from a JSON object of string or null values. Return null for other input."""
    schema = StructType([StructField(name, StringType()) for name in fields])
    return F.when(
        text.rlike(_container_pattern(r"\{", _TEXT_MEMBER, r"\}")),
        F.from_json(text, schema),
    )
