"""Strict type validation for string columns.

Spark casts accept whitespace, exponents and partial dates. Ingestion must reject these, or a
misaligned field could go undetected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted string format for each type. Up to 18 digits always fit in 64 bits.
TYPE_PATTERNS = {
    "bigint": r"\A-?[0-9]{1,18}\z",
    "double": r"\A-?[0-9]{1,18}(?:\.[0-9]+)?\z",
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}
_PADDED_INTEGER = r"\A *[+-]?[0-9]{1,18} *\z"


def matches_type(text: Column, type_name: str) -> Column:
    """Check whether the raw text is a valid 'bigint', 'double' or 'date'. Nulls propagate."""
    well_formed = text.rlike(TYPE_PATTERNS[type_name])
    if type_name == "date":
        return F.when(well_formed, text.try_cast("date").isNotNull()).otherwise(
            well_formed
        )
    return well_formed


def integer_or_null(text: Column) -> Column:
    """Parse an integer, allowing a sign and surrounding spaces. Return null if invalid."""
    return F.when(text.rlike(_PADDED_INTEGER), text.try_cast("bigint"))
