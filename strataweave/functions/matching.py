"""Null-safe predicates on document fields.

Unlike SQL predicates, these always return true or false, so they are safe to negate and combine
with `~`, `&` and `|`. A missing field is null and compares unequal to every non-null value.
"""

import operator
import re
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

# A top-level field name, or a Column for a nested field such as `plan["price"]`.
Field = str | Column


def _value(field: Field) -> Column:
    return F.col(field) if isinstance(field, str) else field


def has_field(*fields: Field) -> Column:
    """Check that all fields are non-null. Empty values count as present."""
    return reduce(operator.and_, map(F.isnotnull, fields))


def equals(field: Field, value: Any) -> Column:
    """Check null-safe equality on the entire field. `None` matches a missing field."""
    return _value(field).eqNullSafe(value)


def not_equals(field: Field, value: Any) -> Column:
    """Check null-safe inequality. A missing field differs from every value except `None`."""
    return ~equals(field, value)


def matches(field: Field, pattern: str) -> Column:
    """Check whether the regex matches anywhere in the field."""
    return has_field(field) & _value(field).rlike(pattern)


def contains_text(field: Field, substring: str) -> Column:
    """Check whether the field contains the substring."""
    return has_field(field) & _value(field).contains(substring)


def matches_any(field: Field, *choices: Any) -> Column:
    """Check whether the field equals any literal or contains a match for any compiled regex.

    Spark evaluates the patterns, so flags must be written inline, as in `(?i)`.
    """
    literals = [choice for choice in choices if not isinstance(choice, re.Pattern)]
    regex_matches = [
        matches(field, c.pattern) for c in choices if isinstance(c, re.Pattern)
    ]
    return reduce(
        operator.or_, regex_matches, has_field(field) & _value(field).isin(literals)
    )


def contains_any(field: Field, *values: Any) -> Column:
    """Check whether the array field contains any of the values."""
    return F.coalesce(F.arrays_overlap(field, F.lit(list(values))), F.lit(False))


def _is_number(field: Field) -> Column:
    # Spark orders NaN above every number, which would let it pass any lower bound.
    return has_field(field) & ~F.isnan(field)


def greater_than(field: Field, bound: float) -> Column:
    """Check whether the field is a number greater than `bound`."""
    return _is_number(field) & (_value(field) > bound)


def at_least(field: Field, bound: float) -> Column:
    """Check whether the field is a number greater than or equal to `bound`."""
    return _is_number(field) & (_value(field) >= bound)


def less_than(field: Field, bound: float) -> Column:
    """Check whether the field is a number less than `bound`."""
    return _is_number(field) & (_value(field) < bound)
