"""Column functions for cleaning, splitting and concatenating strings."""

import re
import unicodedata
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps accented lowercase Latin letters to their ASCII base letters.
_ASCII_FOLDING_MAP = {
    chr(code_point): named.group(1).lower()
    for code_point in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00))
    if (
        named := re.match(
            r"LATIN SMALL LETTER (\w) WITH ", unicodedata.name(chr(code_point), "")
        )
    )
}


def _is_ascii(text: Column | str) -> Column:
    return F.octet_length(text) == F.length(text)


def lower_text(text: Column | str) -> Column:
    """Convert text to lowercase using locale-independent Unicode rules.

    Plain `lower` uses the JVM locale for non-ASCII text; the root collation does not.
    """
    unicode_lower = F.lower(F.collate(text, "UNICODE")).cast("string")
    return F.when(_is_ascii(text), F.lower(text)).otherwise(unicode_lower)


def strip_chars(text: Column | str, characters: str) -> Column | str:
    """Remove all occurrences of the given characters."""
    return reduce(
        lambda acc, character: F.replace(acc, F.lit(character)), characters, text
    )


def split_list(text: Column | str, separator: str = ",") -> Column:
    """Split a delimited string into an array.

    Whitespace and empty elements are preserved. Returns null for null input.
    """
    return F.split(text, re.escape(separator))


def composite_key(*parts: Column | str) -> Column:
    """Build a composite key by concatenating the parts with underscores and removing all spaces.

    Returns null if any part is null.
    """
    concatenated = reduce(lambda acc, part: F.concat(acc, F.lit("_"), part), parts)
    return F.replace(concatenated, F.lit(" "))


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and remove accents, whitespace and punctuation.

    Returns null if the result is empty.
    """
    unaccented = F.translate(
        lower_text(name),
        "".join(_ASCII_FOLDING_MAP),
        "".join(_ASCII_FOLDING_MAP.values()),
    )
    # Combining marks represent vowels in many scripts, so only remove those in the
    # Combining Diacritical Marks block (Latin accents).
    strip_pattern = r"[^\p{L}\p{M}\p{N}]|\p{InCombiningDiacriticalMarks}"
    fast_path = F.when(
        _is_ascii(name), F.regexp_replace(F.lower(name), "[^a-z0-9]+", "")
    )
    return F.nullif(
        fast_path.otherwise(F.regexp_replace(unaccented, strip_pattern, "")), F.lit("")
    )
