"""Scanning texts for licenses with ordered signature rules. Built-in functions only.

A text is reduced to its words once. One set intersection finds the keywords among them, and only
the signatures of those keywords are run, so most texts meet no regular expression at all. Matches
that overlap are then resolved by containment and priority. Only the matches are shuffled.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strataweave.llm.columns import let, null_to_empty
from strataweave.llm.execution import repartition_small_input
from strataweave.llm.license_rules import SIGNATURES, Priority, Signature

# How surely a match of each priority means that the text is under that license.
CONFIDENCE = {
    Priority.MENTION: 0.5,
    Priority.NAME: 0.8,
    Priority.WORDING: 0.95,
    Priority.TAG: 1.0,
}

# A word is a run of ASCII letters and digits and of any characters beyond ASCII.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_ROW_KEY = ("doc_id", "fingerprint", "serial")


def _array_literal(values: Sequence[str | int | bool]) -> Column:
    """An array literal, built in one call however long it is."""
    quoted = (
        f'r"{value}"' if isinstance(value, str) else str(value) for value in values
    )
    return F.expr(f"array({', '.join(quoted)})")


def _places(spaced: Column, pattern: Column, number: Column) -> Column:
    """Every word at which the pattern matches, also inside another match, and where that ends.

    Each word of `spaced` has a space on both sides. A match is found by looking ahead from the
    space before it; marking that space gives its position without a search from the start.
    """
    ahead = F.concat(F.lit("(?i) (?=("), pattern, F.lit(") )"))
    marked_words = F.split(F.regexp_replace(spaced, ahead, F.lit(" #")), " ")
    positions = F.transform(
        marked_words, lambda word, at: F.when(word.startswith("#"), at - 1)
    )

    def match(first: Column, text: Column) -> Column:
        last = first + F.size(F.split(text, " ")) - 1
        return F.struct(
            first.alias("first_word"), last.alias("last_word"), number.alias("rule")
        )

    places = F.zip_with(
        F.array_compact(positions), F.regexp_extract_all(spaced, ahead, 1), match
    )
    return F.when(F.regexp_like(spaced, ahead), places).otherwise(F.array())


def _match_signatures(words: Column, signatures: Sequence[Signature]) -> Column:
    """The number of words, and the matches of the signatures whose keywords are among them."""
    keywords = _array_literal([signature.keyword for signature in signatures])
    patterns = _array_literal([signature.pattern for signature in signatures])
    spaced = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))

    def matches(present: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.lit(len(signatures) - 1))
        gated = F.filter(
            numbers, lambda number: F.array_contains(present, keywords[number])
        )

        def run_gated(text: Column) -> Column:
            return F.transform(
                gated, lambda number: _places(text, patterns[number], number)
            )

        return F.when(F.size(present) > 0, F.flatten(let(spaced, run_gated)))

    # Keywords are ASCII, and lower-casing ASCII is quick and the same in every locale.
    plain_words = F.filter(words, lambda word: F.length(word) == F.octet_length(word))
    found = F.array_intersect(
        F.transform(plain_words, F.lower), F.array_distinct(keywords)
    )
    n_words = F.size(words).cast("long")
    return F.struct(n_words.alias("n_words"), let(found, matches).alias("matches"))


def _resolve_overlaps(matches: DataFrame) -> DataFrame:
    """Add `stands`: whether a match is pinned, or neither inside nor outranked by another."""
    first = F.col("first_word")
    last = F.col("last_word")
    priority = F.col("priority")
    of_text = Window.partitionBy(*_ROW_KEY)
    earlier = (Window.unboundedPreceding, -1)
    before = of_text.orderBy(first, last.desc(), priority.desc(), "rule").rowsBetween(
        *earlier
    )
    after = of_text.orderBy(first.desc()).rowsBetween(*earlier)
    outermost = F.col("outermost")

    def is_outranked_at(level: Priority) -> Column:
        is_rival = outermost & (priority > level.value)
        from_before = F.max(F.when(is_rival, last)).over(before) >= first
        from_after = F.min(F.when(is_rival, first)).over(after) <= last
        return (priority == level.value) & (from_before | from_after)

    is_outranked = reduce(or_, map(is_outranked_at, list(Priority)[:-1])).eqNullSafe(
        True
    )
    is_inside = (F.max(last).over(before) >= last).eqNullSafe(True)
    stands = F.col("pinned") | (outermost & ~is_outranked)
    return matches.withColumn("outermost", ~is_inside).withColumn("stands", stands)


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Per row: `doc_id`, `n_words`, its `detections`, their distinct `labels`, and a `score`.

    A detection has a `first_word` and a `last_word`, counted from 0, a `label`, and whether it is
    `pinned`. A match within another is suppressed, and so is one that overlaps a remaining match of
    higher priority. Of equal matches, that of the earlier signature stands. The score is the
    highest `CONFIDENCE` of a detection, or 0 without any.

    Each row is scanned alone and whole, whatever its id and however often it is repeated. A null
    text is empty.
    """
    rule = F.col("rule")
    scanned = repartition_small_input(docs).select(
        "doc_id",
        F.xxhash64("text").alias("fingerprint"),
        F.monotonically_increasing_id().alias("serial"),
        let(
            F.regexp_extract_all(null_to_empty("text"), F.lit(_WORD_PATTERN), 0),
            lambda words: _match_signatures(words, signatures),
        ).alias("scan"),
    )
    # Rows are dealt by content, so that a repeated task sends them where it did before.
    matches = (
        scanned.select(
            *_ROW_KEY, "scan.n_words", F.explode_outer("scan.matches").alias("match")
        )
        .select(*_ROW_KEY, "n_words", "match.*")
        .repartition("doc_id", "fingerprint")
        .withColumn(
            "label", F.get(_array_literal([each.label for each in signatures]), rule)
        )
        .withColumn(
            "priority",
            F.get(_array_literal([int(each.priority) for each in signatures]), rule),
        )
        .withColumn(
            "pinned", F.get(_array_literal([each.pinned for each in signatures]), rule)
        )
    )
    stands = F.col("stands") & rule.isNotNull()
    detection = F.when(stands, F.struct("first_word", "last_word", "label", "pinned"))
    best = F.zeroifnull(F.max(F.when(stands, F.col("priority"))))
    summaries = (
        _resolve_overlaps(matches)
        .groupBy(*_ROW_KEY, "n_words")
        .agg(
            F.sort_array(F.collect_list(detection)).alias("detections"),
            F.sort_array(F.collect_set(detection["label"])).alias("labels"),
            F.lit([0.0, *map(CONFIDENCE.get, Priority)])[best].alias("score"),
        )
    )
    return summaries.drop("fingerprint", "serial")
