"""Rule-based quality filtering that compiles a table of thresholds into a single projection.

All rules are built-in expressions over a single row's text, so they need no shuffles, joins or
Python UDFs.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataweave.llm.columns import WORD_PATTERN, let, null_to_empty, split_words
from strataweave.llm.execution import repartition_small_input


class Threshold(NamedTuple):
    """Inclusive bounds that a quality metric must satisfy. None means unbounded."""

    measure: str
    least: float | None = None
    most: float | None = None


# Maps each ratio to its (numerator, denominator) counts. A ratio is 0 if its denominator is 0.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "letter_word_ratio": ("n_letter_words", "n_words"),
    "upper_word_ratio": ("n_upper_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}

# Rules for web prose, adapted from Rae et al., "Scaling language models" (2021).
PROSE_THRESHOLDS = (
    Threshold("n_words", least=50),
    Threshold("mean_word_length", least=3, most=12),
    Threshold("symbol_ratio", most=0.1),
    Threshold("stop_word_ratio", least=0.02),
    Threshold("letter_word_ratio", least=0.8),
    Threshold("upper_word_ratio", most=0.5),
    Threshold("repeat_word_ratio", most=0.5),
    Threshold("dup_line_ratio", most=0.5),
    Threshold("bullet_line_ratio", most=0.9),
    Threshold("ellipsis_line_ratio", most=0.3),
)

# Common English, German, French and Spanish stop words.
STOP_WORDS = tuple("""
    the of and to a in is that it for was on with as be by this are at from have not or
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch
    de la le et les en un du une que pour est dans qui par au sur pas avec
    el y los se las del por con no una su para al es lo
    """.split())


def _count_matching(items: Column, pattern: str) -> Column:
    return F.size(F.filter(items, lambda item: item.rlike(pattern)))


def _count_words(text: Column, pattern: str) -> Column:
    """Count words that fully match the pattern. One scan of the text is cheaper than one per word."""
    return F.regexp_count(F.concat(F.lit(" "), text), F.lit(rf"\s{pattern}(?!\S)"))


def _filter_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort by that key first."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            prev_item = F.get(sorted_items, i - 1)
            next_item = F.get(sorted_items, i + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), keep_duplicates)


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Trigrams are first sorted as longs, with a hash in the high bits and the position in the low
    bits. Only those with a duplicate hash are then compared as text.
    """

    def encode_trigram(word: Column, i: Column) -> Column:
        return F.shiftleft(F.xxhash64(word, words[i + 1], words[i + 2]), 32).bitwiseOR(
            i
        )

    def decode_trigram(encoded: Column) -> Column:
        i = encoded.bitwiseAND(0xFFFFFFFF).cast("int")
        trigram = F.concat_ws(" ", words[i], words[i + 1], words[i + 2])
        return F.struct(trigram.alias("text"), i.alias("at"))

    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    candidates = _filter_duplicates(
        F.transform(first_words, encode_trigram), lambda x: F.shiftright(x, 32)
    )
    starts = _filter_duplicates(
        F.transform(candidates, decode_trigram), lambda trigram: trigram["text"]
    )["at"]
    positions = F.transform(starts, lambda i: F.array(i, i + 1, i + 2))
    return F.size(F.array_distinct(F.flatten(positions)))


def _compute_text_stats(text: Column, stop_words: Sequence[str]) -> Column:
    """Return a struct of the word, character and line counts used by the quality rules."""
    stop_word_variants = sorted(
        {
            case_fn(word)
            for word in stop_words
            for case_fn in (str, str.title, str.upper)
        }
    )

    def compute_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_trigram_words(words),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_letter_words": F.size(words) - _count_words(text, r"[^\s\p{L}]++"),
            "n_upper_words": _count_words(text, r"[^\s\p{L}]*+\p{Lu}{2}[^\s\p{Ll}]*+"),
            "n_lines": F.size(lines),
            "n_bullet_lines": _count_matching(lines, r"^\s*+[-*•‣◦▪]"),
            "n_ellipsis_lines": _count_matching(lines, r"(?:\.\.\.|…)\s*+$"),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        split_words(text),
        lambda words: let(nonblank_lines, lambda lines: compute_counts(words, lines)),
    )


def _violates_threshold(counts: Column, rule: Threshold) -> Column:
    if rule.measure in RATIOS:
        numerator, denominator = RATIOS[rule.measure]
        value = counts[numerator] / F.greatest(counts[denominator], F.lit(1))
    else:
        value = counts[rule.measure]
    return (value < F.lit(rule.least)) | (value > F.lit(rule.most))


def assess_text(
    text_col: str = "text",
    thresholds: Sequence[Threshold] = PROSE_THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> Column:
    """Return a struct of text counts plus `failed_rules`, the names of out-of-range metrics.

    A threshold may reference any count or any key of `RATIOS`. Lines without words are ignored.
    """

    def add_failed_rules(counts: Column) -> Column:
        failures = [
            F.when(_violates_threshold(counts, rule), rule.measure)
            for rule in thresholds
        ]
        failed_rules = F.filter(
            F.array(*failures).cast("array<string>"), lambda name: name.isNotNull()
        )
        return counts.withField("failed_rules", failed_rules)

    return let(
        _compute_text_stats(null_to_empty(text_col), stop_words), add_failed_rules
    )


def assess_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = PROSE_THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return `doc_id`, the `assess_text` fields and `kept` (true if no rule failed) for each row.

    Each row is evaluated independently and in full, regardless of its id or any duplicates. Null
    text is treated as empty, so all its counts and ratios are 0.
    """
    assessment = assess_text("text", thresholds, stop_words).alias("found")
    assessed = (
        repartition_small_input(docs)
        .select("doc_id", assessment)
        .select("doc_id", "found.*")
    )
    return assessed.withColumn("kept", F.size("failed_rules") == 0)


def filter_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = PROSE_THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass `assess_quality`, preserving all input columns."""
    return docs.filter(
        F.size(assess_text("text", thresholds, stop_words)["failed_rules"]) == 0
    )
