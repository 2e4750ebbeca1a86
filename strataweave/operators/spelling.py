"""Find strings that are a single edit apart, without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataweave.operators.sizes import fits_broadcast
from strataweave.sinks.scratch import Scratch


def _delete_char_at(text_col: str, pos_col: str) -> Column:
    """Delete the character at the 1-based position in `pos_col`; 0 leaves the string unchanged."""
    return F.when(F.col(pos_col) == 0, F.col(text_col)).otherwise(
        F.overlay(text_col, F.lit(""), pos_col, F.lit(1))
    )


def _generate_deletion_variants(
    df: DataFrame, text_col: str, pos_col: str
) -> DataFrame:
    """Return one row per distinct string and deletion position, with the variant's hash."""
    positions = F.explode(F.sequence(F.lit(0), F.length(text_col))).alias(pos_col)
    positions_df = df.select(text_col).distinct().select(text_col, positions)
    return positions_df.withColumn(
        "variant", F.xxhash64(_delete_char_at(text_col, pos_col))
    )


def find_single_edit_pairs(
    left_df: DataFrame,
    left_col: str,
    right_df: DataFrame,
    right_col: str,
    scratch: Scratch,
) -> DataFrame:
    """Return distinct string pairs one insertion, deletion, substitution or transposition apart.

    Such strings are equal after deleting at most one character from each, so an equi-join on their
    deletion variants finds them. The number of distinct strings sharing a variant is bounded by its
    length times the alphabet size, regardless of row count. `left_df` should be the smaller side.
    """
    # Spark's size estimates ignore explode, so materialize the variants before any broadcast.
    left_variants_df = scratch.materialize(
        _generate_deletion_variants(left_df, left_col, "left_cut")
    )
    left_variants_df = left_variants_df.hint(
        "broadcast" if fits_broadcast(left_variants_df) else "merge"
    )
    candidates_df = left_variants_df.join(
        _generate_deletion_variants(right_df, right_col, "right_cut"), "variant"
    )
    left_pos = F.col("left_cut")
    right_pos = F.col("right_cut")
    is_insertion_or_deletion = (left_pos == 0) | (right_pos == 0)
    is_substitution = left_pos == right_pos
    is_transposition = (F.abs(left_pos - right_pos) == 1) & (
        F.substring(left_col, left_pos, 1) == F.substring(right_col, right_pos, 1)
    )
    return (
        candidates_df.filter(
            is_insertion_or_deletion | is_substitution | is_transposition
        )
        .filter(F.col(left_col) != F.col(right_col))
        .filter(
            _delete_char_at(left_col, "left_cut")
            == _delete_char_at(right_col, "right_cut")
        )
        .select(left_col, right_col)
        .distinct()
    )
