"""Set-based replay of an ordered document change feed.

Whether a change is applied depends only on whether its document exists. A document always exists
after an insert, never exists after a remove, and a replace does not affect its existence. Each
change can therefore be classified from the latest preceding insert or remove, without processing
the feed sequentially.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataweave.operators.joins import lookup_join
from strataweave.operators.ranking import latest_per_key
from strataweave.operators.sequences import with_previous_value

OPERATIONS = ("insert", "replace", "remove")
OUTCOMES = ("applied", "refused", "without_effect")


def classify_changes(
    documents: DataFrame, changes: DataFrame, key: str, sequence_col: str
) -> DataFrame:
    """Add an `outcome` column to `changes`, whose `op` column must be one of OPERATIONS.

    Inserting an existing document is 'refused', replacing or removing a missing one is
    'without_effect', and everything else is 'applied'.
    """
    is_insert = F.col("op") == "insert"
    exists_after = F.when(F.col("op") != "replace", is_insert)
    existing_keys = documents.select(key, F.lit(True).alias("_stored"))
    flagged_df = lookup_join(changes, existing_keys, key, "left")
    with_state_df = with_previous_value(
        flagged_df, key, sequence_col, "_left_present", exists_after
    )
    exists_before = F.coalesce("_left_present", "_stored", F.lit(False))
    outcome = (
        F.when(is_insert & exists_before, "refused")
        .when(~is_insert & ~exists_before, "without_effect")
        .otherwise("applied")
    )
    return with_state_df.select(*changes.columns, outcome.alias("outcome"))


def apply_classified_changes(
    documents: DataFrame, classified_df: DataFrame, key: str, sequence_col: str
) -> DataFrame:
    """Merge the 'applied' changes into `documents`. A change overwrites the entire document."""
    latest_changes = latest_per_key(
        classified_df.filter(F.col("outcome") == "applied"), key, sequence_col
    )
    upserts = latest_changes.filter(F.col("op") != "remove").to(
        documents.schema.toNullable()
    )
    return upserts.unionByName(documents.join(latest_changes, key, "anti"))
