"""Cross-dataset quality checks: profile key columns and report malformed lines in a delivery."""

from strataweave.plans.profiling.keys import (
    approx_frequent_keys,
    approx_key_cardinality,
)
from strataweave.plans.profiling.lines import quarantine_bad_lines

__all__ = [
    "approx_frequent_keys",
    "approx_key_cardinality",
    "quarantine_bad_lines",
]
