"""Structured Streaming jobs that incrementally ingest new files from source tables.

Each job processes all new files and then stops, so it can run on any schedule. Checkpoints are
stored next to the output, and rows are written exactly once across restarts.
"""

from strataweave.streaming.credits import stream_credit_ingest
from strataweave.streaming.reviews import (
    stream_monthly_app_reviews,
    stream_review_documents,
)

__all__ = [
    "stream_credit_ingest",
    "stream_monthly_app_reviews",
    "stream_review_documents",
]
