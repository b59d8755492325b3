"""Structured Streaming versions of the fact load and the running reports."""

from ledgerloom.streaming.facts import (
    fact_ingest,
    fact_upsert,
    running_monthly_revenue,
    running_spending_per_user,
    transaction_stream,
    watermarked_monthly_revenue,
)

__all__ = [
    "fact_ingest",
    "fact_upsert",
    "running_monthly_revenue",
    "running_spending_per_user",
    "transaction_stream",
    "watermarked_monthly_revenue",
]
