"""Structured Streaming jobs that keep warehouse tables current as files arrive."""

from spendlake.streaming.alerts import raise_spend_alerts
from spendlake.streaming.ingest import dedupe_charges, ingest_exports
from spendlake.streaming.runner import Pace
from spendlake.streaming.summaries import track_latest_invoices, track_service_months

__all__ = [
    "Pace",
    "dedupe_charges",
    "ingest_exports",
    "raise_spend_alerts",
    "track_latest_invoices",
    "track_service_months",
]
