"""Incremental ingest with Structured Streaming."""

from strata.streaming.sales_ingest import SalesIngest

__all__ = ["SalesIngest"]
