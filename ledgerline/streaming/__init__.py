"""Structured Streaming versions of the incremental loads."""

from ledgerline.streaming.customers import customer_upsert_query
from ledgerline.streaming.sales import daily_revenue_query, sales_ingest_query

__all__ = ["customer_upsert_query", "daily_revenue_query", "sales_ingest_query"]
