"""Structured Streaming versions of the bucket totals, daily peaks and ingest."""
