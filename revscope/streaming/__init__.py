"""Structured Streaming versions of the ingest and table-maintenance jobs."""
