"""Structured Streaming versions of the report, deduplication and ingest."""
