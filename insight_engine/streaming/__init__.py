"""Structured Streaming jobs: exactly-once ingestion, upserts and continuously updated figures."""
