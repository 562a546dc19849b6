"""Schemas, table reading, CSV ingestion and the persisted warehouse."""
