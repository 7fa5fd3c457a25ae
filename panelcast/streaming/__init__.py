"""Structured Streaming versions of the extract ingest jobs."""
