"""Structured Streaming jobs that ingest extract and delivery files as they arrive."""
