"""Structured Streaming jobs: exactly-once ingest and live meters."""
