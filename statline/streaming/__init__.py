"""Structured Streaming: exactly-once ingest of raw feeds and running season totals."""
