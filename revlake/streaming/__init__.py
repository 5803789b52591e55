"""Structured Streaming jobs: continuous ingest, snapshot, change feed and hourly counts."""
