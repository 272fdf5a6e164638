"""Structured Streaming jobs: message ingest, spooled logs and running aggregates."""
