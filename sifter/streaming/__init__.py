"""Structured Streaming jobs: continuous ingest, incremental statistics and
live training-log analysis, each with a durable checkpoint and an
idempotent, batch-addressed sink."""
