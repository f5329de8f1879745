"""Structured Streaming jobs: medallion stages, running aggregates, alerts and
deduplication, each with its own checkpoint."""
