"""Reusable DataFrame operators: latest-per-key, ordered sequences, sliding
windows, sketches, spatial joins, deduplication and table upkeep."""
