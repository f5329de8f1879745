"""Preparation of text corpora for training language models: deduplication,
filtering, scoring, tokenising, mixing and sharding of document tables."""
