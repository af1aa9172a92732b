"""Structured Streaming jobs: running aggregates, deduplication, watermarks and the delta drop folder."""
