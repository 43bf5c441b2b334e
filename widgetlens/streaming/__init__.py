"""Structured Streaming jobs: event ingest and incrementally maintained tables."""
