"""Structured Streaming jobs: ingest, running aggregates, keyed dedupe."""
