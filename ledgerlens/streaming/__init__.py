"""Structured Streaming versions of the summaries, features, ranking and CSV ingest."""
