"""Incremental jobs over append-only feeds (Structured Streaming)."""
