"""Reusable DataFrame operators: summaries, metrics, profiling, attribution."""
