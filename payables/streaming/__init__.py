"""Structured Streaming jobs that keep payables aggregates current."""
