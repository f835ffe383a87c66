"""Structured Streaming jobs over the history and schedule topics."""
