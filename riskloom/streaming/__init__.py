"""Structured Streaming jobs: incremental scoring and windowed counts of the request log."""
