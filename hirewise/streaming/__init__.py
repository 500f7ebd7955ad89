"""Structured Streaming jobs: landing streams and the incremental quarterly report."""
