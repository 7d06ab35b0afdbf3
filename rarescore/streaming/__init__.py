"""Structured Streaming versions of the scoring and merging jobs."""
