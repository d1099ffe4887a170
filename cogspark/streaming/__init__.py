"""Structured Streaming versions of the scoring and report jobs."""
