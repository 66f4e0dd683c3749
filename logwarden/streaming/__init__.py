"""Structured Streaming versions of the request and summary jobs."""
