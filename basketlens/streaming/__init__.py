"""Structured Streaming versions of the cleaning and customer jobs."""
