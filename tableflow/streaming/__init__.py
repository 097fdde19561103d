"""Restartable Structured Streaming versions of the feed and Q&A jobs."""
