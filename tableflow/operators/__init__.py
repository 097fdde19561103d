"""Reusable relational blocks: parent/child counts, keyed upsert, backfill selection, summaries."""
