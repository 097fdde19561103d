"""Readers and writers: declared-schema tables, CSV/JSON files, landed archives, snapshots."""
