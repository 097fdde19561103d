"""Batch jobs and reports; functions named after a report take ``(spark, tables_dir)``."""
