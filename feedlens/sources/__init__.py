"""Readers and writers: Parquet tables, CSV exports, stored documents."""
