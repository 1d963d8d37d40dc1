"""Readers and writers: Parquet tables, CSV ingest, JSON and CSV sinks."""
