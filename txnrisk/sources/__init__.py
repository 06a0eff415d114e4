"""Readers and writers: Parquet tables, CSV files and text, JSON bodies, sinks."""
