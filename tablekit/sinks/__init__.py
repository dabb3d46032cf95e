"""Sinks: single-file reports, Parquet datasets and file landing."""
