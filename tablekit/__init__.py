"""tablekit: batch and streaming data jobs on Spark DataFrames.

The package turns raw landing files and exported tables (bike trips, rides,
drive telemetry, retail load files, weather readings, directory listings) into
checked tables and reports. Every job is a composition of DataFrame operators,
so Spark's optimizer plans the scans, shuffles and joins.

Layout:
    functions/  column expressions (parsing, cleaning, keys)
    operators/  DataFrame -> DataFrame operators (aggregates, ranks, dedup)
    sources/    readers for CSV, JSON, gzip, ZIP and HTML inputs
    sinks/      writers that publish reports and land files
    quality/    key, type, check and reference rules; expectations
    plans/      the named jobs, each taking (spark, data_dir)
    streaming/  Structured Streaming jobs with checkpointed progress
"""

__version__ = "0.1.0"
