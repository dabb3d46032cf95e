"""Drive-telemetry enrichment and reliability reports.

The telemetry table is wide (179 columns) and most jobs need two or three of
them, so column pruning keeps the scans narrow. Where a job needs whole rows
(key duplicates), only the rows of repeated keys are carried through the wide
shuffle. Ranks over the whole table are taken over distinct values, never over
the rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.functions import brand, file_date, hash_key
from tablekit.operators import bounded_broadcast, dense_rank_desc
from tablekit.session import read_table


def _drives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "drive_stats")


def smart_columns(df: DataFrame) -> list[str]:
    """The SMART attribute columns of a telemetry frame, in table order."""
    return [c for c in df.columns if c.startswith("smart_")]


# --- enrichment --------------------------------------------------------------

def primary_key(df: DataFrame) -> DataFrame:
    """Add ``primary_key``: SHA-256 of date, serial number and model joined by ``_``."""
    return df.withColumn(
        "primary_key", hash_key(F.date_format("date", "yyyy-MM-dd"), "serial_number", "model")
    )


def drive_primary_key(drives: DataFrame) -> DataFrame:
    """Every telemetry row with its hashed record key."""
    return primary_key(drives.select("date", "serial_number", "model")).select(
        "date", "serial_number", "model", "primary_key"
    )


DRIVE_PRIMARY_KEY_SQL = """
SELECT date, serial_number, model,
       sha256(concat_ws('_', strftime(date, '%Y-%m-%d'), serial_number, model)) AS primary_key
FROM drive_stats
"""


def model_capacity_rank(drives: DataFrame) -> DataFrame:
    """Models ranked by their largest capacity, largest first, as a table to join back.

    One aggregate per model; the dense rank then runs over that table, one
    row per model (a catalogue of products, not the telemetry rows).
    """
    per_model = (
        drives.where(F.col("model").isNotNull())
        .groupBy("model")
        .agg(F.max("capacity_bytes").alias("capacity_bytes"))
    )
    rank = F.dense_rank().over(Window.orderBy(F.col("capacity_bytes").desc_nulls_last()))
    return per_model.withColumn("storage_ranking", rank.cast("int"))


MODEL_CAPACITY_RANK_SQL = """
WITH m AS (SELECT model, MAX(capacity_bytes) AS capacity_bytes FROM drive_stats
           WHERE model IS NOT NULL GROUP BY 1)
SELECT model, capacity_bytes,
       CAST(DENSE_RANK() OVER (ORDER BY capacity_bytes DESC NULLS LAST) AS INTEGER) AS storage_ranking
FROM m
"""


def capacity_dense_rank(drives: DataFrame) -> DataFrame:
    """Gap-free rank of every row by descending capacity (distinct values ranked, joined back)."""
    return dense_rank_desc(
        drives.select("date", "serial_number", "capacity_bytes"), "capacity_bytes", "storage_ranking"
    )


CAPACITY_DENSE_RANK_SQL = """
SELECT date, serial_number, capacity_bytes,
       CAST(DENSE_RANK() OVER (ORDER BY capacity_bytes DESC NULLS LAST) AS INTEGER) AS storage_ranking
FROM drive_stats
"""


def drive_brand(drives: DataFrame) -> DataFrame:
    """Each distinct model (null included) with its brand and number of drives."""
    return drives.groupBy("model").agg(F.count_distinct("serial_number").alias("drives")).select(
        "model", brand("model").alias("brand"), "drives"
    )


DRIVE_BRAND_SQL = """
SELECT model,
       CASE WHEN model LIKE '% %' THEN split_part(model, ' ', 1) ELSE 'unknown' END AS brand,
       COUNT(DISTINCT serial_number) AS drives
FROM drive_stats GROUP BY model
"""


def enrich(drives: DataFrame, ranks: DataFrame | None = None) -> DataFrame:
    """Telemetry rows with brand, storage ranking (by model) and primary key.

    ``ranks`` defaults to :func:`model_capacity_rank` of the same rows; it has
    one row per model and is broadcast when its checked row count allows.
    """
    ranks = model_capacity_rank(drives) if ranks is None else ranks
    out = drives.withColumn("brand", brand("model"))
    out = out.join(bounded_broadcast(ranks.select("model", "storage_ranking")), "model", "left")
    return primary_key(out)


# --- repeated keys -----------------------------------------------------------

def drive_key_duplicates(drives: DataFrame) -> DataFrame:
    """Record keys held by two or more rows, telling exact repeats from conflicts.

    Keys are counted first on a narrow projection; only rows of repeated keys
    (a small share) are then grouped on all columns to count distinct rows.
    """
    keyed = primary_key(drives)
    repeated = bounded_broadcast(
        keyed.groupBy("primary_key").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    )
    dup_rows = keyed.join(repeated.select("primary_key"), "primary_key", "left_semi")
    distinct_rows = (
        dup_rows.groupBy(*keyed.columns)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .groupBy("primary_key")
        .agg(F.count(F.lit(1)).alias("distinct_rows"))
    )
    return repeated.join(distinct_rows, "primary_key").select(
        "primary_key", "rows", "distinct_rows", (F.col("distinct_rows") > 1).alias("conflicting")
    )


DRIVE_KEY_DUPLICATES_SQL = """
WITH k AS (SELECT *, sha256(concat_ws('_', strftime(date, '%Y-%m-%d'), serial_number, model)) AS pk
           FROM drive_stats),
r AS (SELECT pk, COUNT(*) AS rows FROM k GROUP BY 1 HAVING COUNT(*) > 1),
d AS (SELECT pk, COUNT(*) AS distinct_rows
      FROM (SELECT DISTINCT * FROM k WHERE pk IN (SELECT pk FROM r)) GROUP BY 1)
SELECT r.pk AS primary_key, rows, distinct_rows, distinct_rows > 1 AS conflicting
FROM r JOIN d USING (pk)
"""


# --- reliability -------------------------------------------------------------

def model_failure_rates(drives: DataFrame) -> DataFrame:
    """Drives, drive days, failures and annualized failure rate per model.

    Three shrinking aggregates instead of several distinct counts: (model,
    serial, date) removes repeated and re-sent rows, (model, serial) gives
    days and whether the drive failed, and the model level sums them.
    """
    days = drives.groupBy("model", "serial_number", "date").agg(
        F.max(F.when(F.col("failure") == 1, 1).otherwise(0)).alias("failed")
    )
    per_drive = days.where(F.col("serial_number").isNotNull()).groupBy("model", "serial_number").agg(
        F.count(F.lit(1)).alias("days"), F.max("failed").alias("failed")
    )
    per_model = per_drive.groupBy("model").agg(
        F.count(F.lit(1)).alias("drives"),
        F.sum("days").cast("bigint").alias("drive_days"),
        F.sum("failed").cast("bigint").alias("failures"),
    )
    afr = F.when(
        F.col("drive_days") > 0, F.lit(100.0) * F.col("failures") / (F.col("drive_days") / F.lit(365.0))
    )
    return per_model.withColumn("afr_percent", afr.cast("double"))


MODEL_FAILURE_RATES_SQL = """
WITH m AS (
  SELECT model, COUNT(DISTINCT serial_number) AS drives,
         COUNT(DISTINCT (serial_number, date)) AS drive_days,
         COUNT(DISTINCT CASE WHEN failure = 1 THEN serial_number END) AS failures
  FROM drive_stats GROUP BY model)
SELECT model, drives, drive_days, failures,
       CASE WHEN drive_days > 0 THEN 100.0 * failures / (drive_days / 365.0) END AS afr_percent
FROM m
"""


def drive_daily_census(drives: DataFrame) -> DataFrame:
    """Drives reporting, failures and total known capacity per day."""
    per_drive = drives.groupBy("date", "serial_number").agg(
        F.max("capacity_bytes").alias("cap"),
        F.max(F.when(F.col("failure") == 1, 1).otherwise(0)).alias("failed"),
    )
    return per_drive.groupBy("date").agg(
        F.count("serial_number").alias("drives"),
        F.sum(F.when(F.col("serial_number").isNotNull(), F.col("failed")).otherwise(0))
        .cast("bigint")
        .alias("failures"),
        F.sum(F.greatest(F.col("cap"), F.lit(0))).cast("bigint").alias("capacity_bytes"),
    )


DRIVE_DAILY_CENSUS_SQL = """
WITH s AS (SELECT date, serial_number, MAX(capacity_bytes) AS cap,
                  MAX(CASE WHEN failure = 1 THEN 1 ELSE 0 END) AS failed
           FROM drive_stats GROUP BY 1, 2)
SELECT date, COUNT(serial_number) AS drives, CAST(SUM(failed) AS BIGINT) AS failures,
       CAST(SUM(GREATEST(cap, 0)) AS BIGINT) AS capacity_bytes
FROM s GROUP BY 1
"""


def smart_column_profile(drives: DataFrame) -> DataFrame:
    """Fill rate, range and model coverage of every SMART column.

    One pass over the telemetry: a wide aggregate per model keeps a count,
    minimum and maximum for every SMART column (partial aggregation before
    the shuffle, one accumulator update per value), leaving one row per
    model. Only that small table is unpivoted with ``stack`` into
    (column, model) rows, and a second aggregate gives each column's totals
    and the number of models that fill it.
    """
    cols = smart_columns(drives)
    per_model = drives.groupBy("model").agg(
        *[a for i, c in enumerate(cols) for a in (
            F.count(c).alias(f"n{i}"), F.min(c).cast("bigint").alias(f"lo{i}"),
            F.max(c).cast("bigint").alias(f"hi{i}"))]
    )
    triples = ", ".join(f"'{c}', n{i}, lo{i}, hi{i}" for i, c in enumerate(cols))
    long = per_model.selectExpr("model", f"stack({len(cols)}, {triples}) AS (column, n, lo, hi)")
    totals = long.groupBy("column").agg(
        F.sum("n").cast("bigint").alias("non_null"),
        F.min("lo").alias("min_value"),
        F.max("hi").alias("max_value"),
        F.count_if(F.col("model").isNotNull() & (F.col("n") > 0)).cast("bigint").alias("models"),
    )
    return totals.select(
        "column",
        F.regexp_extract("column", r"^smart_([0-9]+)_", 1).cast("int").alias("attribute"),
        F.regexp_extract("column", r"_(normalized|raw)$", 1).alias("kind"),
        "non_null", "min_value", "max_value", "models",
    )


SMART_COLUMN_PROFILE_SQL = """
WITH u AS (SELECT model, col, val
           FROM drive_stats UNPIVOT INCLUDE NULLS (val FOR col IN (COLUMNS('^smart_'))))
SELECT col AS "column", CAST(split_part(col, '_', 2) AS INTEGER) AS attribute,
       split_part(col, '_', 3) AS kind, COUNT(val) AS non_null,
       CAST(MIN(val) AS BIGINT) AS min_value, CAST(MAX(val) AS BIGINT) AS max_value,
       COUNT(DISTINCT CASE WHEN val IS NOT NULL THEN model END) AS models
FROM u GROUP BY col
"""


# --- source files --------------------------------------------------------------

def source_file_name():
    """Base name of the file each row was read from, decoded from the scan's metadata.

    ``_metadata.file_path`` is percent-encoded, so ``+`` is protected before
    decoding and names keep their spaces and plus signs.
    """
    encoded = F.substring_index(F.col("_metadata.file_path"), "/", -1)
    return F.url_decode(F.regexp_replace(encoded, r"\+", "%2B"))


def with_source_file(df: DataFrame) -> DataFrame:
    """Add ``source_file`` and ``file_date`` (the date in the file name) to rows read from files."""
    named = df.withColumn("source_file", source_file_name())
    return named.withColumn("file_date", file_date("source_file"))


def source_files(df: DataFrame) -> DataFrame:
    """Rows per source file, with the file's base name and the date in its name.

    Takes a frame read from files; ``_metadata.file_path`` is percent-encoded,
    so the base name is decoded (with ``+`` protected first).
    """
    named = df.select(source_file_name().alias("source_file"))
    return named.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows")).select(
        "source_file", file_date("source_file").alias("file_date"), "rows"
    )


# --- jobs over a data folder -------------------------------------------------

def drive_primary_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``drive_stats`` and hash a record key for every row."""
    return drive_primary_key(_drives(spark, data_dir))


def model_capacity_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``drive_stats`` and rank models by their largest capacity."""
    return model_capacity_rank(_drives(spark, data_dir))


def capacity_dense_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``drive_stats`` and rank every row by capacity."""
    return capacity_dense_rank(_drives(spark, data_dir))


def drive_brand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``drive_stats`` and derive the brand of every model."""
    return drive_brand(_drives(spark, data_dir))


def drive_key_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``drive_stats`` and report repeated record keys."""
    return drive_key_duplicates(_drives(spark, data_dir))


def model_failure_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``drive_stats`` and compute failure rates per model."""
    return model_failure_rates(_drives(spark, data_dir))


def drive_daily_census_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``drive_stats`` and count drives, failures and capacity per day."""
    return drive_daily_census(_drives(spark, data_dir))


def smart_column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``drive_stats`` and profile every SMART column."""
    return smart_column_profile(_drives(spark, data_dir))


def drive_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``drive_stats`` and add brand, storage ranking and primary key to every row."""
    return enrich(_drives(spark, data_dir))
