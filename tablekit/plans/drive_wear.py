"""Jobs on how drives age: the share that outlives each age, and error counts that rise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.session import read_table

# SMART attributes that count errors: reallocated, reported, pending and uncorrectable sectors.
ERROR_COUNTS = (5, 187, 197, 198)


def drive_survival(telemetry: DataFrame) -> DataFrame:
    """For each drive model, the estimated share of drives that outlive each age in power-on hours.

    A drive is observed from its smallest to its largest power-on hours and failed at
    the largest if any of its rows says so. Its model is the smallest one among its
    rows; drives without a model form a group of their own. The share is e to minus the
    summed rates of failures among the drives observed at each age, so drives that are
    still running, or came late, count as long as they were watched. Drives are added up
    per model and age first; a model has no more rows than there are hours in a drive's life.
    """
    drives = telemetry.groupBy("serial_number").agg(
        F.min("model").alias("model"), F.min("smart_9_raw").alias("first"), F.max("smart_9_raw").alias("last"),
        F.coalesce(F.bool_or(F.col("failure") == 1), F.lit(False)).alias("failed"),
    ).where("last is not null")
    event = lambda age, entered, left, failures: F.struct(
        F.col(age).alias("age_hours"), F.lit(entered).alias("entered"), F.lit(left).alias("left"), failures.alias("failures")
    )
    ages = drives.select("model", F.inline(F.array(
        event("first", 1, 0, F.lit(0)), event("last", 0, 1, F.col("failed").cast("int"))
    ))).groupBy("model", "age_hours").agg(*(F.sum(c).alias(c) for c in ("entered", "left", "failures")))
    so_far = Window.partitionBy("model").orderBy("age_hours")
    observed = F.sum(F.col("entered") - F.col("left")).over(so_far) + F.col("left")
    failed = ages.withColumn("at_risk", observed).where("failures > 0")
    hazard = F.sum(F.col("failures") / F.col("at_risk")).over(so_far)
    return failed.select("model", "age_hours", "at_risk", "failures", F.exp(-hazard).alias("survival"))


# Reference SQL: counts the drives observed at each age of failure one by one.
DRIVE_SURVIVAL_SQL = """
WITH d AS (SELECT serial_number, MIN(model) AS model, MIN(smart_9_raw) AS low, MAX(smart_9_raw) AS high,
                  COALESCE(bool_or(failure = 1), false) AS failed
           FROM drive_wear GROUP BY 1 HAVING COUNT(smart_9_raw) > 0),
f AS (SELECT model, high AS age, COUNT(*) AS failures FROM d WHERE failed GROUP BY 1, 2),
r AS (SELECT f.model, age, failures, COUNT(*) AS at_risk FROM f
      JOIN d ON f.model IS NOT DISTINCT FROM d.model AND age BETWEEN low AND high GROUP BY 1, 2, 3)
SELECT model, age AS age_hours, at_risk, failures,
       exp(-SUM(failures / at_risk) OVER (PARTITION BY model ORDER BY age)) AS survival
FROM r
"""

# Reference SQL of the warnings that the telemetry stream keeps, over all rows at once.
DRIVE_WARNINGS_SQL = """
WITH v AS (UNPIVOT (SELECT serial_number, date, smart_5_raw AS "5", smart_187_raw AS "187", smart_197_raw AS "197",
                           smart_198_raw AS "198" FROM drive_wear) ON "5", "187", "197", "198" INTO NAME attribute VALUE value),
m AS (SELECT serial_number, date, CAST(attribute AS INTEGER) AS attribute, MAX(value) AS value FROM v GROUP BY 1, 2, 3),
p AS (SELECT *, lag(date) OVER w AS previous_date, lag(value) OVER w AS previous_value FROM m
      WINDOW w AS (PARTITION BY serial_number, attribute ORDER BY date))
SELECT serial_number, date, attribute, value, previous_date, previous_value FROM p WHERE value > previous_value
"""


def drive_survival_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``drive_wear`` and estimate how long drives of each model last."""
    return drive_survival(read_table(spark, data_dir, "drive_wear"))
