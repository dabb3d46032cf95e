"""The failure classifier learns a planted signal and scores held-out drives only."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tablekit.plans.drive_model import (
    area_under_curve, drive_days, drive_failure_classifier, drive_failure_metrics, drive_failure_risk, split_by_drive, with_labels,
)


def telemetry(spark, drives=300, days=20, seed=3):
    # Made-up telemetry: drives that fail show growing reallocated and pending sectors first.
    rng = random.Random(seed)
    rows = []
    start = dt.date(2022, 1, 1)
    for i in range(drives):
        fails = i % 5 == 0
        for d in range(days):
            near = fails and d >= days - 7
            rows.append((start + dt.timedelta(days=d), f"S{i:04d}", "HGX M1", 12_000_000_000_000,
                         1 if fails and d == days - 1 else 0,
                         rng.randint(50, 500) if near else rng.randint(0, 2),
                         rng.randint(20, 80) if near else 0,
                         30_000 + d * 24))
    schema = ("date date, serial_number string, model string, capacity_bytes bigint, failure int, "
              "smart_5_raw bigint, smart_197_raw bigint, smart_9_raw bigint")
    return spark.createDataFrame(rows, schema)


def test_labels_mark_the_days_before_failure(spark):
    labeled = with_labels(drive_days(telemetry(spark, drives=10)), horizon_days=7)
    per_drive = {r["serial_number"]: r["n"] for r in labeled.groupBy("serial_number").agg(F.sum("label").alias("n")).collect()}
    assert per_drive["S0000"] == 7 and per_drive["S0001"] == 0


def test_classifier_separates_held_out_drives(spark):
    df = telemetry(spark)
    scored = drive_failure_classifier(df)
    _, test = split_by_drive(df)
    assert scored.count() == test.count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="failure_probability", labelCol="label").evaluate(
        scored.withColumn("label", F.col("label").cast("double")))
    assert auc > 0.9
    assert scored.where((F.col("failure_probability") < 0) | (F.col("failure_probability") > 1)).count() == 0


def test_every_running_drive_gets_a_risk(spark):
    # Drives S0000, S0005, ... fail on the last day; up to the day before they still run.
    df = telemetry(spark).where("date < '2022-01-20'").union(telemetry(spark, drives=1))
    risk = {r.serial_number: r.failure_probability for r in drive_failure_risk(df).collect()}
    assert set(risk) == {f"S{i:04d}" for i in range(1, 300)}


def test_days_with_unknown_outcome_do_not_train(spark):
    # Drives that are about to fail look healthy by label: their failure lies beyond the data.
    early = telemetry(spark, seed=4).selectExpr(
        "date_sub(date, 30) date", "concat('E', serial_number) serial_number", "model", "capacity_bytes",
        "failure", "smart_5_raw", "smart_197_raw", "smart_9_raw",
    )
    risk = drive_failure_risk(early.union(telemetry(spark).where("date < '2022-01-20'"))).where("serial_number like 'S%'")
    failing = F.substring("serial_number", 2, 4).cast("int") % 5 == 0
    least, most = risk.agg(F.min(F.when(failing, F.col("failure_probability"))), F.max(F.when(~failing, F.col("failure_probability")))).first()
    assert least > 0.5 > most


def test_metrics_count_the_days_with_a_known_outcome(spark):
    # 300 drives over 20 days; every fifth fails on the last day and shows it a week before.
    found = {r.horizon_days: r for r in drive_failure_metrics(telemetry(spark), (3, 30)).collect()}
    near = found[3]
    assert (near.drive_days, near.failing_days) == (300 * 17, 60)
    assert near.auc > 0.9 and near.hits <= min(near.alarms, near.failing_days)
    assert near.precision == near.hits / near.alarms and near.recall == near.hits / near.failing_days
    assert tuple(found[30])[1:] == (0, 0, 0, 0, None, None, None)


def test_area_under_curve_equals_all_comparisons(spark):
    rng = random.Random(8)
    rows = [(rng.randint(0, 9) / 10, rng.random() < 0.3) for _ in range(200)]
    ups, downs = [s for s, f in rows if f], [s for s, f in rows if not f]
    wins = sum((u > d) + (u == d) / 2 for u in ups for d in downs)
    table = spark.createDataFrame(rows, "score double, failing boolean")
    assert abs(area_under_curve(table, "score", "failing") - wins / len(ups) / len(downs)) < 1e-12
    assert area_under_curve(table.where("failing"), "score", "failing") is None
