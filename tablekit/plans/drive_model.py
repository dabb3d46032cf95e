"""Predicting drive failures from SMART telemetry.

Each drive day is labelled positive when the drive reports its failure
within the next ``horizon_days`` days (the failure day included). Features are
the raw counters most tied to media wear (reallocated, pending and
uncorrectable sectors, command timeouts, CRC errors), power-on hours, load
cycles and temperature, log-scaled, with a flag for each missing value. A
class-weighted logistic regression from Spark ML trains on a hash split of the
drives, so all days of one drive fall on the same side, and the job returns
its predictions for the held-out drives.

Training is distributed (Spark ML's L-BFGS over partitions); only the model
coefficients come back to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.operators import bounded_broadcast, running_total
from tablekit.session import materialize, read_table

# SMART attributes used as features (raw values): 4 start/stop count,
# 5 reallocated sectors, 9 power-on hours, 12 power cycles, 187 reported
# uncorrectable, 188 command timeouts, 193 load cycles, 194 temperature,
# 197 pending sectors, 198 offline uncorrectable, 199 CRC errors.
FEATURE_ATTRIBUTES = (4, 5, 9, 12, 187, 188, 193, 194, 197, 198, 199)

# Error counts that rise before many failures, and the days over which a rise is measured.
WEAR_ATTRIBUTES = (5, 187, 197, 198)
RISE_DAYS = (3, 10)

FOLDS = 3
METRICS_SCHEMA = (
    "horizon_days int, drive_days bigint, failing_days bigint, alarms bigint, hits bigint, "
    "precision double, recall double, auc double"
)


def drive_days(drives: DataFrame, attributes=FEATURE_ATTRIBUTES) -> DataFrame:
    """One row per (serial, date): model, failure flag and the largest value of each feature.

    Repeated and re-sent reports of one drive day collapse to one row.
    """
    cols = [f"smart_{a}_raw" for a in attributes if f"smart_{a}_raw" in drives.columns]
    return drives.groupBy("serial_number", "date").agg(
        F.max("model").alias("model"),
        F.max(F.when(F.col("failure") == 1, 1).otherwise(0)).alias("failure"),
        *[F.max(c).alias(c) for c in cols],
    )


def with_labels(days: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Add ``label``: 1 when the drive fails within ``horizon_days`` days of this day."""
    failed = days.where(F.col("failure") == 1).groupBy("serial_number").agg(
        F.min("date").alias("failure_date")
    )
    joined = days.join(bounded_broadcast(failed), "serial_number", "left")
    ahead = F.datediff("failure_date", "date")
    label = F.when(ahead.isNotNull() & (ahead >= 0) & (ahead < horizon_days), 1.0).otherwise(0.0)
    return joined.withColumn("label", label).drop("failure_date")


def with_features(days: DataFrame) -> tuple[DataFrame, list[str]]:
    """Log-scaled feature columns and missing-value flags; returns the frame and the names."""
    names = []
    out = days
    for c in [c for c in days.columns if c.startswith("smart_")]:
        value = F.greatest(F.col(c).cast("double"), F.lit(0.0))
        out = out.withColumn(f"f_{c}", F.log1p(F.coalesce(value, F.lit(0.0))))
        out = out.withColumn(f"m_{c}", F.col(c).isNull().cast("double"))
        names += [f"f_{c}", f"m_{c}"]
    return out, names


def split_by_drive(df: DataFrame, test_share: int = 20) -> tuple[DataFrame, DataFrame]:
    """Train and test sets split on a hash of the serial number (``test_share`` percent held out)."""
    bucket = F.pmod(F.xxhash64("serial_number"), F.lit(100))
    return df.where(bucket >= test_share), df.where(bucket < test_share)


def fit_failure_model(labeled: DataFrame, names: list[str], horizon_days: int) -> PipelineModel:
    """A logistic regression of ``label`` on the feature columns ``names``.

    The last days of the data are left out unless a failure followed: whether
    those drives fail within the horizon is not known yet.
    """
    known = F.date_sub(labeled.select(F.max("date")).scalar(), horizon_days - 1)
    return fit_weighted(labeled.where((F.col("label") == 1.0) | (F.col("date") <= known)), names)


def fit_weighted(train: DataFrame, names: list[str]) -> PipelineModel:
    """A logistic regression of ``label`` in which both classes weigh the same."""
    positives = train.agg(F.avg("label")).first()[0] or 0.0
    weight = F.when(F.col("label") == 1.0, F.lit(1.0 - positives)).otherwise(F.lit(max(positives, 1e-6)))
    return Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           regParam=0.01, elasticNetParam=0.0, maxIter=50, family="binomial"),
    ]).fit(train.withColumn("weight", weight))


def drive_failure_classifier(drives: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Held-out drive days with their label, failure probability and prediction.

    The feature table (one row per drive day) is written once to the
    checkpoint folder and shared by the class-share count, training and
    scoring.
    """
    labeled, names = with_features(with_labels(drive_days(drives), horizon_days))
    train, test = split_by_drive(materialize(labeled))
    return fit_failure_model(train, names, horizon_days).transform(test).select(
        "serial_number", "date", "model", F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("failure_probability"), F.col("prediction").cast("int").alias("predicted"),
    )


def drive_failure_risk(drives: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Every drive on its latest day, with the probability that it fails within the horizon.

    The model learns from all drives. Drives whose latest day reports a failure
    are left out.
    """
    labeled, names = with_features(with_labels(drive_days(drives), horizon_days))
    labeled = materialize(labeled)
    latest = labeled.groupBy("serial_number").agg(F.max("date").alias("date"))
    today = labeled.join(latest, ["serial_number", "date"]).where("failure = 0")
    return fit_failure_model(labeled, names, horizon_days).transform(today).select(
        "serial_number", "date", "model", vector_to_array("probability")[1].alias("failure_probability")
    )


def with_rises(days: DataFrame, attributes=WEAR_ATTRIBUTES, spans=RISE_DAYS) -> DataFrame:
    """Add how much each error count rose, on a log scale, since the days before each span.

    Only the drive's own earlier days are looked at; without any the rise is
    null. A drive has one row per date, so its sequence is bounded by the calendar.
    """
    day = F.datediff("date", F.lit("1970-01-01"))
    out = days.withColumn("_day", day)
    level = lambda c: F.log1p(F.greatest(F.col(c), F.lit(0)))
    for span in spans:
        before = Window.partitionBy("serial_number").orderBy("_day").rangeBetween(-2 * span, -span)
        for a in attributes:
            c = f"smart_{a}_raw"
            if c in days.columns:
                out = out.withColumn(f"smart_{a}_rise_{span}", level(c) - F.avg(level(c)).over(before))
    return out.drop("_day")


def area_under_curve(scored: DataFrame, score: str, failing: str) -> float | None:
    """The chance that a ``failing`` row scores above another one, ties counting half; exact.

    Rows are counted per distinct score, and the counts summed up by ranges of
    scores. Null if one of the two kinds has no rows.
    """
    counts = scored.groupBy(score).agg(F.count_if(failing).alias("up"), F.count_if(~F.col(failing)).alias("down"))
    ranked = running_total(counts, [F.col(score)], F.col("down"), "below")
    wins = F.sum(F.col("up") * (F.col("below") - F.col("down") / 2))
    return ranked.select(wins / F.nullif(F.sum("up") * F.sum("down"), F.lit(0))).first()[0]


def drive_failure_metrics(drives: DataFrame, horizons: tuple[int, ...] = (7, 30), folds: int = FOLDS) -> DataFrame:
    """How well failures are predicted on drives that the model has not seen, per horizon.

    A drive day counts if the data reach as far as the horizon and the drive had
    not failed by then; it is failing if the drive fails within the horizon. Every
    drive belongs to one fold and is scored by a model of the other folds. The
    alarm limit, too, comes from them: it raises as many alarms there as there
    were failing days. Returns ``horizon_days``, ``drive_days``, ``failing_days``,
    ``alarms``, ``hits``, ``precision``, ``recall`` and ``auc``; ratios without a
    denominator are null.
    """
    spark = drives.sparkSession
    days, names = with_features(with_rises(drive_days(drives)))
    failed = days.where("failure = 1").groupBy("serial_number").agg(F.min("date").alias("failure_date"))
    days = materialize(days.join(failed, "serial_number", "left").withColumn("fold", F.pmod(F.xxhash64("serial_number"), F.lit(folds))))
    last = days.select(F.max("date")).first()[0]
    results = []
    for horizon in horizons:
        known = days.where((F.date_add("date", horizon) <= F.lit(last)) & F.expr("failure_date is null or failure_date > date"))
        ahead = F.coalesce(F.datediff("failure_date", "date") <= horizon, F.lit(False))
        known = known.withColumn("failing", ahead).withColumn("label", ahead.cast("double"))
        scored = None
        for fold in range(folds):
            train, held_out = known.where(F.col("fold") != fold), known.where(F.col("fold") == fold)
            part = _scored_by_others(train, held_out, names)
            scored = part if scored is None else scored.union(part)
        scored = materialize(scored)
        counts = scored.agg(
            F.count("*").alias("days"), F.count_if("failing").alias("failing"), F.count_if("alarm").alias("alarms"),
            F.count_if(F.col("alarm") & F.col("failing")).alias("hits"),
        ).first()
        ratio = lambda part, whole: part / whole if whole else None
        results.append((horizon, *counts, ratio(counts.hits, counts.alarms), ratio(counts.hits, counts.failing),
                        area_under_curve(scored, "score", "failing")))
    return spark.createDataFrame(results, METRICS_SCHEMA)


def _scored_by_others(train: DataFrame, held_out: DataFrame, names: list[str]) -> DataFrame:
    """``failing``, ``score`` and ``alarm`` of the held-out days, by a model and a limit of ``train``.

    Without failing days to learn from, all scores are 0 and no alarm is raised.
    """
    share = train.agg(F.avg("label")).first()[0] or 0.0
    if not 0 < share < 1:
        return held_out.select("failing", F.lit(0.0).alias("score"), F.lit(False).alias("alarm"))
    model, score = fit_weighted(train, names), vector_to_array("probability")[1].alias("score")
    limit = model.transform(train).select(F.percentile_approx(score, 1 - share, 10_000)).first()[0]
    return model.transform(held_out).select("failing", score).withColumn("alarm", F.col("score") > limit)


def drive_failure_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``drive_wear`` and measure predictions of failures 7 and 30 days ahead."""
    return drive_failure_metrics(read_table(spark, data_dir, "drive_wear"))


def drive_failure_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``drive_stats``, train the failure classifier and score the held-out drives."""
    return drive_failure_classifier(read_table(spark, data_dir, "drive_stats"))


def drive_failure_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``drive_stats`` and rate the risk of every drive still running."""
    return drive_failure_risk(read_table(spark, data_dir, "drive_stats"))
