"""Structured Streaming jobs: live daily counts, duration alerts, de-duplicated appends,
and JSON files converted as they land.

Every query keeps its progress in a checkpoint folder, so stopping and
starting it again with the same checkpoint neither loses nor repeats input.
Sinks are chosen so that a replayed micro-batch cannot double its effect:
complete-mode results overwrite their table, the file sink commits through its
own log, and appends are anti-joined against what is already stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablekit.plans.rides import dated_rides, duration_alerts
from tablekit.quality.constraints import trim_all
from tablekit.sinks.files import path_exists, replace_folder

# The storage column of stored transactions begins with this; the number of buckets follows.
BUCKET = "_bucket_of_"


def parquet_stream(spark: SparkSession, source_dir: str, schema: StructType | str, files_per_batch: int = 1) -> DataFrame:
    """Rows arriving as Parquet files in ``source_dir``, ``files_per_batch`` files per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def daily_ride_counts_stream(
    rides: DataFrame, out_path: str, checkpoint: str, *, available_now: bool = True
):
    """Keep per-date ride counts current in the Parquet table ``out_path``.

    The running counts live in Spark's state store (one entry per date, so
    the state is bounded by the calendar). Late rows simply update their
    date: there is no watermark, because a count must never drop a late row.
    Each micro-batch writes the complete, small result to a fresh folder and
    renames it over the table, so readers never see a half-written table and
    a replayed batch after a failure writes the same table again. Returns the
    started query.
    """
    dated = dated_rides(rides).where(F.col("date").isNotNull())
    counts = dated.groupBy("date").agg(F.count(F.lit(1)).alias("ride_count"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        fresh = f"{out_path.rstrip('/')}.batch-{batch_id}-{uuid.uuid4().hex[:8]}"
        batch.select("date", "ride_count").write.parquet(fresh)
        replace_folder(batch.sparkSession, fresh, out_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option(
        "checkpointLocation", checkpoint
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def duration_alerts_stream(rides: DataFrame, out_path: str, checkpoint: str, *, available_now: bool = True):
    """Append an alert row for every arriving ride that looks wrong, exactly once.

    Each row is judged alone, so the query is stateless; the Parquet file
    sink records committed files in its own log, so readers of ``out_path``
    see every alert once even after a restart. Returns the started query.
    """
    alerts = duration_alerts(rides)
    writer = (
        alerts.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def purchase_dedup_stream(
    purchases: DataFrame, table_path: str, checkpoint: str, key: str = "transaction_id",
    *, available_now: bool = True, buckets: int = 64,
):
    """Append each transaction to the stored table once, however often it arrives.

    Every micro-batch is trimmed, de-duplicated on ``key`` within itself and
    checked against the keys already stored before it is appended. The
    stored table is the memory of what was seen, so no unbounded state store
    is needed, ids stored by other loads are respected too, and a replayed
    batch finds its rows already stored. The table is partitioned by a hash
    bucket of the key; its column is named after ``buckets``, and a table with
    another number of buckets is refused. Each batch reads only the stored
    partitions of the buckets it touches (a list of at most ``buckets``
    values) and joins on (bucket, key), so a small batch does not scan the
    whole history. Returns the started query.
    """
    spark = purchases.sparkSession
    columns = purchases.columns
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")
    name = f"{BUCKET}{buckets}"
    if path_exists(spark, table_path) and name not in spark.read.parquet(table_path).columns:
        raise ValueError(f"{table_path} is not stored in {buckets} buckets")

    def append_new(batch: DataFrame, batch_id: int) -> None:
        fresh = (
            trim_all(batch).where(F.col(key).isNotNull()).dropDuplicates([key]).withColumn(name, bucket)
        )
        if path_exists(spark, table_path):
            touched = [r[0] for r in fresh.select(name).distinct().collect()]
            stored = (
                spark.read.parquet(table_path)
                .where(F.col(name).isin(touched))
                .select(name, key)
                .withColumn("_stored", F.lit(True))
            )
            fresh = fresh.join(stored, [name, key], "left").where(F.col("_stored").isNull())
        fresh.select(*columns, name).write.mode("append").partitionBy(name).parquet(table_path)

    writer = purchases.writeStream.foreachBatch(append_new).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def stored_purchases(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored transactions without their storage bucket column."""
    stored = spark.read.parquet(table_path)
    return stored.drop(*(c for c in stored.columns if c.startswith(BUCKET)))
