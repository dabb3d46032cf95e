"""Streams fed from files written in the test, stopped part-way and restarted."""

from __future__ import annotations

import tempfile

from tablekit.streaming.jobs import (
    daily_ride_counts_stream,
    parquet_stream,
    purchase_dedup_stream,
    stored_purchases,
)

RIDE_SCHEMA = "ride_id string, started_at string, ended_at string"


def feed(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def run(spark, inbox, schema, start, out, checkpoint):
    query = start(parquet_stream(spark, inbox, schema), out, checkpoint)
    query.awaitTermination()


def test_daily_counts_take_late_rows_and_survive_a_restart(spark):
    base = tempfile.mkdtemp(prefix="tk-stream-")
    inbox, out, ckpt = f"{base}/in", f"{base}/out", f"{base}/ckpt"
    feed(spark, inbox, [("a", "2023-01-02 10:00:00", None), ("b", "2023-01-03 10:00:00", None),
                              ("c", "bad", None)], RIDE_SCHEMA)
    run(spark, inbox, RIDE_SCHEMA, daily_ride_counts_stream, out, ckpt)
    feed(spark, inbox, [("d", "2023-01-02 23:59:59", None), ("d", "2023-01-02 23:59:59", None)], RIDE_SCHEMA)
    run(spark, inbox, RIDE_SCHEMA, daily_ride_counts_stream, out, ckpt)
    run(spark, inbox, RIDE_SCHEMA, daily_ride_counts_stream, out, ckpt)
    got = sorted((str(r["date"]), r["ride_count"]) for r in spark.read.parquet(out).collect())
    assert got == [("2023-01-02", 3), ("2023-01-03", 1)]


def test_purchase_dedup_stores_each_id_once(spark):
    schema = "transaction_id string, quantity string"
    base = tempfile.mkdtemp(prefix="tk-stream-")
    inbox, table, ckpt = f"{base}/in", f"{base}/table", f"{base}/ckpt"
    feed(spark, inbox, [(" T1", "1"), ("T1", "1"), ("T2", " 3")], schema)
    run(spark, inbox, schema, purchase_dedup_stream, table, ckpt)
    feed(spark, inbox, [("T2", "3"), ("T3", "2")], schema)
    run(spark, inbox, schema, purchase_dedup_stream, table, ckpt)
    got = sorted(tuple(r) for r in stored_purchases(spark, table).select("transaction_id", "quantity").collect())
    assert got == [("T1", "1"), ("T2", "3"), ("T3", "2")]
