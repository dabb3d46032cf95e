"""Warnings of drives whose error counts rise, kept current while telemetry arrives.

A late report can add, correct or withdraw warnings, so each drive's values stay
in Spark's state. Every micro-batch appends only the warnings it changes to the
output table, a withdrawn one without a value; ``current_warnings`` takes the latest
row of each. A batch repeated after a failure starts from the same state and
appends the same rows again, which changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tablekit.plans.drive_wear import ERROR_COUNTS
from tablekit.sinks.files import path_exists

KEY = ["serial_number", "date", "attribute"]
CHANGES_SCHEMA = "serial_number string, attribute int, day int, value bigint, previous_day int, previous_value bigint"
LOG_SCHEMA = "serial_number string, date date, attribute int, value bigint, previous_date date, previous_value bigint, batch bigint"


def rises(values: dict[int, int]) -> dict[int, tuple[int, int, int]]:
    """Days whose value is higher than the one before, each with its value, the earlier day and its value."""
    return {
        day: (values[day], earlier, values[earlier])
        for earlier, day in pairwise(sorted(values)) if values[day] > values[earlier]
    }


def changed_warnings(key: tuple, reports: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take new reports of one drive's error count into its state; return the warnings that differ from before."""
    days, known = state.get if state.exists else ([], [])
    before = dict(zip(days, known))
    after = dict(before)
    for batch in reports:
        for day, value in batch.groupby("day")["value"].max().items():
            after[day] = max(int(value), after.get(day, int(value)))
    if after == before:
        return
    state.update((list(map(int, after)), list(after.values())))
    old, new = rises(before), rises(after)
    rows = [(*key, day, *new.get(day, (None, None, None))) for day in sorted(old.keys() | new.keys()) if old.get(day) != new.get(day)]
    if rows:
        names = ["serial_number", "attribute", "day", "value", "previous_day", "previous_value"]
        yield pd.DataFrame(rows, columns=names).astype(dict.fromkeys(names[3:], "Int64"))


def drive_warnings_stream(telemetry: DataFrame, out_path: str, checkpoint: str, *, available_now: bool = True):
    """Keep warnings of rising error counts in the table ``out_path``; read it with ``current_warnings``.

    A drive's value on a date is the largest that any of its reports gives. The state
    holds one number per drive, attribute and day, and no watermark drops late reports.
    On a cluster, set ``spark.sql.streaming.stateStore.providerClass`` to Spark's
    RocksDB store, which keeps the state on disk. Returns the started query.
    """
    count = lambda n: F.struct(F.lit(n).alias("attribute"), F.col(f"smart_{n}_raw").alias("value"))
    counts = telemetry.select(
        "serial_number", F.unix_date("date").alias("day"), F.inline(F.array(*map(count, ERROR_COUNTS)))
    ).where("value is not null and day is not null")
    changes = counts.groupBy("serial_number", "attribute").applyInPandasWithState(
        changed_warnings, CHANGES_SCHEMA, "days array<int>, known array<bigint>", "update", GroupStateTimeout.NoTimeout
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            "serial_number", F.date_from_unix_date("day").alias("date"), "attribute", "value",
            F.date_from_unix_date("previous_day").alias("previous_date"), "previous_value",
            F.lit(batch_id).cast("bigint").alias("batch"),
        ).write.mode("append").parquet(out_path)

    writer = changes.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_warnings(spark: SparkSession, out_path: str) -> DataFrame:
    """The warnings that hold now: the latest row of each, without those withdrawn."""
    if not path_exists(spark, out_path):
        return spark.createDataFrame([], LOG_SCHEMA).drop("batch")
    log = spark.read.schema(LOG_SCHEMA).parquet(out_path)
    latest = F.max_by(F.struct("value", "previous_date", "previous_value"), "batch")
    return log.groupBy(*KEY).agg(latest.alias("latest")).select(*KEY, "latest.*").where("value is not null")
