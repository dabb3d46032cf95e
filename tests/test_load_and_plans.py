"""Constrained load outcomes, cascading delete, and the shape of physical plans."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tablekit.plans import rides, trips
from tablekit.plans.retail_load import cascade_delete, constrained_load, quarantined_load, stored
from tablekit.quality.constraints import CUSTOMERS, PRODUCTS, TRANSACTIONS


def frame(spark, spec, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in spec.column_names))


@pytest.fixture()
def clean_files(spark):
    # Made-up load files: padded fields, a code with a leading zero, a blank address.
    products = frame(spark, PRODUCTS, [("1", " 07", " lamp"), ("2", "12", "desk")])
    customers = frame(spark, CUSTOMERS, [("1", " ann", " lee", "1 Main St", " ", "Town", "TX", "12345", " 2020/01/31")])
    purchases = frame(spark, TRANSACTIONS, [("T-1", "2021/05/01", "1", "7", "lamp", " 2", "1")])
    return {"products": products, "customers": customers, "transactions": purchases}


def statuses(df):
    return {r["table_name"]: (r["status"], r["rows_read"], r["rows_loaded"], r["violating_rows"]) for r in df.collect()}


def test_clean_load_then_rerun_is_rejected(spark, clean_files):
    warehouse = tempfile.mkdtemp(prefix="tk-wh-")
    first = statuses(constrained_load(spark, clean_files, warehouse))
    assert first == {"products": ("loaded", 2, 2, 0), "customers": ("loaded", 1, 1, 0),
                     "transactions": ("loaded", 1, 1, 0)}
    assert [tuple(r) for r in stored(spark, warehouse, PRODUCTS).orderBy("product_id").collect()] == [
        (1, 7, "lamp"), (2, 12, "desk")]
    second = statuses(constrained_load(spark, clean_files, warehouse))
    assert second["products"] == ("rejected", 2, 0, 2)
    assert second["transactions"][0] == "skipped"
    assert stored(spark, warehouse, PRODUCTS).count() == 2


@pytest.mark.parametrize("bad_row", [
    ("T-2", "2021/05/01", "1", "7", "lamp", "0", "1"),
    ("T-2", "2021/02/30", "1", "7", "lamp", "1", "1"),
    ("T-2", "2021/05/01", "9", "7", "lamp", "1", "1"),
    ("T-1", "2021/05/01", "1", "7", "lamp", "1", "1"),
    (None, "2021/05/01", "1", "7", "lamp", "1", "1"),
])
def test_one_bad_row_rejects_the_whole_file(spark, clean_files, bad_row):
    warehouse = tempfile.mkdtemp(prefix="tk-wh-")
    files = dict(clean_files)
    files["transactions"] = clean_files["transactions"].unionByName(frame(spark, TRANSACTIONS, [bad_row]))
    out = statuses(constrained_load(spark, files, warehouse))
    assert out["transactions"][0] == "rejected"
    assert out["transactions"][2] == 0
    assert stored(spark, warehouse, TRANSACTIONS).count() == 0


def test_rejected_parent_skips_children_and_missing_file_is_reported(spark, clean_files):
    warehouse = tempfile.mkdtemp(prefix="tk-wh-")
    files = dict(clean_files)
    files["customers"] = frame(spark, CUSTOMERS, [("1", "ann", "lee", "1 Main", None, "Town", "TX", "123456789012", "2020/01/31")])
    out = statuses(constrained_load(spark, files, warehouse))
    assert out["customers"] == ("rejected", 1, 0, 1)
    assert out["transactions"] == ("skipped", 1, 0, 1)
    files = dict(clean_files)
    files["products"] = None
    warehouse = tempfile.mkdtemp(prefix="tk-wh-")
    out = statuses(constrained_load(spark, files, warehouse))
    assert out["products"] == ("missing", 0, 0, 0) and out["transactions"] == ("rejected", 1, 0, 1)
    # What is stored already counts as a parent when the parent's file is missing.
    constrained_load(spark, {"products": clean_files["products"]}, warehouse)
    files["customers"] = None
    out = statuses(constrained_load(spark, files, warehouse))
    assert out["customers"][0] == "missing" and out["transactions"] == ("loaded", 1, 1, 0)


def test_good_rows_load_and_bad_rows_keep_every_reason(spark, clean_files):
    # Made-up rows: customer 2 is held by two different rows, written differently; customer 3 has no city.
    customer = ("ann", "lee", "1 Main St", None, "Town", "TX", "12345", "2020/01/31")
    customers = clean_files["customers"].unionByName(frame(spark, CUSTOMERS, [
        ("2", *customer), ("02", *customer), ("3", *customer[:4], " ", *customer[5:]), (" 4 ", *customer), ("4", *customer)]))
    sale = ("2021/05/01", "1", "7", "lamp")
    purchases = clean_files["transactions"].unionByName(frame(spark, TRANSACTIONS, [
        ("T-2", *sale, "1", "2"), ("T-3", *sale, "0", "3"), ("T-4", *sale, "1", "04"), ("T-4", *sale, "1", "04 "),
        ("T-5", *sale, "1", "1"), ("T-5", *sale, "2", "1"), (None, "2021/02/30", "1", "7", "lamp", "1", "1")]))
    warehouse = tempfile.mkdtemp(prefix="tk-wh-")
    aside = quarantined_load(spark, {"products": clean_files["products"], "customers": customers, "transactions": purchases}, warehouse)
    assert {r.customer_id for r in stored(spark, warehouse, CUSTOMERS).collect()} == {1, 4}
    assert {r.transaction_id for r in stored(spark, warehouse, TRANSACTIONS).collect()} == {"T-1", "T-4"}
    reasons = sorted((r.table_name, r.fields.get("transaction_id") or r.fields.get("customer_id") or "",
                      sorted(tuple(x) for x in r.reasons)) for r in aside.collect())
    duplicate = ("key_duplicate", "transaction_id")
    assert reasons == [
        ("customers", "02", [("key_duplicate", "customer_id")]), ("customers", "2", [("key_duplicate", "customer_id")]),
        ("customers", "3", [("required", "city")]),
        ("transactions", "", [("date", "transaction_date"), ("key_null", "transaction_id"), ("required", "transaction_id")]),
        ("transactions", "T-2", [("reference", "account_id")]),
        ("transactions", "T-3", [("check", "quantity_positive"), ("reference", "account_id")]),
        ("transactions", "T-5", [duplicate]), ("transactions", "T-5", [duplicate]),
    ]


def test_cascade_delete_counts(spark):
    accounts = frame(spark, CUSTOMERS, [("1", "a", "b", "x", None, "c", " TX", "1", "2020/01/01"),
                                        ("1", "a", "b", "x", None, "c", "IL", "1", "2020/01/01"),
                                        ("2", "a", "b", "x", None, "c", None, "1", "2020/01/01")])
    products = frame(spark, PRODUCTS, [("3", "1", "p"), ("11", "1", "q")])
    purchases = frame(spark, TRANSACTIONS, [("t1", "d", "11", "1", "q", "1", " 1"), ("t2", "d", "3", "1", "p", "1", "2"),
                                            ("t3", "d", "11", "1", "q", "1", "2"), ("t4", "d", "x", "1", "q", "1", None)])
    flagged_a = accounts.withColumn("_delete", F.coalesce(F.trim("state") == "TX", F.lit(False)))
    flagged_p = products.withColumn("_delete", F.col("product_id").cast("int").between(1, 10))
    out = cascade_delete(spark, accounts, products, purchases, flagged_a, flagged_p, tempfile.mkdtemp(prefix="tk-cd-") + "/o")
    got = {r["table_name"]: (r["rows_before"], r["rows_deleted"], r["rows_after"]) for r in out.collect()}
    assert got == {"customers": (3, 1, 2), "products": (2, 1, 1), "transactions": (4, 2, 2)}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trip_reports_stay_in_the_jvm_and_prune_columns(spark, sf001):
    for job in (trips.daily_avg_duration_job, trips.daily_top_stations_job, trips.bike_relocations_job,
                trips.top_routes_job, rides.ride_trends_job, rides.validate_suite_job):
        plan = _plan(job(spark, sf001))
        assert "Python" not in plan and "ArrowEvalPython" not in plan
    plan = _plan(trips.daily_trip_count_job(spark, sf001))
    assert "ReadSchema: struct<trip_id:bigint,start_time:timestamp_ntz>" in plan


def test_no_window_over_a_whole_fact_table(spark, sf001):
    import re

    for job in (trips.bike_relocations_job, trips.daily_top_stations_job, rides.station_daily_ride_counts_job):
        plan = _plan(job(spark, sf001))
        assert "Window [" in plan
        assert not re.search(r"Window \[.*\], \[\], \[", plan)


def test_top_rows_use_a_bounded_sort(spark, sf001):
    plan = _plan(trips.longest_trips_job(spark, sf001))
    assert "TakeOrderedAndProject" in plan
