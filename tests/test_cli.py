"""The command-line runner lists jobs and runs one into a folder."""

from __future__ import annotations

import tempfile

from tablekit.__main__ import available_jobs, main


def test_lists_every_job():
    jobs = available_jobs()
    assert "trips.daily_top_stations" in jobs and "rides.ride_trends" in jobs
    assert all(callable(fn) for fn in jobs.values())


def test_runs_a_job_into_a_folder(spark, sf001):
    out = tempfile.mkdtemp(prefix="tk-cli-") + "/result"
    main(["run", "trips.monthly_top_station", sf001, "--out", out])
    from tablekit.plans.trips import monthly_top_station_job

    written = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert written == sorted(tuple(r) for r in monthly_top_station_job(spark, sf001).collect())
