"""Grouped counts and the period statistics, changes and ranks built on them.

Every aggregate here is a hash aggregate with a partial step before the
shuffle, so a hot key (one station with a third of all rows) is combined on
the map side and only one row per key and task crosses the network. The
windows (week-over-week change, ranks within a group) run on those
aggregated rows, never on the raw fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.functions import iso_week, iso_year


def daily_counts(
    df: DataFrame, date: Column | str, *, count_of: str | None = None, name: str = "count"
) -> DataFrame:
    """Rows per date, as ``(date, name)``; with ``count_of``, only its non-null values count."""
    d = F.col(date) if isinstance(date, str) else date
    measure = F.count(F.col(count_of)) if count_of else F.count(F.lit(1))
    return df.groupBy(d.alias("date")).agg(measure.alias(name))


def weekly_stats(
    daily: DataFrame,
    count: str,
    *,
    prefix: str,
    year_name: str = "year",
    week_name: str = "week",
    use_iso_year: bool = True,
) -> DataFrame:
    """Mean, maximum and minimum of daily counts per ISO week.

    The year is the ISO week-numbering year, so 2019-12-30 falls in week 1 of
    2020; ``use_iso_year=False`` pairs the ISO week with the calendar year
    instead. Days without a count have no row and are not treated as zero.
    The input is already one row per date, so this shuffle is bounded by the
    calendar.
    """
    year = iso_year("date") if use_iso_year else F.year("date").cast("int")
    return (
        daily.groupBy(year.alias(year_name), iso_week("date").alias(week_name))
        .agg(
            F.avg(count).alias(f"avg_{prefix}"),
            F.max(count).alias(f"max_{prefix}"),
            F.min(count).alias(f"min_{prefix}"),
        )
    )


def week_over_week(
    daily: DataFrame,
    count: str,
    *,
    last_name: str,
    diff_name: str = "diff_from_last_week",
    how: str = "inner",
    days: int = 7,
) -> DataFrame:
    """Each date's count beside the count ``days`` calendar days earlier.

    Pairs by calendar date, not by position, so missing days never shift the
    comparison: a range window over the day number looks exactly ``days``
    back. The daily table has one row per date (bounded by the calendar, not
    by the data), so this single window partition is small, and the fact
    table behind ``daily`` is scanned once instead of once per side of a
    self-join. ``how='inner'`` keeps only dates whose earlier date has a
    count; ``how='left'`` keeps every date with nulls.
    """
    day = F.unix_date(F.col("date"))
    earlier = F.max(F.col(count)).over(Window.orderBy(day).rangeBetween(-days, -days))
    out = daily.select("date", count, earlier.alias(last_name))
    if how == "inner":
        out = out.where(F.col(last_name).isNotNull())
    elif how != "left":
        raise ValueError("how must be 'inner' or 'left'")
    return out.withColumn(diff_name, F.col(count) - F.col(last_name))


def ranked_within(
    counts: DataFrame,
    group: Sequence[str],
    count: str,
    *,
    max_rank: int | None = None,
    rank_name: str = "rank",
) -> DataFrame:
    """Rank rows within each group by descending ``count``; ties share a rank.

    A row's rank is 1 plus the number of rows in its group with a strictly
    larger count. With ``max_rank`` only rows ranked at most that are kept,
    which Spark runs as a group limit before the window.
    """
    w = Window.partitionBy(*group).orderBy(F.col(count).desc())
    ranked = counts.withColumn(rank_name, F.rank().over(w).cast("int"))
    if max_rank is not None:
        ranked = ranked.where(F.col(rank_name) <= max_rank)
    return ranked


def top_one_within(
    counts: DataFrame, group: Sequence[str], key: str, count: str
) -> DataFrame:
    """The one row per group with the largest ``count``, ties broken by the smallest ``key``.

    Uses ``min_by`` in a single aggregate instead of a window, so it keeps the
    partial-aggregation step.
    """
    order = F.struct((-F.col(count)).alias("neg"), F.col(key).alias("k"))
    best = F.min_by(F.struct(F.col(key).alias(key), F.col(count).alias(count)), order)
    return counts.groupBy(*group).agg(best.alias("_best")).select(
        *group, F.col(f"_best.{key}").alias(key), F.col(f"_best.{count}").alias(count)
    )
