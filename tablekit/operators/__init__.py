"""DataFrame -> DataFrame operators used by the jobs."""

from tablekit.operators.aggregates import (
    daily_counts,
    ranked_within,
    top_one_within,
    week_over_week,
    weekly_stats,
)
from tablekit.operators.joins import bounded_broadcast
from tablekit.operators.nearest import nearest_places
from tablekit.operators.ranking import dense_rank_desc, with_previous
from tablekit.operators.rows import count_copies, rows_at_group_max, top_rows, with_columns_once
from tablekit.operators.running import running_total

__all__ = [
    "bounded_broadcast",
    "count_copies",
    "daily_counts",
    "dense_rank_desc",
    "nearest_places",
    "ranked_within",
    "rows_at_group_max",
    "running_total",
    "top_one_within",
    "top_rows",
    "week_over_week",
    "weekly_stats",
    "with_columns_once",
    "with_previous",
]
