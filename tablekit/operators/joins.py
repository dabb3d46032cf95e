"""Joins against a small side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.session import materialize

# Largest small side, in rows, that is broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``small``, marked for broadcast only when it has at most ``max_rows`` rows.

    The small side (an aggregate, a key set, a dimension table) is written
    once to the checkpoint folder and counted there, so the size behind the
    broadcast is measured, not guessed, and the side is not recomputed by the
    join. Beyond the bound it stays a plain shuffle join, which adaptive
    execution can still split when a key is skewed. Deciding before the join
    runs keeps the large side from being shuffled at all when the small side
    fits.
    """
    written = materialize(small)
    return F.broadcast(written) if written.count() <= max_rows else written
