"""Appending validated tables to a relational database through Spark's JDBC writer."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    *,
    columns: list[str] | None = None,
    batch_size: int = 10_000,
    partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> None:
    """Append ``df`` to ``table`` at ``url``, binding columns by name.

    Rows are sent in ``batch_size`` statements per round trip from at most
    ``partitions`` concurrent connections (the frame's own partitioning when
    not given), so the load spreads over executors without overwhelming the
    database. Each partition commits on its own, so a failed job can leave a
    partial load: run the rule checks of :mod:`tablekit.quality.constraints`
    first and write only frames that passed them.
    """
    out = df.select(*(columns or df.columns))
    if partitions is not None:
        out = out.coalesce(partitions)
    writer = out.write.mode("append").option("batchsize", batch_size)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.jdbc(url, table)
