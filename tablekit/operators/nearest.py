"""The nearest place to each of many points on the earth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.session import materialize

EARTH_RADIUS_M = 6_371_000.0

# Edge of a grid cell in metres on the first search, and how much larger it is on
# each next one. The last cells are larger than the earth.
FIRST_CELL_M, GROWTH = 1_000.0, 8
CELLS_M = tuple(FIRST_CELL_M * GROWTH**i for i in range(6))


def great_circle_m(lat: Column, lng: Column, other_lat: Column, other_lng: Column) -> Column:
    """Distance in metres over the surface of a sphere, from coordinates in degrees."""
    squared = lambda angle: F.sin(angle / 2) * F.sin(angle / 2)
    part = squared(F.radians(other_lat - lat)) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * squared(
        F.radians(other_lng - lng)
    )
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def grid_cell(lat: Column, lng: Column, edge: float) -> list[Column]:
    """The cell of a point in a grid through the whole globe, which has no seams or poles."""
    lat, lng = F.radians(lat), F.radians(lng)
    place = (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))
    return [F.floor(axis * (EARTH_RADIUS_M / edge)) for axis in place]


def nearest_places(points: DataFrame, places: DataFrame, tie: str) -> DataFrame:
    """The nearest of ``places`` for each distinct point of ``points``, at any distance.

    Both have ``lat`` and ``lng`` in degrees. Returns ``lat``, ``lng``,
    ``distance_m`` and ``place``, the nearest row's column ``tie``; at equal
    distance the smallest one. Points meet only the places in their own and the
    adjoining cells of a grid. A place found within one cell's edge is the
    nearest, as all places further off in the grid are further away; other points
    try again with larger cells, until all are settled. Without places there are
    no rows.
    """
    open_points = materialize(points.select("lat", "lng").distinct())
    settled, axes = [], ("x", "y", "z")
    for edge in CELLS_M:
        around = F.array(*map(F.lit, (-1, 0, 1)))
        cells = places.select(tie, F.col("lat").alias("_lat"), F.col("lng").alias("_lng"), *(
            cell.alias(axis) for cell, axis in zip(grid_cell(F.col("lat"), F.col("lng"), edge), axes)
        ))
        for axis in axes:
            cells = cells.withColumn("_step", F.explode(around)).withColumn(axis, F.col(axis) + F.col("_step"))
        own = open_points.select("lat", "lng", *(
            cell.alias(axis) for cell, axis in zip(grid_cell(F.col("lat"), F.col("lng"), edge), axes)
        ))
        distance = great_circle_m(F.col("lat"), F.col("lng"), F.col("_lat"), F.col("_lng"))
        found = own.join(cells.drop("_step"), list(axes), "left").groupBy("lat", "lng").agg(
            F.min(F.when(F.col(tie).isNotNull(), F.struct(distance.alias("distance_m"), F.col(tie).alias("place")))).alias("best")
        )
        found = materialize(found)
        near = F.coalesce(F.col("best.distance_m") <= edge, F.lit(False)) | (F.lit(edge) > 2 * EARTH_RADIUS_M)
        settled.append(found.where(near & F.col("best").isNotNull()).select("lat", "lng", "best.*"))
        open_points = found.where(~near).select("lat", "lng")
        if open_points.isEmpty():
            break
    result = settled[0]
    for more in settled[1:]:
        result = result.union(more)
    return result
