"""The nearest stored photo of the same tag, and how many lie around, without listing all pairs.

Stored positions are counted in cells of several sizes. From a new photo, a cell that
lies within the distance counts as a whole, and one beyond it not at all. Only cells on
the edge, and those that may hold the nearest photo, are opened: into smaller cells if
they hold many positions, else into the positions themselves. A dense wall therefore
costs about as much as its edge is long, not as many rows as it has photos.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spraymap.functions import EARTH_RADIUS_M, haversine_m
from spraymap.operators.spatial import chord_m, neighbour_keys, with_cell
from spraymap.session import materialize

#: Each cell is cut in so many along each axis, so many times.
CUTS, LEVELS = 4, 3
#: Cells with at most so many positions are opened at once.
FEW = 16
#: Metres by which distances between cells are widened, for rounding.
SLACK = 1e-4
#: Photos that are so many metres farther away than the nearest one are as near.
AS_NEAR = 1e-3
AXES = "xyz"


def _edges(level: int, side: float) -> tuple[Column, Column]:
    """The least and greatest straight-line distance from the photo (px, py, pz) to the cell (cx, cy, cz) of a level."""
    size = side / CUTS**level
    near, far = [], []
    for axis in AXES:
        low = F.col(f"c{axis}") * size - F.col(f"p{axis}")
        high = low + size
        near.append(F.greatest(low, -high, F.lit(0.0)))
        far.append(F.greatest(F.abs(low), F.abs(high)))
    length = lambda parts: F.sqrt(reduce(lambda a, b: a + b, [x * x for x in parts]))
    return length(near) - SLACK, length(far) + SLACK


def nearest_same_tag(photos: DataFrame, stored: DataFrame, distance_m: float = 15.0) -> DataFrame:
    """For each distinct (tag_name, latitude, longitude) of ``photos``: the matches among ``stored``, if any.

    ``stored`` has id and the same columns; a match has the same tag and lies at most
    ``distance_m`` away on the sphere. Returns shots (matching rows), distance_m of the
    nearest, and nearest_id: the least id of those at most a millimetre farther away. All coordinates must be there.
    """
    at = ["tag_name", "latitude", "longitude"]
    side = chord_m(distance_m) * 1.001
    p, l, r = F.radians("latitude"), F.radians("longitude"), F.lit(EARTH_RADIUS_M)
    xyz = {"px": r * F.cos(p) * F.cos(l), "py": r * F.cos(p) * F.sin(l), "pz": r * F.sin(p)}
    points = stored.groupBy(*at).agg(F.count("*").alias("n"), F.min("id").alias("id"))
    points = materialize(with_cell(points, side / CUTS ** (LEVELS - 1)))
    cells = ["tag_name", "cx", "cy", "cz"]

    def in_cells(level: int) -> DataFrame:
        """The stored positions, with their cell of a level and the cell of the level above that holds it."""
        own = {f"c{axis}": F.floor(F.col(f"c{axis}") / CUTS ** (LEVELS - 1 - level)) for axis in AXES}
        return points.withColumns(own).withColumns({f"u{axis}": F.floor(F.col(f"c{axis}") / CUTS) for axis in AXES})

    new = with_cell(photos.select(*at).distinct().withColumns(xyz), side, "q")
    open_ = neighbour_keys(new, 1, prefix="q", out="c").drop("qx", "qy", "qz").withColumn("is_counted", F.lit(False))
    whole, single = [], []
    for level in range(LEVELS):
        here = in_cells(level)
        sizes = here.groupBy(*cells, "ux", "uy", "uz").agg(F.sum("n").alias("n"), F.count("*").alias("positions"))
        near, far = _edges(level, side)
        found = open_.join(sizes, cells if level == 0 else ["tag_name", "ux", "uy", "uz"]).withColumns({"near": near, "far": far})
        reached = F.min("far").over(Window.partitionBy(*at))
        is_inside = ~F.col("is_counted") & (F.col("far") <= chord_m(distance_m))
        is_edge = ~F.col("is_counted") & ~is_inside & (F.col("near") <= chord_m(distance_m))
        may_be_nearest = F.col("near") <= F.least(F.col("reached"), F.lit(distance_m)) + AS_NEAR
        found = found.withColumn("reached", reached).withColumns({"is_inside": is_inside, "is_open": is_edge | may_be_nearest})
        found = materialize(found.where(F.col("is_inside") | F.col("is_open")))
        whole.append(found.where("is_inside").select(*at, "n"))
        opened = found.where("is_open").withColumn("is_counted", F.col("is_counted") | F.col("is_inside"))
        is_last = (F.col("positions") <= FEW) | F.lit(level == LEVELS - 1)
        here = here.select(*cells, "n", "id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
        single.append(opened.where(is_last).select(*at, *cells[1:], "is_counted").join(here, cells).select(
            *at, "is_counted", "n", "id", haversine_m("latitude", "longitude", "lat", "lon").alias("distance")
        ))
        open_ = opened.where(~is_last).select(*at, *xyz, *[F.col(f"c{axis}").alias(f"u{axis}") for axis in AXES], "is_counted")

    matches = materialize(reduce(DataFrame.unionByName, single).where(F.col("distance") <= distance_m))
    counted = reduce(DataFrame.unionByName, whole).unionByName(matches.where("not is_counted").select(*at, "n"))
    shots = counted.groupBy(*at).agg(F.sum("n").alias("shots"))
    nearest = matches.groupBy(*at).agg(F.min("distance").alias("distance_m"))
    ids = matches.join(nearest, at).where(F.col("distance") <= F.col("distance_m") + AS_NEAR)
    ids = ids.groupBy(*at).agg(F.min("distance_m").alias("distance_m"), F.min("id").alias("nearest_id"))
    return shots.join(ids, at)


def find_repeat_shots(records: DataFrame, points: DataFrame, distance_m: float = 15.0) -> DataFrame:
    """Each row of ``records`` (source_file, tag_name, latitude, longitude) with its matches among the stored ``points``.

    Distances below a millimetre are given as 0. Without a match, or with an empty tag, shots is 0 and the rest null.
    """
    at = ["tag_name", "latitude", "longitude"]
    found = nearest_same_tag(records.where(F.col("tag_name") != ""), points.where(F.col("tag_name") != ""), distance_m)
    return records.join(found, at, "left").select(
        "source_file", "tag_name", F.coalesce("shots", F.lit(0)).alias("shots"), "nearest_id",
        F.when(F.col("distance_m") < AS_NEAR, 0.0).otherwise(F.col("distance_m")).alias("distance_m"),
    )
