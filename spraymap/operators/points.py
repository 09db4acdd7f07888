"""Operators on the stored points table: selection, bounds and checks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spraymap.functions import is_located, strictly_inside


def located(points: DataFrame) -> DataFrame:
    """Rows whose latitude and longitude are both non-NULL and not NaN."""
    return points.where(is_located("latitude", "longitude"))


def keep_tagged(points: DataFrame) -> DataFrame:
    """Rows with a non-NULL, non-empty tag. No trimming or case folding."""
    return points.where(F.col("tag_name") != "")


def filter_tags(points: DataFrame, tags: Iterable[str] | None = None) -> DataFrame:
    """Rows whose tag is in ``tags``: exact, case-sensitive, NULL never matches.

    ``None`` selects every non-empty tag. The values are passed as literals,
    never spliced into SQL text, so a value such as ``x') or 1=1 --`` matches
    only a tag equal to it. An empty list selects nothing.
    """
    if tags is None:
        return keep_tagged(points)
    values = sorted({t for t in tags if t is not None})
    if not values:
        return points.where(F.lit(False))
    return points.where(F.col("tag_name").isin(values))


def filter_bounds(points: DataFrame, north, south, east, west) -> DataFrame:
    """Located rows strictly inside the box, on the stored coordinates."""
    return located(points).where(
        strictly_inside("latitude", "longitude", north, south, east, west)
    )


def with_colocated_count(points: DataFrame, out: str = "colocated") -> DataFrame:
    """Located rows plus the number of located rows at exactly the same position.

    Counts are aggregated per position first (map-side partial counts), then
    joined back, so a wall holding a large share of all photos is counted
    without gathering its rows into one window partition.
    """
    pts = located(points)
    counts = pts.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias(out))
    return pts.join(counts, ["latitude", "longitude"]).select(*points.columns, out)


def colocated_groups(points: DataFrame) -> DataFrame:
    """Positions shared by two or more located rows, with their ids and tags."""
    tagged = F.col("tag_name") != ""
    return (
        located(points)
        .groupBy("latitude", "longitude")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.array_sort(F.collect_list("id")).alias("ids"),
            F.array_sort(F.collect_set(F.when(tagged, F.col("tag_name")))).alias("tags"),
            F.count_if(~F.coalesce(tagged, F.lit(False))).alias("untagged"),
        )
        .where(F.col("rows") >= 2)
    )


def point_problems(points: DataFrame) -> DataFrame:
    """One row per id and problem: NULL or NaN coordinates and repeated ids.

    ``rows`` counts the table rows with that id showing the problem; for
    ``duplicate_id`` it is the number of rows carrying the id. One grouped
    aggregation with map-side combine; no row is moved twice.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    has_null = lat.isNull() | lon.isNull()
    has_nan = F.coalesce(F.isnan(lat), F.lit(False)) | F.coalesce(F.isnan(lon), F.lit(False))
    per_id = points.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(has_null).alias("n_null"),
        F.count_if(has_nan).alias("n_nan"),
    )
    problems = F.array(
        F.when(F.col("n_null") > 0, F.struct(F.lit("null_coordinate").alias("reason"), F.col("n_null").alias("rows"))),
        F.when(F.col("n_nan") > 0, F.struct(F.lit("nan_coordinate").alias("reason"), F.col("n_nan").alias("rows"))),
        F.when(F.col("n") >= 2, F.struct(F.lit("duplicate_id").alias("reason"), F.col("n").alias("rows"))),
    )
    return (
        per_id.select("id", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("p"))
        .select("id", F.col("p.reason").alias("reason"), F.col("p.rows").cast("bigint").alias("rows"))
    )


class PointsTableError(ValueError):
    """The points table breaks its constraints; nothing is written or served."""


def check_points(points: DataFrame) -> dict[str, int]:
    """Raise PointsTableError when the table has any problem; else return {}.

    Only the per-reason totals reach the driver (at most three numbers).
    """
    totals = (
        point_problems(points).groupBy("reason").agg(F.sum("rows").alias("rows")).collect()
    )
    found = {r["reason"]: int(r["rows"]) for r in totals}
    if found:
        raise PointsTableError(f"points table rejected: {found}")
    return found

