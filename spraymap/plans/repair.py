"""Repairing the stored points table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spraymap.operators.numbering import number_rows
from spraymap.schema import POINT_COLUMNS
from spraymap.sources.versions import new_version, read_last

#: Where the map opens, and how far from there photos of this city can lie, in degrees.
CENTER, REACH = (49.488661, 8.466772), 0.5
#: Rows with the same id are told apart in this order.
REPAIR_ORDER = ["stored_id", "source_path", "image_url", "tag_name", "stored_latitude", "stored_longitude"]


def with_repaired_position(
    points: DataFrame, center: tuple[float, float] = CENTER, reach: float = REACH
) -> DataFrame:
    """Adds ``repair`` and moves each row to the first plausible of several positions (null: none is).

    These are the stored one ('none'), the same with its coordinates 'swapped', and with the
    sign of one changed ('longitude_sign', 'latitude_sign'). A plausible position is within ``reach``
    degrees of ``center`` in both directions. The old position stays in stored_latitude and stored_longitude.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    tried = {"none": (lat, lon), "swapped": (lon, lat), "longitude_sign": (lat, -lon), "latitude_sign": (-lat, lon)}
    positions = F.array(*[
        F.struct(F.lit(name).alias("repair"), y.alias("latitude"), x.alias("longitude")) for name, (y, x) in tried.items()
    ])
    is_plausible = lambda p: (F.abs(p["latitude"] - center[0]) <= reach) & (F.abs(p["longitude"] - center[1]) <= reach)
    first = F.get(F.filter(positions, is_plausible), F.lit(0))
    others = [c for c in points.columns if c not in ("latitude", "longitude")]
    return points.select(
        *others, lat.alias("stored_latitude"), lon.alias("stored_longitude"), first.alias("_first")
    ).select("*", "_first.*").drop("_first")


def with_unique_ids(rows: DataFrame, greatest: int) -> DataFrame:
    """Adds ``id``: the first row of each stored_id keeps it; all others go on from ``greatest``, in the order of both."""
    numbered = number_rows(rows, REPAIR_ORDER, out="_n")
    first = numbered.where(F.col("stored_id").isNotNull()).groupBy("stored_id").agg(F.min("_n").alias("_n")).select("_n")
    kept = numbered.join(first, "_n", "left_semi").withColumn("id", F.col("stored_id"))
    others = number_rows(numbered.join(first, "_n", "left_anti"), ["_n"], out="_k")
    return kept.unionByName(others.withColumn("id", F.col("_k") + greatest).drop("_k")).drop("_n")


def repair_points_table(points: DataFrame, root: str) -> DataFrame:
    """Writes a repaired copy of the points table, and a quarantine table of rows without a plausible position.

    Rows that are equal in all columns count once. Both tables, ``points`` and
    ``quarantine``, are one version under ``root``; the input isn't touched. Returns
    the repaired table, with each row's old id and what was done to its position.
    """
    spark = points.sparkSession
    greatest = points.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    rows = with_repaired_position(points.select(*POINT_COLUMNS).distinct().withColumnRenamed("id", "stored_id"))
    with new_version(spark, root) as folder:
        repaired = with_unique_ids(rows.where(F.col("repair").isNotNull()), greatest)
        repaired.select(*POINT_COLUMNS, "stored_id", "repair").write.parquet(f"{folder}/points")
        lost = rows.where(F.col("repair").isNull()).withColumnsRenamed({"stored_id": "id"})
        lost = lost.drop("latitude", "longitude").withColumnsRenamed({"stored_latitude": "latitude", "stored_longitude": "longitude"})
        lost.select(*POINT_COLUMNS).write.parquet(f"{folder}/quarantine")
    return read_last(spark, root, "points")
