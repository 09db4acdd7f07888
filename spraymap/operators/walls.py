"""Which tag held a wall when: runs of equal tags among the photos of one spot, in time order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spraymap.operators.numbering import number_rows
from spraymap.operators.spatial import linked_groups
from spraymap.session import materialize

WALL = ["wall_latitude", "wall_longitude"]


def wall_history(photos: DataFrame, distance_m: float = 15.0) -> DataFrame:
    """The stints of each wall, from ``photos`` (latitude, longitude, tag_name, captured: text that sorts by time).

    Positions at most ``distance_m`` apart are linked, and linked positions are one wall, known by its
    least latitude, then longitude. Its photos follow one another by ``captured``, then tag. A stint is a longest run of
    one tag. Returns for each stint its number in the wall, tag_name, previous_tag (null for the
    first), first_capture, last_capture and photos. No column may be null.

    Rows are compared with the one before by a join on their numbers, so a wall with many photos is spread over many tasks.
    """
    positions = photos.select("latitude", "longitude", F.lit(0).alias("min_id")).distinct()
    linked = materialize(linked_groups(positions, distance_m))
    walls = linked.groupBy("label").agg(F.min(F.struct("latitude", "longitude")).alias("at"))
    walls = linked.join(walls, "label").select(
        "latitude", "longitude", F.col("at.latitude").alias("wall_latitude"), F.col("at.longitude").alias("wall_longitude")
    )
    rows = photos.join(walls, ["latitude", "longitude"]).select(*WALL, "captured", "tag_name")
    rows = number_rows(rows, ["captured", "tag_name"], out="n", within=WALL, size_col="size")

    before = rows.select(
        *WALL, (F.col("n") + 1).alias("n"), F.col("tag_name").alias("previous_tag"), F.col("captured").alias("captured_before")
    )
    starts = rows.join(before, [*WALL, "n"], "left").where(~F.col("tag_name").eqNullSafe(F.col("previous_tag")))
    starts = number_rows(starts, ["n"], out="stint", within=WALL)
    # A stint ends before the next one starts, the last one with the wall's last photo.
    following = starts.select(
        *WALL, (F.col("stint") - 1).alias("stint"), F.col("n").alias("next"), F.col("captured_before").alias("end")
    )
    last = rows.where(F.col("n") == F.col("size")).select(*WALL, F.col("captured").alias("wall_end"))
    return starts.join(following, [*WALL, "stint"], "left").join(last, WALL).select(
        *WALL, "stint", "tag_name", "previous_tag",
        F.col("captured").alias("first_capture"),
        F.coalesce("end", "wall_end").alias("last_capture"),
        (F.coalesce("next", F.col("size") + 1) - F.col("n")).alias("photos"),
    )
