"""Web-map tile aggregates: density, clusters, thinning and approximate counts."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spraymap.functions import MERCATOR_MAX_LATITUDE, in_tile_range, tile_x, tile_y, valid_box
from spraymap.schema import POINT_ORDER

# Precision of the distinct-count sketches: 2^12 buckets, about 1.6% error.
HLL_LG_K = 12


def with_tile(points: DataFrame, z: int) -> DataFrame:
    """Rows inside the square web map, with their tile x, y at zoom z."""
    return points.where(in_tile_range("latitude", "longitude")).select(
        "*",
        tile_x("longitude", z).cast("bigint").alias("x"),
        tile_y("latitude", z).cast("bigint").alias("y"),
    )


def tile_point_counts(points: DataFrame, z: int = 14) -> DataFrame:
    """Per tile: rows, distinct positions and distinct non-empty tags."""
    tagged = F.when(F.col("tag_name") != "", F.col("tag_name"))
    return with_tile(points, z).groupBy("x", "y").agg(
        F.count(F.lit(1)).alias("points"),
        F.count_distinct(F.struct("latitude", "longitude")).alias("positions"),
        F.count_distinct(tagged).alias("tags"),
    ).select(F.lit(z).cast("int").alias("z"), "x", "y", "points", "positions", "tags")


def approx_distinct_tags_per_tile(points: DataFrame, z: int = 14, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per tile, an HLL sketch estimate of the distinct non-empty tags.

    Sketches merge map-side, so no tile's tags are ever gathered in one place,
    and small counts are exact while the sketch is in list mode.
    """
    tagged = F.when(F.col("tag_name") != "", F.col("tag_name"))
    return with_tile(points, z).groupBy("x", "y").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(tagged, lg_k)).cast("double").alias("approx_tags")
    )


def marker_grid_clusters(selected: DataFrame, z: int = 12) -> DataFrame:
    """Per tile of the selection: markers, mean position and the most frequent tag.

    Rows are first reduced to one row per (tile, tag) with counts and sums, so
    the per-tile step sees at most one row per tag.
    """
    per_tag = with_tile(selected, z).groupBy("x", "y", "tag_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("latitude").alias("sum_lat"),
        F.sum("longitude").alias("sum_lon"),
    )
    per_tile = per_tag.groupBy("x", "y").agg(
        F.sum("n").alias("markers"),
        F.sum("sum_lat").alias("sum_lat"),
        F.sum("sum_lon").alias("sum_lon"),
        # Most rows first, then the smallest tag in byte order.
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("tag_name"))).alias("top"),
    )
    return per_tile.select(
        "x",
        "y",
        F.col("markers").cast("bigint").alias("markers"),
        (F.col("sum_lat") / F.col("markers")).alias("center_latitude"),
        (F.col("sum_lon") / F.col("markers")).alias("center_longitude"),
        F.col("top.tag_name").alias("top_tag"),
        (-F.col("top.neg_n")).cast("bigint").alias("top_tag_markers"),
    )


def thin_markers_per_tile(
    selected: DataFrame, z: int = 14, k: int = 50, order: Sequence[str] = POINT_ORDER
) -> DataFrame:
    """The first k rows of every tile in row order, with their rank 1..k.

    A rank filter on a window lets Spark insert a partial top-k per tile before
    the shuffle (WindowGroupLimit), so a dense tile sends at most k rows per
    input partition, never all of its rows.
    """
    keys = [F.col(c).asc_nulls_first() for c in order]
    w = Window.partitionBy("x", "y").orderBy(*keys)
    ranked = with_tile(selected, z).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "x", "y", F.col("rank").cast("bigint").alias("rank"), "id", "latitude", "longitude", "tag_name"
    )


def _tile_y_fraction(lat, z: int) -> F.Column:
    p = F.radians(lat)
    return (F.lit(1.0) - F.log(F.tan(p) + F.lit(1.0) / F.cos(p)) / F.lit(math.pi)) / 2.0 * float(2**z)


def tile_view_demand(bursts: DataFrame, z: int = 14) -> DataFrame:
    """Per tile: settled viewports whose open interior overlaps it, and their sessions.

    Each valid box is clipped to the square web map and exploded into the
    tiles it overlaps with positive area, then counted per tile. The output
    has one row per covered tile, so its size is the covered area in tiles:
    a whole-world viewport alone covers 4^z tiles.
    """
    lim = MERCATOR_MAX_LATITUDE
    n = F.least(F.col("north"), F.lit(lim))
    s = F.greatest(F.col("south"), F.lit(-lim))
    e = F.least(F.col("east"), F.lit(180.0))
    w = F.greatest(F.col("west"), F.lit(-180.0))
    top = float(2**z - 1)
    boxes = bursts.where(valid_box("north", "south", "east", "west")).select(
        "session_id", n.alias("n"), s.alias("s"), e.alias("e"), w.alias("w")
    ).where((F.col("s") < F.col("n")) & (F.col("w") < F.col("e")))
    xf_lo = (F.col("w") + 180.0) / 360.0 * float(2**z)
    xf_hi = (F.col("e") + 180.0) / 360.0 * float(2**z)
    ranges = boxes.select(
        "session_id",
        F.greatest(F.floor(xf_lo), F.lit(0)).cast("bigint").alias("x0"),
        F.least(F.ceil(xf_hi) - 1, F.lit(top)).cast("bigint").alias("x1"),
        F.greatest(F.floor(_tile_y_fraction(F.col("n"), z)), F.lit(0)).cast("bigint").alias("y0"),
        F.least(F.ceil(_tile_y_fraction(F.col("s"), z)) - 1, F.lit(top)).cast("bigint").alias("y1"),
    ).where((F.col("x0") <= F.col("x1")) & (F.col("y0") <= F.col("y1")))
    tiles = ranges.select(
        "session_id",
        F.explode(F.sequence("x0", "x1")).alias("x"),
        "y0",
        "y1",
    ).select("session_id", "x", F.explode(F.sequence("y0", "y1")).alias("y"))
    return tiles.groupBy("x", "y").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("session_id").alias("sessions")
    )
