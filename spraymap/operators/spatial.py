"""Proximity jobs on photo positions: linked spots, nearest-neighbour votes, hotspots.

Distances are great-circle (haversine) on a sphere of radius 6,371,008.8 m.
Candidate pairs come from a grid on the Earth-centred unit sphere scaled to
metres (x, y, z), which has no trouble at the poles or the date line: the
straight-line (chord) distance grows monotonically with the great-circle
distance, so two positions within d metres are at most the chord of d apart
on each axis and lie in the same or a nearby cell. Exact distances are then
tested on those candidates only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spraymap.functions import EARTH_RADIUS_M, haversine_m, is_located
from spraymap.session import written


def chord_m(distance_m: float) -> float:
    """Straight-line distance between two points ``distance_m`` apart on the sphere."""
    return 2 * EARTH_RADIUS_M * math.sin(distance_m / (2 * EARTH_RADIUS_M))


def _xyz(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    p, l = F.radians(lat), F.radians(lon)
    r = F.lit(EARTH_RADIUS_M)
    return r * F.cos(p) * F.cos(l), r * F.cos(p) * F.sin(l), r * F.sin(p)


def with_cell(df: DataFrame, side_m: float, prefix: str = "c") -> DataFrame:
    """Add the integer 3-D grid cell (prefix x, y, z) of each position."""
    x, y, z = _xyz(F.col("latitude"), F.col("longitude"))
    return df.withColumns(
        {
            f"{prefix}x": F.floor(x / side_m).cast("bigint"),
            f"{prefix}y": F.floor(y / side_m).cast("bigint"),
            f"{prefix}z": F.floor(z / side_m).cast("bigint"),
        }
    )


def _offsets(reach: int) -> list[tuple[int, int, int]]:
    r = range(-reach, reach + 1)
    return [(a, b, c) for a in r for b in r for c in r]


def neighbour_keys(df: DataFrame, reach: int, prefix: str = "c", out: str = "n", only_after: bool = False) -> DataFrame:
    """Explode each row into the keys of the cells within ``reach`` cells per axis.

    With ``only_after`` just the cells with a larger key (in x, y, z order) are
    produced, so each unordered pair of distinct cells is met once.
    """
    offs = [o for o in _offsets(reach) if o != (0, 0, 0)] if only_after else _offsets(reach)
    if only_after:
        offs = [o for o in offs if o > (0, 0, 0)]
    arr = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c")) for a, b, c in offs])
    e = df.withColumn("_o", F.explode(arr))
    return e.withColumns(
        {
            f"{out}x": F.col(f"{prefix}x") + F.col("_o.a"),
            f"{out}y": F.col(f"{prefix}y") + F.col("_o.b"),
            f"{out}z": F.col(f"{prefix}z") + F.col("_o.c"),
        }
    ).drop("_o")


def connected_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected components of a graph by contraction.

    ``nodes`` (node, label) has each node once, with a comparable label. ``edges``
    (src, dst) are undirected. In each round all nodes are put in a new random order, and
    each is merged into the first of itself and its neighbours. About half of the nodes
    remain, with the edges between them, so even long chains take few rounds. The merges
    are then followed back from the last round to the first. Their tables grow with the
    graph and compress well, so joins sort them: broadcasts would gather in the driver.
    Returns (node, label) with label = the smallest label of the component.
    """
    src, dst = F.col("src"), F.col("dst")
    both = edges.select("src", "dst").unionByName(edges.select(dst.alias("src"), src.alias("dst")))
    # Written in each round: the size that Spark expects of a join is a product, and over
    # many rounds such a number would get too many digits for the driver's memory.
    links = written(both.where(src != dst).distinct(), "graph-links")
    merges = []
    while not links.isEmpty():
        place = lambda node: F.struct(F.xxhash64(node, F.lit(len(merges))).alias("place"), node.alias("node"))
        first = links.groupBy("src").agg(F.min(place(dst)).alias("first"))
        merged = written(first.select(src.alias("node"), F.least("first", place(src))["node"].alias("into")), "graph-merges")
        merges.append(merged)
        links = links.join(merged.toDF("src", "a").hint("merge"), "src").join(merged.toDF("dst", "b").hint("merge"), "dst").select("a", "b")
        links = written(links.toDF("src", "dst").where(src != dst).distinct(), "graph-links")
    parts = nodes.select("node", "label", F.col("node").alias("part"))
    if merges:
        into = merges.pop()
        for merged in reversed(merges):
            into = merged.join(into.toDF("into", "part").hint("merge"), "into", "left").select("node", F.coalesce("part", "into").alias("into"))
        parts = nodes.join(into.hint("merge"), "node", "left").select("node", "label", F.coalesce("into", "node").alias("part"))
    parts = written(parts, "graph-parts")
    least = parts.groupBy("part").agg(F.min("label").alias("label"))
    return written(parts.select("node", "part").join(least.hint("merge"), "part").select("node", "label"), "graph-labels")


def linked_groups(positions: DataFrame, distance_m: float, group_cols: list[str] = ()) -> DataFrame:
    """Label each distinct position with its component of links within ``distance_m``.

    ``positions`` has one row per distinct (group_cols..., latitude, longitude)
    with ``min_id`` (smallest row id there). Positions in one grid cell of side
    chord/sqrt(3) (slightly less, for rounding) are all within the distance
    and form one node; pairs of positions in different cells at most two cells
    apart are tested exactly and linked. Returns the input columns plus
    ``label`` = struct(min_id, node) of the component's smallest node.
    """
    group_cols = list(group_cols)
    c = chord_m(distance_m)
    side = c / math.sqrt(3) * 0.999
    cells = with_cell(positions, side)
    node_key = F.struct(*[F.col(g) for g in group_cols], "cx", "cy", "cz")
    cells = cells.withColumn("node", node_key)
    nodes = cells.groupBy("node").agg(F.min("min_id").alias("min_id"))
    nodes = nodes.select("node", F.struct("min_id", "node").alias("label"))

    a = neighbour_keys(cells, 2, only_after=True).select(
        *group_cols, "node", "nx", "ny", "nz",
        F.col("latitude").alias("lat_a"), F.col("longitude").alias("lon_a"),
    )
    b = cells.select(
        *group_cols, F.col("node").alias("node_b"),
        F.col("cx").alias("nx"), F.col("cy").alias("ny"), F.col("cz").alias("nz"),
        F.col("latitude").alias("lat_b"), F.col("longitude").alias("lon_b"),
    )
    pairs = a.join(b, [*group_cols, "nx", "ny", "nz"])
    linked = pairs.where(haversine_m("lat_a", "lon_a", "lat_b", "lon_b") <= distance_m)
    edges = linked.select(F.col("node").alias("src"), F.col("node_b").alias("dst")).distinct()
    labels = connected_labels(nodes, edges)
    return cells.join(labels.hint("merge"), "node").drop("node", "cx", "cy", "cz")


def distinct_positions(points: DataFrame, group_cols: list[str] = ()) -> DataFrame:
    """One row per located (group_cols..., latitude, longitude): rows and smallest id."""
    return (
        points.where(is_located("latitude", "longitude"))
        .groupBy(*group_cols, "latitude", "longitude")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("id").alias("min_id"))
    )


def spot_clusters(points: DataFrame, distance_m: float = 15.0) -> DataFrame:
    """Per distinct position: its spot (component of links within the distance)."""
    pos = linked_groups(distinct_positions(points), distance_m)
    per_spot = pos.groupBy("label").agg(
        F.sum("rows").alias("spot_rows"), F.count(F.lit(1)).alias("spot_positions")
    )
    return pos.join(per_spot, "label").select(
        "latitude",
        "longitude",
        F.col("label.min_id").alias("spot_id"),
        F.col("spot_rows").cast("bigint"),
        F.col("spot_positions").cast("bigint"),
    )


def tag_hotspots(points: DataFrame, distance_m: float = 100.0, top: int | None = None) -> DataFrame:
    """Each tag's main areas: components of its positions linked within
    ``distance_m``, ranked by photos, with centre, extent and radius.

    ``top`` limits the report to so many areas for each tag; by default it has all.
    """
    tagged = points.where(F.col("tag_name") != "")
    pos = linked_groups(distinct_positions(tagged, ["tag_name"]), distance_m, ["tag_name"])
    spots = pos.groupBy("tag_name", "label").agg(
        F.sum("rows").alias("photos"),
        F.count(F.lit(1)).alias("positions"),
        (F.sum(F.col("latitude") * F.col("rows")) / F.sum("rows")).alias("center_latitude"),
        (F.sum(F.col("longitude") * F.col("rows")) / F.sum("rows")).alias("center_longitude"),
        F.min("latitude").alias("min_latitude"),
        F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("min_longitude"),
        F.max("longitude").alias("max_longitude"),
    )
    radius = pos.join(spots.select("tag_name", "label", "center_latitude", "center_longitude"), ["tag_name", "label"])
    radius = radius.groupBy("tag_name", "label").agg(
        F.max(haversine_m("latitude", "longitude", "center_latitude", "center_longitude")).alias("radius_m")
    )
    ranked = spots.join(radius, ["tag_name", "label"]).withColumn(
        "hotspot",
        F.row_number().over(Window.partitionBy("tag_name").orderBy(F.desc("photos"), F.col("label"))),
    )
    if top is not None:
        ranked = ranked.where(F.col("hotspot") <= top)
    return ranked.select(
        "tag_name",
        F.col("hotspot").cast("bigint"),
        F.col("photos").cast("bigint"),
        F.col("positions").cast("bigint"),
        "center_latitude",
        "center_longitude",
        "radius_m",
        "min_latitude",
        "max_latitude",
        "min_longitude",
        "max_longitude",
    )


def suggest_missing_tags(points: DataFrame, distance_m: float = 50.0, k: int = 5) -> DataFrame:
    """For each untagged located row, the majority tag of its k nearest tagged rows.

    Every row of one labelled position is at the same distance from a
    candidate, so each labelled position keeps only its first k rows (by id,
    then source_path) before any pair is formed; candidates are handled per
    distinct position and joined back to their rows.
    """
    located_rows = points.where(is_located("latitude", "longitude"))
    candidates = located_rows.where(F.coalesce(F.col("tag_name") == "", F.lit(True)))
    labelled = located_rows.where(F.col("tag_name") != "")
    first_k = Window.partitionBy("latitude", "longitude").orderBy(
        F.col("id").asc_nulls_first(), F.col("source_path").asc_nulls_first()
    )
    lab = labelled.withColumn("_r", F.row_number().over(first_k)).where(F.col("_r") <= k)
    side = chord_m(distance_m)
    lab = with_cell(lab, side).select(
        F.col("cx").alias("nx"), F.col("cy").alias("ny"), F.col("cz").alias("nz"),
        F.col("latitude").alias("lat_l"), F.col("longitude").alias("lon_l"),
        F.col("id").alias("id_l"), F.col("source_path").alias("path_l"), F.col("tag_name").alias("tag_l"),
    )
    cand_pos = candidates.select("latitude", "longitude").distinct()
    probes = neighbour_keys(with_cell(cand_pos, side), 1)
    pairs = probes.join(lab, ["nx", "ny", "nz"]).withColumn(
        "dist", haversine_m("latitude", "longitude", "lat_l", "lon_l")
    ).where(F.col("dist") <= distance_m)
    nearest = Window.partitionBy("latitude", "longitude").orderBy(
        "dist", F.col("id_l").asc_nulls_first(), F.col("path_l").asc_nulls_first()
    )
    top = pairs.withColumn("_rank", F.row_number().over(nearest)).where(F.col("_rank") <= k)
    per_tag = top.groupBy("latitude", "longitude", "tag_l").agg(
        F.count(F.lit(1)).alias("votes"), F.min("_rank").alias("first_rank")
    )
    # Most votes, then the tag whose nearest member comes first.
    choice = per_tag.groupBy("latitude", "longitude").agg(
        F.min(F.struct((-F.col("votes")).alias("nv"), F.col("first_rank"), F.col("tag_l"))).alias("best"),
        F.sum("votes").alias("neighbours"),
    )
    return candidates.join(choice, ["latitude", "longitude"], "left").select(
        "id",
        "latitude",
        "longitude",
        F.col("best.tag_l").alias("suggested_tag"),
        F.coalesce(-F.col("best.nv"), F.lit(0)).cast("bigint").alias("votes"),
        F.coalesce("neighbours", F.lit(0)).cast("bigint").alias("neighbours"),
    )
