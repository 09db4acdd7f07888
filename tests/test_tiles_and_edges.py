"""Edge cases of the map operators on small rows built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from spraymap.functions import print_coordinate
from spraymap.operators import points as P
from spraymap.operators import tags as TG
from spraymap.operators.tiles import tile_view_demand

SCHEMA = "id long, latitude double, longitude double, tag_name string, image_url string, source_path string"


def pts(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_tile_view_demand_matches_brute_force(spark):
    z = 3
    boxes = spark.createDataFrame(
        [(1, 40.0, 10.0, 50.0, 0.0), (2, 85.0511, -85.0511, 180.0, -180.0), (3, 10.0, 20.0, 5.0, 1.0), (1, None, 0.0, 1.0, 0.0)],
        "session_id long, north double, south double, east double, west double",
    )
    got = {(r.x, r.y): (r.views, r.sessions) for r in tile_view_demand(boxes, z).collect()}

    def lat_of(t):
        return math.degrees(math.atan(math.sinh(math.pi * (1 - 2 * t / 2**z))))

    want = {}
    for sid, n, s, e, w in [(1, 40.0, 10.0, 50.0, 0.0), (2, 85.0511, -85.0511, 180.0, -180.0)]:
        for x in range(2**z):
            for y in range(2**z):
                x0, x1 = x / 2**z * 360 - 180, (x + 1) / 2**z * 360 - 180
                ytop, ybot = lat_of(y), lat_of(y + 1)
                if w < x1 and e > x0 and s < ytop and n > ybot:
                    v, ss = want.get((x, y), (0, set()))
                    want[(x, y)] = (v + 1, ss | {sid})
    assert got == {k: (v, len(ss)) for k, (v, ss) in want.items()}


def test_filter_tags_exact_and_safe(spark):
    df = pts(spark, [(1, 1.0, 1.0, "a", "a.jpg", "a.jpg"), (2, 1.0, 1.0, "A", "A.jpg", "A.jpg"), (3, 1.0, 1.0, None, None, None)])
    assert [r.id for r in P.filter_tags(df, ["a"]).collect()] == [1]
    assert P.filter_tags(df, []).count() == 0
    assert P.filter_tags(df, ["x') or 1=1 --"]).count() == 0
    assert P.filter_tags(df, []).columns == df.columns


def test_bounds_are_strict_and_inverted_boxes_empty(spark):
    df = pts(spark, [(1, 49.5, 8.46, "a", "u", "p"), (2, 49.49, 8.46, "a", "u", "p"), (3, float("nan"), 8.46, "a", "u", "p")])
    assert [r.id for r in P.filter_bounds(df, 49.50, 49.48, 8.48, 8.45).collect()] == [2]
    assert P.filter_bounds(df, 49.48, 49.50, 8.48, 8.45).count() == 0
    assert P.filter_bounds(df, None, 49.48, 8.48, 8.45).count() == 0


def test_palette_wraps_and_sorts_by_bytes(spark):
    tags = ["b", "Z", "ä", "a", "a", "", None] + [f"t{i:02d}" for i in range(8)]
    df = pts(spark, [(i, 1.0, 1.0, t, "u", "p") for i, t in enumerate(tags)])
    pal = {r.tag_name: (r.tag_index, r.color) for r in TG.tag_palette(df).collect()}
    order = sorted(pal, key=lambda t: pal[t][0])
    assert order[:3] == ["Z", "a", "b"] and order[-1] == "ä"
    assert pal[order[10]][1] == TG.DEFAULT_PALETTE[0]


@pytest.mark.parametrize("value,text", [(8.0, "8"), (49.5, "49.5"), (-0.0001, "-0.0001"), (10.25, "10.25")])
def test_print_coordinate(spark, value, text):
    assert spark.range(1).select(print_coordinate(F.lit(value))).first()[0] == text
