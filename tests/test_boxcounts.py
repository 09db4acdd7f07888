"""Counts of points in boxes against plain comparisons, over several blocks and with equal coordinates."""

from __future__ import annotations

import random

import pytest

from spraymap.operators import boxcounts


@pytest.mark.parametrize("block", [16, 4096])
def test_counts_match_plain_comparisons(spark, monkeypatch, block):
    monkeypatch.setattr(boxcounts, "BLOCK", block)
    rng = random.Random(3)
    value = lambda: rng.choice([float(rng.randrange(12)), rng.uniform(0, 12), -0.0])
    points = list({(value(), value()) for _ in range(150)}) + [(None, 1.0), (float("nan"), 1.0)]
    boxes = [(i, value(), value(), value(), value()) for i in range(120)]
    boxes += [(200, None, 0.0, 5.0, 0.0), (201, float("inf"), float("-inf"), float("inf"), float("-inf"))]
    located = [p for p in points if p[0] is not None and p[0] == p[0]]
    inside = lambda box, p: None not in box and box[2] < p[0] < box[1] and box[4] < p[1] < box[3]

    points_df = spark.createDataFrame(points, "latitude double, longitude double")
    boxes_df = spark.createDataFrame(boxes, "box int, north double, south double, east double, west double")
    counts = {r.box: r.n for r in boxcounts.count_points_in_boxes(boxes_df, points_df, ["box"], "n").collect()}
    assert {b[0]: counts.get(b[0], 0) for b in boxes} == {b[0]: sum(inside(b, p) for p in located) for b in boxes}
    around = {(r.latitude, r.longitude): r.n for r in boxcounts.count_boxes_around_points(boxes_df, points_df, "n").collect()}
    assert around == {p: sum(inside(b, p) for b in boxes) for p in located}


def test_no_boxes(spark):
    points = spark.createDataFrame([(1.0, 2.0)], "latitude double, longitude double")
    boxes = spark.createDataFrame([], "box int, north double, south double, east double, west double")
    assert boxcounts.count_points_in_boxes(boxes, points, ["box"], "n").count() == 0
    assert [r.n for r in boxcounts.count_boxes_around_points(boxes, points, "n").collect()] == [0]
