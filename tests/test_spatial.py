"""Proximity jobs against brute-force computations on small tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from spraymap.functions import EARTH_RADIUS_M
from spraymap.operators import spatial as SP


def _hav(lat1, lon1, lat2, lon2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    dp = p2 - p1
    dl = np.radians(lon2) - np.radians(lon1)
    a = np.sin(dp / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.clip(a, 0, 1)))


def _located(pdf):
    return pdf[pdf.latitude.notna() & pdf.longitude.notna() & ~np.isnan(pdf.latitude) & ~np.isnan(pdf.longitude)]


def brute_spots(pdf, dist):
    pts = _located(pdf)
    pos = pts.groupby(["latitude", "longitude"]).agg(rows=("id", "size"), min_id=("id", "min")).reset_index()
    n = len(pos)
    parent = list(range(n))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    lat, lon = pos.latitude.to_numpy(), pos.longitude.to_numpy()
    for i in range(n):
        d = _hav(lat[i], lon[i], lat[i + 1 :], lon[i + 1 :])
        for j in np.nonzero(d <= dist)[0]:
            a, b = find(i), find(i + 1 + j)
            if a != b:
                parent[a] = b
    roots = [find(i) for i in range(n)]
    pos["root"] = roots
    agg = pos.groupby("root").agg(spot_id=("min_id", "min"), spot_rows=("rows", "sum"), spot_positions=("rows", "size"))
    out = pos.join(agg, on="root")
    return sorted(
        (r.latitude, r.longitude, int(r.spot_id), int(r.spot_rows), int(r.spot_positions)) for r in out.itertuples()
    )


def test_chains_across_cells_poles_and_date_line(spark):
    step = 14.0 / 111195.0
    rows = [(i + 1, 49.0 + i * step, 8.0, "a", "a.jpg", f"p{i}") for i in range(12)]
    rows += [(100, 10.0, 179.99995, "b", "b.jpg", "q1"), (101, 10.0, -179.99995, "b", "b.jpg", "q2")]
    rows += [(200, 89.99995, 0.0, "c", "c.jpg", "r1"), (201, 89.99995, 180.0, "c", "c.jpg", "r2")]
    rows += [(300, 0.0, 0.0, "d", "d.jpg", "s1"), (301, 0.0, 0.0, None, "d.jpg", "s2")]
    df = spark.createDataFrame(
        rows, "id long, latitude double, longitude double, tag_name string, image_url string, source_path string"
    )
    got = sorted(tuple(r) for r in SP.spot_clusters(df).collect())
    assert got == brute_spots(df.toPandas(), 15.0)
    spots = {(r[0], r[1]): r[2] for r in got}
    assert spots[(49.0 + 11 * step, 8.0)] == 1
    assert spots[(10.0, -179.99995)] == 100
    assert spots[(89.99995, 180.0)] == 200


def brute_suggest(pdf, dist, k=5):
    pts = _located(pdf)
    cand = pts[pts.tag_name.isna() | (pts.tag_name == "")]
    lab = pts[pts.tag_name.notna() & (pts.tag_name != "")]
    out = []
    for r in cand.itertuples():
        d = _hav(r.latitude, r.longitude, lab.latitude.to_numpy(), lab.longitude.to_numpy())
        near = lab.assign(dist=d)[d <= dist]
        near = near.assign(sp=near.source_path.fillna("")).sort_values(["dist", "id", "sp"]).head(k)
        if len(near) == 0:
            out.append((r.id, r.latitude, r.longitude, None, 0, 0))
            continue
        order = list(near.tag_name)
        counts = {}
        for t in order:
            counts[t] = counts.get(t, 0) + 1
        best = max(counts.values())
        tag = next(t for t in order if counts[t] == best)
        out.append((r.id, r.latitude, r.longitude, tag, best, len(near)))
    return sorted(out, key=repr)


def test_long_chain_keeps_plans_small(spark):
    """Many rounds of joins must not multiply the size that Spark expects of the labels."""
    chain = [int(i) for i in np.random.default_rng(1).permutation(200)]
    nodes = spark.createDataFrame([(i, (i, i)) for i in chain], "node bigint, label struct<min_id bigint, node bigint>")
    links = spark.createDataFrame(list(zip(chain, chain[1:])), "src bigint, dst bigint")
    labels = SP.connected_labels(nodes, links)
    assert [tuple(r) for r in labels.groupBy("label.min_id").count().collect()] == [(0, 200)]
    assert int(str(labels._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 2**40


def test_components_are_joined_without_broadcasts(spark, monkeypatch):
    """Broadcast tables of all rounds would gather in the driver's memory."""
    plans = []

    def noted(df, name, write=SP.written):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, name)

    monkeypatch.setattr(SP, "written", noted)
    links = spark.createDataFrame([(i, i + 1) for i in range(20)], "src bigint, dst bigint")
    nodes = spark.createDataFrame([(i, i) for i in range(21)], "node bigint, label bigint")
    assert {r.label for r in SP.connected_labels(nodes, links).collect()} == {0}
    assert any("SortMergeJoin" in plan for plan in plans) and not any("BroadcastHashJoin" in plan for plan in plans)
