"""The nightly refresh, tile counts that grow by batches, and repairs of the points table."""

from __future__ import annotations

import os
import random

import pytest

from spraymap.operators.tiles import tile_point_counts
from spraymap.plans import refresh, repair
from spraymap.plans.ingest import NoPositionsError, append_batch, photo_candidates
from spraymap.plans.tile_state import TileCounts
from spraymap.schema import POINTS_SCHEMA
from spraymap.sources import versions as V
from spraymap.sources.tables import load, load_points

def plain(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("folder, z", [("sf0.001", 14), ("odd", 3)])
def test_tile_counts_equal_a_full_count_after_every_batch(spark, data_root, workdir, monkeypatch, folder, z):
    tables = os.path.join(data_root, folder)
    table = load_points(spark, tables)
    candidates = photo_candidates(load(spark, tables, "photo_files")).toPandas().sample(frac=1, random_state=z)
    root = os.path.join(workdir, "counts")
    state = TileCounts(spark, root, table, z)
    assert plain(state.counts()) == plain(tile_point_counts(table, z))
    half = len(candidates) // 2
    batches = [spark.createDataFrame(part) for part in (candidates[:half], candidates[half:])]
    with monkeypatch.context() as m:
        m.setattr(V, "publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            state.add(batches[0])
    assert plain(state.counts()) == plain(tile_point_counts(table, z))
    for batch in (batches[1], batches[0], batches[1], batches[0].limit(0)):
        state.add(batch)
        table = append_batch(table, batch).cache()
        assert plain(TileCounts(spark, root, load_points(spark, tables), z).counts()) == plain(tile_point_counts(table, z))
    assert len(V.versions(spark, root)) == 3


def plain_repair(rows):
    """The same repair in plain Python: (id, latitude, longitude, repair) for each remaining row."""
    nulls_first = lambda v: (v is not None, v.encode() if isinstance(v, str) else v or 0)
    greatest, seen, out = max(r[0] for r in rows), set(), []
    kept = []
    for row in set(rows):
        lat, lon = row[1:3]
        if None in (lat, lon):
            continue
        for name, y, x in (("none", lat, lon), ("swapped", lon, lat), ("longitude_sign", lat, -lon), ("latitude_sign", -lat, lon)):
            if abs(y - repair.CENTER[0]) <= repair.REACH and abs(x - repair.CENTER[1]) <= repair.REACH:
                kept.append((row, y, x, name))
                break
    for row, y, x, name in sorted(kept, key=lambda k: [nulls_first(k[0][i]) for i in (0, 5, 4, 3, 1, 2)]):
        new = row[0]
        if new in seen:
            new = greatest = greatest + 1
        seen.add(row[0])
        out.append((new, y, x, name))
    return sorted(out)


def test_repair_follows_the_rules_and_changes_nothing_the_second_time(spark, workdir):
    random.seed(3)
    lat, lon = repair.CENTER
    places = [(lat, lon), (lon, lat), (lat, -lon), (-lat, lon), (-lat, -lon), (0.0, 0.0), (None, lon), (float("nan"), lon), (lat + 0.51, lon)]
    rows = [(random.randint(1, 60), *random.choice(places), random.choice(["a", None, ""]), random.choice(["é.jpg", "z.jpg", None]), random.choice(["p/1", None])) for _ in range(300)]
    points = spark.createDataFrame(rows, POINTS_SCHEMA)
    root = os.path.join(workdir, "repaired")
    got = repair.repair_points_table(points, root)
    assert sorted((r.id, r.latitude, r.longitude, r.repair) for r in got.collect()) == plain_repair([r for r in rows if r[1] == r[1]])
    lost = V.read_last(spark, root, "quarantine")
    assert got.count() + lost.count() == points.distinct().count()
    again = repair.repair_points_table(got.select(*points.columns), root)
    assert plain(again.select(*points.columns)) == plain(got.select(*points.columns))
    assert repair.repair_points_table(points.limit(0), root).collect() == []
