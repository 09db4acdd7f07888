"""Wall histories and repeat shots against plain Python on all pairs."""

from __future__ import annotations

import math
import os
import random
import re
from datetime import datetime
from itertools import groupby

import pytest

from spraymap.operators import repeats
from spraymap.sources.tables import load


def metres(a, b):
    (p1, l1), (p2, l2) = ([math.radians(x) for x in c] for c in (a, b))
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(math.sqrt(h))


def near(a, b):
    return abs(a[0] - b[0]) < 2e-4 and metres(a, b) <= 15


def tag_of(path):
    return re.split("[. ]", path.rsplit("/", 1)[-1])[0]


def is_time(text):
    try:
        return bool(re.fullmatch(r"\d{4}:\d\d:\d\d \d\d:\d\d:\d\d", text or "")) and bool(datetime.strptime(text, "%Y:%m:%d %H:%M:%S"))
    except ValueError:
        return False


def located_records(spark, tables):
    rows = [tuple(r) for r in load(spark, tables, "exif_records").select("source_file", "gps_latitude", "gps_longitude", "date_time_original").collect()]
    return [r for r in rows if None not in r[1:3] and r[1] == r[1] and r[2] == r[2]]


def test_a_dense_wall_is_counted_without_all_pairs(spark, monkeypatch):
    random.seed(2)
    place = lambda spread: (49.5 + random.uniform(-spread, spread), 8.5 + random.uniform(-spread, spread))
    stored = [(i, "t", *place(1.2e-4)) for i in range(20_000)]
    new = [("t", *place(1e-4)) for _ in range(20)]
    written, materialize = [], repeats.materialize
    monkeypatch.setattr(repeats, "materialize", lambda df: written.append(materialize(df)) or written[-1])
    got = repeats.nearest_same_tag(
        spark.createDataFrame(new, "tag_name string, latitude double, longitude double"),
        spark.createDataFrame(stored, "id long, tag_name string, latitude double, longitude double"),
    ).collect()
    pairs = 0
    for r in got:
        found = [(metres((r.latitude, r.longitude), s[2:]), s[0]) for s in stored]
        found = [f for f in found if f[0] <= 15]
        pairs += len(found)
        least = min(found)[0]
        assert (r.shots, round(r.distance_m, 6)) == (len(found), round(least, 6))
        assert r.nearest_id == min(i for d, i in found if d <= least + 1e-3)
    assert len(got) == 20 and sum(df.count() for df in written[1:]) < pairs / 4
