"""Property tests: numbering and debouncing agree with pandas on random rows.

The rows are made up for the test; hot keys and repeated rows are included
on purpose, and the input is repartitioned at random.
"""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spraymap.operators.numbering import number_rows, rank_within
from spraymap.operators.viewports import debounce

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 40), st.sampled_from(["a", "b", "B", "ä", None])),
    min_size=1,
    max_size=120,
)


@SETTINGS
@given(rows=keys, parts=st.integers(1, 7))
def test_number_rows_dense_and_ordered(spark, rows, parts):
    df = spark.createDataFrame(rows, "g long, v long, s string").repartition(parts)
    got = number_rows(df, ["v", "s"], out="n", within=["g"], size_col="size").toPandas()
    for _, grp in got.groupby("g"):
        assert sorted(grp.n) == list(range(1, len(grp) + 1))
        assert (grp["size"] == len(grp)).all()
        ordered = grp.sort_values("n")
        pairs = list(zip(ordered.v, ordered.s.fillna("")))
        assert all(pairs[i][0] <= pairs[i + 1][0] for i in range(len(pairs) - 1))
    flat = number_rows(df, ["v"], out="n").toPandas()
    assert sorted(flat.n) == list(range(1, len(rows) + 1))


@SETTINGS
@given(values=st.lists(st.tuples(st.integers(0, 2), st.integers(0, 5000)), min_size=1, max_size=150),
       width=st.sampled_from([1, 7, 64, 1024]))
def test_rank_within_matches_pandas(spark, values, width):
    df = spark.createDataFrame(values, "g long, v long")
    got = rank_within(df, ["g"], "v", "r", size_col="n", bucket_width=width).toPandas()
    for _, grp in got.groupby("g"):
        assert sorted(grp.r) == list(range(1, len(grp) + 1))
        ordered = grp.sort_values("r")
        assert list(ordered.v) == sorted(grp.v)
        assert (grp.n == len(grp)).all()


def _pandas_bursts(events: pd.DataFrame) -> set:
    e = events.sort_values(["received_at", "ts"]).drop_duplicates("event_id")
    out = set()
    for sid, grp in e.sort_values(["ts", "event_id"]).groupby("session_id"):
        burst = []
        for row in grp.itertuples():
            if burst and (row.ts - burst[-1].ts) > pd.Timedelta(milliseconds=500):
                out.add((sid, burst[-1].event_id, burst[0].ts, len(burst)))
                burst = []
            burst.append(row)
        out.add((sid, burst[-1].event_id, burst[0].ts, len(burst)))
    return out


@SETTINGS
@given(
    gaps=st.lists(st.tuples(st.integers(0, 2), st.sampled_from([0, 100, 499, 500, 501, 900, 4000])), min_size=1, max_size=80),
    bucket_seconds=st.sampled_from([1, 2, 3600]),
)
def test_debounce_matches_pandas(spark, gaps, bucket_seconds):
    base = dt.datetime(2025, 5, 1, 11, 59, 58)
    clock = {0: 0, 1: 0, 2: 0}
    rows = []
    for i, (session, gap) in enumerate(gaps):
        clock[session] += gap
        ts = base + dt.timedelta(milliseconds=clock[session])
        rows.append((i, session, ts, 1.0, 0.0, 1.0, 0.0, ts))
        if i % 7 == 3:
            rows.append((i, session, ts, 1.0, 0.0, 1.0, 0.0, ts + dt.timedelta(seconds=1)))
    df = spark.createDataFrame(
        rows,
        "event_id long, session_id long, ts timestamp, north double, south double, east double, "
        "west double, received_at timestamp",
    )
    got = {
        (r.session_id, r.event_id, pd.Timestamp(r.burst_start), r.events)
        for r in debounce(df, bucket_minutes=bucket_seconds / 60).collect()
    }
    pdf = pd.DataFrame(rows, columns=["event_id", "session_id", "ts", "n", "s", "e", "w", "received_at"])
    assert got == _pandas_bursts(pdf)


def test_batch_caches_are_released(spark):
    from spraymap.session import keep, released_after

    outside = keep(spark.range(5))
    with released_after():
        inside = keep(spark.range(10))
        assert inside.count() == 10 and inside.is_cached
    assert not inside.is_cached
    assert outside.is_cached
    outside.unpersist()


def test_numbers_stay_dense_when_the_cache_is_cleared(spark, data_root):
    from spraymap.plans import point_jobs

    numbered = point_jobs.number_selected_points(spark, os.path.join(data_root, "sf0.01"))
    markers = point_jobs.marker_table(spark, os.path.join(data_root, "sf0.01"))
    spark.catalog.clearCache()
    for frame in (numbered, markers):
        ids = sorted(r.row_id for r in frame.select("row_id").collect())
        assert ids == list(range(1, len(ids) + 1))
