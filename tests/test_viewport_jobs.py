"""Viewport jobs against SQL statements of their results, plus approximate-quantile bounds."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from spraymap.operators import viewports as VP


def test_debounce_gap_edges_and_bucket_stitching(spark):
    base = dt.datetime(2025, 1, 1, 0, 59, 59)
    ms = [0, 200, 699, 1199, 1700, 5000, 5500, 6001]
    rows = [
        (i, 7, base + dt.timedelta(milliseconds=m), 1.0, 0.0, 1.0, 0.0, base + dt.timedelta(milliseconds=m))
        for i, m in enumerate(ms)
    ]
    events = spark.createDataFrame(
        rows,
        "event_id long, session_id long, ts timestamp, north double, south double, east double, "
        "west double, received_at timestamp",
    )
    # One-second buckets force bursts to cross bucket edges and be stitched.
    got = sorted(
        (r.event_id, r.events) for r in VP.debounce(events, bucket_minutes=1 / 60).collect()
    )
    assert got == [(3, 4), (4, 1), (6, 2), (7, 1)]
