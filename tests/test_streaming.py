"""Streaming jobs on small event files written here (the events are made up)."""

from __future__ import annotations

import datetime as dt
import os

from spraymap.functions import tag_from_filename
from spraymap.streaming.viewport_streams import (
    DebounceStream,
    DedupeStream,
    SessionViewportStream,
    ViewportIngestStream,
    read_event_stream,
)

BASE = dt.datetime(2025, 5, 1, 12, 0, 0)
COLS = "event_id long, session_id long, ts timestamp, north double, south double, east double, west double, received_at timestamp"


def _arrive(spark, folder, name, rows, stamp):
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, COLS).coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (stamp, stamp))


def _event(i, ms, recv_ms=None, session=1, north=1.0):
    ts = BASE + dt.timedelta(milliseconds=ms)
    recv = BASE + dt.timedelta(milliseconds=recv_ms if recv_ms is not None else ms)
    return (i, session, ts, north, 0.0, 1.0, 0.0, recv)


def _run(job, spark, folder):
    q = job.start(read_event_stream(spark, folder))
    q.awaitTermination()
    q.stop()


def test_debounce_stream_withholds_open_burst_and_drops_late(spark, workdir):
    folder = os.path.join(workdir, "in")
    os.makedirs(folder)
    job = DebounceStream(os.path.join(workdir, "job"), delay_hours=1 / 3600)
    _arrive(spark, folder, "b0", [_event(i, ms) for i, ms in enumerate([0, 200, 699, 1199, 1700, 5000])], 1_000_000)
    _run(job, spark, folder)
    first = sorted(r.event_id for r in job.result(spark).collect())
    assert first == [3, 4]
    # Arrives after 5000 ms was seen, more than one second behind it: late.
    _arrive(spark, folder, "b1", [_event(9, 100, recv_ms=6000)], 1_000_010)
    _run(job, spark, folder)
    assert job.late_count(spark) == 1
    assert sorted(r.event_id for r in job.result(spark).collect()) == [3, 4]
    job.flush(spark)
    flushed = [(3, 4), (4, 1), (5, 1)]
    assert sorted((r.event_id, r.events) for r in job.result(spark).collect()) == flushed
    # After the flush the stream goes on, without emitting the flushed burst again.
    _arrive(spark, folder, "b2", [_event(10, 20_000)], 1_000_020)
    _run(job, spark, folder)
    assert sorted((r.event_id, r.events) for r in job.result(spark).collect()) == flushed
    job.flush(spark)
    assert sorted((r.event_id, r.events) for r in job.result(spark).collect()) == [*flushed, (10, 1)]


def test_debounce_stream_counts_an_event_once_however_late_it_is_repeated(spark, workdir):
    folder = os.path.join(workdir, "in")
    os.makedirs(folder)
    job = DebounceStream(os.path.join(workdir, "job"), delay_hours=1 / 3600)
    # Event 1 comes again with a newer time, long after its first time passed the watermark.
    for i, rows in enumerate([[_event(1, 0)], [_event(2, 10_000)], [_event(1, 20_000), _event(3, 30_000)]]):
        _arrive(spark, folder, f"b{i}", rows, 1_000_000 + 10 * i)
        _run(job, spark, folder)
    job.flush(spark)
    assert sorted((r.event_id, r.events) for r in job.result(spark).collect()) == [(1, 1), (2, 1), (3, 1)]


def test_other_streams_survive_restart(spark, workdir):
    folder = os.path.join(workdir, "in")
    os.makedirs(folder)
    rows_a = [_event(1, 0), _event(2, 100, north=None), _event(3, 200)]
    rows_b = [_event(1, 0, recv_ms=300), _event(4, 400, session=2), _event(5, 500, north=-1.0)]
    dedupe = DedupeStream(os.path.join(workdir, "dedupe"))
    ingest = ViewportIngestStream(os.path.join(workdir, "ingest"))
    current = SessionViewportStream(os.path.join(workdir, "current"))
    _arrive(spark, folder, "a", rows_a, 1_000_000)
    for job in (dedupe, ingest, current):
        _run(job, spark, folder)
    _arrive(spark, folder, "b", rows_b, 1_000_010)
    for job in (dedupe, ingest, current):
        _run(job, spark, folder)
    assert sorted(r.event_id for r in dedupe.result(spark).collect()) == [1, 2, 3, 4, 5]
    reasons = {r.event_id: r.reason for r in ingest.result(spark).collect()}
    assert reasons == {1: None, 2: "missing_edge", 3: None, 4: None, 5: "inverted_box"}
    latest = {r.session_id: (r.event_id, r.updates) for r in current.result(spark).collect()}
    assert latest == {1: (5, 4), 2: (4, 1)}


def test_tags_from_file_names(spark):
    names = ["a 2.jpg", "a.b.jpg", "a_2.jpg", "a(2).jpg", " lead.jpg", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(tag_from_filename("n")).collect()]
    assert got == ["a", "a", "a_2", "a(2)", "", None]
