"""The points table at a path and in the catalog: what readers see when a job stops at any step."""

from __future__ import annotations

import os
import uuid

import pytest

from spraymap.plans import photo_jobs as J
from spraymap.schema import POINTS_SCHEMA
from spraymap.sources import points_table as P
from spraymap.sources import versions as V
from spraymap.sources.points_table import read_points, write_points
from spraymap.operators.points import PointsTableError
from tests.jpeg_builder import exif_jpeg


def points(spark, *ids, latitude=1.0):
    return spark.createDataFrame([(i, latitude, 2.0, "t", f"{i}.jpg", f"p/{i}.jpg") for i in ids], POINTS_SCHEMA)


def files_below(folder):
    return {
        (os.path.join(at, name), os.stat(os.path.join(at, name)).st_mtime_ns)
        for at, _, names in os.walk(folder)
        for name in names
        if name.endswith(".parquet")
    }


def ids(df):
    return sorted(r.id for r in df.collect())


def broken(*args, **kwargs):
    raise OSError("stopped here for the test")


def test_a_stopped_replacement_leaves_the_old_rows(spark, workdir, monkeypatch):
    target = os.path.join(workdir, "points")
    assert write_points(points(spark, 1, 2), target) == 2
    with pytest.raises(PointsTableError):
        write_points(points(spark, 3, 3), target)
    with monkeypatch.context() as m:
        m.setattr(V, "publish", broken)
        with pytest.raises(OSError):
            write_points(points(spark, 4), target)
    assert ids(read_points(spark, target)) == [1, 2]
    assert write_points(points(spark, 5), target) == 1
    assert ids(read_points(spark, target)) == [5]


def test_two_jobs_cannot_write_the_same_version(spark, workdir):
    target = os.path.join(workdir, "points")
    with pytest.raises(Exception, match="already exist"):
        with V.new_version(spark, target) as folder:
            write_points(points(spark, 1), target)
            points(spark, 2).write.mode("append").parquet(folder)
    assert ids(read_points(spark, target)) == [1]


def test_named_table_keeps_its_rows_when_a_load_fails(spark, monkeypatch):
    name = f"points_{uuid.uuid4().hex[:8]}"
    P.create_points_table(spark, name)
    assert spark.table(name).schema == POINTS_SCHEMA and spark.table(name).count() == 0
    P.append_named_points(points(spark, 1), name)
    P.create_points_table(spark, name)
    assert ids(spark.table(name)) == [1]
    P.replace_named_points(points(spark, 2, 3), name)
    assert ids(spark.table(name)) == [2, 3]

    before = files_below(P.table_location(spark, name).removeprefix("file:"))
    for load, rows in ((P.append_named_points, points(spark, 4, latitude=None)), (P.replace_named_points, points(spark, 5, 5))):
        with pytest.raises(PointsTableError):
            load(rows, name)
    with monkeypatch.context() as m:
        m.setattr(V, "publish", broken)
        with pytest.raises(OSError):
            P.append_named_points(points(spark, 6), name)
    assert ids(spark.table(name)) == [2, 3]

    P.append_named_points(points(spark, 7), name)
    assert ids(spark.table(name)) == [2, 3, 7]
    assert before < files_below(P.table_location(spark, name).removeprefix("file:"))
    P.replace_named_points(points(spark, 8), name)
    assert ids(spark.table(name)) == [8]
    spark.sql(f"DROP TABLE {name}")


@pytest.fixture()
def small_tables(spark, workdir):
    """A stored table, a batch with a stored, a known but moved and two new photos, and an export."""
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(os.path.join(workdir, f"{name}.parquet"))
    write(
        [(7, 1.0, 1.0, "a", "a.jpg", "p/a.jpg"), (9, 1.0, 1.0, "b", "b.jpg", "p/b.jpg"), (9, 1.0, 1.0, None, None, None)],
        POINTS_SCHEMA, "graffiti_points",
    )
    photos = {"p/b.jpg": (2.0, 2.0), "p/é 1.jpg": (3.0, 3.0), "p/c.jpg": (4.0, 4.0), "p/none.jpg": None}
    rows = [(path, None, 1, bytes(exif_jpeg(*at, "2024:05:01 12:00:00") if at else b"\xff\xd8\xff\xd9")) for path, at in photos.items()]
    write(rows, "path string, modification_time timestamp, length long, content binary", "photo_files")
    export = [("p/c.jpg", 5.0, 5.0, None), ("q/x y.jpg", 6.0, 6.0, None), ("q/x y.jpg", 6.0, 6.0, None), ("q/z.jpg", None, 6.0, None)]
    write(export, "source_file string, gps_latitude double, gps_longitude double, date_time_original string", "exif_records")
    return workdir


def as_rows(df):
    return sorted((r.id, round(r.latitude), r.tag_name or "", r.source_path or "") for r in df.collect())


def test_append_adds_only_new_photos_and_only_files(spark, small_tables):
    target = os.path.join(small_tables, "appended")
    want = [(7, 1, "a", "p/a.jpg"), (9, 1, "", ""), (9, 1, "b", "p/b.jpg"), (10, 4, "c", "p/c.jpg"), (11, 3, "é", "p/é 1.jpg")]
    assert as_rows(J.append_photo_batch(spark, small_tables, target)) == want
    before = files_below(target)
    assert as_rows(J.append_photo_batch(spark, small_tables, target)) == want
    assert before <= files_below(target)


def test_merge_refreshes_stored_photos_and_keeps_their_ids(spark, small_tables):
    want = [(7, 1, "a", "p/a.jpg"), (9, 1, "", ""), (9, 2, "b", "p/b.jpg"), (10, 4, "c", "p/c.jpg"), (11, 3, "é", "p/é 1.jpg")]
    assert as_rows(J.merge_photo_batch(spark, small_tables)) == want


def test_reload_diff_names_each_change(spark, small_tables):
    got = {r.source_path: r.status for r in J.reload_diff(spark, small_tables).collect()}
    assert got == {"p/a.jpg": "removed", "p/b.jpg": "moved", "p/c.jpg": "added", "p/é 1.jpg": "added"}


def test_named_table_holds_the_export_and_the_new_photos(spark, small_tables):
    name = f"points_{uuid.uuid4().hex[:8]}"
    want = [
        (1, 5, "c", "p/c.jpg"), (2, 6, "x", "q/x y.jpg"), (3, 6, "x", "q/x y.jpg"), (4, 2, "b", "p/b.jpg"), (5, 3, "é", "p/é 1.jpg"),
    ]
    for _ in range(2):
        assert as_rows(J.named_points_table(spark, small_tables, name)) == want
    assert as_rows(spark.sql(f"SELECT * FROM {name}")) == want
