"""A real folder of synthetic JPEG files, loaded end to end."""

from __future__ import annotations

import os

import pytest

from spraymap.plans import ingest as I
from spraymap.sources.points_table import SchemaMismatch, create_points_table, read_points
from tests.jpeg_builder import exif_jpeg

LAT, LON = 49.4886611, 8.4667722


def _write(root, rel, data):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


@pytest.fixture()
def folder(workdir):
    root = os.path.join(workdir, "photos")
    good = exif_jpeg(LAT, LON, "2024:05:01 12:00:00")
    _write(root, "a.jpg", good)
    _write(root, "a 2.jpg", exif_jpeg(-LAT, LON, order=">"))
    _write(root, "sub/a.jpg", good)
    _write(root, "d.jpg.bak", b"\xff\xd8\xff\xd9")
    for skipped in ["b.JPG", "c.jpeg", ".f.jpg", "_e.jpg", "_sub/g.jpg"]:
        _write(root, skipped, good)
    _write(root, "empty.jpg", b"")
    return root


def test_ingest_folder_round_trip(spark, folder, workdir):
    target = os.path.join(workdir, "points")
    assert I.ingest_photos(spark, folder, target) == 3
    rows = [(r.id, r.source_path, r.tag_name, r.image_url) for r in read_points(spark, target).orderBy("id").collect()]
    assert rows == [(1, "a 2.jpg", "a", "a 2.jpg"), (2, "a.jpg", "a", "a.jpg"), (3, "sub/a.jpg", "a", "a.jpg")]
    assert I.ingest_photos(spark, folder, target) == 3


def test_no_photos_and_no_positions_fail_distinctly(spark, workdir):
    empty = os.path.join(workdir, "none")
    _write(empty, "notes.txt", b"x")
    with pytest.raises(I.NoPhotosError):
        I.ingest_photos(spark, empty, os.path.join(workdir, "t1"))
    nogps = os.path.join(workdir, "nogps")
    _write(nogps, "x.jpg", b"\xff\xd8\xff\xd9")
    with pytest.raises(I.NoPositionsError):
        I.ingest_photos(spark, nogps, os.path.join(workdir, "t2"))


def test_create_and_schema_check(spark, workdir):
    name = "points_test_table"
    create_points_table(spark, name, os.path.join(workdir, "catalog_points"))
    create_points_table(spark, name, os.path.join(workdir, "catalog_points"))
    assert spark.table(name).columns == ["id", "latitude", "longitude", "tag_name", "image_url", "source_path"]
    spark.sql(f"DROP TABLE {name}")
    bad = os.path.join(workdir, "bad")
    spark.createDataFrame([(1, "x")], "id long, latitude string").write.parquet(bad)
    with pytest.raises(SchemaMismatch, match="latitude"):
        read_points(spark, bad)
