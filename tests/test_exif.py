"""Exif decoding: synthetic files, damaged files and the distributed job."""

from __future__ import annotations

import pytest
from tests.jpeg_builder import exif_jpeg

LAT = 49 + 29 / 60 + 19.18 / 3600
LON = 8 + 28 / 60 + 0.38 / 3600


def test_decode_job_on_synthetic_folder(spark):
    import datetime as dt

    from spraymap.plans import ingest as I

    ts = dt.datetime(2024, 1, 1)
    rows = [
        ("a.jpg", ts, exif_jpeg(LAT, LON, "2024:05:01 12:00:00")),
        ("sub/a 2.jpg", ts, exif_jpeg(-LAT, LON, order=">")),
        ("b.JPG", ts, exif_jpeg(LAT, LON)),
        ("_e.jpg", ts, exif_jpeg(LAT, LON)),
        ("c.jpg.bak", ts, b"\xff\xd8\xff\xd9"),
        ("empty.jpg", ts, b""),
    ]
    files = spark.createDataFrame(
        [(p, t, len(c), bytearray(c)) for p, t, c in rows],
        "path string, modification_time timestamp, length long, content binary",
    )
    decoded = {r.source_path: r for r in I.decoded_photos(files).collect()}
    assert set(decoded) == {"a.jpg", "sub/a 2.jpg", "c.jpg.bak"}
    assert decoded["sub/a 2.jpg"].gps_latitude == pytest.approx(-LAT, rel=1e-12)
    assert decoded["c.jpg.bak"].gps_latitude is None
    points = I.photo_points(files).orderBy("id").collect()
    assert [(p.id, p.source_path, p.tag_name, p.image_url) for p in points] == [
        (1, "a.jpg", "a", "a.jpg"),
        (2, "sub/a 2.jpg", "a", "a 2.jpg"),
    ]
    rejects = {r.path: r.reason for r in I.ingest_rejects(files).collect()}
    assert rejects == {"b.JPG": "not_listed", "_e.jpg": "not_listed", "empty.jpg": "empty", "c.jpg.bak": "no_position"}
