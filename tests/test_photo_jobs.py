"""Photo and export jobs against SQL statements of their results, and table commit behaviour."""

from __future__ import annotations

import os

import pytest

from spraymap.plans import ingest as I
from spraymap.plans import photo_jobs as J
from spraymap.plans import photo_sql as S
from tests.helpers import assert_same, duck

CASES = [
    ("scan_photo_folder", J.scan_photo_folder, S.SCAN_PHOTO_FOLDER_SQL),
    ("duplicate_photo_files", J.duplicate_photo_files, S.DUPLICATE_PHOTO_FILES_SQL),
    ("ingest_exif_export", J.ingest_exif_export, S.INGEST_EXIF_EXPORT_SQL),
    ("exif_record_issues", J.exif_record_issues, S.EXIF_RECORD_ISSUES_SQL),
    ("resolve_image_links", J.resolve_image_links, S.RESOLVE_IMAGE_LINKS_SQL),
    ("repair_points_table", J.repair_points_table, S.REPAIR_POINTS_TABLE_SQL),
    ("tag_capture_periods", J.tag_capture_periods, S.TAG_CAPTURE_PERIODS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_statement(spark, data_root, folder, name, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same(job(spark, tables), duck(tables), sql)


def test_ingest_keeps_old_table_on_failure(spark, workdir):
    from spraymap.sources.points_table import read_points

    target = os.path.join(workdir, "points")
    good = spark.createDataFrame(
        [("p/a.jpg", 1.0, 2.0, "2020:01:01 00:00:00")],
        "source_file string, gps_latitude double, gps_longitude double, date_time_original string",
    )
    assert I.load_points_table(I.export_points(good), target) == 1
    empty = good.limit(0)
    with pytest.raises(I.NoPhotosError):
        I.load_points_table(I.export_points(empty), target)
    no_gps = spark.createDataFrame(
        [("p/b.jpg", None, 2.0, None)],
        "source_file string, gps_latitude double, gps_longitude double, date_time_original string",
    )
    with pytest.raises(I.NoPositionsError):
        I.load_points_table(I.export_points(no_gps), target)
    assert [r.source_path for r in read_points(spark, target).collect()] == ["p/a.jpg"]


def test_append_and_merge_are_idempotent(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    from spraymap.sources.tables import load, load_points

    table = load_points(spark, tables)
    cands = I.photo_candidates(load(spark, tables, "photo_files")).persist()
    once = I.append_batch(table, cands).persist()
    twice = I.append_batch(once, cands)
    assert once.count() == twice.count()
    assert once.subtract(table).count() == once.count() - table.count()
    merged = I.merge_batch(table, cands).persist()
    again = I.merge_batch(merged, cands)
    assert sorted(map(repr, merged.collect())) == sorted(map(repr, again.collect()))
