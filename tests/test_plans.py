"""Plan checks: filters reach the scan, card plans run no Python."""

from __future__ import annotations

import os


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tag_and_bound_filters_are_pushed(spark, data_root):
    from spraymap.plans import point_jobs as J

    tables = os.path.join(data_root, "sf0.001")
    plan = _plan(J.filter_tags(spark, tables, ["abc", "XYZ"]))
    assert "PushedFilters: [In(tag_name" in plan
    plan = _plan(J.filter_bounds(spark, tables))
    assert "LessThan(latitude,49.5)" in plan


def test_cards_run_no_python(spark, data_root):
    from spraymap.plans import point_jobs as J

    plan = _plan(J.visible_cards(spark, os.path.join(data_root, "sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_listing_never_reads_photo_bytes(spark, data_root):
    from spraymap.plans import photo_jobs as J

    plan = _plan(J.scan_photo_folder(spark, os.path.join(data_root, "sf0.001")))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "content" not in schema and "path" in schema


def test_numbering_has_no_single_partition_exchange_of_rows(spark, data_root):
    from spraymap.plans import point_jobs as J

    plan = _plan(J.number_selected_points(spark, os.path.join(data_root, "sf0.001")))
    assert "SinglePartition" not in plan
