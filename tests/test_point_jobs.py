"""Point jobs against SQL statements of their results, on the small and the odd tables."""

from __future__ import annotations

import os

import pytest

from spraymap.operators.tags import tag_case_variants
from spraymap.plans import point_jobs as J
from spraymap.plans import point_sql as S
from tests.helpers import assert_same, duck

CASES = [
    ("read_points_table", J.read_points_table, S.READ_POINTS_TABLE_SQL),
    ("validate_points_table", J.validate_points_table, S.VALIDATE_POINTS_TABLE_SQL),
    ("filter_bounds", J.filter_bounds, S.FILTER_BOUNDS_SQL),
    ("filter_tags", J.filter_tags, S.FILTER_TAGS_SQL),
    ("colocated_counts", J.colocated_counts, S.COLOCATED_COUNTS_SQL),
    ("colocated_groups", J.colocated_groups, S.COLOCATED_GROUPS_SQL),
    ("sorted_tags", J.sorted_tags, S.SORTED_TAGS_SQL),
    ("tag_palette", J.tag_palette, S.TAG_PALETTE_SQL),
    ("tag_palette_by_name", J.tag_palette_by_name, S.TAG_PALETTE_BY_NAME_SQL),
    ("points_with_tag_color", J.points_with_tag_color, S.POINTS_WITH_TAG_COLOR_SQL),
    ("tag_summary", J.tag_summary, S.TAG_SUMMARY_SQL),
    ("tag_filename_audit", J.tag_filename_audit, S.TAG_FILENAME_AUDIT_SQL),
    ("tag_pairs_at_positions", J.tag_pairs_at_positions, S.TAG_PAIRS_AT_POSITIONS_SQL),
    ("request_tag_popularity", J.request_tag_popularity, S.REQUEST_TAG_POPULARITY_SQL),
    ("number_selected_points", J.number_selected_points, S.NUMBER_SELECTED_POINTS_SQL),
    ("jitter_colocated", J.jitter_colocated_points, S.JITTER_COLOCATED_SQL),
    ("marker_table", J.marker_table, S.MARKER_TABLE_SQL),
    ("visible_cards", J.visible_cards, S.VISIBLE_CARDS_SQL),
    ("tile_point_counts", J.tile_point_counts, S.TILE_POINT_COUNTS_SQL),
    ("marker_grid_clusters", J.marker_grid_clusters, S.MARKER_GRID_CLUSTERS_SQL),
    ("thin_markers_per_tile", J.thin_markers_per_tile, S.THIN_MARKERS_PER_TILE_SQL),
    ("approx_top_tags", J.approx_top_tags, S.APPROX_TOP_TAGS_SQL),
    ("tag_legend", J.tag_legend, S.TAG_LEGEND_SQL),
]


def test_distinct_tag_estimates_are_near_exact_counts(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    exact = {(r.x, r.y): r.tags for r in J.tile_point_counts(spark, tables).collect()}
    near = {(r.x, r.y): r.approx_tags for r in J.approx_distinct_tags_per_tile(spark, tables).collect()}
    assert near.keys() == exact.keys()
    assert all(near[tile] == pytest.approx(tags, rel=0.05) for tile, tags in exact.items())


def test_case_variants_are_grouped(spark):
    names = ["Fuzz", "fuzz", "FUZZ", "FUZZ", "caf\u00e9", "cafe\u0301", "alone", "", None]
    points = spark.createDataFrame([(n,) for n in names], "tag_name string")
    found = {(r.tag_name, r.points, r.variants) for r in tag_case_variants(points).collect()}
    assert found == {("Fuzz", 1, 3), ("fuzz", 1, 3), ("FUZZ", 2, 3), ("caf\u00e9", 1, 2), ("cafe\u0301", 1, 2)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_statement(spark, data_root, folder, name, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same(job(spark, tables), duck(tables), sql)
