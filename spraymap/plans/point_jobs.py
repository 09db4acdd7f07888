"""Jobs over the stored points table, each taking (spark, tables_dir).

``tables_dir`` is a folder with one Parquet file per input table (see
:mod:`spraymap.sources.tables`). Parameters default to the map's defaults.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from spraymap.operators import points as P
from spraymap.operators import tags as TG
from spraymap.operators import tiles as TL
from spraymap.operators.jitter import jitter_colocated
from spraymap.plans import views as V
from spraymap.sources.tables import load, load_points


def read_points_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table with its fixed schema; fails naming a bad column."""
    return load_points(spark, tables_dir)


def validate_points_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems per id: NULL or NaN coordinates, repeated ids (empty when valid)."""
    return P.point_problems(load_points(spark, tables_dir))


def filter_bounds(
    spark: SparkSession, tables_dir: str, bounds: tuple = V.DEFAULT_BOUNDS
) -> DataFrame:
    """Located points strictly inside the viewport, on stored coordinates."""
    return P.filter_bounds(load_points(spark, tables_dir), *bounds)


def filter_tags(
    spark: SparkSession, tables_dir: str, tags: Iterable[str] | None = None
) -> DataFrame:
    """Points whose tag is in the selection (default: every non-empty tag)."""
    return P.filter_tags(load_points(spark, tables_dir), tags)


def colocated_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located points with the number of photos at exactly their position."""
    return P.with_colocated_count(load_points(spark, tables_dir))


def colocated_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions holding two or more photos, with ids and tags."""
    return P.colocated_groups(load_points(spark, tables_dir))


def sorted_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legend: distinct non-empty tags in byte order with their index."""
    return TG.sorted_tags(load_points(spark, tables_dir))


def tag_palette(spark: SparkSession, tables_dir: str, palette=TG.DEFAULT_PALETTE) -> DataFrame:
    """The tag colour dictionary with the default palette."""
    return TG.tag_palette(load_points(spark, tables_dir), palette)


def tag_palette_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One tag colour dictionary per stored palette."""
    return TG.tag_palette_by_name(load_points(spark, tables_dir), load(spark, tables_dir, "color_palettes"))


def points_with_tag_color(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored point with its tag colour (grey when unknown)."""
    pts = load_points(spark, tables_dir)
    return TG.with_tag_color(pts, TG.tag_palette(pts))


def tag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-tag counts, distinct positions, extent and centre."""
    return TG.tag_summary(load_points(spark, tables_dir))


def tag_filename_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points whose tag differs from the one implied by the file name."""
    return TG.tag_filename_audit(load_points(spark, tables_dir))


def tag_pairs_at_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag pairs that share exact positions."""
    return TG.tag_pairs_at_positions(load_points(spark, tables_dir))


def tag_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags equal to others up to case and Unicode form."""
    return TG.tag_case_variants(load_points(spark, tables_dir))


def request_tag_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each tag string is selected in map requests, and if it is stored."""
    return TG.request_tag_popularity(load(spark, tables_dir, "map_requests"), load_points(spark, tables_dir))


def number_selected_points(
    spark: SparkSession, tables_dir: str, tags: Iterable[str] | None = None
) -> DataFrame:
    """Dense marker numbers for the selected located points."""
    return V.number_selected_points(load_points(spark, tables_dir), tags).select(
        "row_id", "id", "tag_name", "source_path"
    )


def jitter_colocated_points(
    spark: SparkSession, tables_dir: str, tags: Iterable[str] | None = None
) -> DataFrame:
    """Selected located points, coincident ones moved by repeatable noise."""
    sel = V.selected_points(load_points(spark, tables_dir), tags)
    return jitter_colocated(sel).select(
        "id", "tag_name", "image_url", "source_path", "latitude", "longitude", "k", "group_size"
    )


def marker_table(
    spark: SparkSession, tables_dir: str, tags: Iterable[str] | None = None
) -> DataFrame:
    """The marker layer for a tag selection."""
    return V.marker_table(load_points(spark, tables_dir), tags)


def visible_cards(
    spark: SparkSession,
    tables_dir: str,
    tags: Iterable[str] | None = None,
    bounds: tuple = V.DEFAULT_BOUNDS,
) -> DataFrame:
    """The card list for a tag selection and viewport."""
    return V.visible_cards(load_points(spark, tables_dir), tags, bounds)


def tile_point_counts(spark: SparkSession, tables_dir: str, z: int = 14) -> DataFrame:
    """Photo density per map tile."""
    return TL.tile_point_counts(load_points(spark, tables_dir), z)


def approx_distinct_tags_per_tile(spark: SparkSession, tables_dir: str, z: int = 14) -> DataFrame:
    """Approximate distinct tags per map tile."""
    return TL.approx_distinct_tags_per_tile(load_points(spark, tables_dir), z)


def marker_grid_clusters(
    spark: SparkSession, tables_dir: str, z: int = 12, tags: Iterable[str] | None = None
) -> DataFrame:
    """Marker clusters per map tile for a selection."""
    return TL.marker_grid_clusters(P.filter_tags(load_points(spark, tables_dir), tags), z)


def thin_markers_per_tile(
    spark: SparkSession,
    tables_dir: str,
    z: int = 14,
    k: int = 50,
    tags: Iterable[str] | None = None,
) -> DataFrame:
    """At most k markers per tile, in row order."""
    return TL.thin_markers_per_tile(P.filter_tags(load_points(spark, tables_dir), tags), z, k)


def approx_top_tags(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Heavy-hitter tags with their photo counts and shares."""
    return TG.top_tags(load_points(spark, tables_dir), min_share)


def tag_legend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legend beside the map: tags in order with colour and photo counts."""
    return TG.tag_legend(load_points(spark, tables_dir))
