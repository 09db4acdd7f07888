"""Jobs over a photo folder (the photo_files table) or a metadata export.

Jobs that replace or merge the points table write the new table to a fresh
folder under the session's checkpoint folder (standing in for the table's
location), commit it atomically and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spraymap.plans import ingest as I
from spraymap.plans import refresh, repair
from spraymap.schema import POINTS_SCHEMA
from spraymap.session import scratch_path
from spraymap.sources.photos import list_photos
from spraymap.sources.points_table import (
    append_named_points,
    create_points_table,
    read_points,
    replace_named_points,
    write_points,
)
from spraymap.sources.tables import load, load_points
from spraymap.sources.versions import new_version, read_all


def scan_photo_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files the loader takes, with size and modification time."""
    return list_photos(load(spark, tables_dir, "photo_files"))


def decode_photo_exif(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GPS position and capture time of every listed photo."""
    return I.decoded_photos(load(spark, tables_dir, "photo_files"))


def duplicate_photo_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed photos stored more than once under different paths."""
    return I.duplicate_files(load(spark, tables_dir, "photo_files"))


def photo_ingest_rejects(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Files the loader skips, with the reason; written to a quarantine table."""
    rejects = I.ingest_rejects(load(spark, tables_dir, "photo_files"))
    target = target or scratch_path(spark, "photo_rejects")
    rejects.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def ingest_photo_folder(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load the folder into a points table at ``target`` and return that table."""
    target = target or scratch_path(spark, "points")
    I.load_points_table(I.photo_points(load(spark, tables_dir, "photo_files")), target)
    return read_points(spark, target)


def ingest_exif_export(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load the metadata export into a points table at ``target`` and return it."""
    target = target or scratch_path(spark, "points")
    I.load_points_table(I.export_points(load(spark, tables_dir, "exif_records")), target)
    return read_points(spark, target)


def exif_record_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality report of the metadata export."""
    return I.exif_record_issues(load(spark, tables_dir, "exif_records"))


def append_photo_batch(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The points table after appending the batch's new photos.

    The new rows are a version of their own at ``target``; stored rows aren't written again.
    """
    target = target or scratch_path(spark, "appended-points")
    table = load_points(spark, tables_dir)
    stored = table.unionByName(read_all(spark, target, "points", POINTS_SCHEMA))
    new = I.new_points(stored, I.photo_candidates(load(spark, tables_dir, "photo_files")))
    with new_version(spark, target) as folder:
        new.write.parquet(f"{folder}/points")
    return table.unionByName(read_all(spark, target, "points", POINTS_SCHEMA))


def merge_photo_batch(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The points table after upserting the batch by source path."""
    table = load_points(spark, tables_dir)
    merged = I.merge_batch(table, I.photo_candidates(load(spark, tables_dir, "photo_files")))
    target = target or scratch_path(spark, "points")
    write_points(merged, target, validate=False)
    return read_points(spark, target)


def reload_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a full reload from the folder would change in the stored table."""
    table = load_points(spark, tables_dir)
    loaded = I.photo_candidates(load(spark, tables_dir, "photo_files"))
    return I.reload_diff(table, loaded)


def named_points_table(spark: SparkSession, tables_dir: str, name: str = "points") -> DataFrame:
    """The catalog table ``name``, made if missing, after loading the metadata export and appending the photo folder."""
    create_points_table(spark, name)
    replace_named_points(I.export_points(load(spark, tables_dir, "exif_records")), name)
    new = I.new_points(spark.table(name), I.photo_candidates(load(spark, tables_dir, "photo_files")))
    append_named_points(new, name)
    return spark.table(name)


def tag_capture_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag: photos with a usable capture time, first and last capture, capture days."""
    return I.tag_capture_periods(load(spark, tables_dir, "exif_records"))


def refresh_map_tables(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Rows written to each table that the map serves, all made anew from the photo folder and the export."""
    root = root or scratch_path(spark, "map-tables")
    return refresh.refresh_map_tables(load(spark, tables_dir, "photo_files"), load(spark, tables_dir, "exif_records"), root)


def repair_points_table(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The stored points with plausible positions and unique ids."""
    return repair.repair_points_table(load_points(spark, tables_dir), root or scratch_path(spark, "repaired-points"))


def resolve_image_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every stored point, the file in the photo folder that its image name stands for."""
    return I.resolve_image_links(load_points(spark, tables_dir), load(spark, tables_dir, "photo_files"))
