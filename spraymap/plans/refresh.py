"""The nightly run: all tables that the map serves, made anew from the photo folder and the metadata export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spraymap.functions import is_located
from spraymap.operators.points import check_points
from spraymap.operators.tags import tag_palette
from spraymap.operators.tiles import tile_point_counts
from spraymap.plans.ingest import (
    NoPositionsError,
    decoded_photos,
    ingest_rejects,
    keep_geotagged,
    point_columns,
    with_ids,
)
from spraymap.plans.views import marker_table
from spraymap.session import materialize
from spraymap.sources.versions import new_version


def combined_points(photos: DataFrame, records: DataFrame) -> DataFrame:
    """Point rows of decoded photos, and of export rows whose path isn't among them; ids follow path and position."""
    taken = point_columns(keep_geotagged(photos))
    exported = point_columns(keep_geotagged(records.withColumnRenamed("source_file", "source_path")))
    rows = taken.unionByName(exported.join(taken.select("source_path"), "source_path", "left_anti"))
    return with_ids(rows, ["source_path", "latitude", "longitude"])


def refresh_map_tables(files: DataFrame, records: DataFrame, root: str) -> DataFrame:
    """Makes points, tags, markers, tiles and rejects from a photo listing and an export, as one version under ``root``.

    Readers get the tables with ``sources.versions.read_last``. They see all new tables or
    none: if the run fails, also because there is no point at all, the last version stays. One
    source may be empty. Returns table_name and rows for each table.
    """
    spark = files.sparkSession
    photos = materialize(decoded_photos(files))
    points = materialize(combined_points(photos, records))
    if points.isEmpty():
        raise NoPositionsError("neither photos nor the export have a row with both coordinates")
    check_points(points)
    unplaced = records.where(~is_located("gps_latitude", "gps_longitude")).select(
        F.col("source_file").alias("path"), F.lit("no_position").alias("reason"), F.lit(None).cast("bigint").alias("length")
    )
    with new_version(spark, root) as folder:
        points.write.parquet(f"{folder}/points")
        points = spark.read.parquet(f"{folder}/points")
        tables = {
            "tags": tag_palette(points),
            "markers": marker_table(points),
            "tiles": tile_point_counts(points, z=14),
            "rejects": ingest_rejects(files, photos).unionByName(unplaced),
        }
        for name, table in tables.items():
            table.write.parquet(f"{folder}/{name}")
        # Row counts come from the Parquet footers of the new files.
        rows = [(name, spark.read.parquet(f"{folder}/{name}").count()) for name in ("points", *tables)]
    return spark.createDataFrame(rows, "table_name string, rows bigint")
