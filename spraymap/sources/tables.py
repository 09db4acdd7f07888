"""Loading the library's input tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table: graffiti_points (the stored
points), photo_files (a photo folder as a binary file listing), exif_records (a
metadata export), viewport_events, map_requests, marker_clicks and
color_palettes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from spraymap.sources.points_table import read_points


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table; filters and projections reach the Parquet reader."""
    return spark.read.parquet(table_path(tables_dir, name))


def load_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored points table with its fixed schema enforced."""
    return read_points(spark, table_path(tables_dir, "graffiti_points"))
