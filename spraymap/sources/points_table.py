"""The stored points table: create, read with a fixed schema, replace and extend atomically.

The table lies either at a path, as a folder of versions, or in the catalog under a name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spraymap.operators.points import check_points
from spraymap.schema import POINTS_SCHEMA
from spraymap.sources.versions import new_folder, new_version, versions

#: Between a catalog table's first folder and the id of a later one.
REPLACED = ".rows-"


class SchemaMismatch(ValueError):
    """A stored column is missing or has another type."""


def enforce_schema(df: DataFrame, schema=POINTS_SCHEMA) -> DataFrame:
    """Select the schema's columns in order; fail naming the first bad column.

    Extra stored columns are dropped. Values are not touched.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    for field in schema.fields:
        if field.name not in stored:
            raise SchemaMismatch(f"column {field.name!r} is missing from the stored table")
        if stored[field.name] != field.dataType:
            raise SchemaMismatch(
                f"column {field.name!r} is stored as {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    return df.select(*[F.col(f.name) for f in schema.fields])


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """The points table at ``path`` with its fixed schema: the last version written there, or a plain Parquet table."""
    stored = versions(spark, path)
    return enforce_schema(spark.read.parquet(stored[-1] if stored else path))


def write_points(points: DataFrame, target: str, validate: bool = True) -> int:
    """Replace the whole table at ``target`` with ``points``; return rows written.

    The rows are checked first (NULL or NaN coordinates, repeated ids). They are
    written as a new version, which readers see once it is complete. Earlier versions
    stay beside it for running readers, for the owner to delete.
    """
    spark = points.sparkSession
    rows = enforce_schema(points)
    if validate:
        check_points(rows)
    with new_version(spark, target) as folder:
        rows.write.mode("append").parquet(folder)
        # Row counts come from the Parquet footers of the new files.
        written = spark.read.parquet(folder).count()
    return int(written)


def create_points_table(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the empty points table in the catalog unless it exists."""
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in POINTS_SCHEMA.fields)
    where = f" LOCATION '{location}'" if location else ""
    # Every load adds a folder of its own below the table's.
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet OPTIONS (recursiveFileLookup 'true'){where}")


def table_location(spark: SparkSession, name: str) -> str:
    """The folder that holds the rows of a catalog table."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'")
    return described.first()["data_type"]


def replace_named_points(points: DataFrame, name: str) -> None:
    """Replace all rows of the catalog table ``name``; the old ones stay readable until the new ones are complete.

    The rows are checked, then written to a folder beside the table's. One change in
    the catalog makes it the table's folder. The old folder stays for running readers, for the owner to delete.
    """
    spark = points.sparkSession
    rows = enforce_schema(points)
    check_points(rows)
    base = table_location(spark, name).split(REPLACED)[0]
    new = f"{base}{REPLACED}{uuid.uuid4().hex}"
    rows.write.parquet(f"{new}/load-{uuid.uuid4().hex}")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{new}'")
    spark.catalog.refreshTable(name)


def append_named_points(points: DataFrame, name: str) -> None:
    """Add rows to the catalog table ``name`` by one new folder of files; stored files stay as they are.

    The new rows are checked by themselves, so their ids must be above all stored ones.
    """
    spark = points.sparkSession
    rows = enforce_schema(points)
    check_points(rows)
    with new_folder(spark, table_location(spark, name), f"load-{uuid.uuid4().hex}") as folder:
        rows.write.mode("append").parquet(folder)
    spark.catalog.refreshTable(name)
