"""Photo counts per map tile that grow with each batch of photos.

Positions and tags count once for each tile, so a batch has to know which ones the tile
holds already. These are stored beside the counts, sorted by large regions of the map, so
that a batch skips the files and row groups of regions that it doesn't touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spraymap.operators.tiles import with_tile
from spraymap.plans.ingest import new_points
from spraymap.schema import POINT_COLUMNS, POINTS_SCHEMA
from spraymap.sources.versions import new_version, read_all, versions

#: The zoom level of regions: at most 4,096 of them.
REGION_ZOOM = 6
TILE = "region int, x bigint, y bigint"
MEMBERS = {"positions": "latitude double, longitude double", "tags": "tag_name string"}
CHANGES = "x bigint, y bigint, points bigint, positions bigint, tags bigint"


class TileCounts:
    """Counts of rows, distinct positions and distinct tags per tile, for ``table`` and the photos added since.

    ``root`` is a folder on shared storage. Each batch is one version there, with its new
    photos and what they change. A stopped batch changes nothing. ``table`` is counted by the first
    call only, and must stay as it was.
    """

    def __init__(self, spark: SparkSession, root: str, table: DataFrame, z: int = 14) -> None:
        self.spark, self.root, self.table, self.z = spark, root, table.select(*POINT_COLUMNS), z
        if not versions(spark, root):
            self._write(self.table, self.table.limit(0))

    def points(self) -> DataFrame:
        """The table with all photos added to it."""
        return self.table.unionByName(read_all(self.spark, self.root, "points", POINTS_SCHEMA))

    def add(self, candidates: DataFrame) -> None:
        """Adds those photos (point columns without id) whose path isn't stored, with ids that go on."""
        new = new_points(self.points(), candidates)
        if not new.isEmpty():
            self._write(new, new)

    def counts(self) -> DataFrame:
        """z, x, y, points, positions and tags of each tile with a photo."""
        changes = read_all(self.spark, self.root, "changes", CHANGES)
        sums = [F.sum(name).alias(name) for name in ("points", "positions", "tags")]
        return changes.groupBy("x", "y").agg(*sums).select(F.lit(self.z).alias("z"), "x", "y", "points", "positions", "tags")

    def _write(self, counted: DataFrame, added: DataFrame) -> None:
        to_region = lambda tile: F.shiftright(tile, max(self.z - REGION_ZOOM, 0))
        tiles = with_tile(counted, self.z)
        tiles = tiles.withColumn("region", (to_region("x") * 2**REGION_ZOOM + to_region("y")).cast("int"))
        is_first = not versions(self.spark, self.root)
        regions = [] if is_first else [row.region for row in tiles.select("region").distinct().collect()]
        changes = [tiles.select("x", "y", F.lit(1).alias("points"), F.lit(0).alias("positions"), F.lit(0).alias("tags"))]
        with new_version(self.spark, self.root) as folder:
            added.write.parquet(f"{folder}/points")
            for name, columns in MEMBERS.items():
                keys = ["region", "x", "y", *(column.split()[0] for column in columns.split(", "))]
                members = tiles.select(*keys).distinct()
                if name == "tags":
                    members = members.where(F.col("tag_name") != "")
                stored = read_all(self.spark, self.root, name, f"{columns}, {TILE}").where(F.col("region").isin(regions))
                fresh = members.join(stored, keys, "left_anti").sortWithinPartitions("region")
                fresh.write.parquet(f"{folder}/{name}")
                new = self.spark.read.schema(f"{columns}, {TILE}").parquet(f"{folder}/{name}")
                one = {other: F.lit(int(other == name)).alias(other) for other in ("points", *MEMBERS)}
                changes.append(new.select("x", "y", *one.values()))
            summed = changes[0].unionByName(changes[1]).unionByName(changes[2]).groupBy("x", "y")
            summed.agg(*[F.sum(name).cast("bigint").alias(name) for name in ("points", *MEMBERS)]).write.parquet(f"{folder}/changes")
