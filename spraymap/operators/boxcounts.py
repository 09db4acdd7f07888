"""Counting points in boxes, and boxes around points, without forming their pairs.

With many boxes and many points the pairs grow with the product of both. The
number of points in a box is a signed sum over its four corners, of the points
left of and below each. So is the number of boxes around a point: the corners
then carry the signs. Such sums need an order only:

* points and corners are numbered by x and by y;
* within a block of ``BLOCK`` neighbours in y they are compared directly;
* blocks form a binary tree. Wherever a place stands in the upper half of a node,
  a running sum by x tells what stands before it in the lower half.

Each row so takes part in one running sum for each level of the tree at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spraymap.functions import is_located, valid_box
from spraymap.operators.numbering import number_rows

BLOCK = 4096
#: Places compared at a time with the points of their block.
_AT_ONCE = 256
# A value, and on which side of equal coordinates it stands.
_PLACE = ["x", "x_side", "y", "y_side"]


def _sums_below(points: DataFrame, places: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., total): for each key of ``places``, the sum of sign times the weights of the points with smaller x and y.

    ``points`` has a weight, ``places`` the keys and a sign; both have the columns of _PLACE.
    """
    rows = places.withColumn("weight", F.lit(None).cast("bigint")).unionByName(
        points.withColumn("sign", F.lit(None).cast("int")), allowMissingColumns=True
    )
    rows = number_rows(rows, ["x", "x_side"], out="i").drop("x", "x_side")
    rows = number_rows(rows, ["y", "y_side"], out="j").drop("y", "y_side")
    total = rows.count()
    rows = rows.withColumn("block", F.floor((F.col("j") - 1) / BLOCK))
    schema = ", ".join(f"`{k}` {places.schema[k].dataType.simpleString()}" for k in keys) + ", total bigint"

    def compare(block: pa.Table) -> pa.Table:
        of = lambda some, name: some[name].to_numpy()
        lower, upper = block.filter(block["sign"].is_null()), block.filter(block["sign"].is_valid())
        i, j, weights = of(lower, "i"), of(lower, "j"), of(lower, "weight").astype(float)
        sums = np.zeros(len(upper))  # sums of whole numbers below 2^53 are exact
        for at in range(0, len(upper), _AT_ONCE):
            some = slice(at, at + _AT_ONCE)
            sums[some] = ((i < of(upper, "i")[some, None]) & (j < of(upper, "j")[some, None])) @ weights
        return upper.select(keys).append_column("total", pa.array((sums * of(upper, "sign")).astype(np.int64)))

    found = rows.groupBy("block").applyInArrow(compare, schema)

    levels = max(total - 1, 0) // BLOCK
    if levels := levels.bit_length():
        # On each level, points count in the lower half of a node, for the places in its upper half.
        half = "CAST(sign IS NOT NULL AS INT)"
        level = F.expr(f"explode(filter(sequence(0, {levels - 1}), k -> (shiftright(block, k) & 1) = {half}))")
        nodes = rows.withColumn("level", level).withColumns({
            "node": F.expr("shiftright(block, level + 1)"),
            # Large nodes have more parts, so that no running sum has all rows.
            "part": F.floor((F.col("i") - 1) * F.expr("shiftleft(1L, level)") / F.lit(total)),
        })
        node = ["level", "node"]
        before = Window.partitionBy(*node).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        parts = nodes.groupBy(*node, "part").agg(F.coalesce(F.sum("weight"), F.lit(0)).alias("n"))
        parts = parts.select(*node, "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
        running = Window.partitionBy(*node, "part").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
        summed = nodes.withColumn("n", F.coalesce(F.sum("weight").over(running), F.lit(0))).where("sign IS NOT NULL")
        summed = summed.join(parts, [*node, "part"])
        found = found.union(summed.select(*keys, (F.col("sign") * (F.col("n") + F.col("earlier"))).alias("total")))
    return found.groupBy(*keys).agg(F.sum("total").alias("total"))


def _corners(boxes: DataFrame, *columns: str) -> DataFrame:
    """The four corners of each valid box with their signs; edges don't belong to a box."""
    corner = lambda x, x_side, y, y_side: F.struct(
        F.col(x).cast("double").alias("x"), F.lit(x_side).alias("x_side"), F.col(y).cast("double").alias("y"), F.lit(y_side).alias("y_side"),
        F.lit(x_side * y_side).alias("sign"),
    )
    edges = [corner(x, x_side, y, y_side) for x, x_side in (("east", -1), ("west", 1)) for y, y_side in (("north", -1), ("south", 1))]
    valid = boxes.where(valid_box("north", "south", "east", "west"))
    return valid.select(*columns, F.explode(F.array(*edges)).alias("corner")).select(*columns, "corner.*")


def _places(points: DataFrame) -> DataFrame:
    on_it = F.lit(0)
    return points.where(is_located("latitude", "longitude")).withColumns(
        {"x": F.col("longitude").cast("double"), "x_side": on_it, "y": F.col("latitude").cast("double"), "y_side": on_it}
    )


def count_points_in_boxes(boxes: DataFrame, points: DataFrame, keys: list[str], out: str) -> DataFrame:
    """(keys..., out): how many ``points`` (latitude, longitude) lie strictly inside the valid ``boxes`` of each key."""
    weighted = _places(points).select(*_PLACE, F.lit(1).cast("bigint").alias("weight"))
    return _sums_below(weighted, _corners(boxes, *keys), keys).withColumnRenamed("total", out)


def count_boxes_around_points(boxes: DataFrame, points: DataFrame, out: str) -> DataFrame:
    """(latitude, longitude, out): how many valid ``boxes`` strictly contain each of the distinct ``points``."""
    keys = ["latitude", "longitude"]
    weighted = _corners(boxes).withColumn("weight", F.col("sign").cast("bigint")).drop("sign")
    places = _places(points).select(*keys, *_PLACE, F.lit(1).alias("sign"))
    return _sums_below(weighted, places, keys).withColumnRenamed("total", out)
