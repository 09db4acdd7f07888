"""Dense row numbering 1..N without moving all rows into one task.

A global ``row_number()`` window sends every row to a single partition, and
``monotonically_increasing_id`` leaves gaps. Here rows are range-partitioned on
the sort key and sorted within partitions. One small job counts the rows of each
partition; only those counts (one number per partition) reach the driver, the
way ``RDD.zipWithIndex`` works. Each row's number is then its partition's
offset plus its index in the partition: a narrow projection, no join.

The partitioned rows are written to the reliable checkpoint folder with their
partition and index, so the counting job and the numbering read the same values,
whatever happens to caches and executors in between.

Numbering within groups numbers rows globally in (group, order) and subtracts
each group's first number, taken from a grouped aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spraymap.session import materialize

_PID = "_nr_pid"
_MID = "_nr_mid"


def _sort_keys(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols]


def _global_numbers(df: DataFrame, keys: list[Column], partitions: int | None) -> tuple[DataFrame, int]:
    # Without an explicit count the range exchange uses the session's shuffle
    # partitions and AQE may coalesce small ones, so a small input does not
    # become thousands of empty tasks on a large cluster.
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    ranged = (
        ranged.sortWithinPartitions(*keys)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
    )
    ranged = materialize(ranged)
    stats = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("n"), F.min(_MID).alias("first")).collect()
    stats = sorted((int(r[_PID]), int(r["n"]), int(r["first"])) for r in stats)
    bases, offset = [], 0
    for pid, n, first in stats:
        bases.append((pid, offset - first + 1))
        offset += n
    # One small row for each partition, so the side to broadcast is bounded.
    bases = df.sparkSession.createDataFrame(bases, f"{_PID} int, _nr_base bigint")
    numbered = ranged.join(F.broadcast(bases), _PID).withColumn("_nr_global", F.col("_nr_base") + F.col(_MID))
    return numbered.drop("_nr_base"), offset


def number_rows(
    df: DataFrame,
    order: Sequence[str | Column],
    out: str = "row_id",
    within: Sequence[str] = (),
    size_col: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = 1..N in ``order`` (ascending, NULLs first, byte order).

    With ``within``, numbering restarts at 1 in every group of equal values of
    those columns (NULLs form a group), and ``size_col`` optionally receives the
    group's row count (or the total count without groups). Rows with equal sort
    keys get distinct numbers in an arbitrary order.
    """
    within = list(within)
    keys = _sort_keys([*within, *order])
    numbered, total = _global_numbers(df, keys, partitions)

    if not within:
        result = numbered.withColumn(out, F.col("_nr_global"))
        if size_col:
            result = result.withColumn(size_col, F.lit(total))
    else:
        stats = numbered.groupBy(*within).agg(
            F.min("_nr_global").alias("_nr_gfirst"), F.count(F.lit(1)).alias("_nr_gsize")
        )
        cond = [numbered[c].eqNullSafe(stats[c]) for c in within]
        joined = numbered.join(stats, cond)
        for c in within:
            joined = joined.drop(stats[c])
        result = joined.withColumn(out, F.col("_nr_global") - F.col("_nr_gfirst") + F.lit(1))
        if size_col:
            result = result.withColumn(size_col, F.col("_nr_gsize"))

    keep = [c for c in df.columns if c not in (out, size_col)]
    extra = [out] + ([size_col] if size_col else [])
    return result.select(*keep, *[F.col(c).cast("bigint").alias(c) for c in extra])


def rank_within(
    df: DataFrame,
    within: Sequence[str],
    order: str,
    out: str,
    size_col: str | None = None,
    tiebreak: Sequence[str | Column] = (),
    bucket_width: int = 1024,
) -> DataFrame:
    """Add ``out`` = 1..n within each group, ordered by the numeric column ``order``.

    For orders that are already numbers (marker numbers, global numbers) this
    avoids the sampling and counting jobs of :func:`number_rows`: the order
    value is cut into buckets of ``bucket_width``, rows are numbered within
    (group, bucket) by a window, and each bucket adds the row count of the
    group's earlier buckets, taken from a small per-bucket aggregate. A group
    that holds a large share of the rows is spread over its buckets, so no
    window partition grows beyond one bucket of one group. Group columns must
    not be NULL. Rows with equal order values are ordered by ``tiebreak`` and
    otherwise arbitrarily.
    """
    within = list(within)
    sub = F.floor(F.col(order) / F.lit(bucket_width)).cast("bigint")
    d = df.withColumn("_rw_sub", sub)
    local = Window.partitionBy(*within, "_rw_sub").orderBy(F.col(order), *_sort_keys(tiebreak))
    d = d.withColumn("_rw_r", F.row_number().over(local))
    # Counted from the windowed rows (the largest local number is the count),
    # so both branches share one exchange and the input is computed once.
    counts = d.groupBy(*within, "_rw_sub").agg(F.max("_rw_r").alias("_rw_c"))
    earlier = Window.partitionBy(*within).orderBy("_rw_sub").rowsBetween(Window.unboundedPreceding, -1)
    prefix = counts.select(
        *within,
        "_rw_sub",
        F.coalesce(F.sum("_rw_c").over(earlier), F.lit(0)).alias("_rw_pre"),
        F.sum("_rw_c").over(Window.partitionBy(*within)).alias("_rw_size"),
    )
    joined = d.join(prefix, [*within, "_rw_sub"])
    result = joined.withColumn(out, (F.col("_rw_pre") + F.col("_rw_r")).cast("bigint"))
    if size_col:
        result = result.withColumn(size_col, F.col("_rw_size").cast("bigint"))
    keep = [c for c in df.columns if c not in (out, size_col)]
    return result.select(*keep, out, *([size_col] if size_col else []))
