"""Session helpers: where durable intermediate data goes.

Jobs that must cut lineage (numbering, streaming state) write to the folder
the cluster names in ``spark.checkpoint.dir``. Only a local-mode session
without that setting gets a fresh folder of its own, because there the
machine-local disk is the whole cluster.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if possible."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="spraymap-ckpt-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (like --py-files).

    Jobs whose Python functions run on executors call it; it acts once per
    Spark application, which the context object itself remembers.
    """
    sc = spark.sparkContext
    if getattr(sc, "_spraymap_shipped", False):
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="spraymap-pkg-"), "spraymap.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for dirpath, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(dirpath, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(archive)
    sc._spraymap_shipped = True


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for one job run."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and read it back.

    Used where two branches of a plan must see exactly the same rows in the
    same partitions (for example, counting rows per partition and then
    numbering them), and the result must survive losing executors.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table to the shared checkpoint folder, and read back.

    Later steps then survive lost executors, and Spark knows the table's size. These
    tables stay until the job ends, so they are compressed well.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


_LOCAL = threading.local()


def keep(df: DataFrame) -> DataFrame:
    """Persist ``df`` (memory and disk) and register it with the innermost
    :func:`released_after` block of this thread, if any."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    stack = getattr(_LOCAL, "stack", None)
    if stack:
        stack[-1].append(kept)
    return kept


@contextmanager
def released_after():
    """Unpersist everything :func:`keep` cached inside the block when it ends.

    Streaming handlers wrap each micro-batch in it, so a long-running stream
    does not accumulate cached intermediates batch after batch.
    """
    stack = getattr(_LOCAL, "stack", None)
    if stack is None:
        stack = _LOCAL.stack = []
    bag: list[DataFrame] = []
    stack.append(bag)
    try:
        yield bag
    finally:
        stack.pop()
        for df in bag:
            df.unpersist()
