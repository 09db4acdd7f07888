"""Versions of one table, or of several that belong together, under one folder.

A job writes to a hidden folder, which readers don't list. When all is written, one
rename turns it into the next version, so readers see all of a version or nothing of
it, wherever the job stops. Versions are never changed. A reader takes the last one
(tables written anew each time) or all of them (tables that grow by each version's rows).

The rename is atomic on HDFS and on local or shared POSIX file systems, but not on object stores.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Spark skips files and folders whose names start so.
HIDDEN = "_unfinished-"
VERSION = "version-"


def _file_system(spark: SparkSession, path: str):
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    as_path = jvm.org.apache.hadoop.fs.Path
    return as_path(path).getFileSystem(conf), as_path, jvm, conf


def publish(spark: SparkSession, hidden: str, target: str) -> None:
    """Gives the folder ``hidden`` the name ``target``; fails if another job has taken that name."""
    fs, as_path, jvm, conf = _file_system(spark, target)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf)
    no_options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    context.rename(fs.makeQualified(as_path(hidden)), fs.makeQualified(as_path(target)), no_options)


@contextmanager
def new_folder(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """A hidden folder to write to. It becomes ``parent``/``name`` at the end of the block, or goes if the block fails."""
    fs, as_path, _, _ = _file_system(spark, parent)
    hidden = f"{parent}/{HIDDEN}{uuid.uuid4().hex}"
    fs.mkdirs(as_path(hidden))
    try:
        yield hidden
        publish(spark, hidden, f"{parent}/{name}")
    except BaseException:
        fs.delete(as_path(hidden), True)
        raise


def versions(spark: SparkSession, root: str) -> list[str]:
    """The folders of all versions under ``root``, oldest first."""
    fs, as_path, _, _ = _file_system(spark, root)
    if not fs.exists(as_path(root)):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(as_path(root)))
    return [f"{root}/{name}" for name in sorted(n for n in names if n.startswith(VERSION))]


@contextmanager
def new_version(spark: SparkSession, root: str) -> Iterator[str]:
    """A folder to write the next version to. Of two jobs that write one at the same time, the later one fails."""
    last = versions(spark, root)
    number = int(last[-1].rsplit(VERSION, 1)[1]) + 1 if last else 1
    with new_folder(spark, root, f"{VERSION}{number:010d}") as folder:
        yield folder


def read_last(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The table ``table`` of the last version."""
    found = versions(spark, root)
    if not found:
        raise FileNotFoundError(f"{root} has no version yet")
    return spark.read.parquet(f"{found[-1]}/{table}")


def read_all(spark: SparkSession, root: str, table: str, schema: T.StructType | str) -> DataFrame:
    """The rows that all versions have added to ``table``; none before the first version."""
    folders = [f"{version}/{table}" for version in versions(spark, root)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
