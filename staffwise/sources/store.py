"""Versioned Parquet tables and write-once folders, without a table format.

A table is a folder of versions ``<table>/v=<n>-<attempt>``; a version counts
once one of its attempts committed (Spark's ``_SUCCESS`` marker).  Readers
take the highest committed version, so a failed or running write is never
seen, and a job never overwrites the files it is reading.  Nothing committed
is ever rewritten or removed: a retry either finds its folder committed and
keeps it, or writes a fresh attempt.  This assumes one writer per table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_PREFIX = "v="


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = file_system(spark, path)
    return fs.exists(jpath)


def committed(spark: SparkSession, path: str) -> bool:
    """A folder written by a Spark job that committed."""
    fs, jpath = file_system(spark, path.rstrip("/") + "/_SUCCESS")
    return fs.exists(jpath)


def _tries(spark: SparkSession, folder: str) -> list[str]:
    """Committed attempts at one write-once folder, at most one unless two writers raced."""
    fs, jpath = file_system(spark, folder)
    if not fs.exists(jpath):
        return []
    paths = sorted(s.getPath().toString() for s in fs.listStatus(jpath)
                   if s.getPath().getName().startswith("try="))
    return [path for path in paths if committed(spark, path)][:1]


def spread(rows: DataFrame) -> DataFrame:
    """The same rows in tasks of limited size, for a grouping that hardly shrinks them.

    One task reads a whole Parquet row group, and well compressed ones hold many millions of
    rows.  Grouped right there, nearly all of them would be in its memory at once.  Dealt out by
    all columns, equal rows meet in one partition, but Spark splits it if it is large.
    """
    return rows.hint("rebalance", *rows.columns)


def write_once(df: DataFrame, path: str, fmt: str = "parquet") -> bool:
    """Write ``df`` under ``path`` unless an earlier attempt already committed there.

    Returns whether it wrote.  Every attempt has a folder of its own, so whatever a
    failed one left behind is never read.
    """
    if _tries(df.sparkSession, path):
        return False
    df.write.format(fmt).save(f"{path.rstrip('/')}/try={uuid.uuid4().hex[:12]}")
    return True


def read_once(spark: SparkSession, table: str, schema: str | StructType, partition: str,
              values: list[str] | None = None) -> DataFrame:
    """All committed write-once folders ``<table>/<partition>=...``; empty if there are none.

    ``schema`` includes the partition column, and ``values`` names the folders to read.
    """
    fs, jpath = file_system(spark, table)
    parts = ([f"{table}/{partition}={value}" for value in values] if values is not None
             else [part.getPath().toString() for part in fs.listStatus(jpath)
                   if part.getPath().getName().startswith(f"{partition}=")] if fs.exists(jpath)
             else [])
    paths = [path for part in parts for path in _tries(spark, part)]
    if not paths:
        return spark.createDataFrame([], schema)
    read = spark.read.schema(schema).option("basePath", table).parquet(*paths)
    return read.select(spark.createDataFrame([], schema).columns)


def _attempts(spark: SparkSession, table: str) -> list[tuple[int, str, bool]]:
    fs, jpath = file_system(spark, table)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            number = int(name[len(_PREFIX):].split("-", 1)[0])
            path = status.getPath().toString()
            found.append((number, path, committed(spark, path)))
    return sorted(found)


def versions(spark: SparkSession, table: str) -> list[int]:
    """Committed versions of a table, oldest first."""
    return sorted({number for number, _, done in _attempts(spark, table) if done})


def _committed_path(spark: SparkSession, table: str, version: int) -> str | None:
    for number, path, done in _attempts(spark, table):
        if number == version and done:
            return path
    return None


def read_version(spark: SparkSession, table: str, version: int | None = None,
                 below: int | None = None) -> DataFrame | None:
    """A committed version (the latest, or the latest below ``below``)."""
    found = versions(spark, table)
    if below is not None:
        found = [v for v in found if v < below]
    if version is None:
        if not found:
            return None
        version = found[-1]
    path = _committed_path(spark, table, version)
    return None if path is None else spark.read.parquet(path)


def write_version(df: DataFrame, table: str, version: int) -> str:
    """Write one version of a table; a version already committed is kept as is.

    Stream batches use their batch id as the version, so a replayed batch finds
    its version committed and writes nothing twice.
    """
    spark = df.sparkSession
    existing = _committed_path(spark, table, version)
    if existing is not None:
        return existing
    path = f"{table.rstrip('/')}/{_PREFIX}{version:012d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    return path


def publish(spark: SparkSession, df: DataFrame, table: str) -> int | None:
    """Replace a table's contents with ``df`` as its next version.

    The rows are written beside the versions and become one by a rename, so no reader
    sees an unfinished or empty table.  An empty result keeps the previous version: the
    folder this call just wrote is removed again and None is returned.
    """
    numbers = [number for number, _, _ in _attempts(spark, table)]
    version = (max(numbers) + 1) if numbers else 1
    name = uuid.uuid4().hex[:8]
    path = f"{table.rstrip('/')}/new-{name}"
    df.write.parquet(path)
    fs, jpath = file_system(spark, path)
    if spark.read.schema(df.schema).parquet(path).isEmpty():
        fs.delete(jpath, True)
        return None
    if not fs.rename(jpath, file_system(spark, f"{table.rstrip('/')}/{_PREFIX}{version:012d}-{name}")[1]):
        raise OSError(f"could not publish {path}")
    return version
