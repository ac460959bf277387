"""Tables in key buckets, so that a small load rewrites a small part of a table.

A row's bucket is a hash of its key.  Each version of a table is a small file
``<table>/v=<n>.json`` that names one folder of Parquet files for every bucket; an update
writes only the buckets that its keys fall into and takes all others over from the version
before.  A version exists once its file does, so readers never see half of one, and a failed
update leaves only folders that no version names.  This assumes one writer per table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staffwise.sources import store

# Each bucket is one folder, written by one task or, if it is large, by several.  Choose their
# number when a table is first written, so that a bucket stays below about 1 GB.
BUCKETS = 16


@dataclass
class Version:
    """What one version of a table consists of."""

    number: int
    key: str
    buckets: int
    schema: dict
    parts: dict[str, str] = field(default_factory=dict)

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")


def _path(table: str, number: int) -> str:
    return f"{table.rstrip('/')}/v={number:012d}.json"


def _load(spark: SparkSession, path: str) -> Version:
    fs, jpath = store.file_system(spark, path)
    stream = fs.open(jpath)
    try:
        return Version(**json.loads(
            spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
    finally:
        stream.close()


def _commit(spark: SparkSession, table: str, version: Version) -> None:
    """Write the version's file under another name first: a rename can't be seen half done."""
    fs, draft = store.file_system(spark, f"{table.rstrip('/')}/new-{uuid.uuid4().hex}")
    stream = fs.create(draft)
    stream.write(json.dumps(version.__dict__).encode())
    stream.close()
    _, final = store.file_system(spark, _path(table, version.number))
    if fs.exists(final) or not fs.rename(draft, final):
        raise OSError(f"could not publish version {version.number} of {table}")


def versions(spark: SparkSession, table: str) -> list[int]:
    """The versions of a table, oldest first."""
    fs, jpath = store.file_system(spark, table)
    names = [s.getPath().getName() for s in fs.listStatus(jpath)] if fs.exists(jpath) else []
    return sorted(int(n[2:-5]) for n in names if n.startswith("v=") and n.endswith(".json"))


def version(spark: SparkSession, table: str, below: int | None = None) -> Version | None:
    """The latest version of a table, or the latest below a number."""
    found = [v for v in versions(spark, table) if below is None or v < below]
    return _load(spark, _path(table, found[-1])) if found else None


def _rows(spark: SparkSession, of: Version, buckets: list[str] | None = None) -> DataFrame:
    schema = StructType.fromJson(of.schema)
    paths = [path for bucket, path in of.parts.items() if buckets is None or bucket in buckets]
    return (spark.read.schema(schema).parquet(*paths) if paths
            else spark.createDataFrame([], schema))


def read_version(spark: SparkSession, table: str, below: int | None = None) -> DataFrame | None:
    """The rows of the latest version (below a number), or None before there is one."""
    last = version(spark, table, below)
    return None if last is None else _rows(spark, last)


def _touched(of: Version, keys: DataFrame) -> list[str]:
    return [str(row[0]) for row in keys.select(of.bucket()).distinct().collect()]


def read_near(spark: SparkSession, table: str, keys: DataFrame) -> DataFrame:
    """The rows of the buckets that ``keys`` fall into."""
    last = version(spark, table)
    return _rows(spark, last, _touched(last, keys))


def update(spark: SparkSession, table: str, keys: DataFrame,
           build: Callable[[DataFrame | None], DataFrame], key: str = "emp_id",
           number: int | None = None, buckets: int = BUCKETS) -> int | None:
    """Renew the buckets that ``keys`` fall into; returns the new version's number.

    ``build`` gets the stored rows of these buckets (None before the first version) and
    returns what they hold from now on; all its rows must belong there.  Without keys, or if
    the first version would be empty, nothing is written and None is returned.

    With ``number`` the version gets that number and builds on those below it.  If it exists
    already, it is kept as it is, so a repeated batch of a stream changes nothing.
    """
    existing = versions(spark, table)
    if number is not None and number in existing:
        return number
    last = version(spark, table, number)
    new = Version(number if number is not None else (existing[-1] + 1 if existing else 1),
                  key, last.buckets if last else buckets, {}, dict(last.parts) if last else {})
    touched = _touched(new, keys)
    if not touched:
        return None
    rows = build(None if last is None else _rows(spark, last, touched))
    folder = f"{table.rstrip('/')}/data/{uuid.uuid4().hex}"
    (rows.withColumn("_bucket", new.bucket()).hint("rebalance", len(touched), "_bucket")
     .write.partitionBy("_bucket").parquet(folder))
    fs, jpath = store.file_system(spark, folder)
    written = {s.getPath().getName().removeprefix("_bucket="): s.getPath().toString()
               for s in fs.listStatus(jpath) if s.isDirectory()}
    if not written and last is None:
        return None
    new.schema = rows.schema.jsonValue()
    new.parts = {b: p for b, p in new.parts.items() if b not in touched} | written
    _commit(spark, table, new)
    return new.number


def changes(spark: SparkSession, table: str, old: int, new: int,
            columns: list[str], key: list[str]) -> DataFrame:
    """Rows that differ between two versions: ``key`` and each column as old_ and new_.

    Absent rows have NULL there, and ``change`` says 'added', 'removed' or 'changed'.  Only
    buckets that were written in between are read.
    """
    before, after = (_load(spark, _path(table, number)) for number in (old, new))
    differ = [b for b in {*before.parts, *after.parts} if before.parts.get(b) != after.parts.get(b)]
    return row_changes(_rows(spark, before, differ), _rows(spark, after, differ), columns, key)


def row_changes(before: DataFrame, after: DataFrame, columns: list[str], key: list[str]) -> DataFrame:
    """As ``changes``, between two tables of unique keys; NULL equals NULL."""
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*key, F.struct(*columns).alias(name))

    old, new = F.col("_old"), F.col("_new")
    return (side(before, "_old").join(side(after, "_new"), key, "full")
            .filter(~old.eqNullSafe(new))
            .select(*key, F.when(old.isNull(), "added").when(new.isNull(), "removed")
                    .otherwise("changed").alias("change"),
                    *[part[c].alias(f"{name}_{c}") for c in columns
                      for name, part in (("old", old), ("new", new))]))


def unused(spark: SparkSession, table: str, keep: int = 2) -> list[str]:
    """Data folders that none of the last ``keep`` versions names, for a clean-up job.

    Nothing is removed here: a reader may still be using an older version, and a folder of
    an update that is running now is listed too.
    """
    named = {path for number in versions(spark, table)[-keep:]
             for path in _load(spark, _path(table, number)).parts.values()}
    fs, data = store.file_system(spark, f"{table.rstrip('/')}/data")
    folders = fs.listStatus(data) if fs.exists(data) else []
    parts = [s.getPath().toString() for folder in folders for s in fs.listStatus(folder.getPath())
             if s.isDirectory()]
    return sorted(set(parts) - named)
