"""Landed feed tables.

Each feed row is one CSV line of a dropped file, with the drop's
``source_file`` and arrival time ``landed_at``.  The CSV drops bind columns by
position, so the schemas below list the columns in file order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType)

from staffwise.functions.dates import as_utc
from staffwise.sources import store

# Feed tables and the other tables the jobs read.
FEEDS = ("employee_feed", "timeframe_feed", "leave_feed", "quota_feed",
         "holiday_feed")
MESSAGES = "message_feed"
# A file stream skips files much older than the newest one unless told otherwise; a late
# file must never be skipped, so streams take files of up to a thousand years.
ANY_AGE = "365000d"
LEXICON = "reserved_words"


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Positional CSV schemas of the five drops, in file column order.
FEED_CSV_SCHEMAS = {
    "employee_feed": _schema(("name", StringType()), ("age", IntegerType()),
                             ("emp_id", StringType())),
    "timeframe_feed": _schema(("emp_id", StringType()), ("designation", StringType()),
                              ("start_date", LongType()), ("end_date", LongType()),
                              ("salary", IntegerType())),
    "leave_feed": _schema(("emp_id", LongType()), ("date", StringType()),
                          ("status", StringType())),
    "quota_feed": _schema(("emp_id", LongType()), ("leave_quota", IntegerType()),
                          ("year", IntegerType())),
    "holiday_feed": _schema(("reason", StringType()), ("date", DateType())),
}


# What every line knows of its drop, and the text of a line that couldn't be read whole.
LINE_FIELDS = [StructField("source_file", StringType()), StructField("landed_at", TimestampType())]
MALFORMED = "malformed"
REGISTER_SCHEMA = ("source_file string, landed_at timestamp, lines bigint, digest string, "
                   "run string")


def registered_drops(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Every version of a feed's drops that the intake into ``root`` has registered."""
    return store.read_once(spark, f"{root.rstrip('/')}/register/{name}", REGISTER_SCHEMA, "run")


def current_drops(registered: DataFrame) -> DataFrame:
    """The latest version of each drop."""
    columns = [c for c in registered.columns if c not in ("source_file", "run")]
    return (registered.groupBy("source_file")
            .agg(F.max(F.struct("run", *columns)).alias("_last")).select("source_file", "_last.*"))


def stored_lines(spark: SparkSession, root: str, name: str,
                 runs: list[str] | None = None) -> DataFrame:
    """The lines that intake runs stored, replaced ones included, with their ``run``."""
    schema = StructType([*FEED_CSV_SCHEMAS[name].fields, *LINE_FIELDS,
                         StructField(MALFORMED, StringType()), StructField("run", StringType())])
    return store.read_once(spark, f"{root.rstrip('/')}/{name}.parquet", schema, "run", runs)


def drop_versions(spark: SparkSession, root: str, name: str) -> DataFrame:
    """(source_file, landed_at, lines, version) of each current drop of a feed.

    ``root`` is a folder that the intake fills, or one with a plain table of the feed, whose
    drops have the version ``''``.  Without either there are none.
    """
    if store.exists(spark, f"{root.rstrip('/')}/register/{name}"):
        return current_drops(registered_drops(spark, root, name)).select(
            "source_file", "landed_at", "lines", F.col("run").alias("version"))
    return (_plain_lines(spark, root, name).groupBy("source_file")
            .agg(F.min("landed_at").alias("landed_at"), F.count("*").alias("lines"))
            .withColumn("version", F.lit("")))


def _plain_lines(spark: SparkSession, root: str, name: str) -> DataFrame:
    schema = StructType([*FEED_CSV_SCHEMAS[name].fields, *LINE_FIELDS])
    path = f"{root.rstrip('/')}/{name}.parquet"
    return (spark.read.schema(schema).parquet(path) if store.exists(spark, path)
            else spark.createDataFrame([], schema))


def lines_of(spark: SparkSession, root: str, name: str, drops: DataFrame) -> DataFrame:
    """The lines of some ``drops`` (source_file, version), replaced versions included.

    Of a feed that the intake keeps, only the runs that brought these drops are read.
    """
    if store.exists(spark, f"{root.rstrip('/')}/register/{name}"):
        drops = drops.select("source_file", F.col("version").alias("run"))
        runs = [row.run for row in drops.select("run").distinct().collect()]
        lines = stored_lines(spark, root, name, runs).join(drops, ["source_file", "run"], "left_semi")
    else:
        lines = _plain_lines(spark, root, name).join(drops, "source_file", "left_semi")
    return lines.select(*FEED_CSV_SCHEMAS[name].fieldNames(), "source_file", "landed_at")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a data folder, stored as ``<root>/<name>.parquet``.

    Of a feed that the intake keeps, these are the current lines.
    """
    root = root.rstrip("/")
    if name in FEEDS and store.exists(spark, f"{root}/register/{name}"):
        return lines_of(spark, root, name, drop_versions(spark, root, name))
    return spark.read.parquet(f"{root}/{name}.parquet")


def landed_before(feed: DataFrame, instant: dt.datetime | None) -> DataFrame:
    """Lines of drops that had landed before ``instant`` (pushed to the scan)."""
    if instant is None:
        return feed
    return feed.filter(F.col("landed_at") < F.lit(as_utc(instant)))


def landed_from(feed: DataFrame, instant: dt.datetime) -> DataFrame:
    """Lines of drops that landed at or after ``instant``."""
    return feed.filter(F.col("landed_at") >= F.lit(as_utc(instant)))


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """A reserved-word lexicon stored as JSON arrays of strings, one ``word`` per row.

    Each file is read whole (a JSON array may span lines) and exploded, so the
    result has the same shape as the ``reserved_words`` table.
    """
    files = spark.read.text(path, wholetext=True)
    words = F.from_json(F.col("value"), "array<string>")
    return files.select(F.explode(words).alias("word")).filter(F.col("word").isNotNull())
