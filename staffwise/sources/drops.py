"""Incremental intake of dropped feed files.

Drops land as files under ``<landing>/<feed>/``.  Each run reads what lies there, stores the
lines, and registers every drop whose content it doesn't know yet.  The register is the
commit: lines count only through it, and only then are the files archived.  A drop is known
by its name and a digest of its lines, so a corrected file sent again under its old name
replaces that drop's lines, an identical one changes nothing, and a run that stopped
anywhere can simply be repeated.

CSV drops bind columns by position (``FEED_CSV_SCHEMAS``).  A malformed field becomes NULL
while the other fields load, and the line's text is kept (``malformed_lines``).  Their
``source_file`` is the path under the landing folder and ``landed_at`` the file's
modification time.  Parquet drops carry both columns themselves; one file may hold several
drops, each of them whole.
"""

from __future__ import annotations

import datetime as dt
import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from staffwise.sources import store
from staffwise.sources.feeds import (
    FEED_CSV_SCHEMAS, LINE_FIELDS, MALFORMED, current_drops, registered_drops, stored_lines)

MANIFEST_COLUMNS = ["feed", "source_file", "landed_at", "lines"]


def drop_lines(spark: SparkSession, landing: str, feed: str, files: list[str],
               fmt: str = "csv") -> DataFrame:
    """The lines of some drop files of one feed, with their file and arrival."""
    schema = FEED_CSV_SCHEMAS[feed]
    if fmt == "csv":
        whole = StructType([*schema.fields, StructField(MALFORMED, StringType())])
        lines = (spark.read.schema(whole).option("header", "true").option("mode", "PERMISSIVE")
                 .option("enforceSchema", "true").option("columnNameOfCorruptRecord", MALFORMED)
                 .csv(files))
        prefix = "^.*?" + re.escape(landing.rstrip("/")) + "/"
        return lines.select(
            *schema.fieldNames(),
            F.regexp_replace(F.col("_metadata.file_path"), prefix, "").alias("source_file"),
            F.col("_metadata.file_modification_time").alias("landed_at"), MALFORMED)
    if fmt == "parquet":
        lines = spark.read.schema(StructType([*schema.fields, *LINE_FIELDS])).parquet(*files)
        return lines.withColumn(MALFORMED, F.lit(None).cast("string"))
    raise ValueError(f"unknown drop format {fmt!r}")


def _landed(spark: SparkSession, folder: str) -> list:
    """The finished files under a landing folder, as Hadoop file statuses."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, files = [], fs.listFiles(path, True) if fs.exists(path) else None
    while files is not None and files.hasNext():
        file = files.next()
        if not file.getPath().getName().startswith(("_", ".")):
            found.append(file)
    return found


def _archive(spark: SparkSession, files: list, landing: str, archive: str) -> None:
    """Move files from the landing folder to the same place under the archive.

    A file that was written again since it was listed stays for the next run.
    """
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = make(landing)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = fs.makeQualified(root).toUri().getPath()
    for file in files:
        now = fs.getFileStatus(file.getPath())
        if (now.getModificationTime(), now.getLen()) == (file.getModificationTime(), file.getLen()):
            target = make(archive + file.getPath().toUri().getPath().removeprefix(prefix))
            fs.mkdirs(target.getParent())
            fs.rename(file.getPath(), target)


def drop_digests(lines: DataFrame) -> DataFrame:
    """(source_file, landed_at, lines, digest) per drop; the order of lines doesn't matter."""
    content = [c for c in lines.columns if c not in ("source_file", "landed_at", "run")]
    # As JSON, so that a value tells its column and NULL differs from an empty text.
    line = F.xxhash64(F.to_json(F.struct(*content)))
    return lines.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"), F.count("*").alias("lines"),
        F.concat_ws(":", F.count("*"), F.sum(line.cast("decimal(20,0)")), F.bit_xor(line))
        .alias("digest"))


def _take_in(spark: SparkSession, landing: str, folder: str, feed: str, fmt: str, run: str) -> None:
    """Store, register and archive the files of one feed that lie in the landing folder now."""
    files = _landed(spark, f"{landing}/{feed}")
    if not files:
        return
    paths = [file.getPath().toString() for file in files]
    store.write_once(drop_lines(spark, landing, feed, paths, fmt), f"{folder}/{feed}.parquet/run={run}")
    arrived = drop_digests(stored_lines(spark, folder, feed, [run]))
    known = current_drops(registered_drops(spark, folder, feed)).select("source_file", "digest")
    store.write_once(arrived.join(known, ["source_file", "digest"], "left_anti"),
                     f"{folder}/register/{feed}/run={run}")
    _archive(spark, files, f"{landing}/{feed}", f"{folder}/archive/{feed}/run={run}")


def ingest(spark: SparkSession, landing: str, folder: str, feeds: tuple[str, ...],
           fmt: str = "csv") -> None:
    """One intake run: take in every drop file that has landed, then archive it.

    ``folder`` holds the lines (``<feed>.parquet``, read with ``feeds.read_table``), the
    register and the archive; one run at a time may write to it.  Feeds are independent: one
    without a landing folder is skipped, and one that fails stops no other, but its error is
    raised once all are done.
    """
    folder, landing = folder.rstrip("/"), landing.rstrip("/")
    run = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    with ThreadPoolExecutor(max(1, len(feeds))) as pool:
        runs = [pool.submit(_take_in, spark, landing, folder, feed, fmt, run) for feed in feeds]
    for done in runs:
        done.result()


def _of_feeds(feeds: tuple[str, ...], part) -> DataFrame:
    out = None
    for feed in feeds:
        rows = part(feed).withColumn("feed", F.lit(feed))
        out = rows if out is None else out.unionByName(rows)
    return out


def manifest(spark: SparkSession, folder: str, feeds: tuple[str, ...]) -> DataFrame:
    """Drops consumed so far: feed, source_file, landed_at and line count."""
    return _of_feeds(feeds, lambda feed: current_drops(registered_drops(spark, folder, feed))
                     ).select(MANIFEST_COLUMNS)


def malformed_lines(spark: SparkSession, folder: str, feeds: tuple[str, ...]) -> DataFrame:
    """(feed, source_file, line): the text of each line with a field that couldn't be read."""
    def part(feed: str) -> DataFrame:
        drops = current_drops(registered_drops(spark, folder, feed))
        return (stored_lines(spark, folder, feed).filter(F.col(MALFORMED).isNotNull())
                .join(drops, ["source_file", "run"], "left_semi")
                .select("source_file", F.col(MALFORMED).alias("line")))

    return _of_feeds(feeds, part).select("feed", "source_file", "line")
