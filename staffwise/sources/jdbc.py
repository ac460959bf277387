"""Database tables through Spark's JDBC source.

Connection options (url, user, password, driver) are passed in by the caller
and never logged.  These functions need a JDBC driver on the classpath and a
reachable database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffwise.sources import store


def read_table(spark: SparkSession, url: str, table: str, options: dict[str, str],
               partition_column: str | None = None, lower: int | None = None,
               upper: int | None = None, partitions: int = 1) -> DataFrame:
    """A database table, read in ``partitions`` parallel ranges of a numeric column.

    Without a partition column the table is read by one task; filters and
    column selections on the result are pushed into the database query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in options.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(partitions)))
    return reader.load()


def publish_table(spark: SparkSession, df: DataFrame, staging: str, url: str, table: str,
                  options: dict[str, str], mode: str = "overwrite") -> int | None:
    """Replace (or append to) a database table from a committed Parquet copy.

    The result is first published as a new version of ``staging``; an empty
    result keeps both the staged copy and the database table unchanged.  The
    database write then reads the committed copy, never a plan that reads the
    table being replaced, so overwriting cannot empty it part-way.
    """
    version = store.publish(spark, df, staging)
    if version is None:
        return None
    writer = (store.read_version(spark, staging, version).write.format("jdbc")
              .option("url", url).option("dbtable", table).option("truncate", "true")
              .mode(mode))
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save()
    return version
