"""Streaming message history and flagged-message counts.

The source is any stream of topic records (``topic``, ``partition``,
``offset``, ``kafka_ts``, ``key``, ``value``): the Kafka source, or a file
source over landed record files.  Parsing and flagging are the batch
functions, so streaming and batch results agree.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from staffwise.functions.dates import utc_date
from staffwise.operators.messages import flag_messages, message_counts
from staffwise.sources import buckets
from staffwise.sources.feeds import ANY_AGE
from staffwise.sources.topic import parse_records

# Offsets that share one piece of state and are checked by one task.
BLOCK = 1 << 14

HISTORY_COLUMNS = ["topic", "partition", "offset", "sender", "receiver", "message",
                   "timestamp", "flag"]
HISTORY_SCHEMA = ("topic string, partition int, offset bigint, sender bigint, receiver bigint, "
                  "message string, timestamp timestamp, flag boolean, date date")


def record_stream(spark: SparkSession, table: str, schema=None,
                  max_files: int | None = None) -> DataFrame:
    """Topic records landed as Parquet, one file or a folder of files, read as a stream.

    Files count whatever their age.
    """
    if schema is None:
        schema = spark.read.parquet(table).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A file stream takes a folder or a pattern; this pattern matches the path itself,
    # so a table stored as a single file works too.
    return reader.parquet(f"{table[:-1]}[{table[-1]}]")


def kafka_record_stream(spark: SparkSession, servers: str, topic: str,
                        options: dict[str, str] | None = None) -> DataFrame:
    """Topic records read live from Kafka, with the columns the jobs expect.

    Needs the Spark Kafka connector on the classpath.  Starts from the latest
    offsets unless ``options`` say otherwise; the query checkpoint then keeps
    the position across restarts.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers).option("subscribe", topic)
              .option("startingOffsets", "latest"))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select("topic", "partition", "offset",
                                F.col("timestamp").alias("kafka_ts"), "key", "value")


def _unseen(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The records of one block of offsets that came neither before nor twice now."""
    seen = np.zeros(BLOCK, bool)
    for start, end in zip(*(state.get if state.exists else ((), ()))):
        seen[start:end] = True
    for records in batches:
        place = records["offset"].to_numpy() % BLOCK
        fresh = ~seen[place] & ~records["offset"].duplicated().to_numpy()
        seen[place] = True
        yield records[fresh].drop(columns="block", errors="ignore")
    edges = np.flatnonzero(np.diff(seen, prepend=False, append=False))
    state.update((edges[::2].tolist(), edges[1::2].tolist()))


def distinct_stream(records: DataFrame) -> DataFrame:
    """Each record of a stream once, however late or often it comes.

    State holds ranges of offsets instead of every record's key.  Offsets have few gaps, so
    a block of them, once it has come in, takes a single range.  Blocks are independent, so
    a busy topic partition is spread over all tasks.
    """
    # As a number, since pandas would turn times into the session's time zone.
    numbered = records.withColumn("kafka_ts", F.unix_micros("kafka_ts"))
    return (numbered.withColumn("block", F.floor(F.col("offset") / BLOCK))
            .groupBy("topic", "partition", "block")
            .applyInPandasWithState(_unseen, numbered.schema, "starts array<int>, ends array<int>",
                                    "append", GroupStateTimeout.NoTimeout)
            .withColumn("kafka_ts", F.timestamp_micros("kafka_ts")))


def flagged_stream(records: DataFrame, words: list[str]) -> DataFrame:
    """Each record once, parsed and flagged."""
    return flag_messages(parse_records(distinct_stream(records)), words).select(HISTORY_COLUMNS)


def start_message_history(flagged: DataFrame, history_path: str, checkpoint: str,
                          trigger: dict | None = None, files_per_day: int = 4) -> StreamingQuery:
    """Append every kept message, flagged or not, to the history under its UTC day.

    A late message joins the day it was sent.  Each trigger writes up to ``files_per_day``
    files for a day, by as many tasks; a larger topic needs more.

    The file sink commits each micro-batch with the checkpointed offsets, so
    a restart resumes with no loss and no duplicates, and a trigger without
    new records writes nothing.
    """
    by_day = (flagged.withColumn("date", utc_date("timestamp"))
              .repartition("date", F.pmod("offset", F.lit(files_per_day))))
    writer = (by_day.writeStream.format("parquet").outputMode("append").partitionBy("date")
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start(history_path)


def read_history(spark: SparkSession, history_path: str, since: dt.date | None = None) -> DataFrame:
    """The stored messages with their ``date``; days before ``since`` are not read."""
    stored = spark.read.schema(HISTORY_SCHEMA).parquet(history_path)
    return stored if since is None else stored.filter(F.col("date") >= F.lit(since))


def start_message_counts(flagged: DataFrame, table: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep per-id flagged sent/received counts current after every trigger.

    Each micro-batch adds its messages to the buckets of ``table`` that they concern, in a
    version numbered by the batch, so a replayed batch finds its version and changes nothing.
    """
    def add(messages: DataFrame, batch_id: int) -> None:
        # Kept while it is used twice, so that the batch isn't read and flagged again.
        counts = message_counts(messages).persist()
        buckets.update(messages.sparkSession, table, counts, lambda stored: counts if stored is None
                       else stored.unionByName(counts).groupBy("emp_id").agg(
                           *[F.sum(c).alias(c) for c in ("sent", "received")]), number=batch_id)
        counts.unpersist()

    writer = flagged.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_counts(spark: SparkSession, table: str) -> DataFrame:
    """The latest committed counts, or an empty table before the first batch."""
    latest = buckets.read_version(spark, table)
    if latest is None:
        return spark.createDataFrame([], "emp_id bigint, sent bigint, received bigint")
    return latest.select("emp_id", F.col("sent").cast("long"), F.col("received").cast("long"))
