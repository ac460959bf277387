"""Strikes and notices kept current while flagged messages arrive.

All are tables in buckets of senders.  A trigger renews only the buckets whose senders it
brings messages of, and reads no older messages: what is stored for a sender is bounded by
the policy, not by how much the sender writes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staffwise.functions.dates import as_utc, utc_date
from staffwise.operators import strikes
from staffwise.sources import buckets
from staffwise.sources.feeds import ANY_AGE
from staffwise.streaming.messages import HISTORY_SCHEMA

MONTH_SCHEMA = "sender bigint, month date, n bigint, n_at_start bigint, first_ts array<timestamp>"
DAILY_SCHEMA = "sender bigint, day date, n bigint"
NOTICE_SCHEMA = ("topic string, partition int, offset bigint, sender bigint, timestamp timestamp, "
                 "strikes int, terminated boolean")


def _keep(flagged: DataFrame, table: str, checkpoint: str, trigger: dict | None,
          prepare: Callable[[DataFrame], DataFrame],
          merge: Callable[[DataFrame, DataFrame], DataFrame]) -> StreamingQuery:
    """Merge each batch of flagged messages into the rows of its senders.

    A version is numbered by its batch, so a batch that is repeated changes nothing.
    """
    def renew(batch: DataFrame, batch_id: int) -> None:
        # Kept while it is used twice, so that the batch isn't read and flagged again.
        new = prepare(batch.filter("flag")).persist()
        buckets.update(batch.sparkSession, table, new,
                       lambda stored: merge(new.limit(0) if stored is None else stored, new),
                       key="sender", number=batch_id)
        new.unpersist()

    writer = flagged.writeStream.foreachBatch(renew).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_strike_stream(flagged: DataFrame, table: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep each sender's months under the cooldown policy: a count and the ten first times."""
    return _keep(flagged, table, checkpoint, trigger, strikes.month_buckets,
                 strikes.merge_month_buckets)


def strike_table_at(spark: SparkSession, table: str, history: DataFrame,
                    instant: dt.datetime) -> DataFrame:
    """The strike table priced from the streamed messages up to ``instant``."""
    months = buckets.read_version(spark, table)
    if months is None:
        months = spark.createDataFrame([], MONTH_SCHEMA)
    # Ten messages in a month are terminal, so the ten first times tell all of its strikes.
    times = F.filter("first_ts", lambda t: t <= F.lit(as_utc(instant)))
    until = (months.withColumn("first_ts", times).filter(F.size("first_ts") > 0)
             .withColumn("n", F.size("first_ts").cast("long")))
    return strikes.strike_table(history, strikes.cooldown_from_buckets(until, instant))


def start_daily_counts(spark: SparkSession, history_path: str, table: str, checkpoint: str,
                       days: int = 31, trigger: dict | None = None) -> StreamingQuery:
    """Keep each sender's flagged messages per UTC day, for the last ``days`` days.

    The source is the streamed message history, which holds every record once.  A day stays
    open until messages ``days`` days later have come in: from then on it counts for no
    strike, so its state is dropped and what is later still changes nothing.  Days are
    judged by the latest message, so the counts serve runs from that message's day on.
    """
    flagged = (spark.readStream.schema(HISTORY_SCHEMA).option("maxFileAge", ANY_AGE)
               .parquet(history_path).filter("flag").select("sender", "timestamp"))
    # Windows begin at 00:00 UTC in every session time zone.
    daily = (flagged.withWatermark("timestamp", f"{days} days")
             .groupBy("sender", F.window("timestamp", "1 day").alias("day"))
             .agg(F.count("*").alias("n"))
             .select("sender", utc_date(F.col("day.start")).alias("day"), "n"))

    def renew(batch: DataFrame, batch_id: int) -> None:
        new = batch.persist()
        oldest = F.date_sub(new.agg(F.max("day")).scalar(), days)
        # A day's count only grows, so the larger one is the later one.
        buckets.update(batch.sparkSession, table, new, lambda stored: (
            new if stored is None else stored.unionByName(new)).filter(F.col("day") >= oldest)
            .groupBy("sender", "day").agg(F.max("n").alias("n")), key="sender", number=batch_id)
        new.unpersist()

    writer = (daily.writeStream.outputMode("update").foreachBatch(renew)
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def live_counts(spark: SparkSession, table: str, day: dt.date, days: int = 31) -> DataFrame:
    """(sender, strike_count) under the rolling policy on ``day``, from at most ``days`` + 1
    daily counts a sender."""
    daily = buckets.read_version(spark, table)
    if daily is None:
        daily = spark.createDataFrame([], DAILY_SCHEMA)
    since = day - dt.timedelta(days=days)
    return (daily.filter(F.col("day").between(F.lit(since), F.lit(day)))
            .groupBy("sender").agg(F.sum("n").alias("strike_count")))


def start_notices(flagged: DataFrame, table: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Keep a notice for each flagged message with its sender's live strikes at that time.

    A late message corrects the notices after it.  ``flagged`` may repeat records.
    """
    def merge(stored: DataFrame, new: DataFrame) -> DataFrame:
        return strikes.live_strikes(stored.select(new.columns).unionByName(new))

    return _keep(flagged, table, checkpoint, trigger,
                 lambda batch: batch.select(*strikes.RECORD, "sender", "timestamp"), merge)


def read_notices(spark: SparkSession, table: str, history: DataFrame) -> DataFrame:
    """The notices of senders in an open position, with what the strikes leave of their salary."""
    notices = buckets.read_version(spark, table)
    if notices is None:
        notices = spark.createDataFrame([], NOTICE_SCHEMA)
    return strikes.priced_notices(notices, history)
