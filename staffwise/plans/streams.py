"""Streaming jobs over the message topic, run to completion over the landed records.

Each job streams ``message_feed`` records with ``availableNow`` (every landed
record, then stop) into tables under a fresh folder of the shared checkpoint
location and returns what the tables hold.  The same ``start_*`` functions
run continuously against a live topic with a processing-time trigger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.operators import strikes
from staffwise.operators.messages import daily_summary, flag_messages
from staffwise.operators.reports import report_instant
from staffwise.plans.context import HrData
from staffwise.plans.people import REPORT_DAY
from staffwise.session import run_dir
from staffwise.sources.feeds import MESSAGES
from staffwise.sources.topic import parse_records
from staffwise.streaming import messages as message_streams
from staffwise.streaming import strikes as strike_streams


def _flagged_stream(data: HrData) -> DataFrame:
    records = message_streams.record_stream(
        data.spark, f"{data.root.rstrip('/')}/{MESSAGES}.parquet")
    return message_streams.flagged_stream(records, data.lexicon_words)


def _message_history(spark: SparkSession, root: str) -> DataFrame:
    """Every topic record streamed once into a fresh history, flagged and by day."""
    data = HrData(spark, root)
    folder = run_dir(spark, "message-history")
    query = message_streams.start_message_history(
        _flagged_stream(data), f"{folder}/history", f"{folder}/checkpoint")
    query.awaitTermination()
    return message_streams.read_history(spark, f"{folder}/history")


def message_flag_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream every topic record once into the flagged message history."""
    return _message_history(spark, root).select(message_streams.HISTORY_COLUMNS)


def message_history_by_day(spark: SparkSession, root: str) -> DataFrame:
    """What each day of the streamed message history holds."""
    return daily_summary(_message_history(spark, root))


def message_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream flagged sent/received counts per id, current after every trigger."""
    data = HrData(spark, root)
    folder = run_dir(spark, "message-counts")
    query = message_streams.start_message_counts(
        _flagged_stream(data), f"{folder}/counts", f"{folder}/checkpoint")
    query.awaitTermination()
    return message_streams.read_counts(spark, f"{folder}/counts")


def stream_strikes(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Stream cooldown-policy strikes and price the strike table at 07:00 UTC of ``day``."""
    data = HrData(spark, root)
    folder = run_dir(spark, "strike-stream")
    query = strike_streams.start_strike_stream(
        _flagged_stream(data), f"{folder}/months", f"{folder}/checkpoint")
    query.awaitTermination()
    return strike_streams.strike_table_at(spark, f"{folder}/months", data.history,
                                          report_instant(day))


def rolling_strike_stream(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Stream daily message counts up to 07:00 UTC of ``day`` and add up the live strikes.

    The counts follow the message history, itself a stream, as a scheduled run would find them.
    """
    data = HrData(spark, root)
    folder = run_dir(spark, "daily-counts")
    records = message_streams.record_stream(spark, f"{root.rstrip('/')}/{MESSAGES}.parquet")
    until = records.filter(F.col("kafka_ts") <= F.lit(report_instant(day)))
    message_streams.start_message_history(
        message_streams.flagged_stream(until, data.lexicon_words),
        f"{folder}/history", f"{folder}/history-checkpoint").awaitTermination()
    strike_streams.start_daily_counts(
        spark, f"{folder}/history", f"{folder}/counts", f"{folder}/checkpoint").awaitTermination()
    return strikes.active_senders(
        strike_streams.live_counts(spark, f"{folder}/counts", day), data.active)


def strike_notices(spark: SparkSession, root: str) -> DataFrame:
    """Stream a notice to the sender of each flagged message: live strikes and reduced salary."""
    data = HrData(spark, root)
    folder = run_dir(spark, "strike-notices")
    records = message_streams.record_stream(spark, f"{root.rstrip('/')}/{MESSAGES}.parquet")
    # Notices know their records, so repeated ones need not be found before.
    flagged = flag_messages(parse_records(records), data.lexicon_words)
    strike_streams.start_notices(flagged, f"{folder}/notices", f"{folder}/checkpoint").awaitTermination()
    return strike_streams.read_notices(spark, f"{folder}/notices", data.history)
