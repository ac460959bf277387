"""Streams fed in waves, with stops and restarts, against the batch jobs."""

import datetime as dt
import glob
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from staffwise.operators import messages as message_ops
from staffwise.operators import strikes
from staffwise.operators.reports import report_instant
from staffwise.plans import conduct
from staffwise.plans import streams as plans
from staffwise.plans.context import HrData
from staffwise.sources.topic import parse_records
from staffwise.streaming import messages as streams
from staffwise.streaming import strikes as strike_streams
from tests.helpers import assert_same, data_root, duck, spark_rows

UTC = dt.timezone.utc
CUT = dt.datetime(2024, 3, 15, tzinfo=UTC)


def _land(spark, root, folder, before=None, after=None):
    rows = spark.read.parquet(f"{root}/message_feed.parquet")
    if after is not None:
        rows = rows.filter(F.col("kafka_ts") >= F.lit(after))
    if before is not None:
        rows = rows.filter(F.col("kafka_ts") < F.lit(before))
    rows.coalesce(2).write.mode("append").parquet(folder)


def _setup(spark):
    root = data_root("sf0.001")
    work = tempfile.mkdtemp(prefix="streams-")
    landing = os.path.join(work, "landing")
    schema = spark.read.parquet(f"{root}/message_feed.parquet").schema
    data = HrData(spark, root)
    return root, work, landing, schema, data


def test_history_survives_restart_without_loss_or_duplicates(spark):
    root, work, landing, schema, data = _setup(spark)
    history, ckpt = os.path.join(work, "history"), os.path.join(work, "ckpt")

    def run():
        records = streams.record_stream(spark, landing, schema=schema)
        streams.start_message_history(streams.flagged_stream(records, data.lexicon_words),
                                      history, ckpt).awaitTermination()

    _land(spark, root, landing, before=CUT)
    run()
    _land(spark, root, landing, after=CUT)
    # Records landed twice: the first wave again, as new files.
    _land(spark, root, landing, before=CUT)
    run()
    files = sorted(glob.glob(f"{history}/**", recursive=True))
    run()  # nothing new: no new files
    assert sorted(glob.glob(f"{history}/**", recursive=True)) == files
    got = streams.read_history(spark, history)
    assert spark_rows(got.drop("date")) == spark_rows(conduct.flagged_messages(spark, root))
    # Each message lies under the day it was sent, and older days are not read.
    assert got.filter("date != CAST(timestamp AS DATE)").isEmpty()
    recent = streams.read_history(spark, history, since=dt.date(2024, 6, 1))
    paths = {r[0] for r in recent.select(F.input_file_name()).distinct().collect()}
    assert paths and all("date=2024-06" in path for path in paths)
    assert "PartitionFilters: [isnotnull(date" in recent._jdf.queryExecution().toString()


def test_counts_stream_matches_batch_counts(spark):
    root, work, landing, schema, data = _setup(spark)
    table, ckpt = os.path.join(work, "counts"), os.path.join(work, "ckpt")
    # The last wave lands the first one again: copies must not count twice.
    for wave in ({"before": CUT}, {"after": CUT}, {"before": CUT}):
        _land(spark, root, landing, **wave)
        records = streams.record_stream(spark, landing, schema=schema)
        streams.start_message_counts(streams.flagged_stream(records, data.lexicon_words),
                                     table, ckpt).awaitTermination()
    want = message_ops.message_counts(conduct.flagged_messages(spark, root))
    assert spark_rows(streams.read_counts(spark, table)) == spark_rows(want)


def test_strike_stream_matches_batch_whatever_the_arrival_order(spark):
    root, work, landing, schema, data = _setup(spark)
    table, ckpt = os.path.join(work, "state"), os.path.join(work, "ckpt")
    # Later messages land first: every wave but the first is late.
    cuts = [dt.datetime(2024, 4, 20, tzinfo=UTC), dt.datetime(2024, 2, 10, tzinfo=UTC)]
    waves = [{"after": cuts[0]}, {"after": cuts[1], "before": cuts[0]}, {"before": cuts[1]}]
    for wave in waves:
        _land(spark, root, landing, **wave)
        records = streams.record_stream(spark, landing, schema=schema)
        strike_streams.start_strike_stream(
            streams.flagged_stream(records, data.lexicon_words), table, ckpt).awaitTermination()
    # Priced in the middle of a month as well, from the same streamed messages.
    for day in (dt.date(2024, 7, 1), dt.date(2024, 4, 15), dt.date(2024, 5, 31)):
        got = strike_streams.strike_table_at(spark, table, data.history, report_instant(day))
        assert spark_rows(got) == spark_rows(conduct.cooldown_strike_table(spark, root, day))


def test_daily_counts_match_rolling_strikes_after_each_wave(spark):
    root, work, landing, schema, data = _setup(spark)
    history, table = os.path.join(work, "history"), os.path.join(work, "daily")
    # Cuts at midnight: a day's count has no time of day.  The second wave repeats the first.
    for last in (dt.date(2024, 3, 14), dt.date(2024, 3, 30), dt.date(2024, 6, 30)):
        end = dt.datetime.combine(last + dt.timedelta(days=1), dt.time(), UTC)
        _land(spark, root, landing, before=end)
        records = streams.record_stream(spark, landing, schema=schema)
        streams.start_message_history(streams.flagged_stream(records, data.lexicon_words),
                                      history, os.path.join(work, "c1")).awaitTermination()
        for _ in range(2):  # the second run finds nothing new
            strike_streams.start_daily_counts(
                spark, history, table, os.path.join(work, "c2")).awaitTermination()
        got = strike_streams.live_counts(spark, table, last)
        want = strikes.rolling_strikes(data.flagged(), end - dt.timedelta(microseconds=1))
        assert spark_rows(got) == spark_rows(want.select("sender", "strike_count"))
        assert not got.isEmpty()


def test_streams_read_a_table_of_many_files(spark):
    root, folder = data_root("sf0.001"), tempfile.mkdtemp(prefix="tables-")
    for name in ("message_feed", "reserved_words", "timeframe_feed"):
        spark.read.parquet(f"{root}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for stream in (plans.message_flag_stream, plans.message_counts_stream, plans.stream_strikes):
        assert spark_rows(stream(spark, folder)) == spark_rows(stream(spark, root))


def test_notices_are_corrected_by_late_messages_and_survive_restarts(spark):
    root, work, landing, schema, data = _setup(spark)
    table, ckpt = os.path.join(work, "notices"), os.path.join(work, "ckpt")
    cut = dt.datetime(2024, 4, 20, tzinfo=UTC)
    # Later messages first, then the earlier ones, then copies of all of them.
    for wave in ({"after": cut}, {"before": cut}, {}):
        _land(spark, root, landing, **wave)
        records = parse_records(streams.record_stream(spark, landing, schema=schema))
        strike_streams.start_notices(message_ops.flag_messages(records, data.lexicon_words),
                                     table, ckpt).awaitTermination()
    got = strike_streams.read_notices(spark, table, data.history)
    assert assert_same(got, duck(root), conduct.STRIKE_NOTICES_SQL) > 0


def test_seen_offsets_are_kept_as_ranges():
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    state = State()

    def fresh(*offsets):
        batches = [pd.DataFrame({"offset": list(part)}) for part in offsets]
        return [o for part in streams._unseen((), iter(batches), state) for o in part["offset"]]

    base = 3 * streams.BLOCK
    assert fresh([base + 1, base + 2, base + 2], [base + 2, base + 5]) == [base + 1, base + 2, base + 5]
    assert state.get == ([1, 5], [3, 6])
    assert fresh([base + 5, base + 3, base + 4]) == [base + 3, base + 4]
    assert state.get == ([1], [6])
    assert fresh(range(base, base + streams.BLOCK))[:2] == [base, base + 6]
    assert state.get == ([0], [streams.BLOCK])
