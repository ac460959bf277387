"""Derived tables of the workforce model, built lazily from the feeds."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.functions.dates import as_utc
from staffwise.functions.text import may_hold
from staffwise.operators import (
    employees, history, holidays, leave, messages, quotas)
from staffwise.sources.feeds import landed_before, read_table
from staffwise.sources.topic import distinct_records, parse_records


class HrData:
    """The model as the daily loads would leave it.

    ``cutoff`` limits every feed to drops that landed before it, which is how
    a job run at that time saw the data; None means every drop.  Properties
    return DataFrame plans, built once per instance.
    """

    def __init__(self, spark: SparkSession, root: str, cutoff: dt.datetime | None = None):
        self.spark = spark
        self.root = root
        self.cutoff = cutoff

    def feed(self, name: str) -> DataFrame:
        return landed_before(read_table(self.spark, self.root, name), self.cutoff)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def periods(self) -> DataFrame:
        """Unchained dated periods, one per (emp_id, start_date, end_date)."""
        return history.dedupe_periods(history.period_lines(self.feed("timeframe_feed")))

    @cached_property
    def history(self) -> DataFrame:
        """Chained job history with the open period ACTIVE."""
        return history.chain_history(history.period_lines(self.feed("timeframe_feed")))

    @cached_property
    def active(self) -> DataFrame:
        """Active employees, shuffled once more so that all uses share one chained history.

        Otherwise each use sorts and chains it again, all within the tasks of one stage.
        """
        return history.active_ids(self.history).hint("rebalance", "emp_id")

    @cached_property
    def employees(self) -> DataFrame:
        """Employee master after applying every drop in landing order."""
        return employees.latest_drop_employees(self.feed("employee_feed"))

    @cached_property
    def leave_log(self) -> DataFrame:
        return leave.leave_log(self.feed("leave_feed"), self.active)

    @cached_property
    def leave_votes(self) -> DataFrame:
        return leave.active_leave_votes(self.feed("leave_feed"), self.active)

    @cached_property
    def leave_state(self) -> DataFrame:
        return self.leave_votes.select("emp_id", "date", "status", "ingest_timestamp")

    @cached_property
    def holidays(self) -> DataFrame:
        return holidays.holiday_calendar(self.feed("holiday_feed"))

    @cached_property
    def quotas(self) -> DataFrame:
        return quotas.merge_quotas(None, self.feed("quota_feed"), self.active)

    @cached_property
    def lexicon_words(self) -> list[str]:
        return messages.lexicon_words(self.table("reserved_words"))

    @cached_property
    def messages(self) -> DataFrame:
        """Every valid topic record once, flagged against the lexicon."""
        records = parse_records(distinct_records(self.table("message_feed")))
        return messages.flag_messages(records, self.lexicon_words)

    def flagged(self, since: dt.datetime | None = None,
                until: dt.datetime | None = None, look_first: bool = False) -> DataFrame:
        """Flagged messages in ``[since, until]``, each record once, without their text.

        The time range reaches the scan, and copies of a record are removed after
        flagging: they are identical, and only the few flagged rows are shuffled.  With
        ``look_first`` a Python step picks the records that may hold a word, and only those
        are parsed, which saves most of the time on long topics.
        """
        records = self.table("message_feed")
        if since is not None:
            records = records.filter(F.col("kafka_ts") >= F.lit(as_utc(since)))
        if until is not None:
            records = records.filter(F.col("kafka_ts") <= F.lit(as_utc(until)))
        if look_first:
            records = messages.candidates(records, lambda text: may_hold(text, self.lexicon_words))
        flagged = messages.flag_messages(parse_records(records), self.lexicon_words)
        return distinct_records(flagged.filter("flag").drop("message"))
