"""Strikes from flagged messages, the salary ladder and terminations.

Two policies are provided.  The rolling policy counts flagged messages of the
last 31 days.  The cooldown policy adds a strike per flagged message, removes
one at each month start (never below zero) and makes ten strikes permanent.

Both are computed from per-(sender, month) or per-sender partial aggregates
plus the ten earliest message times of a group, so a sender who writes a third
of all messages never sends all of them through one task.  The cooldown policy
is folded month by month over per-(sender, month) counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffwise.functions.dates import as_utc, day_start_ts, utc_date
from staffwise.functions.ladder import STEPS, salary_ladder

RECORD = ["topic", "partition", "offset"]
TERMINAL = STEPS  # strikes at which an employee is terminated
STRIKE_TABLE_COLUMNS = (["sender", "actual_salary"] + [f"strike{i}" for i in range(1, 11)]
                        + ["current_salary", "num_of_strikes", "terminated_at"])


def flagged_events(messages: DataFrame) -> DataFrame:
    """Flagged messages as (sender, timestamp)."""
    return messages.filter(F.col("flag")).select("sender", "timestamp")


def active_senders(per_sender: DataFrame, active: DataFrame) -> DataFrame:
    """Keep rows of senders who are active employees.

    Applied to per-sender results, after the messages have been aggregated:
    joining raw messages would send a busy sender's messages to one task.
    """
    return per_sender.join(active.select(F.col("emp_id").alias("sender")), "sender",
                           "left_semi")


def _earliest(events: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` earliest timestamps per key, as a sorted array.

    ``row_number() <= k`` is planned as a partial group limit before the
    shuffle, so each map task forwards at most ``k`` rows per key.
    """
    order = Window.partitionBy(*keys).orderBy("timestamp")
    return (events.withColumn("_rn", F.row_number().over(order))
            .filter(F.col("_rn") <= k)
            .groupBy(*keys).agg(F.array_sort(F.collect_list("timestamp")).alias("first_ts")))


def rolling_strikes(flagged: DataFrame, instant: dt.datetime, days: int = 31) -> DataFrame:
    """Strikes under the rolling policy at ``instant``.

    Counts flagged messages from 00:00 UTC ``days`` days before the instant's
    date up to the instant inclusive.  ``terminated_at`` is the time of the
    tenth of them when there are at least ten.
    """
    instant = as_utc(instant)
    start = as_utc(instant.date() - dt.timedelta(days=days))
    window = flagged.filter(F.col("timestamp").between(F.lit(start), F.lit(instant)))
    counts = window.groupBy("sender").agg(F.count(F.lit(1)).alias("strike_count"))
    tenth = _earliest(window, ["sender"], TERMINAL).select(
        "sender", F.try_element_at("first_ts", F.lit(TERMINAL)).alias("tenth"))
    return (counts.join(tenth, "sender", "left")
            .select("sender", "strike_count",
                    F.when(F.col("strike_count") >= TERMINAL, F.col("tenth"))
                    .alias("terminated_at")))


def first_terminations(flagged: DataFrame, days: int = 31) -> DataFrame:
    """(sender, terminated_at): when a sender first had ten live strikes, if ever.

    A message's live strikes are those from 00:00 UTC ``days`` days before its date up to
    it.  No day before a termination holds ten, so the ten earliest messages of each day
    decide, and a busy sender brings at most ten rows a day to the window.
    """
    day = utc_date("timestamp")
    daily = Window.partitionBy("sender", "day").orderBy("timestamp")
    along = Window.partitionBy("sender").orderBy("timestamp")
    return (flagged.select("sender", "timestamp", day.alias("day"))
            .withColumn("_rn", F.row_number().over(daily)).filter(F.col("_rn") <= TERMINAL)
            .withColumn("_tenth", F.lag("timestamp", TERMINAL - 1).over(along))
            .filter(F.col("_tenth") >= day_start_ts(F.date_add("day", -days)))
            .groupBy("sender").agg(F.min("timestamp").alias("terminated_at")))


def live_strikes(messages: DataFrame, days: int = 31) -> DataFrame:
    """Each flagged message with its sender's live ``strikes`` then, and whether they terminate.

    ``messages`` has the record key, ``sender`` and ``timestamp``; equal records count once.
    Live are the messages since 00:00 UTC ``days`` days before, up to ten.  The tenth
    terminates its sender, whose later messages have no row.  Messages of one instant have
    equal strikes.

    No day before a termination holds ten messages, so the ten first times of each day
    decide, and a busy sender brings few rows to the window.
    """
    daily = Window.partitionBy("sender", "day").orderBy("timestamp")
    last_ten = Window.partitionBy("sender").orderBy("timestamp").rowsBetween(1 - TERMINAL, 0)
    since = day_start_ts(F.date_add(utc_date("timestamp"), -days))
    live = F.aggregate(F.filter("last", lambda x: x["timestamp"] >= F.col("since")), F.lit(0),
                       lambda total, x: total + x["n"])
    counted = (messages.withColumn("day", utc_date("timestamp"))
               .withColumn("_rank", F.rank().over(daily)).filter(F.col("_rank") <= TERMINAL)
               .groupBy("sender", "timestamp").agg(F.collect_set(F.struct(*RECORD)).alias("records"))
               .withColumn("n", F.size("records"))
               .withColumn("last", F.collect_list(F.struct("timestamp", "n")).over(last_ten))
               .withColumn("since", since).withColumn("strikes", F.least(live, F.lit(TERMINAL))))
    end = F.min(F.when(F.col("strikes") >= TERMINAL, F.col("timestamp"))).over(
        Window.partitionBy("sender"))
    return (counted.withColumn("_end", end)
            .filter(F.col("_end").isNull() | (F.col("timestamp") <= F.col("_end")))
            .select(F.explode("records").alias("r"), "sender", "timestamp", "strikes")
            .select("r.*", "sender", "timestamp", "strikes",
                    (F.col("strikes") >= TERMINAL).alias("terminated")))


def priced_notices(notices: DataFrame, history: DataFrame) -> DataFrame:
    """``live_strikes`` of senders in an open position, with their salary before and after."""
    pay = (history.filter(F.col("status") == "ACTIVE")
           .select(F.col("emp_id").alias("sender"), F.col("salary").cast("long").alias("actual_salary")))
    return notices.join(pay, "sender").select(
        *RECORD, "sender", "timestamp", "strikes", "actual_salary",
        (F.col("actual_salary") * F.pow(F.lit(0.9), F.col("strikes"))).alias("new_salary"),
        "terminated")


def termination_ledger(history: DataFrame, terminations: DataFrame) -> DataFrame:
    """The open position that each termination (sender, terminated_at) closes, and its end."""
    return (history.filter(F.col("status") == "ACTIVE")
            .join(terminations, F.col("emp_id") == F.col("sender"))
            .select("emp_id", "terminated_at", "designation", "salary", "start_date",
                    F.greatest(utc_date("terminated_at"), "start_date").alias("end_date")))


def payroll_impact(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Employees with strikes and their yearly pay cut, per month start and designation.

    ``snapshots`` has snapshot, sender and strike_count.  Without a salary nothing is cut.
    """
    pay = F.col("salary").cast("long")
    struck = (history.filter(F.col("status") == "ACTIVE")
              .join(snapshots.filter(F.col("strike_count") > 0), F.col("emp_id") == F.col("sender"))
              .select(utc_date("snapshot").alias("month"), "designation", pay.alias("salary"),
                      *salary_ladder(pay, F.col("strike_count"))))
    return (struck.groupBy("month", "designation")
            .agg(F.count(F.lit(1)).alias("employees_cut"),
                 F.coalesce(F.sum(F.col("salary") - F.col("current_salary")), F.lit(0.0))
                 .alias("pay_cut")))


def rolling_snapshots(flagged: DataFrame, first: dt.date, last: dt.date,
                      days: int = 31) -> DataFrame:
    """Rolling-policy strikes at 00:00 UTC of each month start in ``[first, last]``.

    A message at ``t`` counts for snapshot ``S`` when ``S - days <= t <= S``,
    so each message is emitted only for the (at most two) month starts in
    ``[t, t + days]``; no join against the snapshot list is needed.
    """
    first, last = first.replace(day=1), last.replace(day=1)
    day = utc_date("timestamp")
    # First month start at or after t, and last one at or before t + days.
    lo = F.when(F.col("timestamp") == day_start_ts(F.trunc(day, "month")), F.trunc(day, "month")) \
        .otherwise(F.add_months(F.trunc(day, "month"), 1))
    hi = F.trunc(F.date_add(day, days), "month")
    lo = F.greatest(lo, F.lit(first))
    hi = F.least(hi, F.lit(last))
    months = F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH")))
    events = (flagged.select("sender", "timestamp", F.explode(months).alias("month"))
              .filter(F.col("timestamp") >= day_start_ts(F.date_add("month", -days))))
    counts = events.groupBy("month", "sender").agg(F.count(F.lit(1)).alias("strike_count"))
    tenth = _earliest(events, ["month", "sender"], TERMINAL).select(
        "month", "sender", F.try_element_at("first_ts", F.lit(TERMINAL)).alias("tenth"))
    return (counts.join(tenth, ["month", "sender"], "left")
            .select(day_start_ts("month").alias("snapshot"), "sender", "strike_count",
                    F.when(F.col("strike_count") >= TERMINAL, F.col("tenth"))
                    .alias("terminated_at")))


def month_buckets(flagged: DataFrame) -> DataFrame:
    """One row per (sender, month): message count, count at exactly 00:00 of
    the 1st, and the ten earliest times.

    Counts are partial aggregates and the earliest times come from a group
    limit planned before the shuffle, so a busy sender-month never travels
    as one group.
    """
    events = _with_month(flagged.select("sender", "timestamp"))
    counts = events.groupBy("sender", "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("timestamp") == day_start_ts("month")).alias("n_at_start"))
    earliest = _earliest(events, ["sender", "month"], TERMINAL)
    return counts.join(earliest, ["sender", "month"]).select(
        "sender", "month", "n", "n_at_start", "first_ts")


def merge_month_buckets(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The month buckets of two sets of messages that have none in common."""
    times = F.array_sort(F.flatten(F.collect_list("first_ts")))
    return stored.unionByName(new).groupBy("sender", "month").agg(
        F.sum("n").alias("n"), F.sum("n_at_start").alias("n_at_start"),
        F.slice(times, 1, TERMINAL).alias("first_ts"))


def _per_sender(buckets: DataFrame) -> DataFrame:
    """Per sender: first message time and month, and a month -> bucket map.

    The number of buckets per sender is bounded by the months spanned, not
    by the number of messages.
    """
    return buckets.groupBy("sender").agg(
        F.min(F.element_at("first_ts", 1)).alias("first_ts"),
        F.min("month").alias("first_month"),
        F.map_from_entries(F.collect_list(F.struct(
            "month", F.struct("n", "n_at_start", "first_ts")))).alias("buckets"))


def _with_month(flagged: DataFrame) -> DataFrame:
    return flagged.withColumn("month", F.trunc(utc_date("timestamp"), "month"))


# Month-by-month fold of the cooldown policy from a sender's first month to
# ``end_month``.  At each month start after the sender's first message one
# strike is removed, never below zero; then the month's messages add theirs.
# Reaching ten freezes the count and records the time of the message that
# reached it.  ``snaps`` records the state at each month start, including
# messages at exactly 00:00 of the 1st.
_COOLDOWN_FOLD = """
aggregate(
  sequence(first_month, end_month, INTERVAL 1 MONTH),
  named_struct('s', 0, 'term', CAST(NULL AS TIMESTAMP),
               'snaps', CAST(array() AS ARRAY<STRUCT<month: DATE, s: INT, term: TIMESTAMP>>)),
  (acc, m) -> named_struct(
    's', CASE
      WHEN acc.term IS NOT NULL THEN acc.s
      WHEN {s1} + coalesce(try_element_at(buckets, m).n, 0) >= {terminal} THEN {terminal}
      ELSE CAST({s1} + coalesce(try_element_at(buckets, m).n, 0) AS INT) END,
    'term', CASE
      WHEN acc.term IS NOT NULL THEN acc.term
      WHEN {s1} + coalesce(try_element_at(buckets, m).n, 0) >= {terminal}
        THEN element_at(try_element_at(buckets, m).first_ts, {terminal} - {s1})
      END,
    'snaps', concat(acc.snaps, array(named_struct(
      'month', m,
      's', CASE
        WHEN acc.term IS NOT NULL THEN acc.s
        WHEN {s1} + coalesce(try_element_at(buckets, m).n_at_start, 0) >= {terminal}
          THEN {terminal}
        ELSE CAST({s1} + coalesce(try_element_at(buckets, m).n_at_start, 0) AS INT) END,
      'term', CASE
        WHEN acc.term IS NOT NULL THEN acc.term
        WHEN {s1} + coalesce(try_element_at(buckets, m).n_at_start, 0) >= {terminal}
          THEN element_at(try_element_at(buckets, m).first_ts, {terminal} - {s1})
        END)))))
"""
# Strikes after the decrement at month start m.
_AFTER_MONTH_START = ("CASE WHEN timestamp_micros(unix_date(m) * 86400000000L) > first_ts "
                      "THEN greatest(acc.s - 1, 0) ELSE acc.s END")
_FOLD_SQL = _COOLDOWN_FOLD.format(s1=_AFTER_MONTH_START, terminal=TERMINAL)


def monthly_cooldown(flagged: DataFrame, instant: dt.datetime) -> DataFrame:
    """Live strikes under the cooldown policy at ``instant``.

    One row per sender with a flagged message at or before the instant:
    ``strike_count`` (0 to 10) and ``terminated_at``.
    """
    instant = as_utc(instant)
    return cooldown_from_buckets(
        month_buckets(flagged.filter(F.col("timestamp") <= F.lit(instant))), instant)


def cooldown_from_buckets(buckets: DataFrame, instant: dt.datetime) -> DataFrame:
    """Fold month buckets into live strikes at ``instant``.

    Buckets of months after the instant's month are ignored; the instant's
    month counts the messages its bucket holds, so buckets should hold only
    messages up to the instant (true for a stream read after its data).
    """
    instant = as_utc(instant)
    month = instant.date().replace(day=1)
    state = _fold(_per_sender(buckets.filter(F.col("month") <= F.lit(month))), month)
    return (state.filter(F.col("first_ts") <= F.lit(instant))
            .select("sender", F.col("st.s").alias("strike_count"),
                    F.col("st.term").alias("terminated_at")))


def _fold(per_sender: DataFrame, end_month: dt.date) -> DataFrame:
    """Add the folded state ``st`` (strikes, termination, month snapshots)."""
    return (per_sender.withColumn("end_month", F.lit(end_month))
            .withColumn("st", F.expr(_FOLD_SQL)))


def cooldown_snapshots(flagged: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Cooldown-policy strikes at 00:00 UTC of each month start in ``[first, last]``.

    One row per (snapshot, sender) with a flagged message at or before the
    snapshot; all snapshots come from one pass over the messages.
    """
    first, last = first.replace(day=1), last.replace(day=1)
    buckets = month_buckets(flagged.filter(F.col("timestamp") <= F.lit(as_utc(last))))
    state = _fold(_per_sender(buckets), last)
    snaps = state.select("sender", "first_ts", F.explode("st.snaps").alias("x"))
    snapshot = day_start_ts(F.col("x.month"))
    return (snaps.filter((F.col("x.month") >= F.lit(first)) & (F.col("first_ts") <= snapshot))
            .select(snapshot.alias("snapshot"), "sender",
                    F.col("x.s").alias("strike_count"), F.col("x.term").alias("terminated_at")))


def strike_table(history: DataFrame, strikes: DataFrame) -> DataFrame:
    """The strike table: every active employee with the salary ladder.

    Active employees without strikes are enrolled with none.  ``strikes`` has
    ``sender``, ``strike_count`` and ``terminated_at``.
    """
    open_rows = (history.filter(F.col("status") == "ACTIVE")
                 .select(F.col("emp_id").alias("sender"),
                         F.col("salary").cast("long").alias("actual_salary")))
    joined = open_rows.join(strikes.select("sender", "strike_count", "terminated_at"),
                            "sender", "left")
    return joined.select("sender", "actual_salary",
                         *salary_ladder(F.col("actual_salary"), F.col("strike_count")),
                         "terminated_at")
