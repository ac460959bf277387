"""Message-conduct jobs: lexicon, flagged-message counts, strikes, deactivation.

Each job function takes ``(spark, root)`` plus optional parameters and returns
a DataFrame; the ``*_SQL`` constants state the same results in plain SQL over
the tables for independent checking.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.functions.dates import as_utc
from staffwise.functions.text import may_hold
from staffwise.operators import history, messages, strikes
from staffwise.operators.reports import report_instant
from staffwise.plans.context import HrData
from staffwise.plans.people import JOB_HISTORY_CTES_SQL, REPORT_DAY
from staffwise.sources.topic import parse_records

# Month-start snapshots of the cooldown policy.
SNAPSHOT_FIRST, SNAPSHOT_LAST = dt.date(2024, 2, 1), dt.date(2024, 7, 1)
ROLLING_DAYS = 31

# -- SQL statements of the same results -------------------------------------

MESSAGE_CTES_SQL = """
lexicon AS (SELECT DISTINCT lower(word) AS word FROM reserved_words WHERE length(word) > 0),
records AS (
  SELECT topic, partition, "offset", kafka_ts,
         CASE WHEN json_valid(try(decode(value))) AND json_type(try(decode(value))) = 'OBJECT'
              THEN try(decode(value)) END AS v
  FROM message_feed WHERE value IS NOT NULL
),
fields AS (
  SELECT topic, partition, "offset", kafka_ts AT TIME ZONE 'UTC' AS timestamp,
         trim(CASE WHEN v IS NOT NULL THEN json_extract_string(v, '$.sender') END) AS s,
         trim(CASE WHEN v IS NOT NULL THEN json_extract_string(v, '$.receiver') END) AS r,
         CASE WHEN v IS NOT NULL THEN json_extract_string(v, '$.message') END AS message
  FROM records WHERE v IS NOT NULL
),
parsed AS (
  SELECT DISTINCT topic, partition, "offset", TRY_CAST(s AS BIGINT) AS sender,
         TRY_CAST(r AS BIGINT) AS receiver, message, timestamp
  FROM fields
  WHERE regexp_full_match(s, '[0-9]+') AND regexp_full_match(r, '[0-9]+')
    AND TRY_CAST(s AS BIGINT) IS NOT NULL AND TRY_CAST(r AS BIGINT) IS NOT NULL
    AND message IS NOT NULL
),
msgs AS (
  SELECT p.*, EXISTS (SELECT 1 FROM lexicon l WHERE contains(lower(p.message), l.word)) AS flag
  FROM parsed p
),
flagged AS (
  SELECT sender, timestamp FROM msgs
  WHERE flag AND sender IN (SELECT emp_id FROM active_ids)
)"""

_BASE = f"WITH {JOB_HISTORY_CTES_SQL}, {MESSAGE_CTES_SQL}"

LOAD_RESERVED_WORDS_SQL = f"{_BASE} SELECT word FROM lexicon"
FLAGGED_MESSAGES_SQL = f"{_BASE} SELECT * FROM msgs"
MESSAGE_FLAG_STREAM_SQL = FLAGGED_MESSAGES_SQL
MESSAGE_COUNTS_SQL = f"""{_BASE}
SELECT emp_id, sum(s) AS sent, sum(r) AS received FROM (
  SELECT sender AS emp_id, 1 AS s, 0 AS r FROM msgs WHERE flag
  UNION ALL SELECT receiver, 0, 1 FROM msgs WHERE flag)
GROUP BY emp_id"""
MESSAGE_COUNTS_STREAM_SQL = MESSAGE_COUNTS_SQL

STRIKE_NOTICES_SQL = f"""{_BASE},
mine AS (
  SELECT topic, partition, "offset", sender, timestamp,
         CAST(timestamp AS DATE) - INTERVAL 31 DAY AS since
  FROM msgs WHERE flag AND sender IN (SELECT emp_id FROM active_ids)),
live AS (
  SELECT m.*, (SELECT least(count(*), 10) FROM mine e
               WHERE e.sender = m.sender AND e.timestamp BETWEEN m.since AND m.timestamp) AS strikes
  FROM mine m),
ends AS (SELECT sender, min(timestamp) AS ended FROM live WHERE strikes >= 10 GROUP BY sender)
SELECT topic, partition, "offset", l.sender, timestamp, strikes, salary AS actual_salary,
       salary * power(0.9, strikes) AS new_salary, strikes >= 10 AS terminated
FROM live l LEFT JOIN ends e ON e.sender = l.sender
JOIN job_history h ON h.emp_id = l.sender AND status = 'ACTIVE'
WHERE ended IS NULL OR timestamp <= ended"""

ROLLING_CTE_SQL = """
windowed AS (
  SELECT sender, timestamp,
         row_number() OVER (PARTITION BY sender ORDER BY timestamp) AS rn
  FROM flagged
  WHERE timestamp >= TIMESTAMP '2024-05-31 00:00:00'
    AND timestamp <= TIMESTAMP '2024-07-01 07:00:00'
),
rolling AS (
  SELECT sender, count(*) AS strike_count,
         CASE WHEN count(*) >= 10 THEN max(timestamp) FILTER (WHERE rn = 10) END AS terminated_at
  FROM windowed GROUP BY sender
)"""
ROLLING_STRIKES_SQL = f"{_BASE}, {ROLLING_CTE_SQL} SELECT * FROM rolling"
ROLLING_STRIKE_STREAM_SQL = f"{_BASE}, {ROLLING_CTE_SQL} SELECT sender, strike_count FROM rolling"


def _walk_cte(until: str) -> str:
    """Cooldown walk: +1 per message, -1 per month start after the first one.

    With P the running sum, live strikes are ``P - least(0, running min P)``;
    the first event reaching ten terminates.
    """
    return f"""
fl AS (SELECT * FROM flagged WHERE timestamp <= TIMESTAMP '{until}'),
firsts AS (SELECT sender, min(timestamp) AS first_ts FROM fl GROUP BY sender),
month_starts AS (
  SELECT m AS ts
  FROM range(TIMESTAMP '2000-01-01', TIMESTAMP '2030-01-01', INTERVAL 1 MONTH) AS t(m)),
events AS (
  SELECT f.sender, m.ts, 0 AS kind, -1 AS delta FROM firsts f JOIN month_starts m
    ON m.ts > f.first_ts AND m.ts <= TIMESTAMP '{until}'
  UNION ALL SELECT sender, timestamp, 1, 1 FROM fl
),
running AS (
  SELECT *, sum(delta) OVER (PARTITION BY sender ORDER BY ts, kind
                             ROWS UNBOUNDED PRECEDING) AS p
  FROM events
),
walk AS (
  SELECT *, p - least(0, min(p) OVER (PARTITION BY sender ORDER BY ts, kind
                                      ROWS UNBOUNDED PRECEDING)) AS live
  FROM running
),
terms AS (SELECT sender, min(ts) FILTER (WHERE live >= 10) AS terminated_at
          FROM walk GROUP BY sender)"""


COOLDOWN_CTE_SQL = _walk_cte("2024-07-01 07:00:00") + """,
cooldown AS (
  SELECT w.sender,
         CAST(CASE WHEN t.terminated_at IS NOT NULL THEN 10 ELSE w.live END AS INTEGER)
           AS strike_count,
         t.terminated_at
  FROM (SELECT sender, live, row_number() OVER (PARTITION BY sender
                                               ORDER BY ts DESC, kind DESC) AS rn
        FROM walk) w
  JOIN terms t ON t.sender = w.sender WHERE w.rn = 1
)"""
MONTHLY_COOLDOWN_SQL = f"{_BASE}, {COOLDOWN_CTE_SQL} SELECT * FROM cooldown"

MONTHLY_STRIKE_SNAPSHOTS_SQL = f"""{_BASE}, {_walk_cte("2024-07-01 00:00:00")},
snapshots AS (
  SELECT m AS snapshot
  FROM range(TIMESTAMP '2024-02-01', TIMESTAMP '2024-07-02', INTERVAL 1 MONTH) AS t(m)),
last_event AS (
  SELECT s.snapshot, w.sender, w.live,
         row_number() OVER (PARTITION BY s.snapshot, w.sender
                            ORDER BY w.ts DESC, w.kind DESC) AS rn
  FROM snapshots s JOIN walk w ON w.ts <= s.snapshot
)
SELECT e.snapshot, e.sender,
       CAST(CASE WHEN t.terminated_at <= e.snapshot THEN 10 ELSE e.live END AS INTEGER)
         AS strike_count,
       CASE WHEN t.terminated_at <= e.snapshot THEN t.terminated_at END AS terminated_at
FROM last_event e JOIN terms t ON t.sender = e.sender
WHERE e.rn = 1"""


# Rolling-policy strikes at each month start, window [S - 31 days, S].
ROLLING_STRIKE_SNAPSHOTS_SQL = f"""{_BASE},
snapshots AS (
  SELECT m AS snapshot, m - INTERVAL 31 DAY AS since
  FROM range(TIMESTAMP '2024-02-01', TIMESTAMP '2024-07-02', INTERVAL 1 MONTH) AS t(m)),
windowed AS (
  SELECT s.snapshot, f.sender, f.timestamp,
         row_number() OVER (PARTITION BY s.snapshot, f.sender ORDER BY f.timestamp) AS rn
  FROM snapshots s JOIN flagged f
    ON f.timestamp >= s.since AND f.timestamp <= s.snapshot
)
SELECT snapshot, sender, count(*) AS strike_count,
       CASE WHEN count(*) >= 10 THEN max(timestamp) FILTER (WHERE rn = 10) END AS terminated_at
FROM windowed GROUP BY snapshot, sender"""


def _ladder_sql(counts: str) -> str:
    steps = []
    for i in range(1, 11):
        product = "CAST(h.salary AS DOUBLE)" + " * CAST(0.9 AS DOUBLE)" * i
        steps.append(f"CASE WHEN least(coalesce(c.strike_count, 0), 10) >= {i} "
                     f"THEN {product} END AS strike{i}")
    current = ("CASE least(coalesce(c.strike_count, 0), 10) WHEN 0 THEN CAST(h.salary AS DOUBLE) "
               + " ".join(f"WHEN {i} THEN CAST(h.salary AS DOUBLE)" + " * CAST(0.9 AS DOUBLE)" * i
                          for i in range(1, 11)) + " END AS current_salary")
    return (f"SELECT h.emp_id AS sender, CAST(h.salary AS BIGINT) AS actual_salary, "
            f"{', '.join(steps)}, {current}, "
            f"CAST(least(coalesce(c.strike_count, 0), 10) AS INTEGER) AS num_of_strikes, "
            f"c.terminated_at FROM job_history h LEFT JOIN {counts} c ON c.sender = h.emp_id "
            f"WHERE h.status = 'ACTIVE'")


STRIKE_REFRESH_SQL = f"{_BASE}, {ROLLING_CTE_SQL} {_ladder_sql('rolling')}"
COOLDOWN_STRIKE_TABLE_SQL = f"{_BASE}, {COOLDOWN_CTE_SQL} {_ladder_sql('cooldown')}"


def _deactivation_sql(terms: str) -> str:
    return f"""
SELECT h.emp_id, h.designation, h.start_date,
       CASE WHEN h.status = 'ACTIVE' AND t.terminated_at IS NOT NULL
            THEN greatest(CAST(t.terminated_at AS DATE), h.start_date)
            ELSE h.end_date END AS end_date,
       h.salary,
       CASE WHEN h.status = 'ACTIVE' AND t.terminated_at IS NOT NULL THEN 'INACTIVE'
            ELSE h.status END AS status
FROM job_history h LEFT JOIN {terms} t ON t.sender = h.emp_id"""


DEACTIVATE_STRIKERS_SQL = f"{_BASE}, {ROLLING_CTE_SQL} {_deactivation_sql('rolling')}"
DEACTIVATE_STRIKERS_COOLDOWN_SQL = f"{_BASE}, {COOLDOWN_CTE_SQL} {_deactivation_sql('cooldown')}"

STRIKE_PAYROLL_IMPACT_SQL = f"""
SELECT CAST(snapshot AS DATE) AS month, designation, count(*) AS employees_cut,
       coalesce(sum(salary - salary * CAST(0.9 AS DOUBLE) ** strike_count), 0) AS pay_cut
FROM ({MONTHLY_STRIKE_SNAPSHOTS_SQL}) s
JOIN (WITH {JOB_HISTORY_CTES_SQL} SELECT * FROM job_history WHERE status = 'ACTIVE') h
  ON h.emp_id = s.sender
WHERE strike_count > 0 GROUP BY ALL"""

TERMINATION_LEDGER_SQL = f"""{_BASE},
live AS (
  SELECT a.sender, a.timestamp
  FROM (SELECT DISTINCT sender, timestamp FROM flagged) a JOIN flagged b
    ON b.sender = a.sender AND b.timestamp <= a.timestamp
   AND b.timestamp >= date_trunc('day', a.timestamp) - INTERVAL 31 DAY
  GROUP BY ALL HAVING count(*) >= 10
),
firsts AS (SELECT sender, min(timestamp) AS terminated_at FROM live GROUP BY sender)
SELECT h.emp_id, f.terminated_at, h.designation, h.salary, h.start_date,
       greatest(CAST(f.terminated_at AS DATE), h.start_date) AS end_date
FROM firsts f JOIN job_history h ON h.emp_id = f.sender AND h.status = 'ACTIVE'"""

MESSAGE_HISTORY_BY_DAY_SQL = f"""{_BASE}
SELECT CAST(timestamp AS DATE) AS date, count(*) AS messages,
       count(*) FILTER (WHERE flag) AS flagged, count(DISTINCT sender) AS senders,
       count(DISTINCT sender) FILTER (WHERE flag) AS flagged_senders,
       min(timestamp) AS first_at, max(timestamp) AS last_at
FROM msgs GROUP BY 1"""

# -- jobs ----------------------------------------------------------------------


def load_reserved_words(spark: SparkSession, root: str) -> DataFrame:
    """The reserved-word lexicon as distinct lower-cased words."""
    return messages.lexicon(HrData(spark, root).table("reserved_words"))


def flagged_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every valid topic record once, flagged against the lexicon (batch read)."""
    return HrData(spark, root).messages


def message_counts(spark: SparkSession, root: str) -> DataFrame:
    """Flagged messages each id has sent and received."""
    return messages.message_counts(HrData(spark, root).flagged())


def _rolling(data: HrData, day: dt.date, days: int) -> DataFrame:
    """Strikes of every sender; only the messages of the look-back are scanned."""
    start = as_utc(day - dt.timedelta(days=days))
    return strikes.rolling_strikes(data.flagged(start, report_instant(day)),
                                   report_instant(day), days)


def _cooldown(data: HrData, day: dt.date) -> DataFrame:
    return strikes.monthly_cooldown(data.flagged(until=report_instant(day)), report_instant(day))


def rolling_strikes(spark: SparkSession, root: str, day: dt.date = REPORT_DAY,
                    days: int = ROLLING_DAYS) -> DataFrame:
    """Live strikes of active employees under the rolling policy at 07:00 UTC of ``day``."""
    data = HrData(spark, root)
    return strikes.active_senders(_rolling(data, day, days), data.active)


def monthly_cooldown(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Live strikes of active employees under the cooldown policy at 07:00 UTC of ``day``."""
    data = HrData(spark, root)
    return strikes.active_senders(_cooldown(data, day), data.active)


def monthly_strike_snapshots(spark: SparkSession, root: str, first: dt.date = SNAPSHOT_FIRST,
                             last: dt.date = SNAPSHOT_LAST) -> DataFrame:
    """Cooldown-policy strikes of active employees at each month start in the range."""
    data = HrData(spark, root)
    snaps = strikes.cooldown_snapshots(data.flagged(until=as_utc(last), look_first=True),
                                       first, last)
    return strikes.active_senders(snaps, data.active)


def rolling_strike_snapshots(spark: SparkSession, root: str, first: dt.date = SNAPSHOT_FIRST,
                             last: dt.date = SNAPSHOT_LAST,
                             days: int = ROLLING_DAYS) -> DataFrame:
    """Rolling-policy strikes of active employees at each month start in the range."""
    data = HrData(spark, root)
    start = as_utc(first.replace(day=1) - dt.timedelta(days=days))
    snaps = strikes.rolling_snapshots(data.flagged(start, as_utc(last), look_first=True),
                                      first, last, days)
    return strikes.active_senders(snaps, data.active)


def strike_payroll_impact(spark: SparkSession, root: str, first: dt.date = SNAPSHOT_FIRST,
                          last: dt.date = SNAPSHOT_LAST) -> DataFrame:
    """How much cooldown-policy strikes cut yearly pay, per month start and designation."""
    data = HrData(spark, root)
    return strikes.payroll_impact(data.history, strikes.cooldown_snapshots(
        data.flagged(until=as_utc(last), look_first=True), first, last))


def termination_ledger(spark: SparkSession, root: str, days: int = ROLLING_DAYS) -> DataFrame:
    """Every active employee who ever had ten live strikes, with the position that this ends."""
    data = HrData(spark, root)
    return strikes.termination_ledger(data.history,
                                      strikes.first_terminations(
                                          data.flagged(look_first=True), days))


def near_miss_review(spark: SparkSession, root: str) -> DataFrame:
    """Unflagged messages that hold a reserved word with one character altered."""
    data = HrData(spark, root)
    halves = {half for word in data.lexicon_words for half in messages.word_halves(word)}
    records = messages.candidates(data.table("message_feed"), lambda text: may_hold(text, halves))
    flagged = messages.flag_messages(parse_records(records), data.lexicon_words)
    return messages.near_misses(flagged.filter("NOT flag"), data.lexicon_words).select(
        "topic", "partition", "offset", "word", "sender", "receiver", "timestamp")


def strike_refresh(spark: SparkSession, root: str, day: dt.date = REPORT_DAY,
                   days: int = ROLLING_DAYS) -> DataFrame:
    """The strike table priced from rolling-policy strikes at 07:00 UTC of ``day``."""
    data = HrData(spark, root)
    return strikes.strike_table(data.history, _rolling(data, day, days))


def cooldown_strike_table(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """The strike table priced from cooldown-policy strikes at 07:00 UTC of ``day``."""
    data = HrData(spark, root)
    return strikes.strike_table(data.history, _cooldown(data, day))


def deactivate_strikers(spark: SparkSession, root: str, day: dt.date = REPORT_DAY,
                        days: int = ROLLING_DAYS) -> DataFrame:
    """Job history with ten-strikers (rolling policy) closed and INACTIVE."""
    data = HrData(spark, root)
    counts = _rolling(data, day, days)
    return history.apply_terminations(
        data.history, counts.select(F.col("sender").alias("emp_id"), "terminated_at"))


def deactivate_strikers_cooldown(spark: SparkSession, root: str,
                                 day: dt.date = REPORT_DAY) -> DataFrame:
    """Job history with ten-strikers (cooldown policy) closed and INACTIVE."""
    data = HrData(spark, root)
    counts = _cooldown(data, day)
    return history.apply_terminations(
        data.history, counts.select(F.col("sender").alias("emp_id"), "terminated_at"))
