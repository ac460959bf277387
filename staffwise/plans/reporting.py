"""Leave, holiday, quota and headcount jobs.

Each job function takes ``(spark, root)`` plus optional parameters and returns
a DataFrame; the ``*_SQL`` constants state the same results in plain SQL over
the feed tables for independent checking.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.operators import calendar, history, reports
from staffwise.operators.reports import report_instant
from staffwise.plans.context import HrData
from staffwise.plans.people import JOB_HISTORY_CTES_SQL, REPORT_DAY, feeds_landed_before

YEAR = 2024
YEAR_START, YEAR_END = dt.date(2024, 1, 1), dt.date(2024, 12, 31)
# Month starts of the headcount trend.
TREND_FIRST, TREND_LAST = dt.date(2023, 1, 1), dt.date(2024, 12, 1)
# Day on which the alert ledger of ``new_quota_alerts`` was built.
LEDGER_DAY = dt.date(2024, 4, 1)

# -- SQL statements of the same results -------------------------------------

LEAVE_CTES_SQL = """
leave_log AS (
  SELECT emp_id, date AS date_text,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN TRY_CAST(date AS DATE) END AS date,
         status, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS ingest_date,
         landed_at AT TIME ZONE 'UTC' AS ingest_timestamp, source_file
  FROM leave_feed WHERE emp_id IN (SELECT emp_id FROM active_ids)
),
leave_votes AS (
  SELECT emp_id, date,
         count(*) FILTER (WHERE status = 'ACTIVE') AS active_votes,
         count(*) FILTER (WHERE status = 'CANCELLED') AS cancelled_votes,
         max(ingest_timestamp) FILTER (WHERE status = 'ACTIVE') AS active_ts,
         max(ingest_timestamp) FILTER (WHERE status = 'CANCELLED') AS cancelled_ts
  FROM leave_log WHERE date IS NOT NULL AND status IN ('ACTIVE', 'CANCELLED')
  GROUP BY emp_id, date
),
leave_state AS (
  SELECT emp_id, date,
         CASE WHEN cancelled_votes >= active_votes THEN 'CANCELLED' ELSE 'ACTIVE' END AS status,
         CASE WHEN cancelled_votes >= active_votes THEN cancelled_ts ELSE active_ts END
           AS ingest_timestamp
  FROM leave_votes
),
holidays AS (
  SELECT date, max(reason) AS reason, CAST(year(date) AS INTEGER) AS leave_year
  FROM holiday_feed WHERE reason IS NOT NULL AND date IS NOT NULL GROUP BY date
),
quotas AS (
  SELECT emp_id, year, max(leave_quota) AS leave_quota FROM quota_feed
  WHERE emp_id IN (SELECT emp_id FROM active_ids) AND leave_quota >= 0
    AND year BETWEEN 2000 AND 2100
  GROUP BY emp_id, year
)"""


def _working_days_cte(name: str, start: str, end: str) -> str:
    return f"""
{name} AS (
  SELECT CAST(d AS DATE) AS date
  FROM range(DATE '{start}', DATE '{end}' + INTERVAL 1 DAY, INTERVAL 1 DAY) AS t(d)
  WHERE dayofweek(CAST(d AS DATE)) NOT IN (0, 6)
    AND CAST(d AS DATE) NOT IN (SELECT date FROM holidays)
)"""


def _chargeable_cte(name: str, days: str) -> str:
    return f"""
{name} AS (
  SELECT emp_id, date FROM leave_state
  WHERE status = 'ACTIVE' AND date IN (SELECT date FROM {days})
)"""


def _usage_cte(name: str, until: str) -> str:
    return (_working_days_cte(f"{name}_days", "2024-01-01", until) + ","
            + _chargeable_cte(f"{name}_taken", f"{name}_days") + f""",
{name} AS (
  SELECT t.emp_id, t.leave_count, q.leave_quota,
         CASE WHEN q.leave_quota = 0 THEN NULL
              ELSE CAST(100 * t.leave_count AS DOUBLE) / q.leave_quota END AS used_percent
  FROM (SELECT emp_id, count(*) AS leave_count FROM {name}_taken GROUP BY emp_id) t
  JOIN quotas q ON q.emp_id = t.emp_id AND q.year = 2024
)""")


_BASE = f"WITH {JOB_HISTORY_CTES_SQL}, {LEAVE_CTES_SQL}"

_HELD_CTE_SQL = """
held AS (
  SELECT h.emp_id, wd.date, h.designation, s.emp_id IS NOT NULL AS away
  FROM wd JOIN job_history h ON h.start_date <= wd.date AND (h.end_date IS NULL OR wd.date < h.end_date)
  LEFT JOIN leave_state s ON s.emp_id = h.emp_id AND s.date = wd.date AND s.status = 'ACTIVE'
  WHERE h.emp_id IN (SELECT emp_id FROM active_ids))"""
ABSENCE_RATE_SQL = f"""{_BASE}, {_working_days_cte('wd', '2023-01-01', '2024-12-31')}, {_HELD_CTE_SQL}
SELECT CAST(date_trunc('month', date) AS DATE) AS month, designation, count(*) AS employee_days,
       count(*) FILTER (WHERE away) AS leave_days,
       100.0 * count(*) FILTER (WHERE away) / count(*) AS absence_percent
FROM held GROUP BY ALL"""
HEAVY_LEAVE_IN_POST_SQL = f"""
{_BASE}, {_working_days_cte('wd', '2024-01-01', '2024-12-31')}, {_HELD_CTE_SQL}
SELECT emp_id, count(*) AS working_days, count(*) FILTER (WHERE away) AS leave_days
FROM held GROUP BY emp_id HAVING 100 * count(*) FILTER (WHERE away) > 8 * count(*)"""
LEAVE_LOG_SQL = f"{_BASE} SELECT * FROM leave_log"
LEAVE_VOTES_SQL = (f"{_BASE} SELECT emp_id, date, active_votes, cancelled_votes, "
                   "CASE WHEN cancelled_votes >= active_votes THEN 'CANCELLED' "
                   "ELSE 'ACTIVE' END AS status FROM leave_votes")
LOAD_LEAVE_SQL = f"{_BASE} SELECT * FROM leave_state"
LOAD_HOLIDAYS_SQL = f"{_BASE} SELECT date, reason, leave_year FROM holidays"
LOAD_QUOTAS_SQL = f"{_BASE} SELECT emp_id, year, leave_quota FROM quotas"
WORKING_DAYS_SQL = (f"{_BASE}, {_working_days_cte('wd', '2024-01-01', '2024-12-31')} "
                    "SELECT date FROM wd")
CHARGEABLE_LEAVE_SQL = (f"{_BASE}, {_working_days_cte('wd', '2024-01-01', '2024-12-31')}, "
                        f"{_chargeable_cte('taken', 'wd')} SELECT emp_id, date FROM taken")
CHARGEABLE_LEAVE_COUNTS_SQL = (
    f"{_BASE}, {_working_days_cte('wd', '2023-01-01', '2024-12-31')}, "
    f"{_chargeable_cte('taken', 'wd')} "
    "SELECT emp_id, CAST(year(date) AS INTEGER) AS year, count(*) AS days "
    "FROM taken GROUP BY ALL")
UPCOMING_LEAVE_REPORT_SQL = (
    f"{_BASE}, {_working_days_cte('wd', '2024-07-01', '2024-12-31')}, "
    f"{_chargeable_cte('taken', 'wd')} "
    "SELECT emp_id, count(*) AS upcoming_leaves FROM taken GROUP BY emp_id "
    "HAVING 100 * count(*) > 8 * (SELECT count(*) FROM wd)")
UPCOMING_LEAVE_FULL_YEAR_SQL = (
    f"{_BASE}, {_working_days_cte('wd', '2024-01-01', '2024-12-31')}, "
    f"{_chargeable_cte('taken', 'wd')} "
    "SELECT emp_id, count(*) AS upcoming_leaves FROM taken GROUP BY emp_id "
    "HAVING 100 * count(*) > 8 * (SELECT count(*) FROM wd)")
QUOTA_USAGE_REPORT_SQL = f"{_BASE}, {_usage_cte('usage', '2024-07-01')} SELECT * FROM usage"
HIGH_QUOTA_USAGE_SQL = (f"{_BASE}, {_usage_cte('usage', '2024-07-01')} SELECT * FROM usage "
                        "WHERE leave_quota > 0 AND 100 * leave_count >= 80 * leave_quota")
HIGH_QUOTA_USAGE_STRICT_SQL = (f"{_BASE}, {_usage_cte('usage', '2024-07-01')} "
                               "SELECT * FROM usage "
                               "WHERE leave_quota > 0 AND 100 * leave_count > 80 * leave_quota")
NEW_QUOTA_ALERTS_SQL = (
    f"{_BASE}, {_usage_cte('usage', '2024-07-01')}, {_usage_cte('earlier', '2024-04-01')} "
    "SELECT emp_id, leave_count, leave_quota, used_percent, 2024 AS year, "
    "'Dear Manager, Employee with ID ' || emp_id || ' has used ' "
    "|| CAST(round(used_percent, 2) AS VARCHAR) || ' % of their leave quota in 2024.' "
    "AS message FROM usage "
    "WHERE leave_quota > 0 AND 100 * leave_count >= 80 * leave_quota AND emp_id NOT IN ("
    " SELECT emp_id FROM earlier "
    " WHERE leave_quota > 0 AND 100 * leave_count >= 80 * leave_quota)")

LEAVE_BALANCE_SQL = (
    f"{_BASE}, {_working_days_cte('wd', '2024-01-01', '2024-07-01')}, "
    f"{_chargeable_cte('taken', 'wd')} "
    "SELECT q.emp_id, q.year, q.leave_quota, coalesce(t.n, 0) AS taken, "
    "q.leave_quota - coalesce(t.n, 0) AS remaining FROM quotas q LEFT JOIN "
    "(SELECT emp_id, count(*) AS n FROM taken GROUP BY emp_id) t ON t.emp_id = q.emp_id "
    "WHERE q.year = 2024")

_COVERS_0701 = ("CAST(start_date AS TIMESTAMP) <= TIMESTAMP '2024-07-01 07:00:00' AND "
                "(end_date IS NULL OR CAST(end_date AS TIMESTAMP) >= TIMESTAMP '2024-07-01 07:00:00')")
HEADCOUNT_REPORT_SQL = (f"{_BASE} SELECT designation, count(DISTINCT emp_id) AS no_of_active_emp "
                        f"FROM job_history WHERE {_COVERS_0701} GROUP BY designation")
HEADCOUNT_EXCLUDING_LEAVE_SQL = (
    f"{_BASE} SELECT designation, count(DISTINCT emp_id) AS no_of_active_emp "
    f"FROM job_history WHERE {_COVERS_0701} AND emp_id NOT IN ("
    " SELECT emp_id FROM leave_state WHERE date = DATE '2024-07-01' AND status = 'ACTIVE') "
    "GROUP BY designation")
MONTHLY_HEADCOUNT_TREND_SQL = (
    f"{_BASE}, months AS (SELECT CAST(m AS DATE) AS month FROM "
    "range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) AS t(m)) "
    "SELECT month, designation, count(DISTINCT emp_id) AS no_of_active_emp "
    "FROM months JOIN job_history h "
    "ON CAST(h.start_date AS TIMESTAMP) <= month + INTERVAL 7 HOUR "
    "AND (h.end_date IS NULL OR CAST(h.end_date AS TIMESTAMP) >= month + INTERVAL 7 HOUR) "
    "GROUP BY month, designation")



def _reported_sql(month: dt.date) -> str:
    """The headcount at 07:00 UTC of a month start, from the drops landed before it."""
    at = f"TIMESTAMP '{month} 07:00:00'"
    return feeds_landed_before(
        f"SELECT DATE '{month}' AS month, designation, no_of_active_emp FROM (WITH "
        f"{JOB_HISTORY_CTES_SQL} SELECT designation, count(DISTINCT emp_id) AS no_of_active_emp "
        f"FROM job_history WHERE CAST(start_date AS TIMESTAMP) <= {at} "
        f"AND (end_date IS NULL OR CAST(end_date AS TIMESTAMP) >= {at}) GROUP BY designation)",
        f"{month} 07:00:00+00")


_REPORTED_SQL = " UNION ALL ".join(
    _reported_sql(dt.date(year, month, 1)) for year in (2023, 2024) for month in range(1, 13))
HEADCOUNT_RESTATEMENT_SQL = f"""
SELECT month, designation, CAST(sum(reported) AS BIGINT) AS reported,
       CAST(sum(restated) AS BIGINT) AS restated, CAST(sum(restated - reported) AS BIGINT) AS change
FROM (SELECT month, designation, no_of_active_emp AS reported, 0 AS restated FROM ({_REPORTED_SQL})
      UNION ALL
      SELECT month, designation, 0, no_of_active_emp FROM ({MONTHLY_HEADCOUNT_TREND_SQL}))
GROUP BY month, designation"""
WORKFORCE_TURNOVER_SQL = f"""{_BASE},
held AS (
  SELECT CAST(m AS DATE) AS month, emp_id, designation
  FROM range(DATE '2023-01-01', DATE '2025-01-02', INTERVAL 1 MONTH) AS t(m) JOIN job_history
    ON CAST(start_date AS TIMESTAMP) <= m + INTERVAL 7 HOUR
   AND (end_date IS NULL OR CAST(end_date AS TIMESTAMP) >= m + INTERVAL 7 HOUR)
),
changes AS (
  SELECT coalesce(o.month, CAST(c.month - INTERVAL 1 MONTH AS DATE)) AS month,
         o.emp_id IS NOT NULL AS opened, c.emp_id IS NOT NULL AS closed,
         o.designation AS old, c.designation AS new
  FROM held o FULL JOIN held c ON c.emp_id = o.emp_id AND c.month = o.month + INTERVAL 1 MONTH
)
SELECT month, designation, count(*) FILTER (WHERE side = 'o') AS opening,
       count(*) FILTER (WHERE side = 'c' AND NOT opened) AS joiners,
       count(*) FILTER (WHERE side = 'o' AND NOT closed) AS leavers,
       count(*) FILTER (WHERE side = 'c' AND opened AND old IS DISTINCT FROM new) AS moved_in,
       count(*) FILTER (WHERE side = 'o' AND closed AND old IS DISTINCT FROM new) AS moved_out,
       count(*) FILTER (WHERE side = 'c') AS closing
FROM (SELECT 'o' AS side, old AS designation, * FROM changes WHERE opened
      UNION ALL SELECT 'c', new, * FROM changes WHERE closed)
WHERE month BETWEEN DATE '2023-01-01' AND DATE '2024-12-01'
GROUP BY month, designation"""

# -- jobs ----------------------------------------------------------------------


def leave_log(spark: SparkSession, root: str) -> DataFrame:
    """Every leave line of an active employee, with parsed date and ingest stamps."""
    return HrData(spark, root).leave_log


def leave_votes(spark: SparkSession, root: str) -> DataFrame:
    """The vote tally behind each employee-day's leave status."""
    return HrData(spark, root).leave_votes.drop("ingest_timestamp")


def load_leave(spark: SparkSession, root: str) -> DataFrame:
    """Each employee-day's leave status, derived from the whole log by vote."""
    return HrData(spark, root).leave_state


def load_holidays(spark: SparkSession, root: str) -> DataFrame:
    """The holiday calendar, one reason per date."""
    return HrData(spark, root).holidays


def load_quotas(spark: SparkSession, root: str) -> DataFrame:
    """Largest valid leave quota per active employee and year."""
    return HrData(spark, root).quotas


def working_days(spark: SparkSession, root: str,
                 start: dt.date = YEAR_START, end: dt.date = YEAR_END) -> DataFrame:
    """Weekdays in ``[start, end]`` that are not company holidays."""
    return calendar.working_days(spark, HrData(spark, root).holidays, start, end)


def chargeable_leave(spark: SparkSession, root: str,
                     start: dt.date = YEAR_START, end: dt.date = YEAR_END) -> DataFrame:
    """Leave days that count against employees in ``[start, end]``."""
    data = HrData(spark, root)
    return calendar.chargeable_leave(spark, data.leave_state, data.holidays, start, end)


def chargeable_leave_counts(spark: SparkSession, root: str,
                            first_year: int = 2023, last_year: int = 2024) -> DataFrame:
    """Chargeable leave days per employee and calendar year."""
    data = HrData(spark, root)
    days = calendar.chargeable_leave(spark, data.leave_state, data.holidays,
                                     dt.date(first_year, 1, 1), dt.date(last_year, 12, 31))
    return (days.groupBy("emp_id", F.year("date").alias("year"))
            .agg(F.count(F.lit(1)).alias("days")))


def _heavy_leave(spark: SparkSession, root: str, start: dt.date, end: dt.date,
                 pct: int) -> DataFrame:
    data = HrData(spark, root)
    days = calendar.working_days(spark, data.holidays, start, end)
    taken = calendar.chargeable_leave(spark, data.leave_state, data.holidays, start, end)
    return reports.heavy_leave(taken, days, pct)


def upcoming_leave_report(spark: SparkSession, root: str, day: dt.date = REPORT_DAY,
                          pct: int = 8) -> DataFrame:
    """Employees whose leave from ``day`` to year end exceeds ``pct`` % of working days."""
    return _heavy_leave(spark, root, day, dt.date(day.year, 12, 31), pct)


def upcoming_leave_full_year(spark: SparkSession, root: str, year: int = YEAR,
                             pct: int = 8) -> DataFrame:
    """The heavy-leave check counted over the whole calendar year."""
    return _heavy_leave(spark, root, dt.date(year, 1, 1), dt.date(year, 12, 31), pct)


def heavy_leave_in_post(spark: SparkSession, root: str, year: int = YEAR,
                        pct: int = 8) -> DataFrame:
    """The heavy-leave check against the working days of each employee's own time in post."""
    data, first, last = HrData(spark, root), dt.date(year, 1, 1), dt.date(year, 12, 31)
    return reports.heavy_leave_in_post(
        data.history.join(data.active, "emp_id", "left_semi"),
        calendar.chargeable_leave(spark, data.leave_state, data.holidays, first, last),
        calendar.working_day_numbers(spark, data.holidays, first, last), first, last, pct)


def usage_as_of(data: HrData, day: dt.date) -> DataFrame:
    """Quota use from 1 January to ``day`` inclusive against that year's quota."""
    taken = calendar.chargeable_leave(data.spark, data.leave_state, data.holidays,
                                      dt.date(day.year, 1, 1), day)
    return reports.quota_usage(taken, data.quotas, day.year)


def quota_usage_report(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Each employee's chargeable leave this year against the year's quota."""
    return usage_as_of(HrData(spark, root), day)


def high_quota_usage(spark: SparkSession, root: str, day: dt.date = REPORT_DAY,
                     pct: int = 80) -> DataFrame:
    """Employees at or above ``pct`` % of this year's quota."""
    return reports.high_usage(usage_as_of(HrData(spark, root), day), pct)


def high_quota_usage_strict(spark: SparkSession, root: str, day: dt.date = REPORT_DAY,
                            pct: int = 80) -> DataFrame:
    """Employees strictly above ``pct`` % of this year's quota."""
    return reports.high_usage(usage_as_of(HrData(spark, root), day), pct, strict=True)


def new_quota_alerts(spark: SparkSession, root: str, day: dt.date = REPORT_DAY,
                     ledger_day: dt.date = LEDGER_DAY, pct: int = 80) -> DataFrame:
    """High users not yet alerted this year, against a ledger built on ``ledger_day``."""
    data = HrData(spark, root)
    # The shuffle gives the ledger tasks of its own; no task then holds the sorts of both reports.
    ledger = (reports.high_usage(usage_as_of(data, ledger_day), pct)
              .select("emp_id", F.lit(ledger_day.year).alias("year")).hint("rebalance", "emp_id"))
    return reports.new_alerts(reports.high_usage(usage_as_of(data, day), pct), ledger, day.year)


def headcount_report(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Distinct active employees per designation at 07:00 UTC of ``day``."""
    return reports.headcount(HrData(spark, root).history, report_instant(day))


def headcount_excluding_leave(spark: SparkSession, root: str,
                              day: dt.date = REPORT_DAY) -> DataFrame:
    """Headcount at 07:00 UTC of ``day`` without employees on leave that day."""
    data = HrData(spark, root)
    on_leave = data.leave_state.filter((F.col("date") == F.lit(day))
                                       & (F.col("status") == "ACTIVE"))
    return reports.headcount(data.history, report_instant(day), exclude=on_leave)


def monthly_headcount_trend(spark: SparkSession, root: str, first: dt.date = TREND_FIRST,
                            last: dt.date = TREND_LAST) -> DataFrame:
    """Headcount per designation at 07:00 UTC of each month start in the range."""
    trend = reports.headcount_by_month(HrData(spark, root).history, first, last)
    return trend.select("month", "designation", "no_of_active_emp")


def headcount_restatement(spark: SparkSession, root: str, first: dt.date = TREND_FIRST,
                          last: dt.date = TREND_LAST) -> DataFrame:
    """Each month's headcount as reported then and as known now; periods often arrive late."""
    data = HrData(spark, root)
    lines = history.period_lines(data.feed("timeframe_feed"))
    return reports.restatement(history.positions_as_known(lines, first, last),
                               reports.positions_by_month(data.history, first, last))


def workforce_turnover(spark: SparkSession, root: str, first: dt.date = TREND_FIRST,
                       last: dt.date = TREND_LAST) -> DataFrame:
    """Monthly joiners, leavers and moves, which explain each designation's headcount."""
    return reports.turnover(HrData(spark, root).history, first, last)


def leave_balance(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Quota, leave taken from 1 January to ``day`` and days remaining per employee."""
    data = HrData(spark, root)
    taken = calendar.chargeable_leave(spark, data.leave_state, data.holidays,
                                      dt.date(day.year, 1, 1), day)
    return reports.leave_balance(taken, data.quotas, day.year)


def absence_rate(spark: SparkSession, root: str, first: dt.date = dt.date(2023, 1, 1),
                 last: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Monthly leave days per designation against the working days its employees were in post."""
    data = HrData(spark, root)
    return reports.absence_rate(
        data.history.join(data.active, "emp_id", "left_semi"),
        calendar.chargeable_leave(spark, data.leave_state, data.holidays, first, last),
        calendar.working_day_numbers(spark, data.holidays, first, last), first, last)
