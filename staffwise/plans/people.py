"""Employee master and job-history jobs.

Each job function takes ``(spark, root)`` plus optional parameters and returns
a DataFrame.  The ``*_SQL`` constants state the same results in plain SQL over
the feed tables; the test suite runs them in DuckDB as an independent check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from staffwise.operators import employees, history
from staffwise.operators.reports import report_instant
from staffwise.plans.context import HrData
from staffwise.sources.feeds import landed_before, landed_from, read_table

# Default reporting instant of the jobs: 07:00 UTC on the report day.
REPORT_DAY = dt.date(2024, 7, 1)
# Default split between a stored load and an increment.
INCREMENT_FROM = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# -- SQL statements of the same results -------------------------------------

# Employee lines with a valid id, a name and an age strictly between 0 and 100.
VALID_EMPLOYEE_LINES_SQL = """
valid_employee_lines AS (
  SELECT TRY_CAST(trim(emp_id, ' ' || chr(9)) AS BIGINT) AS emp_id, name, age,
         source_file, landed_at
  FROM employee_feed
  WHERE regexp_full_match(trim(emp_id, ' ' || chr(9)), '[0-9]+')
    AND TRY_CAST(trim(emp_id, ' ' || chr(9)) AS BIGINT) IS NOT NULL
    AND name IS NOT NULL AND age > 0 AND age < 100
)"""

CLEAN_EMPLOYEES_SQL = f"""
WITH {VALID_EMPLOYEE_LINES_SQL}
SELECT emp_id, name, age FROM (
  SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY name, age) AS rn
  FROM valid_employee_lines) WHERE rn = 1
"""

APPEND_ONLY_EMPLOYEES_SQL = f"""
WITH {VALID_EMPLOYEE_LINES_SQL}
SELECT emp_id, name, age FROM (
  SELECT *, row_number() OVER (PARTITION BY emp_id
                               ORDER BY landed_at, source_file, name, age) AS rn
  FROM valid_employee_lines) WHERE rn = 1
"""

LOAD_EMPLOYEES_SQL = f"""
WITH {VALID_EMPLOYEE_LINES_SQL}
SELECT emp_id, name, age FROM (
  SELECT *, row_number() OVER (PARTITION BY emp_id
                               ORDER BY landed_at DESC, source_file DESC, name, age) AS rn
  FROM valid_employee_lines) WHERE rn = 1
"""

UPSERT_EMPLOYEES_SQL = f"""
WITH {VALID_EMPLOYEE_LINES_SQL},
stored AS (
  SELECT emp_id, name, age FROM (
    SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY name, age) AS rn
    FROM valid_employee_lines WHERE landed_at < TIMESTAMPTZ '2024-01-01 00:00:00+00')
  WHERE rn = 1),
incoming AS (
  SELECT emp_id, name, age FROM (
    SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY name, age) AS rn
    FROM valid_employee_lines WHERE landed_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00')
  WHERE rn = 1)
SELECT * FROM incoming
UNION ALL
SELECT * FROM stored WHERE emp_id NOT IN (SELECT emp_id FROM incoming)
"""

# Dated periods, one per (id, start, end), then one per (id, start), chained.
JOB_HISTORY_CTES_SQL = """
period_lines AS (
  SELECT TRY_CAST(trim(emp_id, ' ' || chr(9)) AS BIGINT) AS emp_id, designation,
         DATE '1970-01-01' + CAST(floor(start_date / 86400) AS INTEGER) AS start_date,
         DATE '1970-01-01' + CAST(floor(end_date / 86400) AS INTEGER) AS end_date,
         salary
  FROM timeframe_feed
  WHERE regexp_full_match(trim(emp_id, ' ' || chr(9)), '[0-9]+')
    AND TRY_CAST(trim(emp_id, ' ' || chr(9)) AS BIGINT) IS NOT NULL
    AND start_date IS NOT NULL
),
periods AS (
  SELECT emp_id, designation, start_date, end_date, salary FROM (
    SELECT *, row_number() OVER (PARTITION BY emp_id, start_date, end_date
                                 ORDER BY salary DESC NULLS LAST,
                                          designation ASC NULLS LAST) AS rn
    FROM period_lines) WHERE rn = 1
),
one_per_start AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY emp_id, start_date
                                 ORDER BY end_date IS NOT NULL, end_date DESC,
                                          salary DESC NULLS LAST,
                                          designation ASC NULLS LAST) AS rn
    FROM periods) WHERE rn = 1
),
job_history AS (
  SELECT emp_id, designation, start_date, end_date, salary,
         CASE WHEN end_date IS NULL THEN 'ACTIVE' ELSE 'INACTIVE' END AS status
  FROM (SELECT emp_id, designation, start_date, salary,
               coalesce(lead(start_date) OVER (PARTITION BY emp_id ORDER BY start_date),
                        end_date) AS end_date
        FROM one_per_start)
  WHERE end_date IS NULL OR end_date <> start_date
),
active_ids AS (SELECT DISTINCT emp_id FROM job_history WHERE status = 'ACTIVE')"""



def feeds_landed_before(sql: str, cutoff: str) -> str:
    """The statement over only the feed lines landed before ``cutoff`` (UTC text)."""
    for feed in ("employee_feed", "timeframe_feed", "leave_feed", "quota_feed", "holiday_feed"):
        sql = sql.replace(
            f"FROM {feed}",
            f"FROM (SELECT * FROM {feed} WHERE landed_at < TIMESTAMPTZ '{cutoff}') AS {feed}")
    return sql


DEDUPE_TIMEFRAMES_SQL = f"WITH {JOB_HISTORY_CTES_SQL} SELECT * FROM periods"
LOAD_JOB_HISTORY_SQL = f"WITH {JOB_HISTORY_CTES_SQL} SELECT * FROM job_history"
# An increment merged into a stored history equals the full rebuild.
MERGE_JOB_HISTORY_SQL = LOAD_JOB_HISTORY_SQL
ACTIVE_EMPLOYEES_SQL = f"WITH {JOB_HISTORY_CTES_SQL} SELECT emp_id FROM active_ids"

# Rows covering 2024-07-01 07:00 UTC, each period read from 00:00 UTC.
POSITIONS_CTE_SQL = """
positions AS (
  SELECT emp_id, designation, salary, start_date, end_date, status FROM job_history
  WHERE CAST(start_date AS TIMESTAMP) <= TIMESTAMP '2024-07-01 07:00:00'
    AND (end_date IS NULL OR CAST(end_date AS TIMESTAMP) >= TIMESTAMP '2024-07-01 07:00:00')
)"""

CURRENT_POSITION_SQL = f"WITH {JOB_HISTORY_CTES_SQL}, {POSITIONS_CTE_SQL} SELECT * FROM positions"

ACTIVE_EMPLOYEE_ROSTER_SQL = f"""
WITH {JOB_HISTORY_CTES_SQL}, {POSITIONS_CTE_SQL}, {VALID_EMPLOYEE_LINES_SQL},
employees AS (
  SELECT emp_id, name, age FROM (
    SELECT *, row_number() OVER (PARTITION BY emp_id
                                 ORDER BY landed_at DESC, source_file DESC, name, age) AS rn
    FROM valid_employee_lines) WHERE rn = 1)
SELECT p.emp_id, e.name, e.age, p.designation, p.salary
FROM positions p LEFT JOIN employees e ON p.emp_id = e.emp_id
"""

# -- jobs ----------------------------------------------------------------------


def clean_employees(spark: SparkSession, root: str) -> DataFrame:
    """All employee lines as one batch: one valid row per id."""
    return employees.clean_employees(read_table(spark, root, "employee_feed"))


def append_only_employees(spark: SparkSession, root: str) -> DataFrame:
    """Employee load where an id keeps the row of its first valid drop."""
    return employees.earliest_drop_employees(read_table(spark, root, "employee_feed"))


def load_employees(spark: SparkSession, root: str) -> DataFrame:
    """Employee load where each drop's rows replace older rows of the same id."""
    return HrData(spark, root).employees


def upsert_employees(spark: SparkSession, root: str,
                     split: dt.datetime = INCREMENT_FROM) -> DataFrame:
    """Merge the cleaned batch of drops landed from ``split`` into the earlier one."""
    feed = read_table(spark, root, "employee_feed")
    stored = employees.clean_employees(landed_before(feed, split))
    incoming = employees.clean_employees(landed_from(feed, split))
    return employees.upsert_employees(stored, incoming)


def dedupe_timeframes(spark: SparkSession, root: str) -> DataFrame:
    """Timeframe lines as unchained dated periods (what a history rebuilds from)."""
    return HrData(spark, root).periods


def load_job_history(spark: SparkSession, root: str) -> DataFrame:
    """The chained, effective-dated job history over every drop."""
    return HrData(spark, root).history


def merge_job_history(spark: SparkSession, root: str,
                      split: dt.datetime = INCREMENT_FROM) -> DataFrame:
    """Merge drops landed from ``split`` into the history stored before it."""
    feed = read_table(spark, root, "timeframe_feed")
    before = landed_before(feed, split)
    stored_periods = history.dedupe_periods(history.period_lines(before))
    stored_history = history.chain_history(stored_periods)
    merged, _ = history.merge_history(stored_history, stored_periods, landed_from(feed, split))
    return merged


def active_employees(spark: SparkSession, root: str) -> DataFrame:
    """Employees holding an open job period."""
    return HrData(spark, root).active


def current_position(spark: SparkSession, root: str,
                     day: dt.date = REPORT_DAY) -> DataFrame:
    """Each employee's job row in force at 07:00 UTC of ``day``."""
    rows = history.positions_at(HrData(spark, root).history, report_instant(day))
    return rows.select("emp_id", "designation", "salary", "start_date", "end_date", "status")


def active_employee_roster(spark: SparkSession, root: str,
                           day: dt.date = REPORT_DAY) -> DataFrame:
    """Employees in post at 07:00 UTC of ``day`` with name, age, title and salary."""
    data = HrData(spark, root)
    rows = history.positions_at(data.history, report_instant(day))
    return (rows.join(data.employees, "emp_id", "left")
            .select("emp_id", "name", "age", "designation", "salary"))
