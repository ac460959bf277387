"""Jobs that check the feeds and explain changes, with their SQL statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffwise.operators import audit, history
from staffwise.plans.conduct import MESSAGE_CTES_SQL
from staffwise.plans.context import HrData
from staffwise.plans.people import JOB_HISTORY_CTES_SQL, LOAD_EMPLOYEES_SQL
from staffwise.plans.reporting import LEAVE_CTES_SQL
from staffwise.sources.feeds import FEEDS, MESSAGES
from staffwise.sources.topic import RECORD_KEY, parse_records

QUOTA_YEAR = 2024

# The history after each load of each employee, compared with the load before.
JOB_HISTORY_CHANGES_SQL = """
WITH lines AS (
  SELECT TRY_CAST(trim(emp_id, ' ' || chr(9)) AS BIGINT) AS emp_id, designation, salary,
         DATE '1970-01-01' + CAST(floor(start_date / 86400) AS INTEGER) AS start_date,
         DATE '1970-01-01' + CAST(floor(end_date / 86400) AS INTEGER) AS end_date,
         landed_at AT TIME ZONE 'UTC' AS landed_at
  FROM timeframe_feed
  WHERE regexp_full_match(trim(emp_id, ' ' || chr(9)), '[0-9]+')
    AND TRY_CAST(trim(emp_id, ' ' || chr(9)) AS BIGINT) IS NOT NULL AND start_date IS NOT NULL),
loads AS (SELECT emp_id, landed_at AS loaded_at,
                 row_number() OVER (PARTITION BY emp_id ORDER BY landed_at) AS n
          FROM (SELECT DISTINCT emp_id, landed_at FROM lines)),
picked AS (
  SELECT o.n, o.loaded_at, l.*,
         row_number() OVER (PARTITION BY l.emp_id, n, start_date
                            ORDER BY end_date IS NOT NULL, end_date DESC, salary DESC NULLS LAST,
                                     designation ASC NULLS LAST) AS rn
  FROM loads o JOIN lines l ON l.emp_id = o.emp_id AND l.landed_at <= o.loaded_at),
chained AS (
  SELECT emp_id, n, start_date, designation, salary,
         coalesce(lead(start_date) OVER (PARTITION BY emp_id, n ORDER BY start_date), end_date)
           AS end_date
  FROM picked WHERE rn = 1),
hist AS (SELECT * FROM chained WHERE end_date IS NULL OR end_date <> start_date),
paired AS (
  SELECT coalesce(a.emp_id, b.emp_id) AS emp_id, coalesce(a.start_date, b.start_date) AS start_date,
         coalesce(a.n, b.n + 1) AS n, a.emp_id IS NOT NULL AS later, b.emp_id IS NOT NULL AS earlier,
         b.designation AS old_designation, a.designation AS new_designation,
         b.end_date AS old_end_date, a.end_date AS new_end_date,
         b.salary AS old_salary, a.salary AS new_salary
  FROM hist a FULL JOIN hist b
    ON a.emp_id = b.emp_id AND a.start_date = b.start_date AND a.n = b.n + 1)
SELECT loaded_at, p.emp_id, start_date,
       CASE WHEN NOT earlier THEN 'added' WHEN NOT later THEN 'removed' ELSE 'changed' END AS change,
       old_designation, new_designation, old_end_date, new_end_date, old_salary, new_salary
FROM paired p JOIN loads o ON o.emp_id = p.emp_id AND o.n = p.n
WHERE NOT (earlier AND later) OR old_designation IS DISTINCT FROM new_designation
   OR old_end_date IS DISTINCT FROM new_end_date OR old_salary IS DISTINCT FROM new_salary"""

_ID = """regexp_full_match(trim(emp_id, ' ' || chr(9)), '[0-9]+')
    AND TRY_CAST(trim(emp_id, ' ' || chr(9)) AS BIGINT) IS NOT NULL"""
_STAFF = "emp_id IN (SELECT emp_id FROM active_ids)"
_REAL_DATE = """regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
    AND TRY_CAST(date AS DATE) IS NOT NULL"""
_CHECKS = {
    ("employee_feed", "emp_id"): _ID, ("employee_feed", "name"): "name IS NOT NULL",
    ("employee_feed", "age"): "age BETWEEN 1 AND 99",
    ("timeframe_feed", "emp_id"): _ID, ("timeframe_feed", "start_date"): "start_date IS NOT NULL",
    ("leave_feed", "emp_id"): _STAFF, ("leave_feed", "date"): _REAL_DATE,
    ("leave_feed", "status"): "status IN ('ACTIVE', 'CANCELLED')",
    ("quota_feed", "emp_id"): _STAFF, ("quota_feed", "leave_quota"): "leave_quota >= 0",
    ("quota_feed", "year"): "year BETWEEN 2000 AND 2100",
    ("holiday_feed", "reason"): "reason IS NOT NULL", ("holiday_feed", "date"): "date IS NOT NULL"}
REJECTED_LINES_SQL = f"WITH {JOB_HISTORY_CTES_SQL} " + " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, source_file, "
    f"{'NULL' if feed == 'holiday_feed' else 'CAST(emp_id AS VARCHAR)'} AS emp_id, "
    f"'{field}' AS field, CAST({field} AS VARCHAR) AS value FROM {feed} "
    f"WHERE NOT coalesce({check}, FALSE)" for (feed, field), check in _CHECKS.items())

EMPLOYEE_RECONCILIATION_SQL = f"""
WITH {JOB_HISTORY_CTES_SQL}, {LEAVE_CTES_SQL}, {MESSAGE_CTES_SQL},
staff AS ({LOAD_EMPLOYEES_SQL}),
talks AS (SELECT sender AS emp_id FROM msgs
          UNION ALL SELECT receiver FROM msgs WHERE receiver <> sender),
ids AS (SELECT emp_id FROM staff UNION SELECT emp_id FROM job_history UNION SELECT emp_id FROM quota_feed
        UNION SELECT emp_id FROM leave_feed UNION SELECT emp_id FROM talks),
marked AS (
  SELECT emp_id, emp_id IN (SELECT emp_id FROM staff) AS in_employees,
         emp_id IN (SELECT emp_id FROM job_history) AS in_history,
         emp_id IN (SELECT emp_id FROM active_ids) AS active,
         emp_id IN (SELECT emp_id FROM quotas WHERE year = 2024) AS has_quota
  FROM ids WHERE emp_id IS NOT NULL)
SELECT m.*, coalesce(l.n, 0) AS leave_lines, coalesce(t.n, 0) AS messages
FROM marked m
LEFT JOIN (SELECT emp_id, count(*) AS n FROM leave_feed GROUP BY emp_id) l ON l.emp_id = m.emp_id
LEFT JOIN (SELECT emp_id, count(*) AS n FROM talks GROUP BY emp_id) t ON t.emp_id = m.emp_id
WHERE NOT in_employees OR NOT in_history OR (active AND NOT has_quota)"""

RETRIED_MESSAGES_SQL = f"""
WITH {JOB_HISTORY_CTES_SQL}, {MESSAGE_CTES_SQL},
gaps AS (
  SELECT *, coalesce(timestamp - lag(timestamp) OVER w <= INTERVAL 1 SECOND, FALSE) AS again,
         row_number() OVER w AS n
  FROM msgs WINDOW w AS (PARTITION BY topic, sender, receiver, message
                         ORDER BY timestamp, partition, "offset"))
SELECT r.topic, r.partition, r."offset", o.partition AS original_partition,
       o."offset" AS original_offset, r.sender, r.receiver, r.timestamp, r.flag
FROM gaps r JOIN gaps o ON o.topic = r.topic AND o.sender = r.sender AND o.receiver = r.receiver
  AND o.message = r.message AND NOT o.again AND o.n < r.n
WHERE r.again
QUALIFY row_number() OVER (PARTITION BY r.topic, r.partition, r."offset" ORDER BY o.n DESC) = 1"""


def job_history_changes(spark: SparkSession, root: str) -> DataFrame:
    """Which rows of the job history each load added, removed or changed."""
    return history.load_changes(history.period_lines(HrData(spark, root).feed("timeframe_feed")))


def rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every field that keeps a feed line out of the warehouse, with its file and text."""
    data = HrData(spark, root)
    return audit.rejected_lines({name: data.feed(name) for name in FEEDS}, data.active)


def employee_reconciliation(spark: SparkSession, root: str, year: int = QUOTA_YEAR) -> DataFrame:
    """Ids missing from the employee table or the job history, or employees without a quota."""
    data = HrData(spark, root)
    messages = parse_records(data.table(MESSAGES)).select(*RECORD_KEY, "sender", "receiver")
    return audit.reconciliation(
        data.employees, data.history, data.feed("quota_feed"), data.feed("leave_feed"),
        messages.dropDuplicates(RECORD_KEY), year)


def retried_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages that a producer sent again by retrying, each with its original."""
    return audit.retries(HrData(spark, root).messages)
