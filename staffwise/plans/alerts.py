"""Monthly quota-alert job with a ledger of alerts already sent.

A run at 07:00 UTC sees the drops landed before it, computes quota use from
1 January to its run date, and alerts the manager once per employee and year
when use reaches the threshold.  The run first commits its alerts to the
ledger (one partition per run), then writes the text lines from the committed
rows, so a rerun after a failure rewrites the same alerts and never sends one
twice.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.operators import reports
from staffwise.operators.reports import report_instant
from staffwise.plans.context import HrData
from staffwise.plans.people import JOB_HISTORY_CTES_SQL, feeds_landed_before
from staffwise.plans.reporting import LEAVE_CTES_SQL, _usage_cte, usage_as_of
from staffwise.session import run_dir
from staffwise.sources import store

LEDGER_COLUMNS = ["emp_id", "year", "run_date", "leave_count", "leave_quota",
                  "used_percent", "message"]
LEDGER_SCHEMA = ("emp_id bigint, year int, leave_count bigint, leave_quota int, "
                 "used_percent double, message string, run_date date")
# Monthly runs of the bundled job: the 1st of each month, February to July.
RUN_DAYS = tuple(dt.date(2024, m, 1) for m in range(2, 8))


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The alerts of every run that committed; a failed run's leftovers don't count."""
    return store.read_once(spark, ledger, LEDGER_SCHEMA, "run_date")


def alert_candidates(spark: SparkSession, root: str, day: dt.date, pct: int = 80,
                     usage_table: str | None = None, data: HrData | None = None) -> DataFrame:
    """Employees at or above ``pct`` % of quota, as a run at 07:00 UTC of ``day`` sees them.

    The model is built from the drops landed before the run, or taken from
    ``data`` (such as the published warehouse tables).  With ``usage_table``
    the run's full usage report is published there first (a new version; an
    empty report keeps the previous one) and the candidates are read from it.
    """
    if data is None:
        data = HrData(spark, root, cutoff=report_instant(day))
    usage = usage_as_of(data, day)
    if usage_table is not None and store.publish(spark, usage, usage_table) is not None:
        usage = store.read_version(spark, usage_table)
    return reports.high_usage(usage, pct)


def commit_alerts(spark: SparkSession, high: DataFrame, day: dt.date, ledger: str,
                  text_root: str) -> DataFrame:
    """Alert the high users not alerted earlier in the year; returns the run's alerts.

    The run's ledger partition is committed first and the text lines are then
    written from the committed rows.  A rerun of the same day keeps whatever
    the earlier attempt committed (the ledger rows, and the text if it got that
    far) and writes only what is missing, so no alert is sent twice.
    """
    sent = read_ledger(spark, ledger).filter(F.col("run_date") != F.lit(day))
    alerts = reports.new_alerts(high, sent, day.year)
    run_part = f"{ledger.rstrip('/')}/run_date={day.isoformat()}"
    store.write_once(alerts, run_part)
    committed = read_ledger(spark, ledger).filter(F.col("run_date") == F.lit(day))
    store.write_once(committed.select("message"),
                     f"{text_root.rstrip('/')}/year={day.year}/run_date={day.isoformat()}",
                     fmt="text")
    return committed


def run_quota_alerts(spark: SparkSession, root: str, day: dt.date, ledger: str,
                     text_root: str, pct: int = 80, usage_table: str | None = None,
                     data: HrData | None = None) -> DataFrame:
    """One monthly run at 07:00 UTC of ``day``; returns the run's alerts.

    ``usage_table``, when given, receives the run's quota usage report;
    ``data`` supplies the model (by default it is built from the drops).
    """
    high = alert_candidates(spark, root, day, pct, usage_table, data)
    return commit_alerts(spark, high, day, ledger, text_root)


def quota_alert_run(spark: SparkSession, root: str,
                    days: tuple[dt.date, ...] = RUN_DAYS) -> DataFrame:
    """Replay the monthly alert job on each of ``days``; return the ledger.

    Each run's candidates depend only on the drops landed before it, so they
    are computed side by side (Spark runs jobs from several threads) and kept
    under the run folder; the ledger and text are then committed run by run,
    in order, exactly as the monthly job does.
    """
    folder = run_dir(spark, "quota-alerts")
    ordered = sorted(days)

    def stage(day: dt.date) -> None:
        high = alert_candidates(spark, root, day, usage_table=f"{folder}/usage/{day.isoformat()}")
        high.write.parquet(f"{folder}/candidates/{day.isoformat()}")

    with ThreadPoolExecutor(max(1, min(len(ordered), 6))) as pool:
        list(pool.map(stage, ordered))
    for day in ordered:
        high = spark.read.parquet(f"{folder}/candidates/{day.isoformat()}")
        commit_alerts(spark, high, day, f"{folder}/ledger", f"{folder}/alerts")
    return read_ledger(spark, f"{folder}/ledger").select(LEDGER_COLUMNS)


def _run_sql(day: dt.date) -> str:
    until = day.isoformat()
    body = (f"WITH {JOB_HISTORY_CTES_SQL}, {LEAVE_CTES_SQL}, {_usage_cte('usage', until)} "
            f"SELECT emp_id, leave_count, leave_quota, used_percent, DATE '{until}' AS run_date "
            "FROM usage WHERE leave_quota > 0 AND 100 * leave_count >= 80 * leave_quota")
    return feeds_landed_before(body, f"{until} 07:00:00+00")


# Each employee's first alerting run among the monthly runs.
QUOTA_ALERT_RUN_SQL = (
    "SELECT emp_id, 2024 AS year, run_date, leave_count, leave_quota, used_percent, "
    "'Dear Manager, Employee with ID ' || emp_id || ' has used ' "
    "|| CAST(round(used_percent, 2) AS VARCHAR) || ' % of their leave quota in 2024.' "
    "AS message FROM (SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY run_date) AS rn "
    "FROM (" + " UNION ALL ".join(f"({_run_sql(d)})" for d in RUN_DAYS) + ")) WHERE rn = 1")
