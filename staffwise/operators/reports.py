"""Headcount, leave and quota reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.functions.dates import as_utc
from staffwise.functions.text import alert_message
from staffwise.operators import calendar
from staffwise.operators.history import positions_at

USAGE_COLUMNS = ["emp_id", "leave_count", "leave_quota", "used_percent"]


def headcount(history: DataFrame, instant: dt.datetime,
              exclude: DataFrame | None = None) -> DataFrame:
    """Distinct employees per designation with a period covering ``instant``.

    Status is ignored and designations are taken exactly as stored (a NULL
    designation is its own row).  ``exclude`` (``emp_id``) removes employees,
    such as those on leave that day.
    """
    covering = positions_at(history, instant)
    if exclude is not None:
        covering = covering.join(exclude.select("emp_id"), "emp_id", "left_anti")
    return (covering.groupBy("designation")
            .agg(F.count_distinct("emp_id").alias("no_of_active_emp")))


def positions_by_month(history: DataFrame, first_month: dt.date, last_month: dt.date,
                       time_of_day: dt.time = dt.time(7)) -> DataFrame:
    """(emp_id, designation, month) for each month start in a range.

    Each history row emits the month starts it covers (at ``time_of_day``
    UTC) inside the range, so the plan needs no join against the month list:
    a period covers month start M when it starts on or before M and ends
    after M (on or after M when counted at midnight).
    """
    first = F.lit(first_month)
    last = F.lit(last_month)
    # First month start on or after the period start.
    start_month = F.trunc(F.date_add("start_date", -1), "month")
    lo = F.greatest(F.add_months(start_month, 1), first)
    # Last month start the period still covers.
    end_day = (F.col("end_date") if time_of_day == dt.time(0)
               else F.date_add("end_date", -1))
    hi = F.least(F.coalesce(F.trunc(end_day, "month"), last), last)
    months = F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH")))
    return history.select("emp_id", "designation", F.explode(months).alias("month"))


def headcount_by_month(history: DataFrame, first_month: dt.date, last_month: dt.date,
                       time_of_day: dt.time = dt.time(7)) -> DataFrame:
    """Headcount per designation at each month start in a range."""
    return (positions_by_month(history, first_month, last_month, time_of_day)
            .groupBy("month", "designation")
            .agg(F.count_distinct("emp_id").alias("no_of_active_emp")))


def restatement(known: DataFrame, restated: DataFrame) -> DataFrame:
    """Headcount per month and designation as reported then and as known now.

    Both inputs hold one row (month, emp_id, designation) per employee and month.
    """
    both = (known.select("month", "designation", F.lit(1).alias("then"), F.lit(0).alias("now"))
            .unionByName(restated.select("month", "designation", F.lit(0).alias("then"),
                                         F.lit(1).alias("now"))))
    return (both.groupBy("month", "designation")
            .agg(F.sum("then").alias("reported"), F.sum("now").alias("restated"))
            .withColumn("change", F.col("restated") - F.col("reported")))


def turnover(history: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Joiners, leavers and moves per designation from each month start to the next.

    Positions are compared at 07:00 UTC.  An employee's position opens one month and
    closes the one before; both meet in one aggregate on the history's own partitioning.
    """
    after = (last.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    held = positions_by_month(history, first, after)
    title = F.struct("designation")
    sides = F.explode(F.array(
        F.struct(F.col("month"), title.alias("opened"), F.lit(None).alias("closed")),
        F.struct(F.add_months("month", -1).alias("month"), F.lit(None).alias("opened"),
                 title.alias("closed"))))
    changes = (held.select("emp_id", sides.alias("s")).select("emp_id", "s.*")
               .filter(F.col("month").between(F.lit(first), F.lit(last)))
               .groupBy("emp_id", "month")
               .agg(F.max("opened").alias("opened"), F.max("closed").alias("closed")))
    opened, closed = F.col("opened").isNotNull(), F.col("closed").isNotNull()
    moved = opened & closed & ~F.col("opened.designation").eqNullSafe(F.col("closed.designation"))

    def side(held_then: F.Column, column: str, **counts: F.Column) -> F.Column:
        names = ("opening", "joiners", "leavers", "moved_in", "moved_out", "closing")
        return F.when(held_then, F.struct(
            F.col(f"{column}.designation").alias("designation"),
            *[counts.get(n, F.lit(False)).cast("int").alias(n) for n in names]))

    rows = F.explode(F.array_compact(F.array(
        side(opened, "opened", opening=F.lit(True), leavers=~closed, moved_out=moved),
        side(closed, "closed", closing=F.lit(True), joiners=~opened, moved_in=moved))))
    return (changes.select("month", rows.alias("r")).select("month", "r.*")
            .groupBy("month", "designation")
            .agg(*[F.sum(n).alias(n) for n in ("opening", "joiners", "leavers", "moved_in",
                                               "moved_out", "closing")]))


def heavy_leave(chargeable: DataFrame, calendar: DataFrame, pct: int = 8) -> DataFrame:
    """Employees whose chargeable days exceed ``pct`` % of the working days.

    The working-day count stays in the plan as a scalar subquery, and the
    threshold compares integers: ``100 * days > pct * working_days``.
    """
    working = calendar.agg(F.count(F.lit(1))).scalar()
    counts = chargeable.groupBy("emp_id").agg(F.count(F.lit(1)).alias("upcoming_leaves"))
    return counts.filter(F.col("upcoming_leaves") * 100 > working * F.lit(pct))


def quota_usage(chargeable: DataFrame, quotas: DataFrame, year: int) -> DataFrame:
    """Chargeable days taken against the year's quota, as a percentage.

    Employees without leave or without a quota for the year get no row; a
    zero quota gives a NULL percentage.
    """
    taken = chargeable.groupBy("emp_id").agg(F.count(F.lit(1)).alias("leave_count"))
    year_quota = quotas.filter(F.col("year") == year).select("emp_id", "leave_quota")
    return (taken.join(year_quota, "emp_id")
            .select("emp_id", "leave_count", "leave_quota",
                    F.try_divide(F.col("leave_count") * 100, F.col("leave_quota"))
                    .cast("double").alias("used_percent")))


def high_usage(usage: DataFrame, pct: int = 80, strict: bool = False) -> DataFrame:
    """Rows at (or, when ``strict``, above) ``pct`` % of a positive quota.

    Compared exactly as integers, so 80 % of 10 days is 8 days, not 7.999.
    """
    used, allowed = F.col("leave_count") * 100, F.col("leave_quota") * pct
    over = used > allowed if strict else used >= allowed
    return usage.filter((F.col("leave_quota") > 0) & over)


def new_alerts(high: DataFrame, ledger: DataFrame, year: int) -> DataFrame:
    """High users of ``year`` not yet in the alert ledger, with the message.

    Ledger rows of other years do not suppress an alert.
    """
    sent = ledger.filter(F.col("year") == year).select("emp_id")
    return (high.join(sent, "emp_id", "left_anti")
            .select(*USAGE_COLUMNS, F.lit(year).alias("year"),
                    alert_message(F.col("emp_id"), F.col("used_percent"), F.lit(year))
                    .alias("message")))


def report_instant(day: dt.date, time_of_day: dt.time = dt.time(7)) -> dt.datetime:
    """Reports run at 07:00 UTC of their day."""
    return as_utc(dt.datetime.combine(day, time_of_day))


def leave_balance(chargeable: DataFrame, quotas: DataFrame, year: int) -> DataFrame:
    """Quota, chargeable days taken and days remaining per employee for ``year``.

    Every employee with a quota for the year gets a row (``taken`` 0 without
    leave); ``remaining`` goes negative when leave exceeds the quota.
    """
    taken = chargeable.groupBy("emp_id").agg(F.count(F.lit(1)).alias("taken"))
    return (quotas.filter(F.col("year") == year).select("emp_id", "year", "leave_quota")
            .join(taken, "emp_id", "left")
            .select("emp_id", "year", "leave_quota",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
                    (F.col("leave_quota") - F.coalesce("taken", F.lit(0))).cast("long")
                    .alias("remaining")))


def _held(history: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(emp_id, designation, begin, end): the days in ``[first, last]`` of each position."""
    until = F.coalesce(F.date_sub("end_date", 1), F.lit(last))
    return history.select(
        "emp_id", "designation", F.greatest("start_date", F.lit(first)).alias("begin"),
        F.least(until, F.lit(last)).alias("end")).filter("begin <= end")


def _in_post(taken: DataFrame, history: DataFrame) -> DataFrame:
    """Leave days with the position that the employee held on them; others are left out."""
    return taken.join(history, "emp_id").filter(
        "start_date <= date AND (end_date IS NULL OR date < end_date)")


def heavy_leave_in_post(history: DataFrame, taken: DataFrame, numbers: DataFrame,
                        first: dt.date, last: dt.date, pct: int = 8) -> DataFrame:
    """Employees whose leave exceeds ``pct`` % of the working days that they themselves work.

    Only days in ``[first, last]`` on which the employee holds a position count, so who
    joins or leaves within the range is measured against a smaller number of days.
    ``taken`` is chargeable leave and ``numbers`` the working-day numbers of the range.
    """
    held = (calendar.working_days_between(_held(history, first, last), numbers, "begin", "end")
            .groupBy("emp_id").agg(F.sum("working_days").alias("working_days")))
    leave = _in_post(taken, history).groupBy("emp_id").agg(F.count("*").alias("leave_days"))
    return (held.join(leave, "emp_id").select("emp_id", "working_days", "leave_days")
            .filter(F.col("leave_days") * 100 > F.col("working_days") * pct))


def absence_rate(history: DataFrame, taken: DataFrame, numbers: DataFrame,
                 first: dt.date, last: dt.date) -> DataFrame:
    """Leave taken against working days in post, per month in ``[first, last]`` and designation.

    ``taken`` is chargeable leave (emp_id, date) and ``numbers`` the working-day numbers of
    the range.  Who moves within a month counts on each side for the days held.
    """
    month = F.explode(F.sequence(F.trunc("begin", "month"), F.trunc("end", "month"),
                                 F.expr("INTERVAL 1 MONTH")))
    # Most periods cover whole months, so few different ranges are left to look up.
    held = (_held(history, first, last).select("designation", "begin", "end", month.alias("month"))
            .groupBy("designation", "month", F.greatest("begin", "month").alias("begin"),
                     F.least("end", F.last_day("month")).alias("end"))
            .agg(F.count("*").alias("employees")))
    days = calendar.working_days_between(held, numbers, "begin", "end").select(
        "month", "designation", (F.col("employees") * F.col("working_days")).alias("employee_days"),
        F.lit(0).alias("leave_days"))
    leave = (_in_post(taken, history)
             .select(F.trunc("date", "month").alias("month"), "designation",
                     F.lit(0).alias("employee_days"), F.lit(1).alias("leave_days")))
    return (days.unionByName(leave).groupBy("month", "designation")
            .agg(F.sum("employee_days").alias("employee_days"), F.sum("leave_days").alias("leave_days"))
            .filter("employee_days > 0")
            .withColumn("absence_percent", 100 * F.col("leave_days") / F.col("employee_days")))
