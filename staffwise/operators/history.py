"""Effective-dated job history.

Timeframe lines become dated periods (``dedupe_periods``), periods are chained
per employee into a history where each period ends where the next begins
(``chain_history``), and increments merge into a stored history so that the
result equals a full rebuild (``merge_history``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffwise.functions.dates import covers_instant, epoch_seconds_to_date, utc_date
from staffwise.functions.ids import parse_id

PERIOD_COLUMNS = ["emp_id", "designation", "start_date", "end_date", "salary"]
HISTORY_COLUMNS = ["emp_id", "designation", "start_date", "end_date", "salary", "status"]
ACTIVE, INACTIVE = "ACTIVE", "INACTIVE"


def period_lines(raw: DataFrame) -> DataFrame:
    """Timeframe lines as dated periods; bad ids and missing starts drop out.

    Epoch seconds become UTC dates by truncation.  The drop's own columns stay if they are there.
    """
    extra = [c for c in ("source_file", "landed_at") if c in raw.columns]
    return (raw.select(parse_id("emp_id").alias("emp_id"), "designation",
                       epoch_seconds_to_date("start_date").alias("start_date"),
                       epoch_seconds_to_date("end_date").alias("end_date"),
                       "salary", *extra)
            .filter(F.col("emp_id").isNotNull() & F.col("start_date").isNotNull()))


def _best_salary_then_title() -> list[F.Column]:
    # Highest salary first (NULL lowest), then designation ascending (NULL last).
    return [F.col("salary").isNull(), -F.col("salary").cast("long"),
            F.col("designation").isNull(), F.col("designation")]


def _best_of_one_start() -> list[F.Column]:
    # An open end first, then the latest end, then by salary and title.
    return [F.col("end_date").isNotNull(), -F.unix_date("end_date"), *_best_salary_then_title()]


def _pick(keys: list[str], order: list[F.Column], frame: DataFrame) -> DataFrame:
    """Per key, the row that sorts first by ``order``, as one grouped ``min``."""
    rank = F.struct(*[c.alias(f"_k{i}") for i, c in enumerate(order)],
                    *[F.col(c) for c in frame.columns if c not in keys])
    rest = [c for c in frame.columns if c not in keys]
    return (frame.groupBy(*keys).agg(F.min(rank).alias("_p"))
            .select(*keys, *[F.col(f"_p.{c}").alias(c) for c in rest]))


def dedupe_periods(lines: DataFrame) -> DataFrame:
    """One period per (emp_id, start_date, end_date), NULL ends alike.

    The highest salary wins, then the first designation; identical lines
    count once.  These unchained periods are what a history is rebuilt from.
    """
    periods = lines.select(PERIOD_COLUMNS)
    return (_pick(["emp_id", "start_date", "end_date"], _best_salary_then_title(), periods)
            .select(PERIOD_COLUMNS))


def chain_history(periods: DataFrame) -> DataFrame:
    """Chain periods per employee into a contiguous history.

    Per (emp_id, start_date) one period survives: an open end first, then the
    latest end, the highest salary and the first designation.  In start order
    each period then ends where the next starts; the last keeps its own end.
    Zero-length periods are dropped and the open period is ACTIVE.

    The per-start choice is a partial aggregate, so repeated lines collapse
    before the shuffle; after it an employee has at most one row per start
    date, which bounds the ``lead`` window's group by the dates spanned, not
    by the number of lines.
    """
    one_per_start = _pick(["emp_id", "start_date"], _best_of_one_start(), periods.select(PERIOD_COLUMNS))
    following = Window.partitionBy("emp_id").orderBy("start_date")
    chained = one_per_start.withColumn(
        "end_date", F.coalesce(F.lead("start_date").over(following), F.col("end_date")))
    return (chained
            .filter(F.col("end_date").isNull() | (F.col("end_date") != F.col("start_date")))
            .withColumn("status", F.when(F.col("end_date").isNull(), F.lit(ACTIVE))
                        .otherwise(F.lit(INACTIVE)))
            .select(HISTORY_COLUMNS))


def merge_history(stored_history: DataFrame, stored_periods: DataFrame,
                  new_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge an increment of timeframe lines into a stored history.

    Only employees named by the increment are rebuilt, from their stored
    unchained periods plus the new ones, so later starts close open periods
    and backdated periods slot in between.  Returns the new history and the
    new unchained periods to store for the next increment.
    """
    new_periods = dedupe_periods(period_lines(new_lines))
    touched = new_periods.select("emp_id").distinct()
    touched_periods = dedupe_periods(
        stored_periods.join(touched, "emp_id", "left_semi").select(PERIOD_COLUMNS)
        .unionByName(new_periods.select(PERIOD_COLUMNS)))
    history = (stored_history.join(touched, "emp_id", "left_anti").select(HISTORY_COLUMNS)
               .unionByName(chain_history(touched_periods)))
    periods = (stored_periods.join(touched, "emp_id", "left_anti").select(PERIOD_COLUMNS)
               .unionByName(touched_periods.select(PERIOD_COLUMNS)))
    return history, periods


def load_changes(lines: DataFrame) -> DataFrame:
    """(loaded_at, emp_id, start_date, change, old and new values) of each history row that a
    load added, removed or changed.

    ``lines`` are period lines; those with equal ``landed_at`` are one load.  An employee's
    history depends on the own lines only, so each is followed through the own loads, all
    employees at once: per load one row for each start date known by then.  Their number is
    bounded by the dates spanned, not by the lines.
    """
    rest = ["end_date", "salary", "designation"]
    rank = F.struct(*[c.alias(f"_k{i}") for i, c in enumerate(_best_of_one_start())],
                    *[F.col(c).alias(f"_{c}") for c in rest])
    best = (lines.filter("landed_at IS NOT NULL").groupBy("emp_id", "start_date", "landed_at")
            .agg(F.min(rank).alias("row")))
    loads = best.groupBy("emp_id").agg(F.collect_set("landed_at").alias("loads"))
    later = F.explode(F.filter("loads", lambda at: at >= F.col("landed_at")))
    following = Window.partitionBy("emp_id", "loaded_at").orderBy("start_date")
    end = F.coalesce(F.lead("start_date").over(following), F.col("row._end_date"))
    known = (best.join(loads, "emp_id").withColumn("loaded_at", later)
             .groupBy("emp_id", "loaded_at", "start_date").agg(F.min("row").alias("row"))
             .withColumn("end", end))
    # A period without length is no row of the history.
    row = F.when(F.col("end").isNull() | (F.col("end") != F.col("start_date")), F.struct(
        F.col("row._designation").alias("designation"), F.col("end").alias("end_date"),
        F.col("row._salary").alias("salary")))
    loaded = Window.partitionBy("emp_id", "start_date").orderBy("loaded_at")
    compared = (known.withColumn("new", row).withColumn("old", F.lag("new").over(loaded))
                .filter("NOT old <=> new"))
    return compared.select(
        "loaded_at", "emp_id", "start_date",
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
        .otherwise("changed").alias("change"),
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in ("designation", "end_date", "salary")
          for side in ("old", "new")])


def active_ids(history: DataFrame) -> DataFrame:
    """Employees holding an open (ACTIVE) period, past or future start."""
    return history.filter(F.col("status") == ACTIVE).select("emp_id").distinct()


def positions_at(history: DataFrame, instant: dt.datetime) -> DataFrame:
    """The history row in force at ``instant`` for each employee.

    Periods are contiguous, so at a time of day after midnight at most one row
    per employee covers the instant.
    """
    return history.filter(covers_instant("start_date", "end_date", instant))


def positions_as_known(lines: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(month, emp_id, designation) at 07:00 UTC of each month start, by what was known then.

    ``lines`` are period lines with ``landed_at``; each counts from the first month start
    after it landed.  A chained period lasts until the next start, so the position at a
    month start is the latest period begun by then, if a later one is known or its own
    end lies ahead.  That takes one aggregate, not one history per month.
    """
    landed = utc_date(F.col("landed_at") - F.expr("INTERVAL 7 HOURS"))
    known = F.greatest(F.add_months(F.trunc(landed, "month"), 1), F.lit(first))
    months = F.when(known <= F.lit(last),
                    F.sequence(known, F.lit(last), F.expr("INTERVAL 1 MONTH")))
    rank = F.struct(-F.unix_date("start_date"), *_best_of_one_start(),
                    F.col("end_date").alias("end"), F.col("designation").alias("title"))
    month = F.col("month")
    return (lines.filter("landed_at IS NOT NULL").withColumn("month", F.explode(months))
            .groupBy("emp_id", "month")
            .agg(F.min(F.when(F.col("start_date") <= month, rank)).alias("p"),
                 F.max("start_date").alias("newest"))
            .filter(F.col("p").isNotNull() & ((F.col("newest") > month)
                    | F.col("p.end").isNull() | (F.col("p.end") > month)))
            .select("month", "emp_id", F.col("p.title").alias("designation")))


def apply_terminations(history: DataFrame, terminations: DataFrame) -> DataFrame:
    """Close the open period of employees with a termination time.

    ``terminations`` has ``emp_id`` and ``terminated_at``.  The ACTIVE row
    ends on the UTC date of ``terminated_at`` (never before its own start)
    and becomes INACTIVE; every other row is unchanged.
    """
    ends = (terminations.filter(F.col("terminated_at").isNotNull())
            .select("emp_id", utc_date("terminated_at").alias("_term_date")))
    joined = history.join(ends, "emp_id", "left")
    closing = (F.col("status") == ACTIVE) & F.col("_term_date").isNotNull()
    return joined.select(
        "emp_id", "designation", "start_date",
        F.when(closing, F.greatest("_term_date", "start_date"))
        .otherwise(F.col("end_date")).alias("end_date"),
        "salary",
        F.when(closing, F.lit(INACTIVE)).otherwise(F.col("status")).alias("status"))
