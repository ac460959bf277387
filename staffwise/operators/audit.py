"""What doesn't fit: faulty feed lines, ids that other feeds don't know, messages sent twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffwise.functions.dates import parse_ymd
from staffwise.functions.ids import parse_id
from staffwise.operators import employees, leave, quotas
from staffwise.operators.history import ACTIVE


def _faults(feed: str, lines: DataFrame, good: dict[str, Column]) -> DataFrame:
    """A row for each field of each line that fails its check; an unknown result fails too."""
    found = [F.when(~F.coalesce(check, F.lit(False)),
                    F.struct(F.lit(field).alias("field"), F.col(field).cast("string").alias("value")))
             for field, check in good.items()]
    emp_id = F.col("emp_id").cast("string") if "emp_id" in lines.columns else F.lit(None).cast("string")
    return lines.select(F.lit(feed).alias("feed"), "source_file", emp_id.alias("emp_id"),
                        F.inline(F.array_compact(F.array(*found))))


def _strangers(feed: str, lines: DataFrame, active: DataFrame) -> DataFrame:
    """A row for each line of someone without an open position.

    Lines are counted per drop and employee first, so a busy one brings few rows to the join.
    """
    counts = (lines.groupBy("source_file", "emp_id").agg(F.count("*").cast("int").alias("n"))
              .join(active.select("emp_id"), "emp_id", "left_anti"))
    emp_id = F.col("emp_id").cast("string")
    return counts.select(F.lit(feed).alias("feed"), "source_file", emp_id.alias("emp_id"),
                         F.lit("emp_id").alias("field"), emp_id.alias("value"),
                         F.explode(F.sequence(F.lit(1), "n")).alias("_line")).drop("_line")


def rejected_lines(feeds: dict[str, DataFrame], active: DataFrame) -> DataFrame:
    """(feed, source_file, emp_id, field, value): each field that keeps a line out of the tables.

    ``feeds`` holds the lines of the five feeds.  A line with several faults has several
    rows, and repeated lines have rows each time.
    """
    staff, times, days, allowed, free = (feeds[name] for name in (
        "employee_feed", "timeframe_feed", "leave_feed", "quota_feed", "holiday_feed"))
    known = parse_id("emp_id").isNotNull()
    parts = [
        _faults("employee_feed", staff, {
            "emp_id": known, "name": F.col("name").isNotNull(),
            "age": (F.col("age") > employees.MIN_AGE) & (F.col("age") < employees.MAX_AGE)}),
        _faults("timeframe_feed", times, {"emp_id": known, "start_date": F.col("start_date").isNotNull()}),
        _faults("leave_feed", days, {
            "date": parse_ymd("date").isNotNull(),
            "status": F.col("status").isin(leave.ACTIVE, leave.CANCELLED)}),
        _faults("quota_feed", allowed, {
            "leave_quota": F.col("leave_quota") >= 0,
            "year": F.col("year").between(quotas.FIRST_YEAR, quotas.LAST_YEAR)}),
        _faults("holiday_feed", free, {c: F.col(c).isNotNull() for c in ("reason", "date")}),
        _strangers("leave_feed", days, active), _strangers("quota_feed", allowed, active)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def reconciliation(staff: DataFrame, history: DataFrame, quota_lines: DataFrame,
                   leave_lines: DataFrame, messages: DataFrame, year: int) -> DataFrame:
    """Ids that the employee table or the job history lacks, or that have no quota for ``year``.

    Each source adds its mark to an id and one aggregate joins them all, so no source needs
    to be matched with another.  ``messages`` has a sender and a receiver; one to itself
    counts once.
    """
    has_quota = (F.col("leave_quota") >= 0) & (F.col("year") == year)
    people = F.explode(F.array_distinct(F.array("sender", "receiver")))
    yes, one = F.lit(True), F.lit(1)
    parts = [staff.select("emp_id", yes.alias("in_employees")),
             history.select("emp_id", yes.alias("in_history"), (F.col("status") == ACTIVE).alias("active")),
             quota_lines.select("emp_id", has_quota.alias("has_quota")),
             leave_lines.select("emp_id", one.alias("leave_lines")),
             messages.select(people.alias("emp_id"), one.alias("messages"))]
    marks = parts[0]
    for part in parts[1:]:
        marks = marks.unionByName(part, allowMissingColumns=True)
    flags, counts = ("in_employees", "in_history", "active", "has_quota"), ("leave_lines", "messages")
    return (marks.filter("emp_id IS NOT NULL").groupBy("emp_id")
            .agg(*[F.coalesce(F.bool_or(c), F.lit(False)).alias(c) for c in flags],
                 *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
            .withColumn("has_quota", F.expr("has_quota AND active"))
            .filter("NOT in_employees OR NOT in_history OR active AND NOT has_quota"))


def retries(messages: DataFrame, seconds: int = 1) -> DataFrame:
    """Messages that repeat the one before within ``seconds``, with the first of their row.

    Messages are alike if topic, sender, receiver and text are equal.  Only a digest of the
    text is shuffled and sorted.
    """
    alike = Window.partitionBy("topic", "sender", "receiver", "_text").orderBy(
        "timestamp", "partition", "offset")
    micros = F.unix_micros("timestamp")
    gap = micros - F.lag(micros).over(alike)
    first = F.when(~F.col("again"), F.struct("partition", "offset"))
    return (messages.withColumn("_text", F.unhex(F.sha2("message", 256))).drop("message")
            .withColumn("again", F.coalesce(gap <= seconds * 1_000_000, F.lit(False)))
            .withColumn("first", F.last(first, ignorenulls=True).over(alike))
            .filter("again")
            .select("topic", "partition", "offset", F.col("first.partition").alias("original_partition"),
                    F.col("first.offset").alias("original_offset"), "sender", "receiver",
                    "timestamp", "flag"))
