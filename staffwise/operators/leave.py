"""Leave applications and cancellations.

Lines are kept in a raw log; each employee-day's status is derived from the
whole log by vote, never from an earlier state, so replaying a drop cannot
give old winners extra votes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.functions.dates import parse_ymd, utc_date

ACTIVE, CANCELLED = "ACTIVE", "CANCELLED"
LOG_COLUMNS = ["emp_id", "date_text", "date", "status", "ingest_date",
               "ingest_timestamp", "source_file"]


def leave_lines(raw: DataFrame) -> DataFrame:
    """Leave lines with parsed date and ingest stamps, before any employee gate.

    Repeated lines stay (each one votes).  ``date`` is NULL when the text is
    not a real ``yyyy-M-d`` date; ``ingest_date`` is the UTC day of arrival.
    """
    return raw.filter(F.col("emp_id").isNotNull()).select(
        "emp_id", F.col("date").alias("date_text"), parse_ymd("date").alias("date"), "status",
        utc_date("landed_at").alias("ingest_date"),
        F.col("landed_at").alias("ingest_timestamp"), "source_file")


def leave_log(raw: DataFrame, active: DataFrame) -> DataFrame:
    """Every leave line of an active employee, with parsed date and ingest stamps."""
    return leave_lines(raw).join(active.select("emp_id"), "emp_id", "left_semi")


def counted_votes(log: DataFrame, keys: list[str]) -> DataFrame:
    """ACTIVE and CANCELLED votes per ``keys``, each with its latest arrival.

    Only real dates and the exact statuses ACTIVE and CANCELLED vote.  One grouped
    aggregate: counts combine on the map side, so a busy employee-day does not skew the
    shuffle.
    """
    is_active = F.col("status") == ACTIVE
    is_cancelled = F.col("status") == CANCELLED
    return (log.filter(F.col("date").isNotNull() & (is_active | is_cancelled))
            .groupBy(*keys)
            .agg(F.count_if(is_active).alias("active_votes"),
                 F.count_if(is_cancelled).alias("cancelled_votes"),
                 F.max(F.when(is_active, F.col("ingest_timestamp"))).alias("active_at"),
                 F.max(F.when(is_cancelled, F.col("ingest_timestamp"))).alias("cancelled_at")))


def decided(votes: DataFrame) -> DataFrame:
    """The winning status of each day's ``counted_votes``.

    A tie goes to CANCELLED.  ``ingest_timestamp`` is the latest arrival among lines with
    the winning status.
    """
    cancelled = F.col("cancelled_votes") >= F.col("active_votes")
    return votes.select(
        "emp_id", "date", "active_votes", "cancelled_votes",
        F.when(cancelled, F.lit(CANCELLED)).otherwise(F.lit(ACTIVE)).alias("status"),
        F.when(cancelled, F.col("cancelled_at")).otherwise(F.col("active_at"))
        .alias("ingest_timestamp"))


def leave_votes(log: DataFrame) -> DataFrame:
    """Per (emp_id, date): ACTIVE and CANCELLED votes and the winning status."""
    return decided(counted_votes(log, ["emp_id", "date"]))


def drop_votes(log: DataFrame) -> DataFrame:
    """The votes that each drop holds for a day.

    Stored like this, a drop's votes can be taken back when it is sent again.
    """
    return counted_votes(log, ["emp_id", "date", "source_file"])


def state_of_votes(votes: DataFrame) -> DataFrame:
    """The resolved status of each employee-day, from the votes of all drops."""
    total = votes.groupBy("emp_id", "date").agg(
        *[F.sum(c).alias(c) for c in ("active_votes", "cancelled_votes")],
        *[F.max(c).alias(c) for c in ("active_at", "cancelled_at")])
    return decided(total).select("emp_id", "date", "status", "ingest_timestamp")


def leave_state(log: DataFrame) -> DataFrame:
    """The resolved status of each employee-day."""
    return leave_votes(log).select("emp_id", "date", "status", "ingest_timestamp")


def active_leave_votes(raw: DataFrame, active: DataFrame) -> DataFrame:
    """``leave_votes`` of active employees, voting before the employee gate.

    The gate is per employee, so votes are counted over all lines first (a
    partial aggregate, combined on the map side) and only the per-day results
    meet the active-employee join: a busy employee's lines never travel as
    one group through the join.
    """
    return leave_votes(leave_lines(raw)).join(active.select("emp_id"), "emp_id", "left_semi")
