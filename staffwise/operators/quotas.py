"""Yearly leave quotas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUOTA_COLUMNS = ["emp_id", "year", "leave_quota"]
FIRST_YEAR, LAST_YEAR = 2000, 2100


def valid_lines(raw: DataFrame) -> DataFrame:
    """Quota lines with a quota of at least 0 for a year in 2000..2100."""
    return raw.filter((F.col("leave_quota") >= 0) & F.col("year").between(FIRST_YEAR, LAST_YEAR))


def merge_quotas(stored: DataFrame | None, raw: DataFrame,
                 active: DataFrame | None = None) -> DataFrame:
    """Largest valid quota per (emp_id, year), stored rows included.

    Incoming lines count when the quota is at least 0, the year lies in 2000..2100 and,
    if ``active`` is given, the employee is in it.  Taking the maximum means a revision cannot lower a
    quota and reloading a drop changes nothing.
    """
    incoming = (valid_lines(raw)
                .groupBy("emp_id", "year").agg(F.max("leave_quota").alias("leave_quota"))
                .select(QUOTA_COLUMNS))
    if active is not None:
        incoming = incoming.join(active.select("emp_id"), "emp_id", "left_semi")
    if stored is None:
        return incoming
    return (stored.select(QUOTA_COLUMNS).unionByName(incoming)
            .groupBy("emp_id", "year").agg(F.max("leave_quota").alias("leave_quota"))
            .select(QUOTA_COLUMNS))
