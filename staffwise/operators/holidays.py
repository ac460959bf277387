"""Company holiday calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def holiday_calendar(raw: DataFrame) -> DataFrame:
    """One row per date: the greatest reason in code-point order.

    Lines missing a reason or a date drop out.  Because the choice is a
    maximum, loading a calendar twice, resending it or loading drops in any
    order gives the same calendar.
    """
    return (raw.filter(F.col("reason").isNotNull() & F.col("date").isNotNull())
            .groupBy("date").agg(F.max("reason").alias("reason"))
            .select("date", "reason", F.year("date").alias("leave_year")))
