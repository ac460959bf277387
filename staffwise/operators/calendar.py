"""Working calendar and chargeable leave."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.functions.dates import weekday


def working_days(spark: SparkSession, holidays: DataFrame,
                 start: dt.date, end: dt.date) -> DataFrame:
    """Monday-to-Friday dates in ``[start, end]`` that are not holidays.

    A holiday on a weekend removes nothing further; a reversed range is empty.
    """
    if start > end:
        return spark.createDataFrame([], "date date")
    days = (spark.range(1)
            .select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
            .filter(weekday("date")))
    in_range = holidays.filter(F.col("date").between(F.lit(start), F.lit(end))).select("date")
    return days.join(in_range, "date", "left_anti")


def chargeable_leave(spark: SparkSession, state: DataFrame, holidays: DataFrame,
                     start: dt.date, end: dt.date) -> DataFrame:
    """(emp_id, date) of ACTIVE leave on working days in ``[start, end]``.

    The leave state has one row per employee-day, so each day appears once.
    The working calendar has a row per day of the range, so Spark broadcasts it by its
    size and the leave side is not shuffled for this step.
    """
    calendar = working_days(spark, holidays, start, end)
    return (state.filter((F.col("status") == "ACTIVE")
                         & F.col("date").between(F.lit(start), F.lit(end)))
            .join(calendar, "date", "left_semi")
            .select("emp_id", "date"))


def working_day_numbers(spark: SparkSession, holidays: DataFrame,
                        start: dt.date, end: dt.date) -> DataFrame:
    """(date, number): how many working days lie between ``start`` and each date up to ``end``.

    The day before ``start`` has 0.  The working days of any range are then the difference
    of two numbers, see ``working_days_between``.
    """
    day = dt.timedelta(days=1)
    found = working_days(spark, holidays, start, end).agg(
        F.concat(F.array(F.lit(start - day)), F.array_sort(F.collect_list("date"))).alias("days"))
    following = F.coalesce(F.get("days", F.col("number") + 1), F.lit(end + day))
    return (found.select("days", F.posexplode("days").alias("number", "day"))
            .select(F.explode(F.sequence("day", F.date_sub(following, 1))).alias("date"), "number"))


def working_days_between(ranges: DataFrame, numbers: DataFrame, first: str, last: str) -> DataFrame:
    """``ranges`` with ``working_days``, the number from date ``first`` to ``last`` inclusive.

    Both dates must lie in the range of ``numbers``, which has a row per day, so Spark
    broadcasts it by its size.
    """
    until = numbers.select(F.col("date").alias("_last"), F.col("number").alias("_until"))
    before = numbers.select(F.date_add("date", 1).alias("_first"), F.col("number").alias("_before"))
    return (ranges.join(until, F.col(last) == F.col("_last"))
            .join(before, F.col(first) == F.col("_first"))
            .withColumn("working_days", F.col("_until") - F.col("_before"))
            .drop("_last", "_until", "_first", "_before"))
