"""Builders of small feed tables for hand-worked cases.

Every name, id and date built here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

UTC = dt.timezone.utc
LANDED = dt.datetime(2024, 1, 2, 6, tzinfo=UTC)


def ts(y, m, d, h=0, mi=0, s=0):
    return dt.datetime(y, m, d, h, mi, s, tzinfo=UTC)


def epoch(y, m, d, h=0):
    return int(ts(y, m, d, h).timestamp())


def employee_feed(spark, rows):
    """rows: (name, age, emp_id text[, source_file, landed_at])."""
    full = [r if len(r) == 5 else (*r, "people_1.csv", LANDED) for r in rows]
    return spark.createDataFrame(
        full, "name string, age int, emp_id string, source_file string, landed_at timestamp")


def timeframe_feed(spark, rows):
    """rows: (emp_id text, designation, start epoch, end epoch, salary[, file, landed])."""
    full = [r if len(r) == 7 else (*r, "positions_1.csv", LANDED) for r in rows]
    return spark.createDataFrame(
        full, "emp_id string, designation string, start_date bigint, end_date bigint, "
              "salary int, source_file string, landed_at timestamp")


def leave_feed(spark, rows):
    """rows: (emp_id, date text, status[, file, landed])."""
    full = [r if len(r) == 5 else (*r, "absence_1.csv", LANDED) for r in rows]
    return spark.createDataFrame(
        full, "emp_id bigint, date string, status string, source_file string, "
              "landed_at timestamp")


def holidays(spark, rows):
    """rows: (reason, date)."""
    return spark.createDataFrame(
        [(*r, "holidays.csv", LANDED) for r in rows],
        "reason string, date date, source_file string, landed_at timestamp")


def flagged(spark, rows):
    """rows: (sender, timestamp) of flagged messages."""
    return spark.createDataFrame(rows, "sender bigint, timestamp timestamp")


def history(spark, rows):
    """rows: (emp_id, designation, start, end, salary, status)."""
    return spark.createDataFrame(
        rows, "emp_id bigint, designation string, start_date date, end_date date, "
              "salary int, status string")
