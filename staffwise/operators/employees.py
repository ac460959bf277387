"""Employee master: validation, one row per id, and merges of daily drops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.functions.ids import parse_id

EMPLOYEE_COLUMNS = ["emp_id", "name", "age"]
# Valid ages lie strictly between these bounds.
MIN_AGE, MAX_AGE = 0, 100


def valid_lines(raw: DataFrame) -> DataFrame:
    """Employee lines with a parseable id, a name and ``0 < age < 100``.

    Validation runs before any choice among duplicates, so an invalid line
    can never hide a valid one of the same id.
    """
    extra = [c for c in ("source_file", "landed_at") if c in raw.columns]
    return (raw.select(parse_id("emp_id").alias("emp_id"), "name", "age", *extra)
            .filter(F.col("emp_id").isNotNull() & F.col("name").isNotNull()
                    & (F.col("age") > MIN_AGE) & (F.col("age") < MAX_AGE)))


def _smallest_line() -> F.Column:
    # Names compare by code point (UTF-8 byte order), then ages.
    return F.min(F.struct("name", "age")).alias("_w")


def clean_employees(raw: DataFrame) -> DataFrame:
    """One row per id: the valid line with the smallest (name, age).

    A grouped ``min`` is a partial aggregate, so repeated ids collapse on the
    map side before the shuffle.
    """
    return (valid_lines(raw).groupBy("emp_id").agg(_smallest_line())
            .select("emp_id", "_w.name", "_w.age"))


def _winner_per_drop(raw: DataFrame) -> DataFrame:
    return (valid_lines(raw)
            .groupBy("emp_id", "landed_at", "source_file").agg(_smallest_line()))


def latest_drop_employees(raw: DataFrame) -> DataFrame:
    """Upsert semantics over drops applied in landing order.

    Each drop's winner per id replaces the stored row, so the result holds,
    per id, the winner of the latest drop that had a valid line for it.
    Drops landing at the same instant are ordered by file name.
    """
    return (_winner_per_drop(raw).groupBy("emp_id")
            .agg(F.max(F.struct("landed_at", "source_file", "_w")).alias("_d"))
            .select("emp_id", "_d._w.name", "_d._w.age"))


def earliest_drop_employees(raw: DataFrame) -> DataFrame:
    """Append-only semantics: an id keeps the winner of its first valid drop."""
    return (_winner_per_drop(raw).groupBy("emp_id")
            .agg(F.min(F.struct("landed_at", "source_file", "_w")).alias("_d"))
            .select("emp_id", "_d._w.name", "_d._w.age"))


def upsert_employees(stored: DataFrame, incoming: DataFrame,
                     mode: str = "upsert") -> DataFrame:
    """Merge a cleaned batch into the stored employees, keyed by ``emp_id``.

    ``upsert`` lets incoming rows replace stored rows of the same id;
    ``append`` keeps stored rows and adds only new ids.
    """
    if mode == "upsert":
        keep = stored.join(incoming.select("emp_id"), "emp_id", "left_anti")
        return keep.select(EMPLOYEE_COLUMNS).unionByName(incoming.select(EMPLOYEE_COLUMNS))
    if mode == "append":
        new = incoming.join(stored.select("emp_id"), "emp_id", "left_anti")
        return stored.select(EMPLOYEE_COLUMNS).unionByName(new.select(EMPLOYEE_COLUMNS))
    raise ValueError(f"unknown mode {mode!r}")
