"""The ten-step salary ladder of the strike table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each live strike multiplies the salary by RATE, for at most STEPS strikes.
RATE = 0.9
STEPS = 10


def salary_ladder(actual_salary: Column, strikes: Column,
                  rate: float = RATE, steps: int = STEPS) -> list[Column]:
    """``strike1..strikeN``, ``current_salary`` and ``num_of_strikes``.

    ``strike_i`` is ``strike_(i-1) * rate`` (as doubles, one multiplication
    per step) when ``strikes >= i``, else NULL.  ``current_salary`` is the
    step reached, or the actual salary with no strikes, so a strike that
    cools down restores the previous step.
    """
    num = F.least(F.coalesce(strikes, F.lit(0)), F.lit(steps)).cast("int")
    base = actual_salary.cast("double")
    columns, previous, current = [], base, F.when(num == 0, base)
    for i in range(1, steps + 1):
        step = previous * F.lit(rate)
        columns.append(F.when(num >= i, step).alias(f"strike{i}"))
        current = current.when(num == i, step)
        previous = step
    columns.append(current.alias("current_salary"))
    columns.append(num.alias("num_of_strikes"))
    return columns
