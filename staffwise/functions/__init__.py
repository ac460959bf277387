"""Column expressions shared by the jobs; all run JVM-side under codegen."""

from staffwise.functions.dates import (
    covers_instant, day_start_ts, epoch_seconds_to_date, month_start_ts,
    parse_ymd, utc_date, weekday)
from staffwise.functions.ids import parse_id
from staffwise.functions.ladder import salary_ladder
from staffwise.functions.text import alert_message, contains_any_pattern

__all__ = [
    "alert_message", "contains_any_pattern", "covers_instant", "day_start_ts",
    "epoch_seconds_to_date", "month_start_ts", "parse_id", "parse_ymd",
    "salary_ladder", "utc_date", "weekday",
]
