"""staffwise: workforce data jobs on Apache Spark.

The package loads HR feeds (employees, effective-dated job periods, leave,
leave quotas, holidays), keeps an effective-dated job history, reports
headcount, heavy upcoming leave and quota use with non-repeating alerts, and
turns messages that contain reserved words into strikes, salary cuts and
deactivations.  Every job is a DataFrame plan: Catalyst and AQE choose the
physical strategy, and no batch job runs Python per row.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
