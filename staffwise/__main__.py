"""Run one job from the command line.

    python -m staffwise reporting.headcount_report /data/hr /data/out/headcount
    python -m staffwise ingest /data/landing /data/feeds
    python -m staffwise refresh /data/feeds /data/warehouse --at 2024-07-01T07:00
    python -m staffwise strikes /data/feeds /data/warehouse --at 2024-07-01T07:00
    python -m staffwise alerts /data/feeds /data/warehouse --at 2024-07-01T07:00

``<plans module>.<function>`` computes a result from the feeds and writes it as Parquet to
a new folder (an existing folder is refused, never replaced).  The other four are the
scheduled jobs: ``ingest`` takes in dropped CSV files, ``refresh`` loads them into the
warehouse and renews the reports, ``strikes`` prices strikes from the topic records in
the feeds folder, and ``alerts`` sends the monthly quota alerts.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib

from pyspark.sql import SparkSession

from staffwise.plans import alerts, loaders
from staffwise.plans.context import HrData
from staffwise.session import build_session
from staffwise.sources import drops
from staffwise.sources.feeds import FEEDS


def _alerts(spark: SparkSession, root: str, out: str, at: dt.datetime) -> None:
    out = out.rstrip("/")
    alerts.run_quota_alerts(spark, root, at.date(), f"{out}/alert_ledger", f"{out}/alerts",
                            data=loaders.WarehouseData(spark, out, root))


SCHEDULED = {
    "ingest": lambda spark, root, out, at: drops.ingest(spark, root, out, FEEDS),
    "refresh": loaders.refresh,
    "strikes": lambda spark, root, out, at: loaders.refresh_strikes(
        spark, out, HrData(spark, root).flagged, at),
    "alerts": _alerts,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m staffwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", help=f"{', '.join(SCHEDULED)}, or a plans module and function, "
                                    "e.g. reporting.headcount_report")
    parser.add_argument("root", help="folder holding one <table>.parquet per feed, or the drops")
    parser.add_argument("out", help="new folder for the result, or the folder the job keeps")
    parser.add_argument("--at", type=dt.datetime.fromisoformat, default=None,
                        help="run time of a scheduled job in UTC; now if unset")
    parser.add_argument("--master", default=None, help="Spark master; the cluster default if unset")
    args = parser.parse_args(argv)
    if args.job in SCHEDULED:
        at = (args.at or dt.datetime.now(dt.timezone.utc)).replace(tzinfo=dt.timezone.utc)
        spark = build_session(args.master, f"staffwise-{args.job}")
        SCHEDULED[args.job](spark, args.root, args.out, at)
        return
    module_name, _, function_name = args.job.rpartition(".")
    if not module_name:
        parser.error("job must be <module>.<function> or a scheduled job")
    job = getattr(importlib.import_module(f"staffwise.plans.{module_name}"), function_name, None)
    if job is None or not callable(job):
        parser.error(f"no job {args.job}")
    spark = build_session(args.master, f"staffwise-{function_name}")
    job(spark, args.root).write.parquet(args.out)


if __name__ == "__main__":
    main()
