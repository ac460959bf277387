"""Versioned tables, the alert ledger and failure recovery."""

import datetime as dt
import os
import shutil
import tempfile

import pytest

from staffwise.plans import alerts
from staffwise.sources import store
from tests.helpers import data_root


def test_publish_keeps_previous_version_on_empty_result(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="store-"), "t")
    assert store.read_version(spark, table) is None
    assert store.publish(spark, spark.range(3), table) == 1
    assert store.publish(spark, spark.range(5), table) == 2
    assert store.publish(spark, spark.range(0), table) is None
    assert store.read_version(spark, table).count() == 5
    assert store.read_version(spark, table, below=2).count() == 3
    assert store.versions(spark, table) == [1, 2]


def test_version_without_commit_marker_is_invisible(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="store-"), "t")
    store.publish(spark, spark.range(2), table)
    # An attempt that never committed: a folder without the commit marker.
    os.makedirs(os.path.join(table, "v=000000000007-0badc0de"))
    assert store.versions(spark, table) == [1]
    assert store.publish(spark, spark.range(4), table) == 8
    assert store.read_version(spark, table).count() == 4


def test_write_once_keeps_a_committed_folder(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="once-"), "part")
    assert store.write_once(spark.range(2), path)
    assert not store.write_once(spark.range(5), path)
    assert spark.read.parquet(path).count() == 2


def test_leftovers_of_a_stopped_write_do_not_count(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="once-"), "t")
    assert store.read_once(spark, table, "id bigint, day string", "day").count() == 0
    # A write that stopped halfway: files moved into place, but no commit marker.
    store.write_once(spark.range(3), f"{table}/day=a")
    (attempt,) = os.listdir(f"{table}/day=a")
    os.remove(f"{table}/day=a/{attempt}/_SUCCESS")
    assert store.read_once(spark, table, "id bigint, day string", "day").count() == 0
    assert store.write_once(spark.range(3), f"{table}/day=a")
    rows = store.read_once(spark, table, "id bigint, day string", "day").collect()
    assert sorted(map(tuple, rows)) == [(0, "a"), (1, "a"), (2, "a")]


def test_rerun_after_failure_sends_no_alert_twice(spark):
    root = data_root("sf0.01")
    work = tempfile.mkdtemp(prefix="alerts-")
    ledger, text = os.path.join(work, "ledger"), os.path.join(work, "alerts")
    days = alerts.RUN_DAYS
    for day in days[:3]:
        alerts.run_quota_alerts(spark, root, day, ledger, text)
    # A run that stopped after its ledger commit: its text folder is missing.
    alerts.run_quota_alerts(spark, root, days[3], ledger, text)
    failed_text = os.path.join(text, "year=2024", f"run_date={days[3].isoformat()}")
    for name in os.listdir(failed_text):
        shutil.rmtree(os.path.join(failed_text, name))
    for day in days[3:]:
        alerts.run_quota_alerts(spark, root, day, ledger, text)
    sent = alerts.read_ledger(spark, ledger)
    assert sent.count() == sent.select("emp_id", "year").distinct().count() > 0
    lines = spark.read.text(os.path.join(text, "year=2024"))
    assert lines.count() == sent.count()
    assert lines.distinct().count() == lines.count()


def test_missing_ledger_is_empty_but_unreadable_ledger_fails(spark):
    work = tempfile.mkdtemp(prefix="ledger-")
    assert alerts.read_ledger(spark, os.path.join(work, "none")).count() == 0
    broken = os.path.join(work, "broken", "run_date=2024-02-01", "try=1")
    os.makedirs(broken)
    # Made for the test: a committed attempt whose only file is damaged.
    for name, text in (("part-0.parquet", "not parquet"), ("_SUCCESS", "")):
        with open(os.path.join(broken, name), "w") as handle:
            handle.write(text)
    with pytest.raises(Exception):
        alerts.read_ledger(spark, os.path.join(work, "broken")).collect()


def test_alert_runs_only_see_earlier_drops_and_publish_usage(spark):
    root = data_root("sf0.01")
    work = tempfile.mkdtemp(prefix="alerts-")
    usage = os.path.join(work, "usage")
    first = alerts.run_quota_alerts(spark, root, dt.date(2024, 2, 1), os.path.join(work, "l"),
                                    os.path.join(work, "t"), usage_table=usage)
    assert first.filter("run_date <> DATE'2024-02-01'").count() == 0
    report = store.read_version(spark, usage)
    assert report.columns == ["emp_id", "leave_count", "leave_quota", "used_percent"]
    assert report.count() >= first.count()
