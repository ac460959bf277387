"""The daily load over a warehouse, and CSV drop intake."""

import datetime as dt
import os
import tempfile
import time

from pyspark.sql import functions as F

from staffwise.operators import employees, reports
from staffwise.plans import loaders
from staffwise.plans.context import HrData
from staffwise.plans.reporting import usage_as_of
from staffwise.sources import drops, store
from tests.helpers import data_root, spark_rows

UTC = dt.timezone.utc


def test_daily_runs_equal_a_full_load_at_the_last_run(spark):
    root = data_root("sf0.001")
    folder = tempfile.mkdtemp(prefix="warehouse-")
    runs = [dt.datetime(2024, 5, 1, 7, tzinfo=UTC), dt.datetime(2024, 6, 15, 7, tzinfo=UTC),
            dt.datetime(2024, 7, 1, 7, tzinfo=UTC)]
    for run_at in runs:
        loaders.refresh(spark, root, folder, run_at)
    wh = loaders.Warehouse(spark, folder)
    full = HrData(spark, root, cutoff=runs[-1])
    assert spark_rows(wh.latest("history")) == spark_rows(full.history)
    assert spark_rows(wh.latest("employees")) == spark_rows(full.employees)
    assert spark_rows(wh.latest("holidays")) == spark_rows(full.holidays)
    assert spark_rows(wh.latest("reports/headcount")) == spark_rows(
        reports.headcount(full.history, runs[-1]))
    data = loaders.WarehouseData(spark, folder, root)

    def same_as_full_build():
        assert spark_rows(data.leave_state) == spark_rows(full.leave_state)
        assert spark_rows(data.quotas) == spark_rows(full.quotas)
        assert spark_rows(usage_as_of(data, runs[-1].date())) == spark_rows(
            usage_as_of(full, runs[-1].date()))

    same_as_full_build()
    lines = wh.leave_log().count()
    # A rerun with nothing new and replays under a new or an old run time change nothing.
    loaders.refresh(spark, root, folder, runs[-1])
    drop = wh.manifest().filter("feed = 'leave_feed'").orderBy("landed_at").first().source_file
    for run_at in (runs[-1], runs[0]):
        loaders.refresh(spark, root, folder, run_at, replay=(drop,))
        same_as_full_build()
        assert wh.leave_log().count() == lines


def test_a_drop_that_arrives_with_an_old_date_is_loaded(spark):
    root, late = data_root("sf0.001"), tempfile.mkdtemp(prefix="feeds-")
    run_at = dt.datetime(2024, 7, 1, 7, tzinfo=UTC)
    folder = tempfile.mkdtemp(prefix="warehouse-")
    feed = spark.read.parquet(f"{root}/employee_feed.parquet").filter(F.col("landed_at") < F.lit(run_at))
    held = feed.groupBy("source_file").agg(F.max("landed_at").alias("at")).filter(
        F.col("at") < F.lit(run_at - dt.timedelta(days=60))).orderBy(F.desc("at")).first().source_file
    table = f"{late}/employee_feed.parquet"
    feed.filter(F.col("source_file") != held).write.parquet(table)
    loaders.refresh(spark, late, folder, run_at)
    feed.filter(F.col("source_file") == held).write.mode("append").parquet(table)
    loaders.refresh(spark, late, folder, run_at)
    wh = loaders.Warehouse(spark, folder)
    assert wh.manifest().filter(F.col("source_file") == held).count() == 1
    assert {r.emp_id for r in wh.latest("employees").collect()} == {
        r.emp_id for r in employees.latest_drop_employees(feed).collect()}


def _write_drop(folder, name, lines, mtime):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as handle:
        handle.write("\n".join(lines) + "\n")
    os.utime(path, (mtime, mtime))
    return path


def test_csv_drops_are_consumed_once_and_archived(spark):
    work = tempfile.mkdtemp(prefix="intake-")
    landing, store_dir = os.path.join(work, "landing"), os.path.join(work, "store")
    people = os.path.join(landing, "employee_feed", "people")
    # Made-up drop files; the header names differ on purpose (columns bind by
    # position) and one age is malformed.
    first = _write_drop(people, "people_1.csv",
                        ["full_name,years,id", "Ann,30,1", "Bob,abc,2", "Ann,30,1"],
                        time.time() - 7200)
    drops.ingest(spark, landing, store_dir, ("employee_feed",))
    _write_drop(people, "people_2.csv", ["name,age,emp_id", "Cy,41,3"], time.time() - 60 * 86400)
    _write_drop(people, "people_3.csv", ["name,age,emp_id"], time.time() - 1800)
    drops.ingest(spark, landing, store_dir, ("employee_feed",))
    drops.ingest(spark, landing, store_dir, ("employee_feed",))
    raw = spark.read.parquet(os.path.join(store_dir, "employee_feed.parquet"))
    assert sorted((r.name, r.age, r.emp_id) for r in raw.collect()) == [
        ("Ann", 30, "1"), ("Ann", 30, "1"), ("Bob", None, "2"), ("Cy", 41, "3")]
    manifest = {r.source_file: r.lines for r in
                drops.manifest(spark, store_dir, ("employee_feed",)).collect()}
    assert manifest == {"employee_feed/people/people_1.csv": 3,
                        "employee_feed/people/people_2.csv": 1}
    assert not os.path.exists(first) and not os.listdir(people)


def test_report_publish_keeps_old_report_when_empty(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="report-"), "headcount")
    store.publish(spark, spark.createDataFrame([("A", 3)], "designation string, n bigint"), table)
    store.publish(spark, spark.createDataFrame([], "designation string, n bigint"), table)
    assert [tuple(r) for r in store.read_version(spark, table).collect()] == [("A", 3)]


def test_terminations_survive_later_history_loads(spark):
    root = data_root("sf0.01")
    folder = tempfile.mkdtemp(prefix="warehouse-")
    first, second = (dt.datetime(2024, 6, 30, 7, tzinfo=UTC),
                     dt.datetime(2024, 7, 1, 7, tzinfo=UTC))
    loaders.refresh(spark, root, folder, first)
    wh = loaders.Warehouse(spark, folder)

    def open_rows():
        hist = wh.history()
        return {r.emp_id for r in hist.filter("status = 'ACTIVE'").collect()}

    before = open_rows()
    loaders.refresh_strikes(spark, folder, HrData(spark, root).flagged, second)
    # Enrolment: every employee open when the job ran has a strike-table row.
    assert {r.sender for r in wh.latest("strikes").collect()} == before
    struck = wh.latest("strikes").filter("terminated_at IS NOT NULL").select("sender")
    closed = {r.sender for r in struck.collect()}
    assert closed and not closed & open_rows()
    # Later strike runs under either policy and a replay of everyone's periods keep them.
    messages = HrData(spark, root).flagged
    loaders.refresh_strikes(spark, folder, messages, second + dt.timedelta(days=40))
    loaders.refresh_strikes(spark, folder, messages, second, policy="cooldown")
    replay = tuple(r.source_file for r in wh.manifest().filter("feed = 'timeframe_feed'").collect())
    loaders.refresh(spark, root, folder, second, replay=replay)
    assert not closed & open_rows()


def test_a_run_before_any_drop_publishes_nothing(spark):
    folder = tempfile.mkdtemp(prefix="warehouse-")
    published = loaders.refresh(spark, data_root("sf0.001"), folder,
                                dt.datetime(2022, 1, 1, 7, tzinfo=UTC))
    assert all(version is None for version in published.values())
    assert loaders.Warehouse(spark, folder).latest("history") is None


def test_monthly_alerts_can_read_the_warehouse(spark):
    from staffwise.plans import alerts
    root = data_root("sf0.01")
    folder = tempfile.mkdtemp(prefix="warehouse-")
    run_at = dt.datetime(2024, 7, 1, 7, tzinfo=UTC)
    loaders.refresh(spark, root, folder, run_at)
    data = loaders.WarehouseData(spark, folder, root)
    work = tempfile.mkdtemp(prefix="alerts-")
    sent = alerts.run_quota_alerts(spark, root, run_at.date(), os.path.join(work, "l"),
                                   os.path.join(work, "t"), data=data)
    want = reports.high_usage(usage_as_of(data, run_at.date()))
    assert sorted(r.emp_id for r in sent.collect()) == sorted(r.emp_id for r in want.collect())
    # One bulk load gates every line with the same active set as a full build.
    full = HrData(spark, root, cutoff=run_at)
    assert spark_rows(usage_as_of(data, run_at.date())) == spark_rows(
        usage_as_of(full, run_at.date()))
