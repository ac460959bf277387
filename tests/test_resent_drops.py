"""Drops that are sent again, feeds that are missing, and tables in key buckets."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from staffwise.operators import leave
from staffwise.plans import loaders
from staffwise.plans.context import HrData
from staffwise.sources import buckets, drops, feeds
from tests.helpers import spark_rows
from tests.rows import epoch, flagged, ts

UTC = dt.timezone.utc
HEADERS = {"employee_feed": "name,age,emp_id", "timeframe_feed": "emp_id,designation,start_date,end_date,salary",
           "leave_feed": "emp_id,date,status", "quota_feed": "emp_id,leave_quota,year",
           "holiday_feed": "reason,date"}


def _drop(work, feed, name, *lines, day=1):
    """A made-up drop file of one feed that landed on a day of January 2024."""
    path = work / "landing" / feed / name
    os.makedirs(path.parent, exist_ok=True)
    path.write_text("\n".join((HEADERS[feed], *lines)) + "\n")
    os.utime(path, (epoch(2024, 1, day),) * 2)


def _load(spark, work):
    drops.ingest(spark, f"{work}/landing", f"{work}/store", feeds.FEEDS)
    return loaders.refresh(spark, f"{work}/store", f"{work}/warehouse", ts(2024, 2, 1), key_buckets=4)


def _tables(spark, work):
    data = loaders.WarehouseData(spark, f"{work}/warehouse")
    return {name: spark_rows(getattr(data, name))[1]
            for name in ("employees", "periods", "history", "quotas", "leave_state", "holidays")}


def _full(spark, work):
    """The same tables built from the current lines of all drops at once."""
    root = f"{work}/store"
    data = HrData(spark, root)
    return {name: spark_rows(getattr(data, name))[1]
            for name in ("employees", "periods", "history", "quotas", "leave_state", "holidays")}


def test_intake_starts_with_a_single_feed(spark, tmp_path):
    _drop(tmp_path, "employee_feed", "a.csv", "Ann,30,1")
    _load(spark, tmp_path)
    wh = loaders.Warehouse(spark, f"{tmp_path}/warehouse")
    assert [tuple(r) for r in wh.latest("employees").collect()] == [(1, "Ann", 30)]
    assert drops.manifest(spark, f"{tmp_path}/store", feeds.FEEDS).count() == 1


def test_one_failing_feed_stops_no_other(spark, tmp_path):
    _drop(tmp_path, "employee_feed", "a.csv", "Ann,30,1")
    _drop(tmp_path, "quota_feed", "q.csv", "1,20,2024")
    # A file in the way of the folder that the feed's lines are written to.
    os.makedirs(tmp_path / "store")
    (tmp_path / "store" / "employee_feed.parquet").write_text("in the way")
    with pytest.raises(Exception):
        drops.ingest(spark, f"{tmp_path}/landing", f"{tmp_path}/store", feeds.FEEDS)
    assert feeds.read_table(spark, f"{tmp_path}/store", "quota_feed").count() == 1
    assert (tmp_path / "landing" / "employee_feed" / "a.csv").exists()


def test_a_drop_sent_again_replaces_its_lines_everywhere(spark, tmp_path):
    _drop(tmp_path, "employee_feed", "a.csv", "Ann,30,1", "Bob,40,2", "Cy,50,3")
    _drop(tmp_path, "employee_feed", "b.csv", "Ann B,31,1", day=3)
    _drop(tmp_path, "timeframe_feed", "t.csv", f"1,Clerk,{epoch(2023, 1, 1)},,100",
          f"2,Clerk,{epoch(2023, 1, 1)},,100", f"1,Lead,{epoch(2023, 6, 1)},,200")
    _drop(tmp_path, "leave_feed", "l1.csv", "1,2024-01-02,ACTIVE", "1,2024-01-03,ACTIVE", "2,2024-1-4,ACTIVE")
    _drop(tmp_path, "leave_feed", "l2.csv", "1,2024-01-02,ACTIVE", day=2)
    _drop(tmp_path, "quota_feed", "q.csv", "1,20,2024", "2,30,2024")
    _drop(tmp_path, "holiday_feed", "h.csv", "New Year,2024-01-01", "Founders,2024-01-09")
    _load(spark, tmp_path)
    first = _tables(spark, tmp_path)
    assert first == _full(spark, tmp_path)

    # The same names with other lines: ids, days, a quota and a holiday disappear.
    _drop(tmp_path, "employee_feed", "a.csv", "Ann,30,1", "Bo,41,2")
    _drop(tmp_path, "timeframe_feed", "t.csv", f"1,Clerk,{epoch(2023, 1, 1)},,100",
          f"2,Clerk,{epoch(2023, 2, 1)},,100")
    _drop(tmp_path, "leave_feed", "l1.csv", "1,2024-01-02,CANCELLED", "2,2024-1-4,ACTIVE")
    _drop(tmp_path, "quota_feed", "q.csv", "1,10,2024")
    _drop(tmp_path, "holiday_feed", "h.csv", "New Year,2024-01-01")
    _load(spark, tmp_path)
    second = _tables(spark, tmp_path)
    assert second == _full(spark, tmp_path)
    assert (1, "Ann B", 31) in second["employees"] and len(second["employees"]) == 2
    assert {(r[0], r[1].day, r[2]) for r in second["leave_state"]} == {(1, 2, "CANCELLED"), (2, 4, "ACTIVE")}
    assert all(first[name] != second[name] for name in first)

    # Sent once more unchanged, lines in another order: nothing is written.
    _drop(tmp_path, "employee_feed", "a.csv", "Bo,41,2", "Ann,30,1", day=9)
    published = _load(spark, tmp_path)
    assert all(published[name] is None for name in (*loaders.KEYED, "holidays"))
    assert _tables(spark, tmp_path) == second
    assert not [f for _, _, files in os.walk(tmp_path / "landing") for f in files]

    # The first version once more restores every status.
    _drop(tmp_path, "leave_feed", "l1.csv", "1,2024-01-02,ACTIVE", "1,2024-01-03,ACTIVE", "2,2024-1-4,ACTIVE")
    _load(spark, tmp_path)
    assert _tables(spark, tmp_path)["leave_state"] == first["leave_state"]


def test_a_late_drop_does_not_undo_a_newer_one(spark, tmp_path):
    _drop(tmp_path, "employee_feed", "new.csv", "Ann New,31,1", day=9)
    _load(spark, tmp_path)
    _drop(tmp_path, "employee_feed", "old.csv", "Ann Old,30,1", "Bob,40,2", day=2)
    _load(spark, tmp_path)
    wh = loaders.Warehouse(spark, f"{tmp_path}/warehouse")
    assert sorted(map(tuple, wh.latest("employees").collect())) == [(1, "Ann New", 31), (2, "Bob", 40)]


def test_malformed_lines_are_kept_while_their_good_fields_load(spark, tmp_path):
    _drop(tmp_path, "employee_feed", "a.csv", "Ann,thirty,1", "Bob,40,2", "Cy,50,3,extra")
    drops.ingest(spark, f"{tmp_path}/landing", f"{tmp_path}/store", feeds.FEEDS)
    found = drops.malformed_lines(spark, f"{tmp_path}/store", feeds.FEEDS)
    assert sorted(map(tuple, found.collect())) == [
        ("employee_feed", "employee_feed/a.csv", "Ann,thirty,1"),
        ("employee_feed", "employee_feed/a.csv", "Cy,50,3,extra")]
    table = feeds.read_table(spark, f"{tmp_path}/store", "employee_feed")
    assert sorted((r.name, r.age, r.emp_id) for r in table.collect()) == [
        ("Ann", None, "1"), ("Bob", 40, "2"), ("Cy", 50, "3")]
    _drop(tmp_path, "employee_feed", "a.csv", "Ann,30,1", "Bob,40,2", "Cy,50,3")
    drops.ingest(spark, f"{tmp_path}/landing", f"{tmp_path}/store", feeds.FEEDS)
    assert drops.malformed_lines(spark, f"{tmp_path}/store", feeds.FEEDS).count() == 0


def test_an_update_writes_only_the_buckets_it_touches(spark, tmp_path):
    table = f"{tmp_path}/t"
    rows = spark.range(1000).select(F.col("id").alias("emp_id"), F.lit(0).alias("n"))
    assert buckets.read_version(spark, table) is None
    assert buckets.update(spark, table, rows, lambda old: rows, buckets=8) == 1
    few = spark.createDataFrame([(5,), (5000,)], "emp_id bigint")

    def renew(old):
        return old.join(few, "emp_id", "left_anti").unionByName(few.withColumn("n", F.lit(1)))

    assert buckets.update(spark, table, few, renew) == 2
    first, second = (buckets.version(spark, table, below) for below in (2, None))
    assert sum(first.parts[b] != second.parts[b] for b in first.parts) <= 2
    assert {r.emp_id: r.n for r in buckets.read_version(spark, table).collect()} == {
        **dict.fromkeys(range(1000), 0), 5: 1, 5000: 1}
    changed = buckets.changes(spark, table, 1, 2, ["n"], ["emp_id"])
    assert sorted(map(tuple, changed.collect())) == [(5, "changed", 0, 1), (5000, "added", None, 1)]
    # A repeated batch keeps its version; no keys, no version.
    assert buckets.update(spark, table, few, lambda old: old.limit(0), number=2) == 2
    assert buckets.update(spark, table, few.limit(0), renew) is None
    assert buckets.versions(spark, table) == [1, 2]
    assert set(buckets.unused(spark, table, keep=1)) == set(first.parts.values()) - set(second.parts.values())
    assert buckets.unused(spark, table, keep=2) == []


@pytest.fixture
def small_tasks(spark):
    """Tasks that read a few kilobytes of a shuffle, as if the tables were large."""
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
             "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    for name, size in sizes.items():
        spark.conf.set(name, size)
    yield
    for name in sizes:
        spark.conf.unset(name)


def test_a_large_bucket_is_written_by_several_tasks(spark, tmp_path, small_tasks):
    rows = spark.range(20_000, numPartitions=4).select(F.col("id").alias("emp_id"))
    buckets.update(spark, f"{tmp_path}/table", rows, lambda old: rows, buckets=1)
    assert len(list(tmp_path.glob("table/data/*/_bucket=0/*.parquet"))) > 1
    assert buckets.read_version(spark, f"{tmp_path}/table").distinct().count() == 20_000


def test_the_votes_of_one_large_file_are_counted_by_several_tasks(
        spark, tmp_path, small_tasks, monkeypatch):
    count, tasks = leave.drop_votes, []

    def counted(log):
        tasks.append(log.rdd.getNumPartitions())
        return count(log)

    monkeypatch.setattr(leave, "drop_votes", counted)
    _drop(tmp_path, "leave_feed", "l.csv", *[f"{i},2024-01-{1 + i % 28},ACTIVE" for i in range(5000)])
    _load(spark, tmp_path)
    assert tasks[0] > 1
    votes = loaders.Warehouse(spark, f"{tmp_path}/warehouse").latest("leave_votes")
    assert votes.agg(F.sum("active_votes")).first()[0] == 5000


def test_terminations_between_distant_strike_runs_are_found(spark, tmp_path):
    _drop(tmp_path, "timeframe_feed", "t.csv", *(f"{i},Clerk,{epoch(2023, 1, 1)},,100" for i in (1, 2)))
    _load(spark, tmp_path)
    sent = [(1, ts(2024, 2, 1, h)) for h in range(10)] + [(2, ts(2024, 3, 20, h)) for h in range(10)]
    messages = flagged(spark, sent)
    asked = []

    def between(since, until):
        asked.append(since)
        return (messages.filter(F.col("timestamp") <= F.lit(until)) if since is None else
                messages.filter(F.col("timestamp").between(F.lit(since), F.lit(until)))).withColumn("flag", F.lit(True))

    folder = f"{tmp_path}/warehouse"
    for day in (ts(2024, 1, 20), ts(2024, 5, 8), ts(2024, 5, 9)):
        loaders.refresh_strikes(spark, folder, between, day)
    found = loaders.Warehouse(spark, folder).latest("terminations").collect()
    assert {r.emp_id for r in found} == {1, 2}
    assert asked == [None, ts(2023, 12, 13), ts(2024, 3, 31)]
