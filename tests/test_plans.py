"""Shape of the physical plans: no Python in batch jobs, pushdown, bounded top-k."""

import re

import pytest

from staffwise.plans import conduct, people, reporting
from tests.helpers import data_root

BATCH_JOBS = [people.load_job_history, people.current_position, reporting.load_leave,
              reporting.quota_usage_report, reporting.upcoming_leave_report,
              reporting.monthly_headcount_trend, conduct.message_counts,
              conduct.monthly_cooldown, conduct.strike_refresh]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_batch_jobs_run_no_python(spark, job):
    plan = _plan(job(spark, data_root("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                 "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan
    # A window prints [functions], [partition keys], [order]; one without a
    # partition list (two lists) would gather every row in one task.
    for line in plan.splitlines():
        if "Window [" in line:
            assert re.search(r"Window \[.*\], \[.+\], \[.*\]", line), line


def test_filters_and_columns_reach_the_scan(spark):
    root = data_root("sf0.001")
    plan = _plan(reporting.new_quota_alerts(spark, root))
    quota_scan = [line for line in plan.splitlines() if "quota_feed" in line]
    assert quota_scan and all("source_file" not in line.split("ReadSchema")[-1]
                              for line in quota_scan)


def test_first_ten_messages_are_limited_before_the_shuffle(spark):
    plan = _plan(conduct.rolling_strikes(spark, data_root("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


PARTITION_JOBS = [people.load_job_history, reporting.load_leave, reporting.quota_usage_report,
                  conduct.monthly_cooldown, conduct.strike_refresh, conduct.message_counts]


@pytest.mark.parametrize("job", PARTITION_JOBS, ids=[j.__name__ for j in PARTITION_JOBS])
def test_results_do_not_depend_on_partitioning(spark, job):
    from tests.helpers import spark_rows
    root = data_root("sf0.001")
    results = []
    for partitions in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            results.append(spark_rows(job(spark, root)))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert results[0] == results[1]


def test_feed_cutoffs_are_pushed_to_the_scan(spark):
    import datetime as dt

    from staffwise.plans.context import HrData
    cutoff = dt.datetime(2024, 3, 1, 7, tzinfo=dt.timezone.utc)
    plan = _plan(HrData(spark, data_root("sf0.001"), cutoff=cutoff).history)
    scans = [line for line in plan.splitlines() if "timeframe_feed" in line]
    assert scans and all("LessThan(landed_at" in line for line in scans)


def test_quota_alerts_share_one_chained_history(spark):
    plan = _plan(reporting.new_quota_alerts(spark, data_root("sf0.001")))
    # The ledger and each use of the active employees have a shuffle that later steps keep.
    assert plan.count("REBALANCE_PARTITIONS_BY_COL") >= 5


def test_strike_snapshots_parse_only_records_that_may_hold_a_word(spark):
    lines = _plan(conduct.rolling_strike_snapshots(spark, data_root("sf0.001"))).splitlines()
    looked = next(i for i, line in enumerate(lines) if "ArrowEvalPython" in line)
    assert any("from_json" in line for line in lines[:looked])
    assert "from_json" not in lines[looked + 1]
