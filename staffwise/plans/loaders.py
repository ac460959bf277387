"""The daily 07:00 UTC load and report refresh over a warehouse folder.

A run loads every drop not loaded yet that landed before the run time into the
tables of holidays, employees, job history, quotas and leave.  It then refreshes
the headcount and upcoming-leave reports.

Tables keyed by employee lie in buckets (see ``staffwise.sources.buckets``), and
a run rewrites only those that its drops concern.  A drop loaded before whose
lines were replaced since takes its old lines back: leave votes are stored per
drop, and the other rows of everyone it named are derived anew.

The raw leave log is append-only, one folder per run.  The manifest of loaded
drops, one folder per run, is written last and is the commit record: log rows
count only for runs the manifest lists, and a drop loaded again counts only from
its latest run.  A run that fails part-way has no manifest; the next run loads
its drops again, and every table merge is idempotent.

Quotas and leave lines are stored for every employee and restricted to active
ones when they are read (``WarehouseData``), because job periods often arrive
months late.  Terminations are kept in a table of their own and applied whenever
the job history is read, so neither a later load nor a later strike run undoes
them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.functions.dates import as_utc
from staffwise.functions.ids import parse_id
from staffwise.operators import (
    calendar, employees, history, holidays, leave, quotas, reports, strikes)
from staffwise.operators.reports import report_instant
from staffwise.plans.context import HrData
from staffwise.plans.people import JOB_HISTORY_CTES_SQL, REPORT_DAY, feeds_landed_before
from staffwise.session import run_dir
from staffwise.sources import buckets, store
from staffwise.sources.feeds import (
    FEEDS, current_drops, drop_versions, lines_of)

MANIFEST_SCHEMA = ("feed string, source_file string, landed_at timestamp, lines bigint, "
                   "version string, run string")
ARRIVALS_SCHEMA = ("feed string, source_file string, landed_at timestamp, lines bigint, "
                   "version string, loaded string, new boolean, run string")
# Tables with many rows, kept in buckets of employees.
KEYED = ("employees", "periods", "history", "quotas", "leave_votes", "leave_state")
HOLIDAY_SCHEMA = "reason string, date date"
LEAVE_STATE_SCHEMA = "emp_id bigint, date date, status string, ingest_timestamp timestamp"
LEAVE_LOG_SCHEMA = ("emp_id bigint, date_text string, date date, status string, ingest_date date, "
                    "ingest_timestamp timestamp, source_file string, run string")
# Messages may come in up to so many days after they were sent.
LATE_DAYS = 7
TERMINATION_SCHEMA = "emp_id bigint, terminated_at timestamp"

# Headcount published by the 2024-07-01 07:00 UTC run: every drop landed before it.
DAILY_REFRESH_SQL = feeds_landed_before(
    f"WITH {JOB_HISTORY_CTES_SQL} SELECT designation, count(DISTINCT emp_id) AS no_of_active_emp "
    "FROM job_history WHERE CAST(start_date AS TIMESTAMP) <= TIMESTAMP '2024-07-01 07:00:00' "
    "AND (end_date IS NULL OR CAST(end_date AS TIMESTAMP) >= TIMESTAMP '2024-07-01 07:00:00') "
    "GROUP BY designation", "2024-07-01 07:00:00+00")


class Warehouse:
    """Table locations of one warehouse folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def latest(self, name: str, schema: str | None = None) -> DataFrame | None:
        table = (buckets if name in KEYED else store).read_version(self.spark, self.path(name))
        if table is None and schema is not None:
            return self.spark.createDataFrame([], schema)
        return table

    def manifest(self) -> DataFrame:
        """Committed drops: feed, source_file, landed_at, lines, version and run."""
        return store.read_once(self.spark, self.path("manifest"), MANIFEST_SCHEMA, "run")

    def every_leave_line(self) -> DataFrame:
        """Leave lines of all runs, also of runs that failed later on."""
        return store.read_once(self.spark, self.path("leave_log"), LEAVE_LOG_SCHEMA, "run")

    def leave_log(self) -> DataFrame:
        """The raw leave log: each drop's rows from its latest committed run."""
        runs = (self.manifest().filter(F.col("feed") == "leave_feed")
                .groupBy("source_file").agg(F.max("run").alias("run")))
        return (self.every_leave_line().join(runs, ["source_file", "run"], "left_semi")
                .drop("run"))

    def history(self) -> DataFrame | None:
        """The job history with every termination so far applied to it."""
        loaded = self.latest("history")
        if loaded is None:
            return None
        return history.apply_terminations(loaded, self.latest("terminations", TERMINATION_SCHEMA))


class WarehouseData(HrData):
    """The model as the daily loads published it in a warehouse folder.

    Offers the same tables as ``HrData`` (history, active employees, leave
    state, holidays, quotas, employees), read from their latest versions, so
    reports and the monthly alert job read the published tables instead of
    rebuilding them from every drop.  Message tables still come from ``root``.
    """

    def __init__(self, spark: SparkSession, folder: str, root: str | None = None):
        super().__init__(spark, root or folder)
        self.warehouse = Warehouse(spark, folder)

    def _published(self, name: str) -> DataFrame:
        table = self.warehouse.latest(name)
        if table is None:
            raise ValueError(f"{name} has not been published in {self.warehouse.folder}")
        return table

    @property
    def periods(self) -> DataFrame:
        return self._published("periods")

    @property
    def history(self) -> DataFrame:
        self._published("history")
        return self.warehouse.history()

    @property
    def active(self) -> DataFrame:
        return history.active_ids(self.history)

    @property
    def employees(self) -> DataFrame:
        return self._published("employees")

    @property
    def leave_state(self) -> DataFrame:
        return self._published("leave_state").join(self.active, "emp_id", "left_semi")

    @property
    def holidays(self) -> DataFrame:
        return self._published("holidays")

    @property
    def quotas(self) -> DataFrame:
        return self._published("quotas").join(self.active, "emp_id", "left_semi")


@dataclass
class Arrivals:
    """What one run loads of a feed."""

    drops: DataFrame      # new drops: source_file, landed_at, lines, version
    lines: DataFrame      # their lines
    replaced: DataFrame   # lines of their earlier versions, if they were loaded before
    known: DataFrame      # the current lines of everything loaded, this run included
    again: int            # how many of the drops were loaded before
    late: bool            # whether one landed before a drop loaded earlier

    def ids(self) -> DataFrame:
        """Everyone whom the new lines name, or whom the replaced ones named, once per line."""
        names = self.lines.select("emp_id").unionByName(self.replaced.select("emp_id"))
        return names.select(parse_id("emp_id").alias("emp_id")).dropna()

    def merged(self, stored: DataFrame | None, merge: Callable, derive: Callable,
               in_order: bool = False) -> DataFrame:
        """The stored rows after this run.

        New drops are merged.  Lines that were replaced can't be taken out of merged rows, so
        everyone they concern is derived anew from all lines; so it is after a late drop if
        the order of drops matters.
        """
        if stored is None or not (self.again or in_order and self.late):
            return merge(stored)
        ids = self.ids().distinct().withColumnRenamed("emp_id", "_id")
        theirs = self.known.join(ids, parse_id("emp_id") == F.col("_id"), "left_semi")
        kept = stored.join(ids, F.col("emp_id") == F.col("_id"), "left_anti")
        return kept.unionByName(derive(theirs).select(kept.columns))


def arrivals(spark: SparkSession, root: str, wh: Warehouse, run: str, run_at: dt.datetime,
             replay: tuple[str, ...] = ()) -> dict[str, Arrivals]:
    """Per feed, the drops landed before ``run_at`` that aren't loaded yet, and ``replay``.

    A drop is new if the manifest doesn't name its version, however old it is.  The list of
    drops is written down first, one row a drop, since every later step starts from it.
    """
    loaded, listed = wh.manifest(), None
    for name in FEEDS:
        before = current_drops(loaded.filter(F.col("feed") == name)).select(
            "source_file", F.col("version").alias("loaded"))
        new = (F.col("landed_at") < F.lit(as_utc(run_at))) & (
            ~F.col("version").eqNullSafe(F.col("loaded")) | F.col("source_file").isin(*replay))
        part = (drop_versions(spark, root, name).join(before, "source_file", "left")
                .select(F.lit(name).alias("feed"), "source_file", "landed_at", "lines",
                        "version", "loaded", new.alias("new"))
                .filter("new OR loaded IS NOT NULL"))
        listed = part if listed is None else listed.unionByName(part)
    store.write_once(listed.coalesce(1), wh.path(f"arrivals/run={run}"))
    listed = store.read_once(spark, wh.path("arrivals"), ARRIVALS_SCHEMA, "run", [run])
    facts = listed.groupBy("feed").agg(
        F.count_if("new").alias("count"), F.count_if(F.expr("new AND loaded IS NOT NULL")).alias("again"),
        F.expr("min(landed_at) FILTER (WHERE new) < max(landed_at) FILTER (WHERE NOT new)")
        .alias("late")).filter(F.col("count") > 0)
    found = {}
    for fact in facts.collect():
        drops = listed.filter(F.col("feed") == fact.feed)
        new = drops.filter("new").select("source_file", "landed_at", "lines", "version")
        earlier = drops.filter("new AND loaded IS NOT NULL").select(
            "source_file", F.col("loaded").alias("version"))
        known = drops.select("source_file", F.expr("IF(new, version, loaded)").alias("version"))
        found[fact.feed] = Arrivals(
            new, *(lines_of(spark, root, fact.feed, some) for some in (new, earlier, known)),
            fact.again, bool(fact.late))
    return found


def refresh(spark: SparkSession, root: str, folder: str, run_at: dt.datetime,
            replay: tuple[str, ...] = (), key_buckets: int = buckets.BUCKETS) -> dict:
    """One daily run at ``run_at``; returns the versions it published.

    ``root`` holds the feeds, such as the folder that ``sources.drops.ingest`` fills.
    ``replay`` names drops (``source_file``) to load again.  A table of employees is written
    in ``key_buckets`` parts, chosen by its first run; later runs write only the parts of
    employees whom their drops concern.
    """
    run_at = as_utc(run_at)
    # Runs are told apart by when they started, so a repeated run never meets old files.
    run = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    wh = Warehouse(spark, folder)
    new = arrivals(spark, root, wh, run, run_at, replay)
    published = dict.fromkeys((*KEYED, "holidays", "reports/headcount", "reports/upcoming_leave"))

    def renew(name: str, ids: DataFrame, build: Callable) -> None:
        published[name] = buckets.update(spark, wh.path(name), ids, build, buckets=key_buckets)

    def derive(name: str, base: str, ids: DataFrame, rows: Callable) -> None:
        # Both tables lie in the same buckets, so these hold all that the rows depend on.  The
        # rows need only their own employee's, so one shuffle serves every step.
        renew(name, ids, lambda stored: rows(
            buckets.read_near(spark, wh.path(base), ids).repartition("emp_id")))

    def load_holidays(feed: Arrivals) -> None:
        published["holidays"] = store.publish(
            spark, holidays.holiday_calendar(feed.known), wh.path("holidays"))

    def load_employees(feed: Arrivals) -> None:
        def upsert(stored: DataFrame | None) -> DataFrame:
            latest = employees.latest_drop_employees(feed.lines)
            return latest if stored is None else employees.upsert_employees(stored, latest)

        renew("employees", feed.ids(), lambda stored: feed.merged(
            stored, upsert, employees.latest_drop_employees, in_order=True))

    def load_periods(feed: Arrivals) -> None:
        def periods(lines: DataFrame, stored: DataFrame | None = None) -> DataFrame:
            found = history.period_lines(lines).select(history.PERIOD_COLUMNS)
            return history.dedupe_periods(
                store.spread(found if stored is None else stored.unionByName(found)))

        ids = feed.ids()
        renew("periods", ids, lambda stored: feed.merged(
            stored, lambda stored: periods(feed.lines, stored), periods))
        if published["periods"]:
            derive("history", "periods", ids, history.chain_history)

    def load_quotas(feed: Arrivals) -> None:
        renew("quotas", feed.ids(), lambda stored: feed.merged(
            stored, lambda stored: quotas.merge_quotas(stored, feed.lines),
            lambda lines: quotas.merge_quotas(None, lines)))

    def load_leave(feed: Arrivals) -> None:
        lines, ids = leave.leave_lines(feed.lines), feed.ids()
        store.write_once(lines, wh.path(f"leave_log/run={run}"))

        def count_votes(stored: DataFrame | None) -> DataFrame:
            votes = leave.drop_votes(store.spread(lines.select(
                "emp_id", "date", "status", "ingest_timestamp", "source_file")))
            return votes if stored is None else stored.join(
                feed.drops, "source_file", "left_anti").unionByName(votes)

        renew("leave_votes", ids, count_votes)
        if published["leave_votes"]:
            derive("leave_state", "leave_votes", ids, leave.state_of_votes)

    # No table needs another feed's, so the loads run side by side.
    loads = {"holiday_feed": load_holidays, "employee_feed": load_employees,
             "timeframe_feed": load_periods, "quota_feed": load_quotas, "leave_feed": load_leave}
    with ThreadPoolExecutor(len(loads)) as pool:
        list(pool.map(lambda name: loads[name](new[name]), new))

    hist = wh.history()
    if hist is not None:
        day, year_end = run_at.date(), dt.date(run_at.year, 12, 31)
        published["reports/headcount"] = store.publish(
            spark, reports.headcount(hist, run_at), wh.path("reports/headcount"))
        cal = wh.latest("holidays", HOLIDAY_SCHEMA)
        state = (wh.latest("leave_state", LEAVE_STATE_SCHEMA)
                 .join(history.active_ids(hist), "emp_id", "left_semi"))
        published["reports/upcoming_leave"] = store.publish(spark, reports.heavy_leave(
            calendar.chargeable_leave(spark, state, cal, day, year_end),
            calendar.working_days(spark, cal, day, year_end)), wh.path("reports/upcoming_leave"))

    manifest = None
    for name, feed in new.items():
        part = feed.drops.select(F.lit(name).alias("feed"), "source_file", "landed_at", "lines",
                                 "version")
        manifest = part if manifest is None else manifest.unionByName(part)
    if manifest is not None:
        store.write_once(manifest, wh.path(f"manifest/run={run}"))
    return published


def refresh_strikes(spark: SparkSession, folder: str,
                    flagged: Callable[[dt.datetime | None, dt.datetime], DataFrame],
                    run_at: dt.datetime, policy: str = "rolling",
                    days: int = 31) -> dict:
    """The periodic strike job over a warehouse at ``run_at``.

    Enrols every active employee (with no strikes when none are live), prices
    the salary ladder from the chosen policy (``rolling`` or ``cooldown``),
    replaces the strike table and adds new ten-strikers to the lasting table of
    terminations.  An empty strike table keeps the previous tables.  Under the rolling
    policy whoever reached ten live strikes since the last run is terminated, even if some
    have expired by now and however long ago that run was.

    ``flagged`` gives the flagged messages (``sender``, ``timestamp``) between two times,
    such as ``HrData.flagged``; only the messages that the run needs are asked for.
    """
    run_at = as_utc(run_at)
    wh = Warehouse(spark, folder)
    hist = wh.history()
    if hist is None:
        raise ValueError(f"no job history in {folder}")
    known = wh.latest("terminations")
    since, last = None, wh.latest("strike_runs")
    if policy == "rolling" and last is not None:
        # A termination since the last run has a look-back of its own, and a message may
        # have come in after a run that it precedes.
        seconds = last.agg(F.unix_seconds(F.max("run_at"))).first()[0]
        earliest = min(run_at, dt.datetime.fromtimestamp(seconds, dt.timezone.utc))
        since = as_utc(earliest.date() - dt.timedelta(days=days + LATE_DAYS))
    messages = flagged(since, run_at)
    if policy == "rolling":
        counts = strikes.rolling_strikes(messages, run_at, days)
        struck = strikes.first_terminations(messages, days)
    elif policy == "cooldown":
        counts = strikes.monthly_cooldown(messages, run_at)
        struck = counts.filter("terminated_at IS NOT NULL")
    else:
        raise ValueError(f"unknown policy {policy!r}")
    published = {"strikes": store.publish(spark, strikes.strike_table(hist, counts),
                                          wh.path("strikes"))}
    if published["strikes"] is None:
        return published
    # Whoever has no position yet is kept too: job periods often arrive months late.
    struck = struck.select(F.col("sender").alias("emp_id"), "terminated_at")
    lasting = ((struck if known is None else known.unionByName(struck))
               .groupBy("emp_id").agg(F.min("terminated_at").alias("terminated_at")))
    published["terminations"] = store.publish(spark, lasting, wh.path("terminations"))
    if policy == "rolling":
        now = spark.createDataFrame([(run_at,)], "run_at timestamp")
        store.publish(spark, now, wh.path("strike_runs"))
    return published


def state_version(spark: SparkSession, folder: str) -> int:
    """The version of the leave state that the latest run left."""
    return buckets.versions(spark, Warehouse(spark, folder).path("leave_state"))[-1]


def changed_leave_days(spark: SparkSession, folder: str, since: int) -> DataFrame:
    """The active employees' days whose leave status differs from that in version ``since``.

    A day without a status has NULL there.
    """
    wh = Warehouse(spark, folder)
    days = buckets.changes(spark, wh.path("leave_state"), since, state_version(spark, folder),
                           ["status"], ["emp_id", "date"])
    return (days.join(history.active_ids(wh.history()), "emp_id", "left_semi")
            .select("emp_id", "date", "old_status", "new_status"))


def drop_accounts(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Per drop of the feeds in ``root``: its lines, and how many the warehouse accepts.

    A line that loses to another of its key still counts as accepted.  Leave and quota
    lines need an employee who is active in the warehouse ``folder``.
    """
    feeds = {name: lines_of(spark, root, name, drop_versions(spark, root, name)) for name in FEEDS}
    active = history.active_ids(WarehouseData(spark, folder).history)
    votes = leave.leave_lines(feeds["leave_feed"]).filter(
        F.col("date").isNotNull() & F.col("status").isin(leave.ACTIVE, leave.CANCELLED))
    valid = {"employee_feed": employees.valid_lines(feeds["employee_feed"]),
             "timeframe_feed": history.period_lines(feeds["timeframe_feed"]),
             "leave_feed": votes, "quota_feed": quotas.valid_lines(feeds["quota_feed"]),
             "holiday_feed": feeds["holiday_feed"].dropna(subset=["reason", "date"])}
    accounts = None
    for name, feed in feeds.items():
        good = valid[name]
        if name in ("leave_feed", "quota_feed"):
            # Counted per employee first, so a busy one brings a row per drop to the join.
            good = (good.groupBy("source_file", "emp_id").agg(F.count("*").alias("accepted"))
                    .join(active, "emp_id", "left_semi"))
        else:
            good = good.withColumn("accepted", F.lit(1).cast("long"))
        part = (feed.select("source_file", F.lit(1).alias("lines"), F.lit(0).alias("accepted"))
                .unionByName(good.select("source_file", F.lit(0).alias("lines"), "accepted"))
                .groupBy(F.lit(name).alias("feed"), "source_file")
                .agg(F.sum("lines").alias("lines"), F.sum("accepted").alias("accepted")))
        accounts = part if accounts is None else accounts.unionByName(part)
    return accounts.withColumn("rejected", F.col("lines") - F.col("accepted"))


def daily_refresh(spark: SparkSession, root: str, day: dt.date = REPORT_DAY,
                  days_before: int = 1) -> DataFrame:
    """Run the daily refresh on the days up to ``day`` into a fresh warehouse.

    The first run is the bulk load of every drop landed before it; later runs
    load only the drops that arrived since.  Returns the headcount report
    published by the last run.
    """
    folder = run_dir(spark, "warehouse")
    for back in range(days_before, -1, -1):
        refresh(spark, root, folder, report_instant(day - dt.timedelta(days=back)))
    return Warehouse(spark, folder).latest("reports/headcount")
