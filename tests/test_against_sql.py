"""Every job against its SQL statement, run in DuckDB over the same tables."""

import pytest

from staffwise.plans import alerts, audit, conduct, loaders, people, reporting, streams
from tests.helpers import assert_same, data_root, duck

JOBS = [
    (people.clean_employees, people.CLEAN_EMPLOYEES_SQL),
    (people.append_only_employees, people.APPEND_ONLY_EMPLOYEES_SQL),
    (people.upsert_employees, people.UPSERT_EMPLOYEES_SQL),
    (people.load_employees, people.LOAD_EMPLOYEES_SQL),
    (people.dedupe_timeframes, people.DEDUPE_TIMEFRAMES_SQL),
    (people.load_job_history, people.LOAD_JOB_HISTORY_SQL),
    (people.merge_job_history, people.MERGE_JOB_HISTORY_SQL),
    (people.active_employees, people.ACTIVE_EMPLOYEES_SQL),
    (people.current_position, people.CURRENT_POSITION_SQL),
    (people.active_employee_roster, people.ACTIVE_EMPLOYEE_ROSTER_SQL),
    (reporting.leave_log, reporting.LEAVE_LOG_SQL),
    (reporting.leave_votes, reporting.LEAVE_VOTES_SQL),
    (reporting.load_leave, reporting.LOAD_LEAVE_SQL),
    (reporting.load_holidays, reporting.LOAD_HOLIDAYS_SQL),
    (reporting.load_quotas, reporting.LOAD_QUOTAS_SQL),
    (reporting.working_days, reporting.WORKING_DAYS_SQL),
    (reporting.chargeable_leave, reporting.CHARGEABLE_LEAVE_SQL),
    (reporting.chargeable_leave_counts, reporting.CHARGEABLE_LEAVE_COUNTS_SQL),
    (reporting.upcoming_leave_report, reporting.UPCOMING_LEAVE_REPORT_SQL),
    (reporting.upcoming_leave_full_year, reporting.UPCOMING_LEAVE_FULL_YEAR_SQL),
    (reporting.quota_usage_report, reporting.QUOTA_USAGE_REPORT_SQL),
    (reporting.high_quota_usage, reporting.HIGH_QUOTA_USAGE_SQL),
    (reporting.high_quota_usage_strict, reporting.HIGH_QUOTA_USAGE_STRICT_SQL),
    (reporting.new_quota_alerts, reporting.NEW_QUOTA_ALERTS_SQL),
    (reporting.headcount_report, reporting.HEADCOUNT_REPORT_SQL),
    (reporting.headcount_excluding_leave, reporting.HEADCOUNT_EXCLUDING_LEAVE_SQL),
    (reporting.monthly_headcount_trend, reporting.MONTHLY_HEADCOUNT_TREND_SQL),
    (reporting.leave_balance, reporting.LEAVE_BALANCE_SQL),
    (reporting.headcount_restatement, reporting.HEADCOUNT_RESTATEMENT_SQL),
    (reporting.workforce_turnover, reporting.WORKFORCE_TURNOVER_SQL),
    (conduct.strike_payroll_impact, conduct.STRIKE_PAYROLL_IMPACT_SQL),
    (conduct.termination_ledger, conduct.TERMINATION_LEDGER_SQL),
    (alerts.quota_alert_run, alerts.QUOTA_ALERT_RUN_SQL),
    (conduct.load_reserved_words, conduct.LOAD_RESERVED_WORDS_SQL),
    (conduct.flagged_messages, conduct.MESSAGE_FLAG_STREAM_SQL),
    (conduct.message_counts, conduct.MESSAGE_COUNTS_SQL),
    (conduct.rolling_strikes, conduct.ROLLING_STRIKES_SQL),
    (conduct.monthly_cooldown, conduct.MONTHLY_COOLDOWN_SQL),
    (conduct.monthly_strike_snapshots, conduct.MONTHLY_STRIKE_SNAPSHOTS_SQL),
    (conduct.rolling_strike_snapshots, conduct.ROLLING_STRIKE_SNAPSHOTS_SQL),
    (conduct.strike_refresh, conduct.STRIKE_REFRESH_SQL),
    (conduct.cooldown_strike_table, conduct.COOLDOWN_STRIKE_TABLE_SQL),
    (conduct.deactivate_strikers, conduct.DEACTIVATE_STRIKERS_SQL),
    (conduct.deactivate_strikers_cooldown, conduct.DEACTIVATE_STRIKERS_COOLDOWN_SQL),
    (streams.message_flag_stream, conduct.MESSAGE_FLAG_STREAM_SQL),
    (streams.message_history_by_day, conduct.MESSAGE_HISTORY_BY_DAY_SQL),
    (streams.message_counts_stream, conduct.MESSAGE_COUNTS_SQL),
    (streams.stream_strikes, conduct.COOLDOWN_STRIKE_TABLE_SQL),
    (reporting.absence_rate, reporting.ABSENCE_RATE_SQL),
    (reporting.heavy_leave_in_post, reporting.HEAVY_LEAVE_IN_POST_SQL),
    (streams.rolling_strike_stream, conduct.ROLLING_STRIKE_STREAM_SQL),
    (audit.job_history_changes, audit.JOB_HISTORY_CHANGES_SQL),
    (audit.rejected_lines, audit.REJECTED_LINES_SQL),
    (audit.employee_reconciliation, audit.EMPLOYEE_RECONCILIATION_SQL),
    (audit.retried_messages, audit.RETRIED_MESSAGES_SQL),
    (streams.strike_notices, conduct.STRIKE_NOTICES_SQL),
    (loaders.daily_refresh, loaders.DAILY_REFRESH_SQL),
]

_DUCK = {}


def _con(scale):
    if scale not in _DUCK:
        _DUCK[scale] = duck(data_root(scale))
    return _DUCK[scale]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_sql(spark, job, sql, scale):
    assert_same(job(spark, data_root(scale)), _con(scale), sql)


def test_cooldown_terminates_someone(spark):
    """The bundled data exercises the ten-strike path of both policies."""
    root = data_root("sf0.01")
    assert conduct.monthly_cooldown(spark, root).filter("terminated_at IS NOT NULL").count() > 0
    assert conduct.rolling_strikes(spark, root).filter("terminated_at IS NOT NULL").count() > 0
