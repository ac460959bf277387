"""Hand-worked cases for each operator, on rows built by the tests."""

import datetime as dt

from pyspark.sql import functions as F

from staffwise.functions.dates import epoch_seconds_to_date, parse_ymd
from staffwise.functions.ids import parse_id
from staffwise.operators import (
    calendar, employees, history, holidays, leave, messages, quotas, reports, strikes)
from staffwise.sources.topic import parse_records
from tests.rows import (
    LANDED, employee_feed, epoch, flagged, history as history_rows, holidays as holiday_rows,
    leave_feed, timeframe_feed, ts)

D = dt.date


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


# -- employees ---------------------------------------------------------------------

def test_ids_parse_only_64_bit_integers(spark):
    texts = [" 12 ", "12\t", "007", "TBD", "", "emp_1", "N/A", "-5", "+5", "123\n",
             "99999999999999999999", "9223372036854775807", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_id("t")).collect()]
    assert got == [12, 12, 7, None, None, None, None, -5, None, None, None,
                   9223372036854775807, None]


def test_only_whole_json_objects_are_messages(spark):
    good = '{"sender":"1","receiver":2,"message":"hi } ] é"}'
    # Invented records: around a valid payload, and broken in one way each.
    values = [good, f" \t{good}\r\n", good + " junk}", good + good, f"{good},{good}", good + "]",
              good + ",", f"[{good}]", good.replace('"', "'"), "", "null", good[:-1]]
    feed = spark.createDataFrame(
        [("t", 0, i, dt.datetime(2024, 1, 1), bytearray(v.encode())) for i, v in enumerate(values)],
        "topic string, partition int, offset bigint, kafka_ts timestamp, value binary")
    assert _rows(parse_records(feed), "offset", "message") == [(0, "hi } ] é"), (1, "hi } ] é")]


def test_age_bounds_are_exclusive(spark):
    raw = employee_feed(spark, [("A", 0, "1"), ("B", 1, "2"), ("C", 99, "3"),
                                ("D", 100, "4"), ("E", None, "5")])
    assert _rows(employees.clean_employees(raw), "emp_id", "age") == [(2, 1), (3, 99)]


def test_invalid_line_never_hides_valid_one(spark):
    raw = employee_feed(spark, [("Ann", 150, "7"), ("Ann", 30, "7"), (None, 40, "7")])
    assert _rows(employees.clean_employees(raw), "emp_id", "name", "age") == [(7, "Ann", 30)]


def test_smallest_name_then_age_wins_by_code_point(spark):
    raw = employee_feed(spark, [("bob", 30, "1"), ("Bob", 50, "1"), ("Bob", 40, "1"),
                                ("Åsa", 20, "2"), ("Zed", 20, "2")])
    assert _rows(employees.clean_employees(raw), "emp_id", "name", "age") == [
        (1, "Bob", 40), (2, "Zed", 20)]


def test_upsert_replaces_and_append_keeps(spark):
    stored = spark.createDataFrame([(1, "A", 30), (2, "X", 40)], "emp_id bigint, name string, age int")
    incoming = spark.createDataFrame([(1, "B", 31), (3, "C", 22)], "emp_id bigint, name string, age int")
    assert _rows(employees.upsert_employees(stored, incoming), "emp_id", "name") == [
        (1, "B"), (2, "X"), (3, "C")]
    assert _rows(employees.upsert_employees(stored, incoming, "append"), "emp_id", "name") == [
        (1, "A"), (2, "X"), (3, "C")]


def test_latest_and_earliest_drop(spark):
    early, late = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), LANDED
    raw = employee_feed(spark, [("Old", 30, "1", "a.csv", early), ("New", 31, "1", "b.csv", late),
                                ("Bad", 300, "1", "c.csv", late + dt.timedelta(days=1))])
    assert _rows(employees.latest_drop_employees(raw), "name") == [("New",)]
    assert _rows(employees.earliest_drop_employees(raw), "name") == [("Old",)]


# -- job history -------------------------------------------------------------------

def _history(spark, rows):
    return history.chain_history(history.period_lines(timeframe_feed(spark, rows)))


def test_epoch_truncates_to_utc_date(spark):
    df = spark.createDataFrame([(1704153599,), (1704153600,), (-1,)], "e bigint")
    got = [r[0] for r in df.select(epoch_seconds_to_date("e")).collect()]
    assert got == [D(2024, 1, 1), D(2024, 1, 2), D(1969, 12, 31)]


def test_highest_salary_then_first_title(spark):
    raw = timeframe_feed(spark, [
        ("1", "Dev", epoch(2024, 1, 1), None, 100), ("1", "Lead", epoch(2024, 1, 1, 9), None, 120),
        ("2", "B", epoch(2024, 1, 1), None, 100), ("2", "A", epoch(2024, 1, 1), None, 100),
        ("3", "A", epoch(2024, 1, 1), None, None), ("3", None, epoch(2024, 1, 1), None, 5)])
    got = _rows(history.dedupe_periods(history.period_lines(raw)), "emp_id", "designation", "salary")
    assert got == [(1, "Lead", 120), (2, "A", 100), (3, None, 5)]


def test_each_end_becomes_next_start(spark):
    got = _rows(_history(spark, [("1", "A", epoch(2024, 1, 1), epoch(2024, 2, 1), 1),
                                 ("1", "B", epoch(2024, 3, 1), None, 2)]),
                "designation", "start_date", "end_date", "status")
    assert got == [("A", D(2024, 1, 1), D(2024, 3, 1), "INACTIVE"),
                   ("B", D(2024, 3, 1), None, "ACTIVE")]


def test_open_period_wins_a_shared_start(spark):
    got = _rows(_history(spark, [("1", "A", epoch(2024, 1, 1), epoch(2024, 2, 1), 1),
                                 ("1", "B", epoch(2024, 1, 1), None, 2)]),
                "designation", "end_date", "status")
    assert got == [("B", None, "ACTIVE")]


def test_zero_length_period_is_dropped(spark):
    assert _history(spark, [("1", "A", epoch(2024, 1, 1), epoch(2024, 1, 1, 5), 1)]).count() == 0


def test_backdated_period_slots_in(spark):
    stored_raw = timeframe_feed(spark, [("1", "A", epoch(2024, 1, 1), None, 1),
                                        ("1", "C", epoch(2024, 6, 1), None, 3),
                                        ("2", "Z", epoch(2023, 1, 1), None, 9)])
    stored_periods = history.dedupe_periods(history.period_lines(stored_raw))
    stored_history = history.chain_history(stored_periods)
    new = timeframe_feed(spark, [("1", "B", epoch(2024, 3, 1), None, 2)])
    merged, periods = history.merge_history(stored_history, stored_periods, new)
    assert _rows(merged, "emp_id", "designation", "start_date", "end_date") == [
        (1, "A", D(2024, 1, 1), D(2024, 3, 1)), (1, "B", D(2024, 3, 1), D(2024, 6, 1)),
        (1, "C", D(2024, 6, 1), None), (2, "Z", D(2023, 1, 1), None)]
    assert periods.count() == 4


def test_headcount_at_midnight_and_at_seven(spark):
    hist = _history(spark, [("1", "Dev", epoch(2024, 1, 1), epoch(2024, 3, 1), 1),
                            ("1", "Lead", epoch(2024, 3, 1), None, 2)])
    midnight = reports.headcount(hist, ts(2024, 3, 1))
    seven = reports.headcount(hist, ts(2024, 3, 1, 7))
    assert _rows(midnight, "designation", "no_of_active_emp") == [("Dev", 1), ("Lead", 1)]
    assert _rows(seven, "designation", "no_of_active_emp") == [("Lead", 1)]


def test_monthly_trend_counts_each_covered_month(spark):
    hist = history_rows(spark, [(1, "A", D(2024, 1, 15), D(2024, 3, 1), 1, "INACTIVE"),
                                (1, "B", D(2024, 3, 1), None, 1, "ACTIVE")])
    trend = reports.headcount_by_month(hist, D(2024, 1, 1), D(2024, 4, 1))
    assert _rows(trend, "month", "designation") == [
        (D(2024, 2, 1), "A"), (D(2024, 3, 1), "B"), (D(2024, 4, 1), "B")]


def test_termination_closes_open_period(spark):
    hist = history_rows(spark, [(1, "A", D(2023, 1, 1), D(2024, 1, 1), 5, "INACTIVE"),
                                (1, "B", D(2024, 1, 1), None, 6, "ACTIVE"),
                                (2, "C", D(2024, 2, 1), None, 7, "ACTIVE"),
                                (3, "D", D(2024, 1, 1), None, 8, "ACTIVE")])
    terms = spark.createDataFrame([(1, ts(2024, 1, 20, 15)), (2, ts(2024, 1, 25)), (3, None)],
                                  "emp_id bigint, terminated_at timestamp")
    got = _rows(history.apply_terminations(hist, terms), "emp_id", "start_date", "end_date", "status")
    assert got == [(1, D(2023, 1, 1), D(2024, 1, 1), "INACTIVE"),
                   (1, D(2024, 1, 1), D(2024, 1, 20), "INACTIVE"),
                   (2, D(2024, 2, 1), D(2024, 2, 1), "INACTIVE"),
                   (3, D(2024, 1, 1), None, "ACTIVE")]


# -- leave, holidays, quotas ----------------------------------------------------------

def _state(spark, rows):
    active = spark.createDataFrame([(1,), (2,), (3,)], "emp_id bigint")
    return leave.leave_votes(leave.leave_log(leave_feed(spark, rows), active))


def test_leave_dates_parse_strictly(spark):
    texts = ["2024-3-4", "2024-03-04", "2024-02-30", "15-03-2024", "2024/03/15", "", " 2024-03-04",
             "2024-003-04", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_ymd("t")).collect()]
    assert got == [D(2024, 3, 4), D(2024, 3, 4)] + [None] * 7


def test_votes(spark):
    later = LANDED + dt.timedelta(days=3)
    state = _state(spark, [
        (1, "2024-03-04", "ACTIVE"), (1, "2024-03-04", "CANCELLED"),
        (2, "2024-03-04", "ACTIVE"), (2, "2024-03-04", "ACTIVE"), (2, "2024-03-04", "CANCELLED"),
        (3, "2024-3-4", "ACTIVE"), (3, "2024-03-04", "CANCELLED", "absence_2.csv", later),
        (3, "2024-03-05", "active"), (3, "2024-03-06", "PENDING"), (4, "2024-03-04", "ACTIVE")])
    assert _rows(state, "emp_id", "date", "status", "active_votes", "cancelled_votes") == [
        (1, D(2024, 3, 4), "CANCELLED", 1, 1), (2, D(2024, 3, 4), "ACTIVE", 2, 1),
        (3, D(2024, 3, 4), "CANCELLED", 1, 1)]
    assert state.filter("emp_id = 3").first()["ingest_timestamp"] == later.replace(tzinfo=None)


def test_largest_valid_quota(spark):
    raw = spark.createDataFrame([(1, -1, 2024), (1, 20, 2024), (1, 25, 2024), (1, 30, 1999),
                                 (1, 0, 2025), (9, 10, 2024)],
                                "emp_id bigint, leave_quota int, year int")
    active = spark.createDataFrame([(1,)], "emp_id bigint")
    got = _rows(quotas.merge_quotas(None, raw, active), "emp_id", "year", "leave_quota")
    assert got == [(1, 2024, 25), (1, 2025, 0)]


def test_greatest_reason_per_date(spark):
    rows = [("Alpha", D(2024, 5, 1)), ("Zeta", D(2024, 5, 1)), (None, D(2024, 5, 2)),
            ("X", None)]
    cal = holidays.holiday_calendar(holiday_rows(spark, rows + rows))
    assert _rows(cal, "date", "reason", "leave_year") == [(D(2024, 5, 1), "Zeta", 2024)]


def test_working_days(spark):
    hol = holidays.holiday_calendar(holiday_rows(spark, [("New", D(2024, 1, 1)),
                                                         ("Sat", D(2024, 1, 6))]))
    days = calendar.working_days(spark, hol, D(2024, 1, 1), D(2024, 1, 7))
    assert _rows(days, "date") == [(D(2024, 1, d),) for d in (2, 3, 4, 5)]
    assert calendar.working_days(spark, hol, D(2024, 2, 1), D(2024, 1, 1)).count() == 0


def test_chargeable_leave_skips_weekends_holidays_and_cancellations(spark):
    hol = holidays.holiday_calendar(holiday_rows(spark, [("New", D(2024, 1, 1))]))
    state = _state(spark, [(1, "2024-01-01", "ACTIVE"), (1, "2024-01-02", "ACTIVE"),
                           (1, "2024-01-02", "ACTIVE"), (1, "2024-01-03", "CANCELLED"),
                           (1, "2024-01-06", "ACTIVE"), (1, "2024-02-01", "ACTIVE")])
    days = calendar.chargeable_leave(spark, state, hol, D(2024, 1, 1), D(2024, 1, 31))
    assert _rows(days, "emp_id", "date") == [(1, D(2024, 1, 2))]


def test_heavy_leave_is_strictly_above(spark):
    cal = spark.range(25).select(F.date_add(F.lit(D(2024, 1, 1)), F.col("id").cast("int")).alias("date"))
    taken = spark.createDataFrame([(1, D(2024, 1, 2)), (1, D(2024, 1, 3)),
                                   (2, D(2024, 1, 2)), (2, D(2024, 1, 3)), (2, D(2024, 1, 4))],
                                  "emp_id bigint, date date")
    assert _rows(reports.heavy_leave(taken, cal), "emp_id", "upcoming_leaves") == [(2, 3)]


def _usage(spark, rows):
    return spark.createDataFrame(rows, "emp_id bigint, leave_count bigint, leave_quota int, "
                                       "used_percent double")


def test_high_usage_thresholds(spark):
    usage = _usage(spark, [(1, 8, 10, 80.0), (2, 7, 10, 70.0), (3, 3, 0, None)])
    assert _rows(reports.high_usage(usage), "emp_id") == [(1,)]
    assert reports.high_usage(usage, strict=True).count() == 0


def test_quota_usage_zero_quota_is_null(spark):
    taken = spark.createDataFrame([(1, D(2024, 1, 2)), (2, D(2024, 1, 2))], "emp_id bigint, date date")
    quota = spark.createDataFrame([(1, 2024, 0), (2, 2024, 3), (2, 2023, 9)],
                                  "emp_id bigint, year int, leave_quota int")
    got = _rows(reports.quota_usage(taken, quota, 2024), "emp_id", "leave_count", "used_percent")
    assert got[0] == (1, 1, None) and got[1][:2] == (2, 1) and abs(got[1][2] - 100 / 3) < 1e-9


def test_alert_message_and_ledger_years(spark):
    high = _usage(spark, [(7, 8, 10, 80.0), (8, 5, 6, 500 / 6), (9, 27, 32, 84.375)])
    ledger = spark.createDataFrame([(8, 2023), (9, 2024)], "emp_id bigint, year int")
    got = {r.emp_id: r.message for r in reports.new_alerts(high, ledger, 2024).collect()}
    assert got == {
        7: "Dear Manager, Employee with ID 7 has used 80.0 % of their leave quota in 2024.",
        8: "Dear Manager, Employee with ID 8 has used 83.33 % of their leave quota in 2024."}
    one = reports.new_alerts(_usage(spark, [(9, 27, 32, 84.375)]), ledger.limit(0), 2024)
    assert "84.38 %" in one.first().message


# -- messages ---------------------------------------------------------------------------

def _records(spark, values):
    rows = [("t", 0, i, ts(2024, 1, 1), None,
             v if isinstance(v, bytes) or v is None else v.encode())
            for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "topic string, partition int, offset bigint, kafka_ts timestamp, key binary, "
              "value binary")


def test_parse_keeps_only_complete_messages(spark):
    # Made-up payloads for the test, including broken ones.
    values = ['{"sender": "1", "receiver": "2", "message": "hi"}',
              '{"sender": 3, "receiver": " 4 ", "message": "x", "flag": true}',
              '{"sender": "1", "receiver": "2", "message": "cut',
              '{"sender": "1", "message": "no receiver"}',
              '{"sender": "1", "receiver": null, "message": "null receiver"}',
              '{"sender": "x1", "receiver": "2", "message": "bad id"}',
              '{"sender": 5.0, "receiver": "2", "message": "float id"}',
              '{"sender": "1", "receiver": "2", "message": null}',
              '{"sender": "1", "receiver": "2", "message": "tail"} trailing',
              '[{"sender": "1", "receiver": "2", "message": "array"}]',
              b'{"sender": "1", "receiver": "2", "message": "bad \xff bytes"}',
              None, "not json"]
    got = _rows(parse_records(_records(spark, values)), "offset", "sender", "receiver", "message")
    assert got == [(0, 1, 2, "hi"), (1, 3, 4, "x")]


def _flags(spark, words, texts):
    df = spark.createDataFrame([(t,) for t in texts], "message string")
    return [r.flag for r in messages.flag_messages(df, words).collect()]


def test_flags_are_literal_case_insensitive_substrings(spark):
    assert _flags(spark, ["bad"], ["badge", "Bad bad", "good", "B A D"]) == [True, True, False, False]
    assert _flags(spark, ["a.c", "x+y", "p|q"], ["abc", "xy", "xxy", "p", "A.C!", "X+Y", "P|Q"]) == [
        False, False, False, False, True, True, True]
    assert _flags(spark, [], ["anything"]) == [False]


def test_lexicon_lowercases_and_dedupes(spark):
    words = spark.createDataFrame([("ABC",), ("abc",), ("A.C",), ("",), (" Q",)], "word string")
    assert sorted(r.word for r in messages.lexicon(words).collect()) == [" q", "a.c", "abc"]


def test_word_list_file_feeds_the_lexicon(spark, tmp_path):
    from staffwise.sources.feeds import read_word_list
    # A made-up word list in the JSON array format, spread over lines.
    path = tmp_path / "words.json"
    path.write_text('["ABC1234567",\n "A.B+C|D*EF", "abc1234567", null]')
    words = read_word_list(spark, str(path))
    assert sorted(r.word for r in messages.lexicon(words).collect()) == ["a.b+c|d*ef", "abc1234567"]


def test_counts_sent_and_received(spark):
    df = spark.createDataFrame([(1, 2, True), (1, 2, True), (2, 1, False), (5, 5, True)],
                               "sender bigint, receiver bigint, flag boolean")
    assert _rows(messages.message_counts(df), "emp_id", "sent", "received") == [
        (1, 2, 0), (2, 0, 2), (5, 1, 1)]


# -- strikes ----------------------------------------------------------------------------

def test_rolling_window_starts_at_midnight_31_days_before(spark):
    events = flagged(spark, [(1, ts(2024, 1, 29, 23, 59, 59)), (1, ts(2024, 1, 30)),
                             (1, ts(2024, 3, 1, 7, 0, 1))])
    got = _rows(strikes.rolling_strikes(events, ts(2024, 3, 1, 7)), "sender", "strike_count")
    assert got == [(1, 1)]


def test_rolling_tenth_message_terminates(spark):
    times = [ts(2024, 3, 1, h) for h in range(12)]
    got = strikes.rolling_strikes(flagged(spark, [(1, t) for t in times]), ts(2024, 3, 2)).first()
    assert got.strike_count == 12 and got.terminated_at == times[9].replace(tzinfo=None)


def test_rolling_snapshots_window_edges(spark):
    times = [ts(2024, 2, 29), ts(2024, 3, 1), ts(2024, 3, 1, 0, 0, 1), ts(2024, 1, 30, 23, 59, 59)]
    snaps = strikes.rolling_snapshots(flagged(spark, [(1, t) for t in times]),
                                      D(2024, 2, 1), D(2024, 4, 1))
    got = {r.snapshot: r.strike_count for r in snaps.collect()}
    # 03-01 00:00 counts 01-30 00:00 .. 03-01 00:00; 04-01 counts 03-01 .. 04-01.
    assert got == {ts(2024, 2, 1).replace(tzinfo=None): 1,
                   ts(2024, 3, 1).replace(tzinfo=None): 3,
                   ts(2024, 4, 1).replace(tzinfo=None): 2}


def _cooldown(spark, times, instant):
    rows = strikes.monthly_cooldown(flagged(spark, [(1, t) for t in times]), instant).collect()
    return (rows[0].strike_count, rows[0].terminated_at) if rows else None


def test_cooldown_removes_one_strike_per_month(spark):
    jan = [ts(2024, 1, d) for d in (3, 4, 5)]
    assert _cooldown(spark, jan, ts(2024, 2, 1)) == (2, None)
    assert _cooldown(spark, jan, ts(2024, 3, 1)) == (1, None)
    assert _cooldown(spark, jan, ts(2024, 6, 1)) == (0, None)


def test_cooldown_nine_then_one(spark):
    times = [ts(2024, 1, d) for d in range(2, 11)] + [ts(2024, 2, 10)]
    assert _cooldown(spark, times, ts(2024, 2, 29)) == (9, None)


def test_cooldown_ten_is_permanent(spark):
    times = [ts(2024, 1, d) for d in range(2, 12)]
    assert _cooldown(spark, times, ts(2024, 6, 1)) == (10, times[9].replace(tzinfo=None))


def test_cooldown_month_start_goes_before_a_message_at_the_same_instant(spark):
    times = [ts(2024, 1, 5)] * 9 + [ts(2024, 2, 1)]
    assert _cooldown(spark, times, ts(2024, 2, 1)) == (9, None)


def test_snapshots_match_single_instants(spark):
    times = ([ts(2024, 1, d, 10) for d in range(2, 9)] + [ts(2024, 2, 1)] * 3
             + [ts(2024, 3, 15)] * 4)
    events = flagged(spark, [(1, t) for t in times])
    snaps = strikes.cooldown_snapshots(events, D(2024, 1, 1), D(2024, 5, 1))
    got = {r.snapshot: (r.strike_count, r.terminated_at) for r in snaps.collect()}
    for month in (2, 3, 4, 5):
        instant = ts(2024, month, 1)
        assert got[instant.replace(tzinfo=None)] == _cooldown(spark, times, instant)
    assert ts(2024, 1, 1).replace(tzinfo=None) not in got


def test_salary_ladder_and_enrolment(spark):
    hist = history_rows(spark, [(s, "A", D(2024, 1, 1), None, 100000, "ACTIVE")
                                for s in (1, 2, 3, 4)] + [(5, "A", D(2024, 1, 1), None, None, "ACTIVE")])
    counts = spark.createDataFrame([(2, 3, None), (3, 12, ts(2024, 1, 9)), (5, 2, None)],
                                   "sender bigint, strike_count bigint, terminated_at timestamp")
    rows = {r.sender: r for r in strikes.strike_table(hist, counts).collect()}
    assert rows[1].current_salary == 100000 and rows[1].num_of_strikes == 0 and rows[1].strike1 is None
    assert abs(rows[2].current_salary - 72900) < 1e-6 and rows[2].strike4 is None
    assert rows[3].num_of_strikes == 10 and abs(rows[3].current_salary - 34867.844009999995) < 1e-6
    assert rows[5].current_salary is None and rows[5].strike1 is None and rows[5].num_of_strikes == 2
