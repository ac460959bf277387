"""Properties checked against brute-force Python versions on generated rows.

Each example packs many independent cases (one per sender, employee or text)
into one DataFrame, so a single Spark job checks them all.
"""

import datetime as dt
import random
import re

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from staffwise.operators import history, messages, strikes
from tests.helpers import spark_rows
from tests.rows import flagged, timeframe_feed, ts

# Shrinking re-runs Spark jobs many times; failures are reported unshrunk.
SETTINGS = settings(max_examples=12, deadline=None,
                    phases=[Phase.explicit, Phase.reuse, Phase.generate],
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
UTC = dt.timezone.utc
BASE = ts(2024, 1, 1)


def month_starts(after, until):
    """Month starts m with after < m <= until."""
    out, m = [], dt.datetime(after.year, after.month, 1, tzinfo=UTC)
    while m <= until:
        if m > after:
            out.append(m)
        m = dt.datetime(m.year + (m.month == 12), m.month % 12 + 1, 1, tzinfo=UTC)
    return out


def brute_cooldown(times, until):
    """Event-by-event simulation of the cooldown policy."""
    times = sorted(t for t in times if t <= until)
    if not times:
        return None
    events = [(t, 0) for t in month_starts(times[0], until)] + [(t, 1) for t in times]
    strikes_now, term = 0, None
    for t, kind in sorted(events):
        if term is not None:
            break
        if kind == 0:
            strikes_now = max(strikes_now - 1, 0)
        else:
            strikes_now += 1
            if strikes_now >= 10:
                strikes_now, term = 10, t
    return strikes_now, term


# Offsets in hours from 2024-01-01; multiples of 24 * 31 land near month starts,
# and some land exactly on 00:00 of the 1st.
_offset = st.one_of(st.integers(0, 24 * 180), st.sampled_from([744, 1440, 2184, 2904, 3648]))
_sender = st.lists(_offset, min_size=1, max_size=30)


@SETTINGS
@given(st.lists(_sender, min_size=1, max_size=25),
       st.sampled_from([ts(2024, 3, 1), ts(2024, 4, 15, 7), ts(2024, 7, 1, 7)]))
def test_cooldown_fold_matches_simulation(spark, senders, until):
    rows = [(i, BASE + dt.timedelta(hours=h)) for i, hours in enumerate(senders) for h in hours]
    got = {r.sender: (r.strike_count, r.terminated_at)
           for r in strikes.monthly_cooldown(flagged(spark, rows), until).collect()}
    for i, hours in enumerate(senders):
        want = brute_cooldown([BASE + dt.timedelta(hours=h) for h in hours], until)
        if want is None:
            assert i not in got
        else:
            assert got[i] == (want[0], want[1] and want[1].replace(tzinfo=None))


_text = st.text(alphabet="abAB.+|*()-x ", max_size=12)


@SETTINGS
@given(st.lists(st.text(alphabet="aB.+|*()-", min_size=1, max_size=3), max_size=6),
       st.lists(_text, min_size=1, max_size=40))
def test_flag_matches_plain_substring_search(spark, words, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, message string")
    got = {r.i: r.flag for r in messages.flag_messages(df, [w.lower() for w in words]).collect()}
    for i, t in enumerate(texts):
        assert got[i] == any(w.lower() in t.lower() for w in words)


def test_trie_pattern_matches_plain_search():
    from staffwise.functions.text import contains_any_pattern
    words = ["abc", "ab", "a.c", "x|y", "b(c)", "zz*"]
    pattern = re.compile(contains_any_pattern(words))
    for text in ["ab", "xabx", "a.c", "aXc", "x|y", "xy", "b(c)", "bc", "zz*", "zzz", ""]:
        assert bool(pattern.search(text)) == any(w in text for w in words)


_period = st.tuples(st.integers(0, 3), st.integers(0, 40), st.one_of(st.none(), st.integers(0, 45)),
                    st.sampled_from(["A", "B", None]), st.one_of(st.none(), st.integers(1, 5)))


@SETTINGS
@given(st.lists(_period, max_size=25), st.lists(_period, min_size=1, max_size=10))
def test_increment_equals_rebuild(spark, stored, incoming):
    def lines(rows, landed):
        day = 86_400
        start = int(ts(2024, 1, 1).timestamp())
        return [(str(e), d, start + s * day + 3600, None if en is None else start + en * day, sal,
                 "f.csv", landed) for e, s, en, d, sal in rows]

    early, late = ts(2024, 1, 1), ts(2024, 2, 1)
    old = timeframe_feed(spark, lines(stored, early))
    new = timeframe_feed(spark, lines(incoming, late))
    old_periods = history.dedupe_periods(history.period_lines(old))
    merged, periods = history.merge_history(history.chain_history(old_periods), old_periods, new)
    rebuilt = history.chain_history(history.period_lines(old.unionByName(new)))
    assert spark_rows(merged) == spark_rows(rebuilt)
    assert spark_rows(periods) == spark_rows(
        history.dedupe_periods(history.period_lines(old.unionByName(new))))
