"""Room occupancy, class status and attendance equal a step-by-step model of the four rules."""

import datetime as dt
import math
import random

import pytest

from campuspulse.operators.rooms import class_sessions, class_status_hysteresis, room_timeline

T0 = dt.datetime(2026, 3, 3, 1, 0, 0)
COLS = "kpart INT, koffset BIGINT, room_id STRING, user_id BIGINT, delta INT, event_ts TIMESTAMP, pre_count BIGINT, room_name STRING, subject INT, school_id BIGINT"


def _model(events):
    """events: (room, ts, koffset, delta, roster) -> {koffset: (online, status, started, ended, max_count)}"""
    out, state = {}, {}
    for room, ts, ko, delta, p in sorted(events, key=lambda e: (e[0], e[1], e[2])):
        online, maxc, status, reset = state.get(room, (0, 0, 1, False))
        online = max(0, online + delta)
        if reset:
            maxc = 0
        if delta == 1:
            maxc += 1
        maxc = min(maxc, p)
        opened = online >= math.floor(0.25 * p) or online > 10
        closed = online < 0.25 * p or online < 10
        started = status == 1 and opened
        if started:
            status = 2
        ended = status == 2 and closed
        if ended:
            status = 1
        out[ko] = (online, status, started, ended, maxc)
        state[room] = (online, maxc, status, ended)
    return out


def _frame(spark, events):
    rows = [(0, ko, room, 1, delta, ts, p, "r", 1, 7) for room, ts, ko, delta, p in events]
    return spark.createDataFrame(rows, COLS)


def _random_events(seed, n=900):
    rnd = random.Random(seed)
    events, rosters = [], {"a": 40, "b": 20, "c": 60}
    for i in range(n):
        room = rnd.choice("abc")
        if rnd.random() < 0.02:
            rosters[room] = rnd.choice([3, 20, 30, 44, 60])
        delta = 1 if rnd.random() < 0.55 else -1
        events.append((room, T0 + dt.timedelta(seconds=rnd.randrange(6 * 3600)), i, delta, rosters[room]))
    return events


def test_timeline_matches_model_for_any_chunk_width(spark):
    events = _random_events(7)
    expected = _model(events)
    df = _frame(spark, events)
    for width, size in ((None, None), (120, None), (3600, 25)):
        got = {
            r.koffset: (r.online, r.status, r.started, r.ended, r.max_count)
            for r in room_timeline(df, chunk_seconds=width, chunk_rows=size).collect()
        }
        assert got == expected, width


def _sequence(spark, roster, deltas):
    events = [("x", T0 + dt.timedelta(seconds=i), i, d, roster) for i, d in enumerate(deltas)]
    return {r.koffset: r for r in room_timeline(_frame(spark, events)).collect()}


def test_roster_40_starts_at_event_10_and_ends_at_event_15(spark):
    rows = _sequence(spark, 40, [1] * 12 + [-1] * 3)
    starts = sorted(k + 1 for k, r in rows.items() if r.started)
    ends = sorted(k + 1 for k, r in rows.items() if r.ended)
    assert starts == [10] and ends == [15]
    assert rows[14].max_count == 12 and not rows[14].instant


def test_roster_20_gives_instant_classes_then_a_class(spark):
    rows = _sequence(spark, 20, [1] * 10)
    assert sorted(k + 1 for k, r in rows.items() if r.instant) == [5, 6, 7, 8, 9]
    assert rows[9].status == 2 and rows[9].max_count == 1


def test_roster_3_leave_gives_one_instant_row(spark):
    rows = _sequence(spark, 3, [-1])
    assert rows[0].online == 0 and rows[0].instant


def test_sessions_pair_starts_with_ends(spark):
    events = [("x", T0 + dt.timedelta(seconds=i), i, d, 40) for i, d in enumerate([1] * 12 + [-1] * 3)]
    sessions = class_sessions(room_timeline(_frame(spark, events))).collect()
    assert len(sessions) == 1
    s = sessions[0]
    assert s.duration_s == 5 and s.attendance == 12 and s.roster == 40 and not s.instant


@pytest.mark.parametrize("chunk_seconds", [5, 600, 86_400])
def test_hysteresis_matches_model(spark, chunk_seconds):
    events = _random_events(11, n=600)
    df = _frame(spark, events)
    timeline = room_timeline(df)
    got = {(r.room_id, r.window_start): (r.status, r.started, r.ended) for r in class_status_hysteresis(timeline, chunk_seconds=chunk_seconds).collect()}
    last = {}
    online_after = {ko: v[0] for ko, v in _model(events).items()}
    for room, ts, ko, delta, p in sorted(events, key=lambda e: (e[0], e[1], e[2])):
        w = ts - dt.timedelta(seconds=ts.second % 5, microseconds=ts.microsecond)
        last[(room, w)] = (online_after[ko], p)
    status, expected = {}, {}
    for (room, w) in sorted(last):
        online, p = last[(room, w)]
        before = status.get(room, 1)
        after = before
        if before == 1 and online >= math.floor(0.3 * p):
            after = 2
        elif before == 2 and online < 0.2 * p:
            after = 1
        status[room] = after
        expected[(room, w)] = (after, before == 1 and after == 2, before == 2 and after == 1)
    assert got == expected
