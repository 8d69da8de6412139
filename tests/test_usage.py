"""Sessions, attendance, endpoint health, completion and the record index on small made-up rows, against step-by-step models."""

import datetime as dt
import json
import math
import random
from collections import defaultdict

from campuspulse.operators import attendance, endpoints, metrics, record_index, registry, sessions
from campuspulse.sources.tables import TOPIC_SCHEMA

T0 = dt.datetime(2026, 3, 2, 1, 0, 0)  # 09:00 local time


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_a_pause_of_exactly_half_an_hour_stays_in_the_session(spark):
    rows = [(1, at(0), 1), (1, at(30), 2), (1, at(60) + dt.timedelta(microseconds=1), 2), (2, at(0), 4), (2, at(0), 4)]
    got = sessions.user_sessions(spark.createDataFrame(rows, "user_id BIGINT, ts TIMESTAMP, topic INT")).collect()
    assert {tuple(r) for r in got} == {(1, at(0), at(30), 2, 2), (1, rows[2][1], rows[2][1], 1, 1), (2, at(0), at(0), 2, 1)}


def test_sessions_match_a_model(spark):
    rng = random.Random(1)
    rows = [(rng.randrange(5), at(rng.randrange(4000)), 1 << rng.randrange(4)) for _ in range(500)]
    expected = []
    for user, ts, topic in sorted(rows):
        if expected and expected[-1][0] == user and ts - expected[-1][2] <= dt.timedelta(minutes=30):
            expected[-1][2:] = [ts, expected[-1][3] + 1, expected[-1][4] | {topic}]
        else:
            expected.append([user, ts, ts, 1, {topic}])
    got = sessions.user_sessions(spark.createDataFrame(rows, "user_id BIGINT, ts TIMESTAMP, topic INT")).collect()
    assert sorted(tuple(r) for r in got) == [(u, a, b, n, len(topics)) for u, a, b, n, topics in expected]


def test_events_without_user_or_time_are_left_out(spark):
    frame = lambda rows, time: spark.createDataFrame(rows, f"user_id BIGINT, {time} TIMESTAMP, entity STRING")
    events = sessions.user_events(
        frame([(1, at(0), ""), (None, at(0), "")], "event_ts"), frame([(1, None, "")], "event_ts"),
        frame([(1, at(1), "direct"), (1, at(2), "group"), (2, at(3), "group_message")], "created_at"), frame([(3, at(4), "")], "update_ts"),
    )
    assert sorted(tuple(r) for r in events.collect()) == [(1, at(0), 1), (1, at(1), 4), (2, at(3), 4), (3, at(4), 8)]


EVENTS = "room_id STRING, user_id BIGINT, delta INT, event_ts TIMESTAMP, kpart INT, koffset BIGINT"
CLASSES = "room_id STRING, started_at TIMESTAMP, ended_at TIMESTAMP"


def test_attendance_of_one_user(spark):
    """A class from 09:00 to 09:40; a join at 08:55, a leave at 09:10 and a join at 09:30 that lasts."""
    events = [("r", 5, 1, at(-5), 0, 1), ("r", 5, -1, at(10), 0, 2), ("r", 5, 1, at(30), 0, 3), ("r", None, 1, at(0), 0, 4)]
    stays = attendance.room_stays(spark.createDataFrame(events, EVENTS))
    assert max(r.went for r in stays.collect()) == dt.datetime(2026, 3, 2, 16)  # local midnight
    got = attendance.class_attendance(spark.createDataFrame([("r", at(0), at(40)), ("r", at(50), at(50))], CLASSES), stays).collect()
    assert [tuple(r) for r in got] == [("r", at(0), at(40), 5, at(0), 1200)]


def test_attendance_matches_a_model(spark):
    rng = random.Random(2)
    events = [(rng.choice("ab"), rng.randrange(4), rng.choice([1, -1]), at(rng.randrange(3000)), 0, n) for n in range(400)]
    classes = []
    for room in "ab":
        times = sorted(rng.sample(range(3000), 24))
        classes += [(room, at(a), at(b)) for a, b in zip(times[::2], times[1::2])]
    inside, stays = {}, defaultdict(list)
    day_end = lambda ts: (ts + dt.timedelta(hours=8)).replace(hour=0, minute=0) + dt.timedelta(hours=16)
    for room, user, delta, ts, _, _ in sorted(events, key=lambda e: (e[3], e[5])):
        came = inside.get((room, user))
        if came and day_end(came) <= ts:
            stays[room, user].append((came, day_end(came)))
            came = None
        if came and delta == -1:
            stays[room, user].append((came, ts))
            came = None
        elif not came and delta == 1:
            came = ts
        inside[room, user] = came
    for key, came in inside.items():
        if came:
            stays[key].append((came, day_end(came)))
    expected = set()
    for room, start, end in classes:
        for (place, user), times in stays.items():
            shared = [(max(a, start), min(b, end)) for a, b in times if place == room and max(a, start) < min(b, end)]
            if shared:
                expected.add((room, start, end, user, min(a for a, _ in shared), sum(int((b - a).total_seconds()) for a, b in shared)))
    got = attendance.class_attendance(
        spark.createDataFrame(classes, CLASSES), attendance.room_stays(spark.createDataFrame(events, EVENTS))
    )
    assert {tuple(r) for r in got.collect()} == expected and len(expected) > 20


def test_percentiles_are_times_that_occurred(spark):
    rng = random.Random(3)
    rows = [("/a?x=1", at(0), 200, t) for t in (0.1, 0.2, 0.3, 0.4)] + [("/a", at(1), 503, None), ("/b?", at(1), None, None), (None, at(1), 200, 1.0)]
    many = [round(rng.random() * 0.05, 3) for _ in range(333)]
    rows += [("/c", at(2), 599, t) for t in many]
    got = endpoints.endpoint_health_hourly(spark.createDataFrame(rows, "request STRING, event_ts TIMESTAMP, status BIGINT, time_s DOUBLE"))
    exact = lambda percent: sorted(many)[math.ceil(len(many) * percent / 100) - 1]
    expected = {("/a", 5, 1, 0.2, 0.4), ("/b", 1, 0, None, None), ("/c", 333, 333, exact(50), exact(95))}
    assert {tuple(r)[2:] for r in got.collect()} == expected
    assert {(r.day, r.hour) for r in got.collect()} == {(dt.date(2026, 3, 2), 9)}


def test_completion_takes_the_last_update_before_the_deadline(spark):
    works = [("w", 40, at(60), 7), ("none", 10, at(60), 7), ("open", 0, None, None)]
    registered = spark.createDataFrame(works, "work_id STRING, handinnum BIGINT, upto_time TIMESTAMP, school_id BIGINT")
    registered = registered.selectExpr("*", "0L AS first_ts", "0 AS proof")
    updates = [("w", 10, 1), ("w", 30, 60), ("w", 38, 61), ("open", 3, 5), ("unknown", 9, 5)]
    handins = [(0, n, work, value, at(minute), n) for n, (work, value, minute) in enumerate(updates)]
    handins = spark.createDataFrame(handins, "kpart INT, koffset BIGINT, doc_id STRING, value BIGINT, change_ts TIMESTAMP, oplog_ts BIGINT")
    got = metrics.homework_completion(registered, registry.attach_work(handins, registered)).collect()
    assert {(r.work_id, r.by_due, r.latest, r.due_rate) for r in got} == {("w", 30, 38, 0.75), ("none", 0, 0, 0.0), ("open", None, 3, None)}


def test_every_user_that_a_record_names_is_found(spark):
    topic = lambda *values: spark.createDataFrame([(0, n, T0, v) for n, v in enumerate(values)], TOPIC_SCHEMA)
    pair = lambda name, value: {"Name": name, "Value": value}
    change = {"ts": "1", "op": "u", "ns": "x.y", "o": [pair("userId", 1), pair("userId", " 2 "), pair("totalIds", [3, "4", "no", None]),
              pair("$set", [pair("teacherId", "5"), pair("totalIds", [6]), pair("other", 7)]), pair("studentId", "1.5")]}
    images = {"table": "t", "type": "INSERT", "data": [{"from_id": "1", "to_id": "2"}, {"user_id": "3", "from_id": None, "to_id": "1"}]}
    raw = {
        "oplog": topic(json.dumps(change), json.dumps(change) + " x", '{"op":"i","ns":"a"}'),
        "binlog": topic(json.dumps(images)),
        "channel": topic('{"message":"t:a|1|p|room|8|c|1|1772700000000|0"}', '{"message":"t:a|1"}'),
        "presence": topic(" ".join(f"t{n}" for n in range(9)) + ' client x "online,ip=1', "short"),
        "access": topic('{"UserId":"9","request":"/"}', '{"UserId":"-","request":"/"}'),
    }
    bindings = spark.createDataFrame([("client", 10), ("client", 11), ("client", 11), ("other", 12)], "client_id STRING, user_id BIGINT")
    got = sorted((r.topic, r.koffset, r.user_id) for r in record_index.user_record_index(raw, bindings).collect())
    assert got == sorted(
        [("oplog", 0, n) for n in range(1, 7)] + [("binlog", 0, n) for n in (1, 2, 3)] + [("channel", 0, 8), ("access", 0, 9)]
        + [("presence", 0, n) for n in (10, 11)]
    )
