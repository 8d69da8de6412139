"""Decoders and rejects on small hand-built records (all values made up for the tests)."""

import datetime as dt
import json

from campuspulse.operators import decode

ARRIVED = dt.datetime(2026, 3, 2, 1, 0, 0)
TOPIC = "kpart INT, koffset BIGINT, kafka_ts TIMESTAMP, value STRING"


def _topic(spark, values):
    return spark.createDataFrame([(0, i, ARRIVED, v) for i, v in enumerate(values)], TOPIC)


def _oplog(op, ns, pairs, o2=None, ts=(1772400000 << 32) + 3):
    rec = {"ts": ts, "op": op, "ns": ns, "o": [{"Name": n, "Value": v} for n, v in pairs]}
    if o2:
        rec["o2"] = {"_id": o2}
    return json.dumps(rec)


def test_decode_oplog_last_pair_wins_and_values_become_text(spark):
    value = _oplog("i", "cw_parts.work", [("_id", "w1"), ("subject", 3), ("subject", 5), ("flag", True), ("list", [1, 2]), ("gone", None)])
    rows = {r.name: r for r in decode.decode_oplog(_topic(spark, [value, value[:-3]])).collect()}
    assert rows["subject"].value == "5"
    assert rows["flag"].value == "true"
    assert rows["list"].value == "[1,2]"
    assert rows["gone"].value is None
    assert rows["_id"].doc_id == "w1" and rows["_id"].ordinal == 3
    assert rows["_id"].change_ts == dt.datetime(2026, 3, 1, 21, 20)


def test_decode_patch_reads_handin_and_roster(spark):
    handin = _oplog("u", "cw_exam.teacherExam", [("$set", [{"Name": "handIn", "Value": 7}])], o2="w1")
    roster = _oplog("u", "classroom_platform.ClassroomBase", [("$set", [{"Name": "totalIds", "Value": [1, 2, 3]}])], o2="r1")
    inc = _oplog("u", "cw_parts.work", [("$inc", [{"Name": "handIn", "Value": 1}])], o2="w2")
    rows = {r.doc_id: r for r in decode.decode_patch(_topic(spark, [handin, roster, inc])).collect()}
    assert set(rows) == {"w1", "r1"}
    assert (rows["w1"].entity, rows["w1"].value) == ("handin", 7)
    assert (rows["r1"].entity, rows["r1"].value) == ("roster", 3)


def test_presence_tokens_and_steps(spark):
    lines = [
        "d t INFO [h] Hub - session s1 client c1 state \"online\",ip=1",
        "d t INFO [h] Hub  -  session s1 client c2 state \"offline\",ip=1",
        "d t INFO [h] Hub - session s1 client c3 state \"away\",ip=1",
        "too short line",
    ]
    rows = {r.client_id: r.delta for r in decode.decode_presence_log(_topic(spark, lines)).collect()}
    assert rows == {"c1": 1, "c2": -1, "c3": 0}


def test_access_time_and_anonymous_users(spark):
    rec = lambda uid, t: json.dumps({"UserId": uid, "request": "/x", "appName": "a", "method": "GET", "time_local": t})
    raw = _topic(spark, [rec(" 42 ", "02/Mar/2026:7:05:09 +0800"), rec("-", "02/Mar/2026:12:00:00 +0800"), rec("12a7", "x")])
    access = decode.decode_access_log(raw)
    times = {r.koffset: r.event_ts for r in access.collect()}
    assert times[0] == dt.datetime(2026, 3, 1, 23, 5, 9) and times[1] == dt.datetime(2026, 3, 2, 4, 0) and times[2] is None
    assert [r.user_id for r in decode.drop_anonymous(access).collect()] == [42]


def test_copies_count_once(spark):
    value = _oplog("i", "drill.game", [("_id", "g")])
    raw = spark.createDataFrame([(0, 1, ARRIVED, value), (0, 1, ARRIVED, value), (0, 2, ARRIVED, value)], TOPIC)
    assert decode.route_oplog(raw).count() == 2
