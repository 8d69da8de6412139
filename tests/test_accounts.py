"""Online time, linked accounts and fields of documents on small made-up rows, against step-by-step models."""

import datetime as dt
import json
import random
from collections import defaultdict

import pytest

from campuspulse.operators import accounts, fields
from campuspulse.sources.tables import TOPIC_SCHEMA

LINES = "client_id STRING, user_id BIGINT, delta INT, arrival_ts TIMESTAMP, kpart INT, koffset BIGINT"
T0 = dt.datetime(2026, 3, 2)  # 08:00 local time; local midnight is at 16:00


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_linked_accounts_match_a_model(spark):
    rng = random.Random(5)
    ids = [None, "", *[f"k{n}" for n in range(90)]]
    rows = [(rng.choice(ids), rng.randrange(100), rng.choice(ids)) for _ in range(70)] + [("x", None, "y"), (None, 500, "")]
    rows += [(f"chain{n // 2}", 1000 - n, f"link{(n + 1) // 2}") for n in range(40)]
    label = {user: user for _, user, _ in rows if user is not None}
    for _ in rows:
        for place in (0, 2):
            least = {}
            for row in rows:
                if row[1] is not None and row[place]:
                    least[row[place]] = min(least.get(row[place], 1 << 60), label[row[1]])
            for row in rows:
                if row[1] is not None and row[place]:
                    label[row[1]] = min(label[row[1]], least[row[place]])
    clients = defaultdict(set)
    for client, user, _ in rows:
        if user is not None and client:
            clients[label[user]].add(client)
    sizes = list(label.values())
    expected = {(user, root, sizes.count(root), len(clients[root])) for user, root in label.items()}
    bindings = spark.createDataFrame(rows * 2, "client_id STRING, user_id BIGINT, device_id STRING")
    got = accounts.linked_accounts(bindings).collect()
    assert len(got) == len(label) and {tuple(r) for r in got} == expected


def test_fields_of_documents(spark):
    pair = lambda name, value: {"Name": name, "Value": value}
    change = lambda seconds, *pairs: json.dumps({"ts": seconds << 32, "op": "i", "ns": "db.a", "o": list(pairs)})
    values = [
        change(100, pair("questionList", [[pair("valid", "1")], [pair("valid", "0")]]), pair("n", 1.5), pair("empty", [])),
        change(200, pair("$set", [pair("handIn", 3)]), pair("n", None), pair("extra", {"deep": {"x": True}})),
        change(50, pair("n", 7)), '{"ts":1,"ns":"db.a","o":"text"}', '{"ns":"db.a"}', "no object", None,
    ]
    rows = [(0, n, T0, value) for n, value in enumerate(values)]
    got = fields.collection_fields(spark.createDataFrame(rows + rows[:1], TOPIC_SCHEMA)).collect()
    second = lambda ts: int((ts - dt.datetime(1970, 1, 1)).total_seconds())
    assert {(r.path, r.type): (r.records, second(r.first_at), second(r.last_at)) for r in got} == {
        ("questionList", "array"): (1, 100, 100), ("questionList[]", "document"): (1, 100, 100),
        ("questionList[].valid", "string"): (1, 100, 100), ("n", "number"): (2, 50, 100), ("n", "null"): (1, 200, 200),
        ("empty", "array"): (1, 100, 100), ("$set", "document"): (1, 200, 200), ("$set.handIn", "number"): (1, 200, 200),
        ("extra", "object"): (1, 200, 200), ("extra.deep", "object"): (1, 200, 200), ("extra.deep.x", "boolean"): (1, 200, 200),
    }
