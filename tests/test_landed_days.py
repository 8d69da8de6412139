"""Landed days in any number of files, and records that were delivered before."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from campuspulse.plans import streams
from campuspulse.sources.tables import TOPIC_SCHEMA


@pytest.fixture
def many_files(spark):
    """Shuffles keep all their parts, as those of large tables do, so that days are landed in several files."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, "true")


def access_log(spark):
    """Made-up requests: one every ten minutes on two days, by turns in four broker partitions."""
    start = datetime.datetime(2026, 3, 5, 1)
    rows = []
    for n in range(160):
        at = start + datetime.timedelta(days=n // 80, minutes=10 * (n % 80))
        line = {"UserId": "1", "request": "/a", "appName": "app", "method": "GET", "time_local": at.strftime("%d/%b/%Y:%H:%M:%S +0000")}
        rows.append((n % 4, n, at, json.dumps(line)))
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_pulses_of_a_day_in_several_files_are_complete(spark, tmp_path, many_files):
    access_log(spark).write.parquet(str(tmp_path / "access_msgs.parquet"))
    spark.createDataFrame([(1, 7, "u", 1, "s")], "user_id BIGINT, school_id BIGINT, user_name STRING, user_type INT, school_name STRING").write.parquet(
        str(tmp_path / "users.parquet")
    )
    spark.createDataFrame(
        [(7, "s", "p", "c", "d", 0, 1)],
        "school_id BIGINT, school_name STRING, province STRING, city STRING, county STRING, deleted INT, status INT",
    ).write.parquet(str(tmp_path / "schools.parquet"))
    assert streams.activity_pulse_late_drop(spark, str(tmp_path)).agg(F.sum("num")).first()[0] == 160


def test_hand_ins_are_followed_where_only_their_topic_is_there(spark, tmp_path):
    """Made-up messages: an assignment and an update that says how many have handed it in."""
    start = 1772700000
    fields = {"_id": "w", "handInNum": 9, "topicNum": 2, "subject": 1, "teacherId": 5, "updateTime": start * 1000}
    pairs = lambda values: [{"Name": name, "Value": value} for name, value in values.items()]
    insert = {"ts": str(start << 32), "op": "i", "ns": "cw_parts.work", "o": pairs(fields)}
    update = {"ts": str((start + 60) << 32), "op": "u", "ns": "cw_parts.work", "o": pairs({"$set": pairs({"handIn": 3})}), "o2": {"_id": "w"}}
    records = [(0, n, datetime.datetime(2026, 3, 5, 12), json.dumps(record)) for n, record in enumerate([insert, update])]
    for name, rows, schema in (
        ("oplog_msgs", records, TOPIC_SCHEMA),
        ("users", [], "user_id BIGINT, school_id BIGINT, user_name STRING, user_type INT, school_name STRING"),
        ("schools", [], "school_id BIGINT, school_name STRING, province STRING, city STRING, county STRING, deleted INT, status INT"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    progress = streams.handin_progress_stream(spark, str(tmp_path)).collect()
    assert [(r.work_id, r.handin_num, r.check_num) for r in progress] == [("w", 3, 1)]


def joins(plan):
    """How many joins a query has to run, besides those whose rows are kept."""
    children = [plan.children().apply(n) for n in range(plan.children().size())]
    return (plan.nodeName() == "Join") + sum(joins(child) for child in children)
