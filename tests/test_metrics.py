"""Worked examples of the counters (values made up for the tests)."""

import datetime as dt

from campuspulse.operators import actions, metrics

T = dt.datetime(2026, 3, 2, 2, 0, 0)


def test_homework_sums_students_and_questions(spark):
    works = spark.createDataFrame(
        [(T, 1, 2, 30, 5), (T, 1, 2, 20, 10)], "update_ts TIMESTAMP, school_id BIGINT, subject INT, hand_in_num BIGINT, topic_num BIGINT"
    )
    row = metrics.homework_hourly(works).collect()[0]
    assert (row.works, row.works_num, row.hour) == (50, 350, 10)


def test_compat_counting_doubles_repeats(spark):
    pulses = spark.createDataFrame(
        [(T, 1, 4, 3, "p"), (T + dt.timedelta(seconds=1), 1, 4, 4, "p")],
        "window_start TIMESTAMP, school_id BIGINT, user_type INT, num BIGINT, first_app STRING",
    )
    catalog = spark.createDataFrame([("p", "prod", None)], "package_name STRING, product STRING, audience STRING")
    assert metrics.activity_hourly_compat(pulses, catalog).collect()[0]["count"] == 11


def test_auto_graded_depends_on_work_kind(spark):
    subs = spark.createDataFrame(
        [(T, 1, [1, 3, 4, 6, 10, 10]), (T + dt.timedelta(hours=1), 4, [1, 3, 4, 6, 10, 10])],
        "update_ts TIMESTAMP, work_flag INT, answer_types ARRAY<INT>",
    )
    got = sorted((r.hour, r.auto_num) for r in metrics.auto_graded_hourly(subs).collect())
    assert got == [(10, 4), (11, 3)]


def test_direct_and_group_messages_add_up(spark):
    dim = spark.createDataFrame([(1, "t", 4, 9, None, None, None, None)],
                                "user_id BIGINT, user_name STRING, user_type INT, school_id BIGINT, school_name STRING, province STRING, city STRING, county STRING")
    routed = spark.createDataFrame([(0, 0, 0, "direct", 1, None, None, None, T)],
                                   "kpart INT, koffset BIGINT, pos INT, entity STRING, user_id BIGINT, group_id BIGINT, type0 INT, user_count INT, created_at TIMESTAMP")
    attached = spark.createDataFrame([(0, 1, 0, 5, 1, T, 1, 41)],
                                     "kpart INT, koffset BIGINT, pos INT, group_id BIGINT, user_id BIGINT, created_at TIMESTAMP, type0 INT, user_count INT")
    rows = metrics.messages_hourly(metrics.direct_messages_hourly(routed, dim), metrics.group_fanout_hourly(attached, dim)).collect()
    assert [(r.type, r.num) for r in rows] == [(4, 41)]


def test_last_matching_rule_wins(spark):
    rules = spark.createDataFrame(
        [(4, "/create/task", ["tch"], None, "assign_task"), (10, "/quickwriter", ["tch"], None, "start_interaction"),
         (11, "/other", ["tch"], "POST", "never")],
        "rule_no INT, path_fragment STRING, apps ARRAY<STRING>, method STRING, action STRING",
    )
    requests = spark.createDataFrame(
        [(0, 0, "/create/task?x=/quickwriter", "tch", "GET"), (0, 1, "/other", "tch", "GET"), (0, 2, "/create/task", "stu", "GET")],
        "kpart INT, koffset BIGINT, request STRING, app STRING, method STRING",
    )
    got = {r.koffset: r.action for r in actions.classify_actions(requests, rules).collect()}
    assert got == {0: "start_interaction", 1: None, 2: None}
