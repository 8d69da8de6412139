"""Records that arrive late, tables in parts and values that look valid; all input is made up for the tests."""

import datetime

from pyspark.sql import functions as F

from campuspulse.functions.times import parse_access_time
from campuspulse.operators import decode
from campuspulse.streaming import pulses

NOW = datetime.datetime(2026, 3, 5, 12)


def raw(spark, *values):
    return spark.createDataFrame([(0, n, NOW, v) for n, v in enumerate(values)], "kpart INT, koffset BIGINT, kafka_ts TIMESTAMP, value STRING")


def test_blanks_at_the_ends_are_no_tokens(spark):
    line = " ".join(f"t{n}" for n in range(9)) + ' client x "online,ip=1'
    rows = decode.decode_presence_log(raw(spark, f"  {line} ", line.rsplit(" ", 1)[0] + " ")).collect()
    assert [(r.koffset, r.client_id, r.delta) for r in rows] == [(0, "client", 1)]


def test_log_time_needs_two_digits(spark):
    texts = ["02/Mar/2026:7:05:09 +0800", "2/Mar/2026:7:05:09 +0800", "02/Mar/2026:07:5:09 +0800"]
    times = spark.createDataFrame([(t,) for t in texts], "t STRING").select(parse_access_time(F.col("t")).isNull())
    assert [r[0] for r in times.collect()] == [False, True, True]


def test_values_are_parsed_once(spark):
    plan = decode.parse_access(raw(spark, "{}")).filter("is_object")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def access_line(user, second):
    return f'{{"UserId":"{user}","request":"/a","appName":"x","time_local":"05/Mar/2026:12:00:{second:02d} +0800"}}'
