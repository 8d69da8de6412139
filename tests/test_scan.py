"""Floored running sums computed chunk-wise equal a step-by-step model."""

import datetime as dt
import random

from pyspark.sql import functions as F
from campuspulse.operators import scan
from campuspulse.operators.scan import floored_running_sum, running_total, time_chunk

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _rows(seed, n=400, keys=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        rows.append((rnd.randrange(keys), T0 + dt.timedelta(seconds=rnd.randrange(5 * 3600)), 0, i, rnd.choice([1, 1, -1, -1, -1, 0])))
    return rows


def _model(rows):
    out, level = {}, {}
    for k, ts, kp, ko, d in sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3])):
        level[k] = max(0, level.get(k, 0) + d)
        out[(kp, ko)] = level[k]
    return out


def test_floored_running_sum_matches_model(spark):
    rows = _rows(1)
    df = spark.createDataFrame(rows, "k INT, ts TIMESTAMP, kpart INT, koffset BIGINT, delta INT")
    expected = _model(rows)
    for width, size in ((60, None), (600, 5), (3600, None), (10**9, None), (10**9, 20)):
        got = floored_running_sum(df, ["k"], ["ts", "kpart", "koffset"], "delta", time_chunk(F.col("ts"), width), chunk_rows=size)
        result = {(r.kpart, r.koffset): r.level for r in got.collect()}
        assert result == expected, width


def test_running_total_matches_cumulative_sum(spark):
    rows = _rows(2)
    df = spark.createDataFrame(rows, "k INT, ts TIMESTAMP, kpart INT, koffset BIGINT, delta INT")
    got = running_total(df, ["k"], ["ts", "kpart", "koffset"], "delta", time_chunk(F.col("ts"), 300), "total")
    running, expected = {}, {}
    for k, ts, kp, ko, d in sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3])):
        running[k] = running.get(k, 0) + d
        expected[(kp, ko)] = running[k]
    assert {(r.kpart, r.koffset): r.total for r in got.collect()} == expected


def _presence(spark, rows):
    data = [(k, 1, ts, kp, ko, d) for k, ts, kp, ko, d in rows]
    return spark.createDataFrame(data, "school_id BIGINT, user_type INT, arrival_ts TIMESTAMP, kpart INT, koffset BIGINT, delta INT")


def test_a_busy_bucket_is_cut_into_equal_parts(spark):
    """One key holds 90 percent of the rows, all within an hour."""
    rows = [("busy" if i % 10 else f"k{i}", T0 + dt.timedelta(milliseconds=(i * 7919) % 3_000_000)) for i in range(10_000)]
    df = spark.createDataFrame(rows, "k STRING, ts TIMESTAMP")
    sizes = scan.with_chunks(df, ["k"], "ts", time_chunk(F.col("ts"), 3600), 1000).groupBy("k", "_chunk").count().collect()
    busy = [r["count"] for r in sizes if r.k == "busy"]
    assert sum(busy) == 9000 and len(busy) == 9 and max(busy) < 1200
    assert all(r["count"] == 1 for r in sizes if r.k != "busy")
