"""As-of lookup across time buckets equals a brute-force search."""

import datetime as dt
import random

import pytest

from campuspulse.operators.asof import asof_last

T0 = dt.datetime(2026, 3, 2)


@pytest.mark.parametrize("chunk_rows", [None, 7])
def test_asof_last_matches_brute_force(spark, chunk_rows):
    rnd = random.Random(5)
    versions = [(rnd.randrange(4), T0 + dt.timedelta(hours=rnd.randrange(96)), rnd.randrange(3), i, rnd.randrange(100)) for i in range(120)]
    facts = [(i, rnd.randrange(5), T0 + dt.timedelta(minutes=rnd.randrange(96 * 60))) for i in range(400)]
    vdf = spark.createDataFrame(versions, "k INT, t TIMESTAMP, rank INT, seq INT, payload INT")
    fdf = spark.createDataFrame(facts, "id INT, k INT, t TIMESTAMP")
    got = asof_last(fdf, vdf, "k", "t", "t", ["rank", "seq"], ["payload"], bucket_seconds=6 * 3600, chunk_rows=chunk_rows)
    result = {r.id: r.payload for r in got.collect()}
    assert len(result) == len(facts)
    for fid, k, t in facts:
        cands = [v for v in versions if v[0] == k and v[1] <= t]
        expected = max(cands, key=lambda v: (v[1], v[2], v[3]))[4] if cands else None
        assert result[fid] == expected
