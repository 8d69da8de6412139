"""Tables that grow batch by batch: merged reads, repeated batches and the size of what a batch writes."""

import os
import threading
from collections import Counter

import pytest

from campuspulse.operators import decode
from campuspulse.sinks.tables import FAN, MergedTable, added, buckets_of, key_bucket, latest, together
from campuspulse.streaming.jobs import TopicJob


def test_counter_merge_ignores_repeated_batch(spark, tmp_path):
    schema = "day STRING, school_id BIGINT, n BIGINT"
    table = MergedTable(spark, str(tmp_path / "t"), schema, added(["day", "school_id"], ["n"]))
    assert table.current().count() == 0
    first = spark.createDataFrame([("d1", None, 2), ("d1", 1, 3)], schema)
    second = spark.createDataFrame([("d1", None, 5), ("d2", 1, 1)], schema)
    assert table.append(first, 1)
    assert table.append(second, 2)
    assert not table.append(second, 2) and table.has(1) and table.has(2) and not table.has(3)
    got = {(r.day, r.school_id): r.n for r in table.current().collect()}
    assert got == {("d1", None): 7, ("d1", 1): 3, ("d2", 1): 1}


def test_a_broken_attempt_is_not_read(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), "n BIGINT")
    spark.createDataFrame([(99, 0)], "n BIGINT, _bucket INT").write.parquet(f"{tmp_path}/0/0/7-broken")
    os.remove(f"{tmp_path}/0/0/7-broken/_SUCCESS")
    assert table.append(spark.createDataFrame([(1,)], "n BIGINT"), 7)
    assert [r.n for r in table.current().collect()] == [1]


def written_bytes(path):
    return sum(os.path.getsize(os.path.join(folder, f)) for folder, _, files in os.walk(path) for f in files if f.endswith(".parquet"))


def test_batches_write_in_proportion_to_themselves(spark, tmp_path):
    """Twenty equal batches of new keys: each writes as much as the first, and one merge follows after ``FAN``."""
    table = MergedTable(spark, str(tmp_path), "k BIGINT, n BIGINT, batch BIGINT", latest(["k"]), key_bucket("k"))
    sizes = []
    for batch in range(20):
        rows = spark.range(batch * 90, batch * 90 + 100, 1, 1).selectExpr("id AS k", f"{batch} AS n", f"{batch} AS batch")
        assert table.size() == batch
        table.append(rows, batch)
        sizes.append(written_bytes(f"{tmp_path}/0/{batch}"))
    assert max(sizes) < 1.1 * min(sizes)
    assert written_bytes(tmp_path) < 2.5 * sum(sizes)
    assert [path.split("/")[-3] for path in table.segments()] == ["1"] + ["0"] * (20 - FAN)
    expected = {key: min(key // 90, 19) for key in range(19 * 90 + 100)}
    assert {r.k: r.n for r in table.current().collect()} == expected
    wanted = spark.createDataFrame([(5,), (1700,)], "k BIGINT")
    some = {r.k: r.n for r in table.current(buckets_of(wanted)).collect()}
    assert {5, 1700} <= set(some) and len(some) < 100 and some.items() <= expected.items()
    assert Counter(r.batch for r in table.added_since(18).collect()) == {18: 100, 19: 100}


def test_kept_rows_are_not_written_in_tiny_files(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), "k BIGINT", bucket=key_bucket("k"))
    table.append(spark.range(1000).selectExpr("id AS k").repartition(50, "k").persist(), 0)
    assert len(table.current().inputFiles()) == 1 and table.current().count() == 1000


def test_a_job_writes_rejects_beside_its_results(spark, tmp_path):
    """Each of the two writes waits until the other has begun, so one after the other would never end."""
    both = threading.Barrier(2, timeout=20)
    job = TopicJob(spark, str(tmp_path), None)
    job.topic = "presence"
    job.rejects.append = lambda rows, batch_id: both.wait()
    job.apply = lambda batch, batch_id: both.wait()
    job.process(spark.createDataFrame([], "kpart INT, koffset BIGINT, kafka_ts TIMESTAMP, value STRING"), 0)


def test_a_failed_step_fails_the_batch_after_the_others_ended(spark):
    ended = []

    def fail():
        raise ValueError("made up for this test")

    with pytest.raises(ValueError):
        together(spark, fail, lambda: ended.append(spark.range(3).count()))
    assert ended == [3]


def test_a_micro_batch_is_parsed_once_for_rejects_and_results(spark, tmp_path):
    """Made-up lines: one is too short to be decoded."""
    job = TopicJob(spark, str(tmp_path), None)
    job.topic = "presence"
    batches = []
    job.apply = lambda batch, batch_id: batches.append((batch.storageLevel.useMemory, decode.decode_presence_log(batch).count()))
    lines = [(0, 1, None, " ".join(f"t{n}" for n in range(12))), (0, 2, None, "short line")]
    job.process(spark.createDataFrame(lines, "kpart INT, koffset BIGINT, kafka_ts TIMESTAMP, value STRING"), 0)
    assert batches == [(True, 1)]
    assert [tuple(r) for r in job.rejects.current().collect()] == [("presence", 0, 2, "short_record", "short line")]
