"""Streaming jobs equal the batch queries over the same topics."""

import os
from collections import Counter

from campuspulse.plans import classroom, coursework, streams


def _same(a, b):
    cols = sorted(a.columns)
    assert cols == sorted(b.columns)
    rows = lambda df: Counter(tuple(r) for r in df.select(*cols).collect())
    return rows(a) == rows(b)


def test_coursework_job_equals_batch(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    jobs = streams.JobSet(spark, folder)
    job = jobs.run_coursework()
    assert _same(job.result().select("day", "hour", "school_id", "subject", "works", "works_num"),
                 coursework.homework_hourly(spark, folder))
    assert _same(job.handin_progress(), coursework.handin_progress(spark, folder))


def test_history_stream_equals_batch(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    assert _same(streams.class_history_stream(spark, folder), classroom.class_history(spark, folder))


def test_counter_merge_equals_single_run(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    merged = streams.counter_upsert_merge(spark, folder).select("day", "hour", "school_id", "subject", "works", "works_num")
    assert _same(merged, coursework.homework_hourly(spark, folder))
