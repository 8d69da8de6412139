"""Jobs that stop and continue later, and events of rooms that nobody registered."""

import datetime
import json
import os
import threading
from collections import Counter

from pyspark.sql import functions as F
from campuspulse.plans import activity, classroom, coursework, messaging, streams
from campuspulse.sources.tables import TOPIC_SCHEMA, Tables


def rows(df, columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_a_job_continues_where_it_stopped(spark, data_root, tmp_path):
    """The second run gets the older half of the records, hours behind those of the first."""
    folder = os.path.join(data_root, "sf0.001")
    topic = Tables(spark, folder).topic("access")
    middle = topic.agg(F.percentile_approx("kafka_ts", 0.5)).first()[0]
    arrived = str(tmp_path / "arrived")
    source = lambda name: spark.readStream.schema(TOPIC_SCHEMA).parquet(arrived)
    sizes = []
    for half in (F.col("kafka_ts") > middle, F.col("kafka_ts") <= middle):
        topic.filter(half).write.mode("append").parquet(arrived)
        job = streams.JobSet(spark, folder, root=str(tmp_path / "jobs"), sources=source).run_activity()
        sizes.append(job.result().count())
    whole = activity.activity_hourly(spark, folder)
    assert 0 < sizes[0] < sizes[1] == whole.count()
    assert rows(job.result(), whole.columns) == rows(whole, whole.columns)


def test_a_room_that_is_registered_late_counts(spark, tmp_path):
    """Made-up messages: people join a room whose insert reaches the coursework job only after the classroom job's batch."""
    now, start = datetime.datetime(2026, 3, 5, 12), 1772700000
    joins = [f'{{"message":"t:a|1|p|room|{n}|c|1|{(start + n) * 1000}|0"}}' for n in range(12)]
    insert = [{"Name": "_id", "Value": "d1"}, {"Name": "classroomId", "Value": "room"}, {"Name": "classroomName", "Value": "r"},
              {"Name": "userId", "Value": 5}, {"Name": "subject", "Value": 1}, {"Name": "totalIds", "Value": list(range(20))}]
    change = json.dumps({"ts": str((start - 60) << 32), "op": "i", "ns": "classroom_platform.ClassroomBase", "o": insert})
    batch = lambda values: spark.createDataFrame([(0, n, now, value) for n, value in enumerate(values)], TOPIC_SCHEMA)
    lookups = tmp_path / "lookups"
    for name, schema in {
        "users": "user_id BIGINT, school_id BIGINT, user_name STRING, user_type INT, school_name STRING",
        "schools": "school_id BIGINT, school_name STRING, province STRING, city STRING, county STRING, deleted INT, status INT",
        "teacher_subjects": "teacher_id BIGINT, subject_id INT",
    }.items():
        spark.createDataFrame([], schema).write.parquet(str(lookups / f"{name}.parquet"))
    jobs = streams.JobSet(spark, str(lookups), root=str(tmp_path / "jobs"))
    jobs.classroom.process(batch(joins), 0)
    assert jobs.classroom.result().count() == 0 and jobs.classroom.unregistered_events().count() == 12
    jobs.coursework.process(batch([change]), 0)
    jobs.classroom.catch_up()
    assert [(r.room_id, r.online, r.status) for r in jobs.classroom.result().collect()] == [("room", 12, 2)]
    assert jobs.classroom.unregistered_events().count() == 0
    jobs.classroom.catch_up()
    assert jobs.classroom.state.size() == 2


def test_jobs_that_do_not_need_each_other_run_side_by_side(spark, tmp_path):
    """Each of the four waits until all have begun, so one after the other would never end."""
    begun = threading.Barrier(4, timeout=20)
    jobs = streams.JobSet(spark, str(tmp_path), root=str(tmp_path / "jobs"))
    for name in ("classroom", "activity", "messaging", "presence"):
        setattr(jobs, f"run_{name}", begun.wait)
    jobs._ran = set(jobs.jobs())
    assert list(jobs.run_all()) == list(jobs.jobs())
