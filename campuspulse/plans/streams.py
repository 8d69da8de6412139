"""Streaming jobs, landing and idempotent merges as queries over a data folder.

Each function runs its Structured Streaming job over the folder's topic
tables to the end of the input (``availableNow``) and returns the job's
result table.  Checkpoints and result tables live in the shared folder named
by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.operators import decode, enrich, metrics
from campuspulse.session import checkpoint_root
from campuspulse.sinks.tables import MergedTable, added, together
from campuspulse.sources.tables import TOPIC_SCHEMA, TOPICS, Tables, topic_table
from campuspulse.streaming import landing, pulses, runner
from campuspulse.streaming.jobs import HOUR_KEYS, ActivityJob, ClassroomJob, CourseworkJob, MessagingJob, PresenceJob, TopicJob


def work_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """A fresh folder for one run of a job over one data folder."""
    tag = hashlib.sha1(data_dir.encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/campuspulse/{name}-{tag}-{uuid.uuid4().hex[:8]}"


def topic_stream(spark: SparkSession, tables: Tables, topic: str) -> DataFrame:
    """The folder's topic table as a stream, whether it is one file or a folder of part files.

    A stream's plain path must be a folder, while a pattern may match either.
    """
    return spark.readStream.schema(TOPIC_SCHEMA).parquet(f"{tables.path(topic_table(topic))[:-1]}[t]")


class JobSet:
    """The five jobs of one data folder, sharing one work folder; one object is one run of them."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        name: str = "jobs",
        landed: str | None = None,
        batch_size: dict[str, int] | None = None,
        root: str | None = None,
        sources: Callable[[str], DataFrame] | None = None,
        every: str | None = None,
        run: str = "",
        stop_after: int | None = None,
    ):
        """``root``: folder of the jobs' progress and result tables.  A later run with the same folder continues
        where the last one stopped; without it each run starts afresh.

        ``sources``: gives the stream of a topic (``oplog``, ``access``, ``binlog``, ``presence`` or ``channel``),
        such as one of ``read_kafka_topic``, in place of the folder's topic tables.

        ``every``: time between micro-batches, such as ``"5 seconds"``, of jobs that run until they are stopped
        (``stop`` or their query's own).  Without it they end with the input that is there.

        ``landed``: replay the landed topic files instead of the folder's topic tables, in micro-batches of ``batch_size``
        or else of a few days each.

        ``run``: a name under which the processed records are noted.  ``stop_after``: end each job after so many micro-batches.
        """
        self.spark = spark
        self.tables = Tables(spark, data_dir)
        self.root = root or work_dir(spark, name, data_dir)
        self.sources = sources
        self.every = every
        self.landed = landed
        self.batch_size = batch_size
        self.run = run
        self.coursework = CourseworkJob(spark, f"{self.root}/coursework", self.tables)
        self.activity = ActivityJob(spark, f"{self.root}/activity", self.tables)
        self.messaging = MessagingJob(spark, f"{self.root}/messaging", self.tables)
        self.presence = PresenceJob(spark, f"{self.root}/presence", self.tables)
        self.classroom = ClassroomJob(spark, f"{self.root}/classroom", self.tables, self.coursework)
        self.stops = {name: runner.Stop(stop_after) for name in self.jobs()}
        self._ran: set[str] = set()

    def jobs(self) -> dict[str, TopicJob]:
        names = ("coursework", "activity", "messaging", "presence", "classroom")
        return {name: getattr(self, name) for name in names}

    def source(self, topic: str) -> DataFrame:
        if self.sources:
            return self.sources(topic)
        if self.landed:
            return landing.stream_landed_topic(self.spark, self.landed, topic, self.batch_size)
        return topic_stream(self.spark, self.tables, topic)

    def checkpoint(self, job: str) -> str:
        return f"{self.root}/_checkpoints/{job}"

    def stop(self) -> None:
        """Let every job end after the micro-batch that it is working on."""
        for stop in self.stops.values():
            stop.request()

    def _run(self, name: str) -> TopicJob:
        job = self.jobs()[name]
        if name not in self._ran:
            self._ran.add(name)
            query = runner.start(
                self.source(job.topic), job.process, self.checkpoint(name), available_now=not self.every,
                processing_time=self.every, run=self.run, stop=self.stops[name],
            )
            runner.run_to_end(query, self.stops[name])
        return job

    def run_coursework(self) -> CourseworkJob:
        return self._run("coursework")

    def run_activity(self) -> ActivityJob:
        return self._run("activity")

    def run_messaging(self) -> MessagingJob:
        return self._run("messaging")

    def run_presence(self) -> PresenceJob:
        return self._run("presence")

    def run_classroom(self) -> ClassroomJob:
        """Rooms come from the coursework job: it runs first, or, where jobs run until stopped, beside this one."""
        if not self.every:
            self.run_coursework()
        self._run("classroom")
        self.classroom.catch_up()
        return self.classroom

    def run_all(self) -> dict[str, TopicJob]:
        """Run the five jobs side by side, as far as they do not need each other."""
        # Where jobs end with their input, the classroom job begins with the coursework job.
        rooms = [self.run_coursework, self.run_classroom] if self.every else [self.run_classroom]
        together(self.spark, *rooms, self.run_activity, self.run_messaging, self.run_presence)
        return {name: self._run(name) for name in self.jobs()}

    def processed(self) -> DataFrame:
        """Keys of all records that the jobs have processed: ``job, kpart, koffset, arrival_day, run``."""
        seen = {name: runner.seen_records(self.spark, self.checkpoint(name)).current() for name in self.jobs()}
        return reduce(DataFrame.unionByName, [keys.withColumn("job", F.lit(name)) for name, keys in seen.items()])


def coursework_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return JobSet(spark, data_dir).run_coursework().result()


def activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return JobSet(spark, data_dir).run_activity().result()


def messaging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return JobSet(spark, data_dir).run_messaging().result()


def presence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return JobSet(spark, data_dir).run_presence().result()


def classroom_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return JobSet(spark, data_dir).run_classroom().result()


def land_to(spark: SparkSession, data_dir: str, path: str, topics: tuple[str, ...] = TOPICS) -> DataFrame:
    """Land topics of the folder at ``path``; re-running rewrites the same rows."""
    tables = Tables(spark, data_dir)
    landing.land_topics({t: tables.topic(t) for t in topics}, path)
    return landing.read_landed(spark, path)


def land_raw_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return land_to(spark, data_dir, f"{work_dir(spark, 'landed', data_dir)}/topics")


def _landed_jobs(
    spark: SparkSession, data_dir: str, name: str, topics: tuple[str, ...] = TOPICS, batch_size: dict[str, int] | None = None
) -> JobSet:
    """Jobs over the landed ``topics``, which are all that they will read."""
    path = f"{work_dir(spark, 'landed', data_dir)}/topics"
    land_to(spark, data_dir, path, topics)
    landing.set_reading_order(spark, path)
    return JobSet(spark, data_dir, name=name, landed=path, batch_size=batch_size)


def online_gauge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gauge kept live over the landed presence topic replayed in many micro-batches."""
    return _landed_jobs(spark, data_dir, "gauge-stream", ("presence",)).run_presence().result()


def class_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class history appended live over the landed topics replayed in many micro-batches."""
    return _landed_jobs(spark, data_dir, "history-stream", ("oplog", "channel")).run_classroom().class_history()


def handin_progress_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand-in progress kept live over the landed oplog, also where hand-ins come before their assignment."""
    return _landed_jobs(spark, data_dir, "handin-stream", ("oplog",)).run_coursework().handin_progress()


def group_fanout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group deliveries kept live over the landed binlog, also where group changes come after their messages."""
    return _landed_jobs(spark, data_dir, "fanout-stream", ("binlog",)).run_messaging().fanout_hourly()


def replay_landed_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five jobs from the landed files; one row per job with its result size."""
    results = _landed_jobs(spark, data_dir, "replay", batch_size=landing.REPLAY_BYTES).run_all()
    counts = [job.result().agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table"), "n") for name, job in results.items()]
    return reduce(DataFrame.unionByName, counts)


def stopped_and_resumed(spark: SparkSession, data_dir: str) -> JobSet:
    """Run the five jobs over half of each topic, stop them and continue them in a new run."""
    root = work_dir(spark, "resumed", data_dir)
    tables = Tables(spark, data_dir)
    files: dict[str, int] = {}

    def arrive(topic: str) -> None:
        files[topic] = landing.write_in_two(tables.topic(topic), f"{root}/arrived/{topic}")

    together(spark, *[partial(arrive, topic) for topic in TOPICS])

    def source(topic: str) -> DataFrame:
        stream = spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", files[topic])
        return stream.parquet(f"{root}/arrived/{topic}")

    JobSet(spark, data_dir, root=f"{root}/jobs", sources=source, run="first", stop_after=1).run_all()
    resumed = JobSet(spark, data_dir, root=f"{root}/jobs", sources=source, run="second")
    resumed.run_all()
    return resumed


def resume_topic_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the jobs processed before and after a stop, per job and broker partition."""
    return (
        stopped_and_resumed(spark, data_dir).processed().groupBy("job", "kpart")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("run") == "first").alias("before_stop"),
            F.max("koffset").alias("last_koffset"),
        )
    )


def homework_table(spark: SparkSession, path: str) -> MergedTable:
    """Hourly homework to which batches of oplog rows can be added."""
    counts = added(["day", "hour", "school_id", "subject"], ["works", "works_num"])
    return MergedTable(spark, path, f"{HOUR_KEYS}, subject INT, works BIGINT, works_num BIGINT", counts)


def counter_upsert_merge(spark: SparkSession, data_dir: str, redeliver: bool = True) -> DataFrame:
    """Merge the oplog day by day (local arrival day) into the homework table.

    With ``redeliver`` the first day is delivered a second time after the
    others, as after a failure, and is ignored.  The days are read from the
    landed topic, where each is a partition.
    """
    tables, root = Tables(spark, data_dir), work_dir(spark, "homework-merge", data_dir)
    landing.land_topics({"oplog": tables.topic("oplog")}, f"{root}/topics")
    landed = landing.read_landed(spark, f"{root}/topics")
    days = [row[0] for row in landed.select("arrival_day").distinct().orderBy("arrival_day").collect()]
    table = homework_table(spark, f"{root}/homework_hourly")
    dim = enrich.user_dimension(tables.users(), tables.schools())
    for day in days + (days[:1] if redeliver else []):
        if not table.has(day):
            batch = landed.filter(F.col("arrival_day") == F.lit(day))
            table.append(metrics.homework_hourly(enrich.enrich_lookup(decode.works(batch), dim)), day)
    return table.current()


def activity_pulse_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per second, school and role over the landed access log, day by day, without those whose window is closed.

    The log is read in order of arrival over all broker partitions.  Else, where a day has several
    files, one partition's requests would close the windows of the next one's.
    """
    tables, root = Tables(spark, data_dir), work_dir(spark, "pulse-late-drop", data_dir)
    landing.land_topics({"access": tables.topic("access")}, f"{root}/topics", order=("kafka_ts", "kpart", "koffset"))
    landing.set_reading_order(spark, f"{root}/topics")
    source = landing.stream_landed_topic(spark, f"{root}/topics", "access", days=1)
    table = pulses.pulse_table(source, f"{root}/activity_pulse")
    dim = enrich.user_dimension(tables.users(), tables.schools())
    runner.run_to_end(pulses.start_pulses(source, dim, table, f"{root}/_checkpoint"))
    return table.current().drop("batch")
