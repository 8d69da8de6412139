"""The five topic jobs as micro-batch processors.

Each job owns a folder of result tables and implements ``apply(batch,
batch_id)`` for ``foreachBatch``.  A batch only adds rows to its tables (see
``sinks.tables``):

* counters, pulses and registries merge by adding, or by the first and last
  record in record order, so any split of the input gives the same tables;
* where a result depends on records that may arrive later (a hand-in and its
  assignment, a message and its group, a room's events), the narrow facts are
  kept, and the keys that a batch touches are worked out anew from theirs and
  written as a new version;
* undecodable records go to a rejects log with their raw text.

No result depends on the order in which records arrive.  Lookup tables are read
inside each batch, so a refreshed dimension is seen by the next batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.functions.times import LOCAL_ZONE, local_day
from campuspulse.operators import actions, decode, enrich, metrics, presence, registry, rejects
from campuspulse.operators import rooms as room_ops
from campuspulse.sinks.tables import MergedTable, added, buckets_of, kept, key_bucket, latest, of_keys, together
from campuspulse.sources.tables import Tables

ORDER = "STRUCT<oplog_ts: BIGINT, kpart: INT, koffset: BIGINT>"
HOUR_KEYS = "day DATE, hour INT, school_id BIGINT"
WORK_SCHEMA = f"""work_id STRING, first STRUCT<proof: INT, handinnum: BIGINT, topic_num: BIGINT, upto_time: TIMESTAMP,
    school_id: BIGINT, county: STRING, first_ts: BIGINT>, first_order {ORDER}, last TIMESTAMP, last_order {ORDER}"""
ROOM_SCHEMA = f"""room_id STRING, first STRUCT<id: STRING, room_name: STRING, teacher_id: BIGINT, pre_count: BIGINT,
    subject: INT, app: STRING, change_ts: TIMESTAMP>, first_order {ORDER}, last BIGINT, last_order {ORDER}"""
PATCH_SCHEMA = "kpart INT, koffset BIGINT, entity STRING, doc_id STRING, value BIGINT, change_ts TIMESTAMP, oplog_ts BIGINT"
HANDIN_SCHEMA = """work_id STRING, handin_num BIGINT, check_num BIGINT, day DATE, hour INT,
    hours ARRAY<STRUCT<day: DATE, hour: INT, school_id: BIGINT, handin_num: BIGINT>>, batch BIGINT"""
PULSE_SCHEMA = """window_start TIMESTAMP, school_id BIGINT, user_type INT, num BIGINT,
    first STRUCT<first_app: STRING, first_ts: TIMESTAMP>, first_order STRUCT<event_ts: TIMESTAMP, kpart: INT, koffset: BIGINT>"""
FEED_SCHEMA = """kpart INT, koffset BIGINT, user_id BIGINT, user_name STRING, user_type INT, school_id BIGINT, school_name STRING,
    province STRING, city STRING, county STRING, action STRING, event_ts TIMESTAMP"""
INTERACTION_SCHEMA = "user_id BIGINT, day DATE, uptime TIMESTAMP, last_ts TIMESTAMP, school_id BIGINT, county STRING"
ROUTED_SCHEMA = """kpart INT, koffset BIGINT, pos INT, entity STRING, user_id BIGINT, group_id BIGINT, type0 INT, user_count INT,
    created_at TIMESTAMP"""
DELIVERY_SCHEMA = "group_id BIGINT, hours ARRAY<STRUCT<day: DATE, hour: INT, school_id: BIGINT, num: BIGINT>>, batch BIGINT"
EVENT_SCHEMA = "kpart INT, koffset BIGINT, room_id STRING, user_id BIGINT, login_type INT, event_ts TIMESTAMP, delta INT"
STATE_SCHEMA = """room_id STRING, online BIGINT, max_count BIGINT, status INT, started_at TIMESTAMP, ended_at TIMESTAMP, batch BIGINT"""
END_FIELDS = {
    "kpart": "INT", "koffset": "BIGINT", "subject": "INT", "ts": "TIMESTAMP", "hour": "INT", "count": "BIGINT",
    "attendance": "BIGINT", "instant": "BOOLEAN", "school_id": "BIGINT",
}
END_SCHEMA = f"room_id STRING, day DATE, ends ARRAY<STRUCT<{', '.join(f'{c}: {t}' for c, t in END_FIELDS.items())}>>, batch BIGINT"
STEP_SCHEMA = "school_id BIGINT, user_type INT, arrival_ts TIMESTAMP, kpart INT, koffset BIGINT, delta INT"
SUMMARY_SCHEMA = "school_id BIGINT, user_type INT, _chunk BIGINT, _a BIGINT, _mlow BIGINT, _last_ts TIMESTAMP, batch BIGINT"
REJECT_SCHEMA = "topic STRING, kpart INT, koffset BIGINT, reason STRING, raw STRING"


class TopicJob:
    topic = ""

    def __init__(self, spark: SparkSession, root: str, lookups: Tables):
        self.spark = spark
        self.root = root
        self.lookups = lookups
        self.rejects = self.table("rejects", REJECT_SCHEMA)

    def dim(self) -> DataFrame:
        return enrich.user_dimension(self.lookups.users(), self.lookups.schools())

    def table(self, name: str, schema: str, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows, bucket: Column | None = None):
        return MergedTable(self.spark, f"{self.root}/{name}", schema, merge, bucket)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Add a micro-batch of raw records, which must have no copies."""
        records = kept(rejects.judged(self.topic, batch))
        together(
            self.spark,
            lambda: self.rejects.append(rejects.topic_rejects(self.topic, records), batch_id),
            lambda: self.apply(records, batch_id),
        )
        records.unpersist()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Add the judged records of a micro-batch to the result tables."""
        raise NotImplementedError

    def result(self) -> DataFrame:
        raise NotImplementedError


class CourseworkJob(TopicJob):
    """Oplog -> homework, practice and hand-in counters, assignment and room registries."""

    topic = "oplog"

    def __init__(self, spark: SparkSession, root: str, lookups: Tables):
        super().__init__(spark, root, lookups)
        keys = ["day", "hour", "school_id", "subject"]
        works, practice = ["works", "works_num"], ["sessions", "questions", "time_spent"]
        self.homework = self.table("homework_hourly", f"{HOUR_KEYS}, subject INT, works BIGINT, works_num BIGINT", added(keys, works))
        self.practice = self.table(
            "practice_hourly", f"{HOUR_KEYS}, subject INT, sessions BIGINT, questions BIGINT, time_spent BIGINT", added(keys, practice)
        )
        self.works = self.table("works", WORK_SCHEMA, registry.merge_inserts, key_bucket("work_id"))
        self.rooms = self.table("rooms", ROOM_SCHEMA, registry.merge_inserts)
        self.rosters = self.table("roster_patches", PATCH_SCHEMA)
        self.handin_facts = self.table("handin_facts", PATCH_SCHEMA, bucket=key_bucket("doc_id"))
        self.handins = self.table("handins", HANDIN_SCHEMA, latest(["work_id"]))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        dim = self.dim()
        works = enrich.enrich_lookup(decode.works(batch), dim).persist()
        patches = decode.decode_patch(batch).persist()
        together(self.spark, works.count, patches.count)
        together(
            self.spark,
            lambda: self._add_rooms(batch, patches, batch_id),
            lambda: self._add_handins(works, patches, batch_id),
            lambda: self.homework.append(metrics.homework_hourly(works), batch_id),
            lambda: self.practice.append(metrics.practice_hourly(decode.games(batch), dim), batch_id),
        )
        works.unpersist()
        patches.unpersist()

    def _add_rooms(self, batch: DataFrame, patches: DataFrame, batch_id: int) -> None:
        # The classroom job counts on rosters being written after the rooms.
        self.rooms.append(registry.room_inserts(decode.rooms(batch)), batch_id)
        self.rosters.append(registry.roster_patches(patches), batch_id)

    def _add_handins(self, works: DataFrame, patches: DataFrame, batch_id: int) -> None:
        facts = patches.filter("entity = 'handin'")
        # Both first, so that the progress sees this batch's inserts and updates.
        together(
            self.spark,
            lambda: self.works.append(registry.work_inserts(works), batch_id),
            lambda: self.handin_facts.append(facts, batch_id),
        )
        touched = works.select("work_id").union(facts.select("doc_id")).distinct().persist()
        self.handins.append(self._handins(touched).withColumn("batch", F.lit(batch_id)), batch_id)
        touched.unpersist()

    def _handins(self, touched: DataFrame) -> DataFrame:
        """Progress and hourly hand-ins of the touched assignments, from all their updates so far."""
        buckets = buckets_of(touched)
        facts = of_keys(self.handin_facts.current(buckets), touched.withColumnRenamed("work_id", "doc_id"))
        known = of_keys(registry.work_rows(self.works.current(buckets)), touched)
        attached = registry.attach_work(facts, known).persist()
        by_hour = attached.groupBy("work_id", *metrics.day_hour_columns("change_ts"), "school_id").agg(F.count("*").alias("handin_num"))
        hours = by_hour.groupBy(F.col("work_id").alias("_work")).agg(
            F.collect_list(F.struct("day", "hour", "school_id", "handin_num")).alias("hours")
        )
        progress = metrics.handin_progress(attached)
        return progress.join(hours, F.col("work_id").eqNullSafe(F.col("_work"))).drop("_work")

    def handin_progress(self) -> DataFrame:
        return self.handins.current().drop("hours", "batch")

    def handin_hourly(self) -> DataFrame:
        hours = self.handins.current().select(F.inline("hours"))
        return hours.groupBy("day", "hour", "school_id").agg(F.sum("handin_num").alias("handin_num"))

    def work_registry(self) -> DataFrame:
        return registry.work_rows(self.works.current())

    def room_registry(self) -> DataFrame:
        return registry.room_rows(self.rooms.current(), self.dim(), self.lookups.teacher_subjects())

    def room_rosters(self) -> DataFrame:
        return registry.apply_roster(self.room_registry(), self.rosters.current())

    def result(self) -> DataFrame:
        return self.homework.current()


class ActivityJob(TopicJob):
    """Access log -> per-second pulses, hourly counts, action feed and interacting users."""

    topic = "access"

    def __init__(self, spark: SparkSession, root: str, lookups: Tables):
        super().__init__(spark, root, lookups)
        keys = ["day", "hour", "school_id", "user_type", "product"]
        self.pulses = self.table("activity_pulse", PULSE_SCHEMA, metrics.merge_pulses)
        self.hourly = self.table(
            "activity_hourly", f"{HOUR_KEYS}, user_type INT, product STRING, count BIGINT", added(keys, ["count"])
        )
        self.feed = self.table("action_feed", FEED_SCHEMA)
        self.interacting = self.table("interacting_users", INTERACTION_SCHEMA, actions.merge_interactions)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        requests = enrich.enrich_strict(decode.drop_anonymous(decode.decode_access_log(batch)), self.dim()).persist()
        feed = kept(actions.action_feed(requests, self.lookups.action_rules()))
        together(
            self.spark,
            lambda: self.pulses.append(metrics.pulse_rows(requests), batch_id),
            lambda: self.hourly.append(metrics.activity_hourly(requests, self.lookups.app_catalog()), batch_id),
            lambda: self.feed.append(feed, batch_id),
            lambda: self.interacting.append(actions.interaction_rows(feed), batch_id),
        )
        feed.unpersist()
        requests.unpersist()

    def interacting_users(self) -> DataFrame:
        return actions.interacting_days(self.interacting.current())

    def activity_pulse(self) -> DataFrame:
        return self.pulses.current().select("window_start", "school_id", "user_type", "num", "first.*")

    def result(self) -> DataFrame:
        return self.hourly.current()


class MessagingJob(TopicJob):
    """Binlog -> hourly message counts per school and role, and the chat group registry."""

    topic = "binlog"

    def __init__(self, spark: SparkSession, root: str, lookups: Tables):
        super().__init__(spark, root, lookups)
        keys = ["day", "hour", "school_id", "type"]
        self.direct = self.table("direct_messages_hourly", f"{HOUR_KEYS}, type INT, num BIGINT", added(keys, ["num"]))
        self.group_facts = self.table("group_facts", ROUTED_SCHEMA, bucket=key_bucket("group_id"))
        self.deliveries = self.table("group_deliveries", DELIVERY_SCHEMA, latest(["group_id"]))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        dim = self.dim()
        routed = kept(decode.route_binlog(decode.decode_binlog(batch)))
        together(
            self.spark,
            lambda: self.direct.append(metrics.direct_messages_hourly(routed, dim), batch_id),
            lambda: self._add_deliveries(routed.filter("entity <> 'direct'"), dim, batch_id),
        )
        routed.unpersist()

    def _add_deliveries(self, facts: DataFrame, dim: DataFrame, batch_id: int) -> None:
        self.group_facts.append(facts, batch_id)
        touched = facts.select("group_id").distinct().persist()

        # A group change may arrive after the messages it applies to.
        logged = of_keys(self.group_facts.current(buckets_of(touched)), touched)
        attached = registry.attach_group(logged, of_keys(self.lookups.chat_groups(), touched))
        hours = metrics.group_deliveries(attached, dim).groupBy(F.col("group_id").alias("_group")).agg(
            F.collect_list(F.struct("day", "hour", "school_id", "num")).alias("hours")
        )
        # Groups that no longer have any counted message get an empty list.
        versions = touched.join(hours, F.col("group_id").eqNullSafe(F.col("_group")), "left").drop("_group")
        self.deliveries.append(versions.withColumn("batch", F.lit(batch_id)), batch_id)
        touched.unpersist()

    def group_registry(self) -> DataFrame:
        return registry.group_registry(self.group_facts.current(), self.lookups.chat_groups())

    def fanout_hourly(self) -> DataFrame:
        return metrics.hourly_deliveries(self.deliveries.current().select(F.inline("hours")))

    def result(self) -> DataFrame:
        return metrics.messages_hourly(self.direct.current(), self.fanout_hourly())


class ClassroomJob(TopicJob):
    """Channel log -> per-room occupancy and class status, and one history row per class end.

    Rooms come from a coursework job, which may run beside this one or before
    it.  The state of a room depends on the order of its events, so the rooms
    that a batch touches are worked out anew: those with new events, and those
    whose record changed since the batch before.  Class ends are kept per room
    and local day, and only days from the first new event on are written again.
    """

    topic = "channel"

    def __init__(self, spark: SparkSession, root: str, lookups: Tables, coursework: CourseworkJob):
        super().__init__(spark, root, lookups)
        self.coursework = coursework
        self.events = self.table("room_events", EVENT_SCHEMA, bucket=key_bucket("room_id"))
        self.state = self.table("room_state", STATE_SCHEMA, latest(["room_id"]))
        self.ends = self.table("class_ends", END_SCHEMA, latest(["room_id", "day"]))
        # How many coursework batches the rooms are worked out with.
        self.marks = self.table("coursework_batches", "batches BIGINT", lambda rows: rows.agg(F.max("batches").alias("batches")))

    def _changed_rooms(self, batches: int) -> DataFrame:
        """Rooms whose inserts or rosters are new since the first ``batches`` batches of the coursework job."""
        inserted = self.coursework.rooms.added_since(batches).select("room_id")
        patched = self.coursework.rosters.added_since(batches).select("doc_id")
        rooms = self.coursework.rooms.current().select("room_id", F.col("first.id").alias("id"))
        return inserted.union(rooms.join(patched, F.col("id") == F.col("doc_id"), "left_semi").select("room_id"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        events = decode.decode_channel_log(batch).persist()
        self.events.append(events, batch_id)
        self._update(events, batch_id)
        events.unpersist()

    def catch_up(self) -> None:
        """Work out the rooms whose record changed after the last batch."""
        batches = self.coursework.rosters.size()
        if self.events.size() and (self.marks.current().first()[0] or 0) < batches:
            self._update(self.events.current([]), f"rooms-{batches}")

    def _update(self, events: DataFrame, token: object) -> None:
        version, before = self.state.size(), self.marks.current().first()[0] or 0
        # Of a coursework batch, the rosters are written after the rooms.
        known = self.coursework.rosters.size()
        touched = events.groupBy("room_id").agg(F.min("event_ts").alias("since"))
        changed = self._changed_rooms(before).select("room_id", F.lit(None).cast("timestamp").alias("since"))
        # A changed record may matter from the first event on.
        first = F.when(F.count("*") == F.count("since"), F.min("since")).alias("since")
        touched = touched.union(changed).filter("room_id IS NOT NULL").groupBy("room_id").agg(first).persist()
        rooms = touched.select("room_id")
        chosen = of_keys(self.events.current(buckets_of(rooms)), rooms)
        attached = registry.attach_room(chosen, self.coursework.room_registry(), self.coursework.rosters.current())
        timeline = kept(room_ops.room_timeline(attached))

        day = local_day(F.col("event_ts"), LOCAL_ZONE)
        days = timeline.select("room_id", day.alias("day")).distinct().join(touched, "room_id")
        days = days.filter(F.col("since").isNull() | (F.col("day") >= local_day(F.col("since"), LOCAL_ZONE))).select("room_id", "day")
        history = room_ops.class_history(timeline)
        ends = history.groupBy("room_id", "day").agg(F.collect_list(F.struct(*END_FIELDS)).alias("ends"))
        # A day that no longer has a class end gets an empty list.
        ends = days.join(ends, ["room_id", "day"], "left").withColumn("batch", F.lit(version))
        together(
            self.spark,
            lambda: self.state.append(room_ops.room_final_state(timeline).withColumn("batch", F.lit(version)), token),
            lambda: self.ends.append(ends, token),
        )
        self.marks.append(self.spark.range(1).select(F.lit(known).alias("batches")), token)
        timeline.unpersist()
        touched.unpersist()

    def class_history(self) -> DataFrame:
        return self.ends.current().select("room_id", "day", F.inline("ends")).select(
            "kpart", "koffset", "room_id", "subject", "ts", "day", "hour", "count", "attendance", "instant", "school_id"
        )

    def unregistered_events(self) -> DataFrame:
        """Events of rooms that no registry row knew at that moment, judged by all inserts so far."""
        rooms = self.coursework.rooms.current()
        inserts = rooms.select("room_id", "first.change_ts", "first_order.*")
        return registry.without_room(self.events.current(), inserts)

    def result(self) -> DataFrame:
        return self.state.current().drop("batch")


class PresenceJob(TopicJob):
    """Client connection log -> users online per school and role.

    Steps are kept by hour, with one summary per school, role and hour: its
    total and its lowest running sum.  However late a step arrives, only the
    summary of its own hour is worked out anew, and the gauge follows from the
    summaries.
    """

    topic = "presence"

    def __init__(self, spark: SparkSession, root: str, lookups: Tables):
        super().__init__(spark, root, lookups)
        hour = F.floor(F.unix_seconds("arrival_ts") / presence.HOUR).cast("int")
        self.steps = self.table("online_steps", STEP_SCHEMA, bucket=hour)
        self.hours = self.table("online_hours", SUMMARY_SCHEMA, latest([*presence.GAUGE_KEYS, "_chunk"]))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        steps = enrich.resolve_client(
            decode.decode_presence_log(batch), self.lookups.device_bindings(), self.lookups.users(), self.lookups.schools()
        ).persist()
        self.steps.append(steps.select(*self.steps.schema.names), batch_id)
        touched = steps.select(*presence.GAUGE_KEYS, self.steps.bucket.alias("_hour")).distinct().persist()
        hours = [row[0] for row in touched.select("_hour").distinct().collect()]
        stored = self.steps.current(hours).withColumn("_hour", self.steps.bucket)
        summaries = presence.gauge_summaries(stored.join(touched, [*presence.GAUGE_KEYS, "_hour"], "left_semi"))
        self.hours.append(summaries.withColumn("batch", F.lit(batch_id)), batch_id)
        touched.unpersist()
        steps.unpersist()

    def result(self) -> DataFrame:
        return presence.gauge_of_summaries(self.hours.current())
