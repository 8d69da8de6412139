"""Keyed registries and the as-of attachments that read them.

Registries keep one row per key, fixed by the first record except for the
columns a later record overwrites.  "First" and "last" are ``min_by`` and
``max_by`` on the record order, which aggregate in two phases (partial per
task, final per key), so a key with many records never gathers them in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuspulse.operators.asof import asof_last
from campuspulse.operators.enrich import fill_subject, school_of

OPLOG_ORDER = ["oplog_ts", "kpart", "koffset"]


def _order(cols: list[str]):
    return F.struct(*[F.col(c) for c in cols])


def work_inserts(works_enriched: DataFrame) -> DataFrame:
    """Rows of enrich_lookup as registry rows of one insert each, for ``merge_inserts``.

    ``first_ts`` is the full oplog ts, from which the assignment is known.
    """
    first = F.struct(
        F.coalesce(F.col("proofread_state"), F.lit(0)).cast("int").alias("proof"),
        F.col("hand_in_num").alias("handinnum"),
        "topic_num",
        "upto_time",
        "school_id",
        "county",
        F.col("oplog_ts").alias("first_ts"),
    )
    order = _order(OPLOG_ORDER)
    return works_enriched.select(
        "work_id", first.alias("first"), order.alias("first_order"), F.col("update_ts").alias("last"), order.alias("last_order")
    )


def merge_inserts(rows: DataFrame) -> DataFrame:
    """One row per key (the first column): what its first insert says, and ``last`` of its latest one."""
    return rows.groupBy(rows.columns[0]).agg(
        F.min_by("first", "first_order").alias("first"),
        F.min("first_order").alias("first_order"),
        F.max_by("last", "last_order").alias("last"),
        F.max("last_order").alias("last_order"),
    )


def work_rows(merged: DataFrame) -> DataFrame:
    """Merged assignment inserts as registry rows."""
    return merged.select(
        "work_id", "first.proof", "first.handinnum", "first.topic_num", "first.upto_time", F.col("last").alias("uptime"),
        "first.school_id", "first.county", "first.first_ts",
    )


def work_registry(works_enriched: DataFrame) -> DataFrame:
    """One row per assignment, fixed by its first insert; ``uptime`` of its latest insert."""
    return work_rows(merge_inserts(work_inserts(works_enriched)))


def attach_work(handins: DataFrame, registry: DataFrame) -> DataFrame:
    """Non-zero hand-in updates with the assignment as it stood at that moment.

    ``handins`` are handin rows of decode_patch.  An update matches the
    assignment whose first insert is not later than the update (full oplog
    ts); the registry has one row per work_id, so this is a plain join.
    """
    h = handins.filter(F.col("value").isNotNull() & (F.col("value") != 0)).select(
        "kpart", "koffset", F.col("doc_id").alias("work_id"), F.col("value").alias("hand_in"), "change_ts", "oplog_ts"
    )
    r = registry.select(
        F.col("work_id").alias("r_work_id"),
        F.col("first_ts").alias("r_first_ts"),
        F.col("proof").alias("r_proof"),
        F.col("school_id").alias("r_school_id"),
    )
    cond = (h["work_id"] == r["r_work_id"]) & (r["r_first_ts"] <= h["oplog_ts"])
    return h.join(r, cond, "left").select(
        "kpart",
        "koffset",
        "work_id",
        "hand_in",
        "change_ts",
        F.col("r_work_id").isNotNull().alias("matched"),
        F.col("r_proof").alias("proof"),
        F.col("r_school_id").alias("school_id"),
        "oplog_ts",
    )


def room_inserts(rooms: DataFrame) -> DataFrame:
    """Decoded room inserts as registry rows of one insert each, for ``merge_inserts``."""
    first = F.struct("id", "room_name", "teacher_id", "pre_count", "subject", "app", "change_ts")
    order = _order(OPLOG_ORDER)
    return rooms.select(
        "room_id", first.alias("first"), order.alias("first_order"), F.col("teacher_id").alias("last"), order.alias("last_order")
    )


def room_rows(merged: DataFrame, dim: DataFrame, teacher_subjects: DataFrame) -> DataFrame:
    """Merged room inserts as registry rows: idle (status 1), with zero counts, in the latest teacher's school."""
    reg = merged.select("room_id", "first.*", F.col("last").alias("last_teacher_id"))
    subjects = fill_subject(reg.select("room_id", "teacher_id", "subject"), teacher_subjects).select(
        "room_id", F.col("subject").alias("filled_subject")
    )
    schools = school_of(dim, "last_teacher_id").select("last_teacher_id", "school_id")
    return (
        reg.join(subjects, "room_id", "left")
        .join(schools, "last_teacher_id", "left")
        .select(
            "room_id",
            "id",
            "room_name",
            "teacher_id",
            "pre_count",
            F.col("filled_subject").alias("subject"),
            "app",
            F.col("change_ts").alias("create_time"),
            "school_id",
            F.lit(1).alias("status"),
            F.lit(0).cast("bigint").alias("online"),
            F.lit(0).cast("bigint").alias("max_count"),
        )
    )


def room_registry(rooms: DataFrame, dim: DataFrame, teacher_subjects: DataFrame) -> DataFrame:
    """One row per classroom, fixed by its first insert except the school.

    The school is the teacher's school for the latest insert.
    """
    return room_rows(merge_inserts(room_inserts(rooms)), dim, teacher_subjects)


def roster_patches(patches: DataFrame) -> DataFrame:
    """Non-zero roster patches of decode_patch (doc_id is the room document id)."""
    return patches.filter((F.col("entity") == "roster") & F.col("value").isNotNull() & (F.col("value") != 0))


def apply_roster(registry: DataFrame, patches: DataFrame) -> DataFrame:
    """Each room's roster set to its latest non-zero patch, matched by document id."""
    latest = (
        roster_patches(patches)
        .groupBy("doc_id")
        .agg(F.max_by("value", _order(OPLOG_ORDER)).alias("patched"))
    )
    return registry.join(latest, registry["id"] == latest["doc_id"], "left").select(
        "room_id", "id", F.coalesce("patched", "pre_count").alias("pre_count")
    )


def without_room(events: DataFrame, rooms: DataFrame) -> DataFrame:
    """The room events that ``attach_room`` drops: their room was inserted only later, or never."""
    first = rooms.groupBy("room_id").agg(F.min_by("change_ts", _order(OPLOG_ORDER)).alias("registered_at"))
    known = F.coalesce(F.col("registered_at") <= F.col("event_ts"), F.lit(False))
    return events.join(first, "room_id", "left").filter(~known).select(*events.columns)


def attach_room(events: DataFrame, registry: DataFrame, patches: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Room events with the room's record as it stood at the event.

    Events keep only when the room was registered (first insert) at or before
    the event.  ``pre_count`` is the latest non-zero roster patch at or
    before the event, else the insert's roster.
    """
    reg = registry.select(
        "room_id",
        "id",
        F.col("create_time").alias("registered_at"),
        F.col("pre_count").alias("inserted_count"),
        "room_name",
        "subject",
        "school_id",
    )
    kept = events.join(reg, "room_id", "inner").filter(F.col("registered_at") <= F.col("event_ts"))
    versions = (
        roster_patches(patches)
        .join(registry.select(F.col("id").alias("doc_id"), F.col("room_id")), "doc_id", "inner")
        .select("room_id", "change_ts", "oplog_ts", "kpart", "koffset", F.col("value").alias("patched_count"))
    )
    attached = asof_last(
        kept,
        versions,
        key="room_id",
        fact_time="event_ts",
        version_time="change_ts",
        version_order=["oplog_ts", "kpart", "koffset"],
        payload=["patched_count"],
        bucket_seconds=bucket_seconds,
    )
    return attached.select(
        "kpart",
        "koffset",
        "room_id",
        "user_id",
        "delta",
        "event_ts",
        F.coalesce("patched_count", "inserted_count").alias("pre_count"),
        "room_name",
        "subject",
        "school_id",
    )


# --------------------------------------------------------------------------
# Chat groups

BINLOG_ORDER = ["kpart", "koffset", "pos"]


def group_versions(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Snapshot rows (rank 0) and group changes (rank 1) with a common order."""
    snap = snapshot.select(
        "group_id",
        "type0",
        "user_count",
        F.col("uptime").alias("vtime"),
        F.lit(0).alias("rank"),
        F.lit(None).cast("int").alias("kpart"),
        F.lit(None).cast("bigint").alias("koffset"),
        F.lit(None).cast("int").alias("pos"),
    )
    chg = changes.filter((F.col("entity") == "group") & F.col("group_id").isNotNull()).select(
        "group_id",
        "type0",
        "user_count",
        F.col("created_at").alias("vtime"),
        F.lit(1).alias("rank"),
        "kpart",
        "koffset",
        "pos",
    )
    return snap.unionByName(chg)


def attach_group(routed: DataFrame, snapshot: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Group messages with the group's type and size when they were sent."""
    messages = routed.filter(F.col("entity") == "group_message").select(
        "kpart", "koffset", "pos", "group_id", "user_id", "created_at"
    )
    return asof_last(
        messages,
        group_versions(snapshot, routed),
        key="group_id",
        fact_time="created_at",
        version_time="vtime",
        version_order=["rank", "kpart", "koffset", "pos"],
        payload=["type0", "user_count"],
        bucket_seconds=bucket_seconds,
    )


def group_registry(routed: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Current type and size of every group: the last version wins."""
    v = group_versions(snapshot, routed)
    order = F.struct(F.col("vtime"), F.col("rank"), F.col("kpart"), F.col("koffset"), F.col("pos"))
    return (
        v.groupBy("group_id")
        .agg(F.max_by(F.struct("type0", "user_count", "vtime"), order).alias("l"))
        .select("group_id", F.col("l.type0").alias("type0"), F.col("l.user_count").alias("user_count"), F.col("l.vtime").alias("uptime"))
    )


def new_groups(routed: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Group changes for groups absent from the snapshot taken before the stream."""
    changes = routed.filter((F.col("entity") == "group") & F.col("group_id").isNotNull())
    return changes.join(snapshot.select("group_id"), "group_id", "left_anti").select(
        "kpart", "koffset", "pos", "group_id", "type0", "user_count", "created_at"
    )


def group_registry_compat(routed: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Legacy registry rule: groups known in the snapshot are never changed again."""
    fresh = (
        new_groups(routed, snapshot)
        .groupBy("group_id")
        .agg(
            F.max_by(
                F.struct("type0", "user_count", "created_at"),
                F.struct("created_at", "kpart", "koffset", "pos"),
            ).alias("l")
        )
        .select(
            "group_id",
            F.col("l.type0").alias("type0"),
            F.col("l.user_count").alias("user_count"),
            F.col("l.created_at").alias("uptime"),
        )
    )
    return snapshot.select("group_id", "type0", "user_count", "uptime").unionByName(fresh)
