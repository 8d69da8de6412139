"""Room occupancy, class detection, attendance and class history.

Every event of a registered room goes through these steps in order:

1. ``online = max(0, online + delta)``; a join also adds 1 to ``max_count``.
2. ``max_count = min(max_count, pre_count)``.
3. An idle room whose OPEN condition holds starts a class.
4. A room in class (including one that just started) whose CLOSE condition
   holds ends it: a history row is written and ``max_count`` resets to 0.

The sequence needs no per-row program.  ``online`` is a floored running sum
(see ``scan``).  Because NOT CLOSE implies OPEN, a room is in class after an
event exactly when NOT CLOSE holds, so the status before an event is the
previous row's NOT CLOSE.  ``max_count`` follows ``y = min(y + join, P)``,
whose solution since the last reset is ``J + min(y0, running_min(P - J))``
with ``J`` the joins counted since then.

Rows are split into (room, chunk) slices, and a busy hour of a room into several,
so the busy room is spread over many tasks; each stage carries its state across chunks through a small table
with one row per (room, chunk).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuspulse.functions.times import LOCAL_ZONE, local_day, local_hour, seconds_floor
from campuspulse.sinks.lineage import cut
from campuspulse.operators.scan import chunk_entry_levels, running_total, scan_chunks, time_chunk

ROOM_KEYS = ["room_id"]
ROOM_ORDER = ["event_ts", "kpart", "koffset"]
HOUR = 3600


@dataclass(frozen=True)
class ClassRules:
    """Thresholds of class detection (online compared with the roster P)."""

    open_ratio: float = 0.25  # OPEN: online >= floor(open_ratio * P) ...
    open_min: int = 10  # ... or online > open_min
    close_ratio: float = 0.25  # CLOSE: online < close_ratio * P ...
    close_min: int = 10  # ... or online < close_min

    def is_open(self, online: Column, roster: Column) -> Column:
        return (online >= F.floor(roster * self.open_ratio)) | (online > self.open_min)

    def not_close(self, online: Column, roster: Column) -> Column:
        return (online >= roster * self.close_ratio) & (online >= self.close_min)


DEFAULT_RULES = ClassRules()


def _chunk(chunk_seconds: int | None) -> Column:
    return F.lit(0).cast("long") if chunk_seconds is None else time_chunk(F.col("event_ts"), chunk_seconds)


def room_occupancy_rows(attached: DataFrame, chunk_seconds: int | None = HOUR, chunk_rows: int | None = None) -> DataFrame:
    """Rows of attach_room with ``online`` after each event, plus chunk bookkeeping.

    Keeps ``_chunk``, ``_rowid``, ``_x_in`` (level entering the chunk) and
    ``_prev_p`` (roster of the last event of the previous chunk).
    """
    rows = cut(attached).withColumn("_rowid", F.struct(*ROOM_ORDER))
    scanned = scan_chunks(rows, ROOM_KEYS, ROOM_ORDER, "delta", _chunk(chunk_seconds), chunk_rows)
    summary = chunk_entry_levels(scanned, ROOM_KEYS, [F.max_by("pre_count", "_rowid").alias("_last_p")])
    by_chunk = Window.partitionBy(*ROOM_KEYS).orderBy("_chunk")
    summary = summary.withColumn("_prev_p", F.lag("_last_p").over(by_chunk)).select(
        *ROOM_KEYS, "_chunk", "_x_in", "_prev_p"
    )
    return (
        scanned.join(summary, [*ROOM_KEYS, "_chunk"], "inner")
        .withColumn("online", (F.col("_s") - F.least(-F.col("_x_in"), F.col("_m"))).cast("bigint"))
        .drop("_s", "_m")
    )


def _with_status(rows: DataFrame, rules: ClassRules) -> DataFrame:
    w = Window.partitionBy(*ROOM_KEYS, "_chunk").orderBy(*ROOM_ORDER)
    prev_online = F.coalesce(F.lag("online").over(w), F.col("_x_in"))
    prev_roster = F.coalesce(F.lag("pre_count").over(w), F.col("_prev_p"))
    rows = rows.withColumn(
        "_was", F.when(prev_roster.isNull(), F.lit(False)).otherwise(rules.not_close(prev_online, prev_roster))
    )
    in_class = rules.not_close(F.col("online"), F.col("pre_count"))
    started = ~F.col("_was") & rules.is_open(F.col("online"), F.col("pre_count"))
    return (
        rows.withColumn("started", started)
        .withColumn("ended", (F.col("_was") | F.col("started")) & ~in_class)
        .withColumn("instant", F.col("started") & F.col("ended"))
        .withColumn("status", F.when(in_class, 2).otherwise(1))
        .drop("_was")
    )


def _with_attendance(rows: DataFrame) -> DataFrame:
    """Adds ``max_count``: joins since the last class end, capped by the roster."""
    w = Window.partitionBy(*ROOM_KEYS, "_chunk").orderBy(*ROOM_ORDER)
    rows = rows.withColumn(
        "_g", F.coalesce(F.sum(F.col("ended").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).withColumn("_j", (F.col("delta") == 1).cast("int"))
    wg = Window.partitionBy(*ROOM_KEYS, "_chunk", "_g").orderBy(*ROOM_ORDER).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rows = (
        rows.withColumn("_jj", F.sum("_j").over(wg))
        .withColumn("_mm", F.min(F.col("pre_count") - F.col("_jj")).over(wg))
        .withColumn("_y_local", F.col("_jj") + F.least(F.lit(0), F.col("_mm")))
    )

    # Each chunk maps the count entering it to the count leaving it, either
    # as a constant (it contains a class end) or as y -> min(y + a, b).
    summary = rows.groupBy(*ROOM_KEYS, "_chunk").agg(
        F.max(F.col("ended").cast("int")).alias("_has_end"),
        F.max_by(F.struct("ended", "_y_local"), "_rowid").alias("_last"),
        F.sum(F.when(F.col("_g") == 0, F.col("_j"))).alias("_a"),
        F.min(F.when(F.col("_g") == 0, F.col("pre_count") - F.col("_jj"))).alias("_mm_all"),
    )
    is_const = F.col("_has_end") == 1
    summary = summary.withColumn(
        "_k", F.when(F.col("_last.ended"), F.lit(0)).otherwise(F.col("_last._y_local"))
    ).withColumn("_b", F.col("_a") + F.col("_mm_all"))
    by_chunk = Window.partitionBy(*ROOM_KEYS).orderBy("_chunk")
    summary = summary.withColumn(
        "_grp", F.sum(is_const.cast("int")).over(by_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    in_grp = Window.partitionBy(*ROOM_KEYS, "_grp").orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    summary = (
        summary.withColumn("_t", F.sum(F.when(is_const, F.lit(0)).otherwise(F.col("_a"))).over(in_grp))
        .withColumn("_bmin", F.min(F.when(~is_const, F.col("_b") - F.col("_t"))).over(in_grp))
        .withColumn("_y0", F.coalesce(F.first(F.when(is_const, F.col("_k")), ignorenulls=True).over(in_grp), F.lit(0)))
        .withColumn("_out", F.col("_t") + F.least(F.col("_y0"), F.coalesce(F.col("_bmin"), F.col("_y0"))))
        .withColumn("_carry", F.coalesce(F.lag("_out").over(by_chunk), F.lit(0)))
        .select(*ROOM_KEYS, "_chunk", "_carry")
    )
    y = F.when(F.col("_g") == 0, F.col("_jj") + F.least(F.col("_carry"), F.col("_mm"))).otherwise(F.col("_y_local"))
    return (
        rows.join(summary, [*ROOM_KEYS, "_chunk"], "inner")
        .withColumn("max_count", y.cast("bigint"))
        .drop("_g", "_j", "_jj", "_mm", "_y_local", "_carry")
    )


def room_timeline(
    attached: DataFrame, rules: ClassRules = DEFAULT_RULES, chunk_seconds: int | None = HOUR, chunk_rows: int | None = None
) -> DataFrame:
    """Rows of attach_room with online, status, started, ended, instant and max_count.

    ``chunk_seconds=None`` cuts rooms by their number of events only.
    """
    rows = room_occupancy_rows(attached, chunk_seconds, chunk_rows)
    rows = cut(_with_status(rows, rules))
    rows = _with_attendance(rows)
    return rows.drop("_chunk", "_x_in", "_prev_p")


def room_occupancy(timeline: DataFrame) -> DataFrame:
    return timeline.select("kpart", "koffset", "room_id", "event_ts", "online")


def class_status(timeline: DataFrame) -> DataFrame:
    return timeline.select(
        "kpart", "koffset", "room_id", "event_ts", "online", "status", "started", "ended", "instant"
    )


def room_attendance(timeline: DataFrame) -> DataFrame:
    return timeline.select("kpart", "koffset", "room_id", "max_count")


def class_history(timeline: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """One row per class end; ``count`` is the roster, ``attendance`` the capped joins."""
    return timeline.filter("ended").select(
        "kpart",
        "koffset",
        "room_id",
        "subject",
        F.col("event_ts").alias("ts"),
        local_day(F.col("event_ts"), zone).alias("day"),
        local_hour(F.col("event_ts"), zone).alias("hour"),
        F.col("pre_count").alias("count"),
        F.col("max_count").alias("attendance"),
        "instant",
        "school_id",
    )


def class_sessions(timeline: DataFrame, chunk_seconds: int | None = HOUR) -> DataFrame:
    """Every class start paired with the end that closes it.

    The n-th start of a room and the ends after it (before the next start)
    share session number n, a running count of starts, so pairing is a
    group-by on (room, session) over the start and end rows only.
    """
    numbered = running_total(
        timeline.filter(F.col("started") | F.col("ended")).withColumn("_st", F.col("started").cast("int")),
        ROOM_KEYS,
        ROOM_ORDER,
        "_st",
        _chunk(chunk_seconds),
        "_session",
    )
    end = F.struct(F.col("event_ts").alias("at"), F.col("max_count").alias("attendance"), F.col("pre_count").alias("roster"))
    sessions = (
        numbered.groupBy(*ROOM_KEYS, "_session")
        .agg(
            F.max(F.when(F.col("started"), F.col("event_ts"))).alias("started_at"),
            F.max(F.when(F.col("started"), F.col("instant"))).alias("instant"),
            F.min_by(F.when(F.col("ended"), end), F.when(F.col("ended"), F.struct(*ROOM_ORDER))).alias("e"),
        )
        .filter(F.col("started_at").isNotNull())
    )
    duration = F.floor((F.unix_micros(F.col("e.at")) - F.unix_micros(F.col("started_at"))) / 1_000_000)
    return sessions.select(
        "room_id",
        "started_at",
        F.col("e.at").alias("ended_at"),
        duration.cast("bigint").alias("duration_s"),
        F.col("e.attendance").alias("attendance"),
        F.col("e.roster").alias("roster"),
        "instant",
    )


def room_utilization_daily(sessions: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    return (
        sessions.filter(F.col("ended_at").isNotNull())
        .select("room_id", local_day(F.col("started_at"), zone).alias("day"), "instant", "duration_s")
        .groupBy("room_id", "day")
        .agg(
            F.count(F.lit(1)).alias("classes"),
            F.count_if("instant").alias("instant_classes"),
            F.sum("duration_s").alias("class_seconds"),
        )
    )


def room_final_state(timeline: DataFrame) -> DataFrame:
    """State of each room after its last event, with its latest start and end."""
    return timeline.groupBy(*ROOM_KEYS).agg(
        F.max_by(F.struct("online", "max_count", "status", "ended"), F.struct(*ROOM_ORDER)).alias("s"),
        F.max(F.when(F.col("started"), F.col("event_ts"))).alias("started_at"),
        F.max(F.when(F.col("ended"), F.col("event_ts"))).alias("ended_at"),
    ).select(
        "room_id",
        F.col("s.online").alias("online"),
        # The end of a class starts the count of its largest attendance anew.
        F.when(F.col("s.ended"), 0).otherwise(F.col("s.max_count")).alias("max_count"),
        F.col("s.status").alias("status"),
        "started_at",
        "ended_at",
    )


def room_state_update(registry_rosters: DataFrame, final_state: DataFrame) -> DataFrame:
    """Registered rooms with their latest state; rooms without events keep the start values."""
    return registry_rosters.select("room_id", "pre_count").join(final_state, "room_id", "left").select(
        "room_id",
        "pre_count",
        F.coalesce("online", F.lit(0)).cast("bigint").alias("online"),
        F.coalesce("max_count", F.lit(0)).cast("bigint").alias("max_count"),
        F.coalesce("status", F.lit(1)).alias("status"),
        "started_at",
        "ended_at",
    )


@dataclass(frozen=True)
class HysteresisRules:
    """Separate start and end thresholds, checked once per window."""

    start_ratio: float = 0.3  # idle -> in class when online >= floor(start_ratio * P)
    end_ratio: float = 0.2  # in class -> idle when online < end_ratio * P
    width_seconds: int = 5


def class_status_hysteresis(timeline: DataFrame, rules: HysteresisRules = HysteresisRules(), chunk_seconds: int = 86_400) -> DataFrame:
    """Class detection on the last event of each (room, window).

    A window is a transition: for each status before it (1 idle, 2 in class) it
    gives the one after it.  Transitions compose, so each chunk of a room is
    scanned on its own from both statuses, and only one composed transition per
    (room, chunk) is needed to know the status that enters the next chunk.

    Within a chunk, a window where one condition holds sets the status whatever
    it was; where both hold it flips, and where neither holds it stays.  So the
    status is that of the last deciding window, flipped once per later window
    where both hold, and before any deciding window that of the chunk's entry.
    """
    last = (
        timeline.withColumn("window_start", seconds_floor(F.col("event_ts"), rules.width_seconds))
        .groupBy("room_id", "window_start")
        .agg(F.max_by(F.struct("online", "pre_count"), F.struct(*ROOM_ORDER)).alias("l"))
        .select("room_id", "window_start", F.col("l.online").alias("online"), F.col("l.pre_count").alias("p"))
        .withColumn("_chunk", time_chunk(F.col("window_start"), chunk_seconds))
    )
    starts = F.col("online") >= F.floor(F.col("p") * rules.start_ratio)
    ends = F.col("online") < F.col("p") * rules.end_ratio
    chunk = Window.partitionBy("room_id", "_chunk").orderBy("window_start")
    running = chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flips = F.sum((starts & ends).cast("int")).over(running)
    # The last deciding window: what it sets, and how often the status had flipped by then.
    decided = F.last(F.when(starts != ends, F.struct(F.when(starts, 2).otherwise(1).alias("status"), F.col("_flips").alias("flips"))), ignorenulls=True)
    rows = last.withColumn("_flips", flips).withColumn("_decided", decided.over(running))

    def after(entering: Column) -> Column:
        base = F.coalesce(F.col("_decided.status"), entering)
        flipped = (F.col("_flips") - F.coalesce(F.col("_decided.flips"), F.lit(0))) % 2 == 1
        return F.when(flipped, 3 - base).otherwise(base)

    composed = rows.groupBy("room_id", "_chunk").agg(
        F.max_by(F.struct(after(F.lit(1)).alias("from_idle"), after(F.lit(2)).alias("from_class")), "window_start").alias("t")
    )
    # A chunk either sets the status or passes it on, flipped or not.
    by_room = Window.partitionBy("room_id").orderBy("_chunk")
    earlier = by_room.rowsBetween(Window.unboundedPreceding, -1)
    sets = F.col("t.from_idle") == F.col("t.from_class")
    swaps = F.sum((F.col("t.from_idle") > F.col("t.from_class")).cast("int"))
    entry = composed.withColumn("_swaps", swaps.over(by_room.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    entry = (
        entry.withColumn("_set", F.last(F.when(sets, F.struct(F.col("t.from_idle").alias("status"), F.col("_swaps").alias("swaps"))), ignorenulls=True).over(earlier))
        .withColumn("_before", F.coalesce(F.lag("_swaps").over(by_room), F.lit(0)) - F.coalesce(F.col("_set.swaps"), F.lit(0)))
        .withColumn("_base", F.coalesce(F.col("_set.status"), F.lit(1)))
        .select("room_id", "_chunk", F.when(F.col("_before") % 2 == 1, 3 - F.col("_base")).otherwise(F.col("_base")).alias("_entering"))
    )
    rows = rows.join(entry, ["room_id", "_chunk"]).withColumn("status", after(F.col("_entering")))
    rows = rows.withColumn("_prev", F.coalesce(F.lag("status").over(chunk), F.col("_entering")))
    return rows.select(
        "room_id",
        "window_start",
        "online",
        "status",
        ((F.col("_prev") == 1) & (F.col("status") == 2)).alias("started"),
        ((F.col("_prev") == 2) & (F.col("status") == 1)).alias("ended"),
    )
