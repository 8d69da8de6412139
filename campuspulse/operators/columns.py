"""Per-record column jobs: time buckets, defaults, labels and array counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuspulse.functions.labels import subject_name
from campuspulse.functions.pairs import PAIR_LISTS, PAIRS, pair_value
from campuspulse.functions.times import LOCAL_ZONE, local_day, local_day_key, local_hour, seconds_floor
from campuspulse.functions.values import parse_long
from campuspulse.sources.topics import distinct_records


def add_time_buckets(timed: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Local day, hour and yyyyMMdd key of each record's update time."""
    ts = F.col("update_ts")
    return timed.select(
        "kpart",
        "koffset",
        ts.alias("ts"),
        local_day(ts, zone).alias("day"),
        local_hour(ts, zone).alias("hour"),
        local_day_key(ts, zone).alias("day_key"),
    )


def normalize_log_time(requests: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    ts = F.col("event_ts")
    return requests.select(
        "kpart", "koffset", "time_local", ts.alias("ts"), local_day(ts, zone).alias("day"), local_hour(ts, zone).alias("hour")
    )


def fill_defaults(games: DataFrame) -> DataFrame:
    """Practice counters with missing values as 0; non-numeric counters are rejects."""
    bad = (F.col("question_count_text").isNotNull() & F.col("questions").isNull()) | (
        F.col("time_consuming_text").isNotNull() & F.col("time_spent").isNull()
    )
    return games.filter(~bad).select(
        "kpart",
        "koffset",
        F.coalesce("is_homework", F.lit(0)).alias("is_homework"),
        F.coalesce("questions", F.lit(0)).alias("questions"),
        F.coalesce("time_spent", F.lit(0)).alias("time_spent"),
    )


def label_subjects(works: DataFrame) -> DataFrame:
    return works.select("kpart", "koffset", "subject", subject_name(F.col("subject")).alias("subject_name"))


def valid_question_count(games: DataFrame) -> DataFrame:
    """Questions whose ``valid`` is absent or "true" and ``parentQuestionId`` absent or "0"."""
    questions = F.coalesce(F.from_json(F.col("question_list"), PAIR_LISTS), F.array().cast(PAIR_LISTS))

    def counted(q):
        valid = F.filter(q, lambda p: p["Name"] == "valid")
        parent = F.filter(q, lambda p: p["Name"] == "parentQuestionId")
        ok_valid = (F.size(valid) == 0) | F.coalesce(F.element_at(valid, -1)["Value"] == "true", F.lit(False))
        ok_parent = (F.size(parent) == 0) | F.coalesce(F.element_at(parent, -1)["Value"] == "0", F.lit(False))
        return ok_valid & ok_parent

    return games.select("kpart", "koffset", F.size(F.filter(questions, counted)).cast("bigint").alias("n"))


# Collections whose updates add items, and how the added items are found in
# their $set: (collection suffix, pair names that must all be contained).
ITEM_PATCHES = (
    ("AnswerSet", ("answers",), True),
    ("Desktop", ("desktopList", "taskList"), False),
    ("ClassroomTemperature", ("classroomTemperatureDetails",), True),
)


def _name_matcher(parts: tuple[str, ...], exact: bool):
    def chosen(p):
        if exact:
            return p["Name"] == parts[0]
        cond = F.lit(True)
        for part in parts:
            cond = cond & p["Name"].contains(part)
        return cond

    return chosen


def patch_item_counts(parsed_oplog: DataFrame) -> DataFrame:
    """Items added by answer, desktop and temperature updates (sum of array lengths).

    ``parsed_oplog`` is the output of decode.parse_oplog.  The second element
    of each ITEM_PATCHES entry lists name parts; the third tells whether the
    name must equal the part (True) or contain all parts (False).
    """
    set_pairs = F.from_json(pair_value(F.col("o"), "$set"), PAIRS)
    n = F.lit(0).cast("bigint")
    ns_ok = F.lit(False)
    for suffix, parts, exact in reversed(ITEM_PATCHES):
        chosen = _name_matcher(parts, exact)
        lengths = F.aggregate(
            F.filter(F.col("_set"), chosen),
            F.lit(0).cast("bigint"),
            lambda acc, p: acc + F.coalesce(F.json_array_length(p["Value"]).cast("bigint"), F.lit(0).cast("bigint")),
        )
        n = F.when(F.col("ns").endswith(suffix), lengths).otherwise(n)
        ns_ok = ns_ok | F.col("ns").endswith(suffix)
    rows = parsed_oplog.filter(F.col("is_object") & (F.col("op") == "u")).withColumn("_set", set_pairs)
    return distinct_records(
        rows.filter(ns_ok & F.col("_set").isNotNull()).select("kpart", "koffset", "ns", n.alias("n"))
    )


def room_events_windowed(events: DataFrame, width_seconds: int = 5) -> DataFrame:
    return (
        events.withColumn("window_start", seconds_floor(F.col("event_ts"), width_seconds))
        .groupBy("room_id", "window_start")
        .agg(
            F.count_if(F.col("login_type") == 1).alias("joins"),
            F.count_if(F.col("login_type") != 1).alias("leaves"),
            F.max("event_ts").alias("last_ts"),
        )
    )
