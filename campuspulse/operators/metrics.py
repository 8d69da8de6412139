"""Hourly and per-window counters.

All of them are ``groupBy().agg()`` over built-in aggregate functions, which
Spark runs in two phases: partial aggregates per task before the shuffle,
final ones after.  A hot school or account therefore shrinks to one partial
row per task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuspulse.functions.labels import OTHER_PRODUCT
from campuspulse.functions.times import LOCAL_ZONE, local_day, local_hour, seconds_floor
from campuspulse.operators.enrich import school_of


def day_hour_columns(ts: str, zone: str = LOCAL_ZONE):
    return [local_day(F.col(ts), zone).alias("day"), local_hour(F.col(ts), zone).alias("hour")]


# --------------------------------------------------------------------------
# Coursework


def homework_hourly(works_enriched: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Homework set per local hour, teacher's school and subject.

    works = sum of handInNum (students expected to hand in), works_num =
    sum of handInNum x topicNum.
    """
    return (
        works_enriched.select(*day_hour_columns("update_ts", zone), "school_id", "subject", "hand_in_num", "topic_num")
        .groupBy("day", "hour", "school_id", "subject")
        .agg(
            F.sum("hand_in_num").alias("works"),
            F.sum(F.col("hand_in_num") * F.col("topic_num")).alias("works_num"),
        )
    )


def handin_progress(attached: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Per assignment: latest hand-in count, updates of an ungraded assignment, start hour."""
    order = F.struct("oplog_ts", "kpart", "koffset")
    return (
        attached.groupBy("work_id")
        .agg(
            F.max_by("hand_in", order).alias("handin_num"),
            F.count_if(F.col("proof") == 0).alias("check_num"),
            F.min_by("change_ts", order).alias("first_ts"),
        )
        .select("work_id", "handin_num", "check_num", *day_hour_columns("first_ts", zone))
    )


def homework_completion(registry: DataFrame, attached: DataFrame) -> DataFrame:
    """Per assignment of the registry, what was handed in by its deadline and in the end, against what was expected.

    Hand-in counts are running totals, so the last update counts, not their sum.
    """
    order = F.struct("oplog_ts", "kpart", "koffset")
    due = registry.select("work_id", F.col("upto_time").alias("due_at"))
    on_time = F.col("change_ts") <= F.col("due_at")
    updates = (
        attached.filter("matched").select("work_id", "hand_in", "change_ts", order.alias("order")).join(due, "work_id")
        .groupBy("work_id")
        .agg(F.max_by("hand_in", "order").alias("latest"), F.max_by(F.when(on_time, F.col("hand_in")), F.when(on_time, F.col("order"))).alias("by_due"))
    )
    by_due = F.when(F.col("due_at").isNotNull(), F.coalesce("by_due", F.lit(0)))
    return (
        registry.select("work_id", "school_id", F.col("handinnum").alias("expected"), F.col("upto_time").alias("due_at"))
        .join(updates, "work_id", "left")
        .select("work_id", "school_id", "expected", "due_at", by_due.cast("bigint").alias("by_due"), F.coalesce("latest", F.lit(0)).cast("bigint").alias("latest"))
        .withColumn("due_rate", F.when(F.col("expected") != 0, F.col("by_due") / F.col("expected")))
    )


def handin_hourly(attached: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    return (
        attached.select(*day_hour_columns("change_ts", zone), "school_id")
        .groupBy("day", "hour", "school_id")
        .agg(F.count(F.lit(1)).alias("handin_num"))
    )


def practice_hourly(games: DataFrame, dim: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Homework practice sessions per local hour, student's school and subject."""
    g = games.filter(F.col("is_homework") == 1).join(
        school_of(dim, "student_id").select("student_id", "school_id"), "student_id", "left"
    )
    questions = F.coalesce(F.col("questions"), F.lit(0))
    spent = F.coalesce(F.col("time_spent"), F.lit(0))
    return (
        g.select(*day_hour_columns("update_ts", zone), "school_id", "subject", questions.alias("q"), spent.alias("t"))
        .groupBy("day", "hour", "school_id", "subject")
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("q").alias("questions"), F.sum("t").alias("time_spent"))
    )


def answer_histogram(subs: DataFrame) -> DataFrame:
    """Per submission and question type, the number of answers of that type.

    Counted inside each record's own array, so no shuffle is needed.
    """
    types = F.col("answer_types")
    counts = F.transform(
        F.array_distinct(types),
        lambda t: F.struct(t.alias("answer_type"), F.size(F.filter(types, lambda u: u == t)).cast("bigint").alias("n")),
    )
    return subs.filter(F.col("has_answers")).select("kpart", "koffset", "user_id", F.inline(counts))


AUTO_GRADED_TYPES = {(1, 2): (1, 2, 4, 10), (4,): (1, 2, 3, 6)}


def auto_graded_hourly(subs: DataFrame, zone: str = LOCAL_ZONE, graded=None) -> DataFrame:
    """Automatically graded answers per local hour; question types graded depend on the work kind."""
    graded = graded or AUTO_GRADED_TYPES
    types = F.coalesce(F.col("answer_types"), F.array().cast("array<int>"))
    auto = F.lit(0)
    for flags, kinds in reversed(list(graded.items())):
        count = F.size(F.filter(types, lambda t: t.isin(*kinds)))
        auto = F.when(F.col("work_flag").isin(*flags), count).otherwise(auto)
    return (
        subs.select(*day_hour_columns("update_ts", zone), auto.cast("bigint").alias("auto"))
        .groupBy("day", "hour")
        .agg(F.sum("auto").alias("auto_num"))
        .filter(F.col("auto_num") != 0)
    )


# --------------------------------------------------------------------------
# Activity


def pulse_rows(requests: DataFrame, width_seconds: int = 1) -> DataFrame:
    """Requests as pulses of one request each, for ``merge_pulses``."""
    return requests.select(
        seconds_floor(F.col("event_ts"), width_seconds).alias("window_start"),
        "school_id",
        "user_type",
        F.lit(1).cast("bigint").alias("num"),
        F.struct(F.col("app").alias("first_app"), F.col("event_ts").alias("first_ts")).alias("first"),
        F.struct("event_ts", "kpart", "koffset").alias("first_order"),
    )


def merge_pulses(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start", "school_id", "user_type").agg(
        F.sum("num").alias("num"), F.min_by("first", "first_order").alias("first"), F.min("first_order").alias("first_order")
    )


def activity_pulse(requests: DataFrame, width_seconds: int = 1) -> DataFrame:
    """Requests per window, school and role, with the first request's app and time."""
    return merge_pulses(pulse_rows(requests, width_seconds)).select("window_start", "school_id", "user_type", "num", "first.*")


def label_products(df: DataFrame, app_col: str, catalog: DataFrame) -> DataFrame:
    """Adds ``product``: the catalog product of the app package, else ``other``.

    The catalog is a small configuration table; the planner broadcasts it
    from its measured size (``spark.sql.autoBroadcastJoinThreshold``).
    """
    cat = catalog.select(F.col("package_name").alias("_pkg"), F.col("product").alias("_product"))
    joined = df.join(cat, df[app_col] == cat["_pkg"], "left")
    product = F.when(F.col(app_col).isNull() | (F.col(app_col) == ""), OTHER_PRODUCT).otherwise(
        F.coalesce(F.col("_product"), F.lit(OTHER_PRODUCT))
    )
    return joined.withColumn("product", product).drop("_pkg", "_product")


def activity_hourly(requests: DataFrame, catalog: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Requests per local hour, school, role and product."""
    return (
        label_products(requests.select("event_ts", "school_id", "user_type", "app"), "app", catalog)
        .select(*day_hour_columns("event_ts", zone), "school_id", "user_type", "product")
        .groupBy("day", "hour", "school_id", "user_type", "product")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def activity_hourly_compat(pulses: DataFrame, catalog: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Hourly counts under the legacy counting rules, for reconciling old tables.

    Each pulse is credited wholly to its first request's product, and every
    pulse after the first in a group counts twice: 2 x sum(num) minus num of
    the earliest window.
    """
    return (
        label_products(pulses, "first_app", catalog)
        .select(*day_hour_columns("window_start", zone), "school_id", "user_type", "product", "num", "window_start")
        .groupBy("day", "hour", "school_id", "user_type", "product")
        .agg((2 * F.sum("num") - F.min_by("num", "window_start")).alias("count"))
    )


def label_apps(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every app package seen, its product and request count."""
    counts = requests.groupBy("app").agg(F.count(F.lit(1)).alias("n"))
    return label_products(counts, "app", catalog).select("app", "product", "n")


# Content flags: request path fragments and the app that must send them.
READING_PATHS = ("/api/v2/articles",)
READING_APP = "com.example.readunc"
WRITING_PATHS = ("/api/v1/article/save/publish", "/api/v2/mark", "/api/v1/article/save/cloudMailbox")
WRITING_APP = "com.example.artunc"
LISTENING_PATHS = ("/api/v1/task/submit/homework", "/api/v1/task/submit/exam")


def _any_contains(col: str, fragments) -> F.Column:
    cond = F.lit(False)
    for frag in fragments:
        cond = cond | F.coalesce(F.col(col).contains(frag), F.lit(False))
    return cond


def content_usage_hourly(requests: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    reading = _any_contains("request", READING_PATHS) & (F.col("app") == READING_APP)
    writing = _any_contains("request", WRITING_PATHS) & (F.col("app") == WRITING_APP)
    listening = _any_contains("request", LISTENING_PATHS)
    flagged = requests.select(
        *day_hour_columns("event_ts", zone),
        F.coalesce(writing, F.lit(False)).alias("w"),
        F.coalesce(reading, F.lit(False)).alias("r"),
        listening.alias("l"),
    ).filter(F.col("w") | F.col("r") | F.col("l"))
    return flagged.groupBy("day", "hour").agg(
        F.count_if("w").alias("writing"), F.count_if("r").alias("reading"), F.count_if("l").alias("listening")
    )


def county_activity_hourly(requests: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    return (
        requests.select("county", *day_hour_columns("event_ts", zone), "school_id", "user_type")
        .groupBy("county", "day", "hour", "school_id", "user_type")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def teacher_requests(requests: DataFrame, teacher_type: int = 4) -> DataFrame:
    """Requests of teachers in schools with a non-empty name."""
    return requests.filter(
        (F.col("user_type") == teacher_type) & (F.length(F.trim(F.col("school_name"))) > 0)
    ).select("kpart", "koffset", "user_id", "school_id", "school_name", "county", "app", "request", "event_ts")


def daily_active_users(requests: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    return (
        requests.select(local_day(F.col("event_ts"), zone).alias("day"), "school_id", "user_type", "user_id")
        .groupBy("day", "school_id", "user_type")
        .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("requests"))
    )


def daily_active_users_approx(requests: DataFrame, zone: str = LOCAL_ZONE, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per local day and school.

    Mergeable sketches make it cheap to keep live on a stream; ``rsd`` 0.01
    keeps the error well inside 5%.
    """
    return (
        requests.select(local_day(F.col("event_ts"), zone).alias("day"), "school_id", "user_id")
        .groupBy("day", "school_id")
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users_est"))
    )


# --------------------------------------------------------------------------
# Messaging


def direct_messages_hourly(routed: DataFrame, dim: DataFrame, roles=(1, 4), zone: str = LOCAL_ZONE) -> DataFrame:
    """Direct messages per local hour, sender's school and role (students and teachers)."""
    senders = dim.filter(F.col("user_type").isin(*roles)).select("user_id", F.col("user_type").alias("type"), "school_id")
    return (
        routed.filter((F.col("entity") == "direct") & F.col("created_at").isNotNull())
        .select("user_id", "created_at")
        .join(senders, "user_id", "inner")
        .select(*day_hour_columns("created_at", zone), "school_id", "type")
        .groupBy("day", "hour", "school_id", "type")
        .agg(F.count(F.lit(1)).alias("num"))
    )


def group_deliveries(attached: DataFrame, dim: DataFrame, teaching_type: int = 1, zone: str = LOCAL_ZONE) -> DataFrame:
    """Deliveries of teaching-group messages per group, local hour and sender's school: user_count - 1 per message."""
    msgs = attached.filter(
        (F.col("type0") == teaching_type) & F.col("user_count").isNotNull() & F.col("created_at").isNotNull()
    )
    return (
        msgs.join(school_of(dim, "user_id").select("user_id", "school_id"), "user_id", "left")
        .select("group_id", *day_hour_columns("created_at", zone), "school_id", (F.col("user_count") - 1).cast("bigint").alias("n"))
        .groupBy("group_id", "day", "hour", "school_id")
        .agg(F.sum("n").alias("num"))
    )


def hourly_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries of all groups per local hour and school, as role 4."""
    return deliveries.groupBy("day", "hour", "school_id").agg(F.sum("num").alias("num")).select(
        "day", "hour", "school_id", F.lit(4).alias("type"), "num"
    )


def group_fanout_hourly(attached: DataFrame, dim: DataFrame, teaching_type: int = 1, zone: str = LOCAL_ZONE) -> DataFrame:
    """Deliveries of teaching-group messages per local hour and sender's school, as role 4."""
    return hourly_deliveries(group_deliveries(attached, dim, teaching_type, zone))


def messages_hourly(direct: DataFrame, fanout: DataFrame) -> DataFrame:
    cols = ["day", "hour", "school_id", "type", "num"]
    return (
        direct.select(*cols)
        .unionByName(fanout.select(*cols))
        .groupBy("day", "hour", "school_id", "type")
        .agg(F.sum("num").alias("num"))
    )
