"""Operational reports over the topics and the derived tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuspulse.functions.times import LOCAL_ZONE, hour_floor, local_day, parse_access_time
from campuspulse.operators import decode
from campuspulse.sources.topics import distinct_records


def duplicate_delivery_report(raw_by_topic: dict[str, DataFrame]) -> DataFrame:
    """Per topic: rows, distinct records, re-landed rows and values delivered again.

    Values are compared by length and SHA-256 digest, so that no message text
    is shuffled.
    """
    parts = []
    for topic, raw in raw_by_topic.items():
        digest = F.concat_ws(":", F.length("value"), F.sha2(F.encode("value", "UTF-8"), 256))
        digest = F.when(F.col("value").isNotNull(), digest)
        records = raw.select("kpart", "koffset", digest.alias("digest")).groupBy("kpart", "koffset").agg(
            F.count(F.lit(1)).alias("copies"), F.any_value("digest").alias("digest")
        )
        parts.append(
            records.agg(
                F.sum("copies").alias("rows"),
                F.count(F.lit(1)).alias("records"),
                F.count_distinct("digest").alias("values"),
            ).select(
                F.lit(topic).alias("topic"),
                "rows",
                "records",
                (F.col("rows") - F.col("records")).alias("relanded"),
                (F.col("records") - F.col("values")).alias("repeated_values"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _lag_rows(topic: str, df: DataFrame, record_ts: Column) -> DataFrame:
    return distinct_records(df.select("kpart", "koffset", "kafka_ts", record_ts.alias("record_ts"))).select(
        F.lit(topic).alias("topic"), "kafka_ts", "record_ts"
    )


def topic_lag_report(raw_by_topic: dict[str, DataFrame], late_seconds: int = 60) -> DataFrame:
    """Per topic and arrival hour: records, undated, late, largest delay in seconds."""
    sources = []
    if "oplog" in raw_by_topic:
        p = decode.parse_oplog(raw_by_topic["oplog"])
        sources.append(_lag_rows("oplog", p, F.when(F.col("is_object"), F.col("change_ts"))))
    if "binlog" in raw_by_topic:
        p = decode.parse_binlog(raw_by_topic["binlog"])
        sources.append(_lag_rows("binlog", p, F.when(F.col("is_object"), F.col("es"))))
    if "channel" in raw_by_topic:
        p = decode.parse_channel(raw_by_topic["channel"])
        sources.append(_lag_rows("channel", p, F.when(F.col("is_object"), F.timestamp_millis(F.col("event_ms")))))
    if "access" in raw_by_topic:
        p = decode.parse_access(raw_by_topic["access"])
        sources.append(_lag_rows("access", p, F.when(F.col("is_object"), parse_access_time(F.col("time_local")))))
    rows = reduce(DataFrame.unionByName, sources)
    lag_micros = F.unix_micros(F.col("kafka_ts")) - F.unix_micros(F.col("record_ts"))
    return (
        rows.select("topic", hour_floor(F.col("kafka_ts")).alias("hour"), "record_ts", lag_micros.alias("_lag"))
        .groupBy("topic", "hour")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("record_ts").isNull()).alias("undated"),
            F.count_if(F.col("_lag") > late_seconds * 1_000_000).alias("late"),
            F.floor(F.max("_lag") / 1_000_000).cast("bigint").alias("max_lag_s"),
        )
    )


def _by_day(kind: str, df: DataFrame, ts: str, zone: str) -> DataFrame:
    return df.select(F.lit(kind).alias("kind"), local_day(F.col(ts), zone).alias("day"))


def unmatched_lookup_report(
    works_enriched: DataFrame,
    users: DataFrame,
    attached_work: DataFrame,
    channel_events: DataFrame,
    attached_room: DataFrame,
    attached_group: DataFrame,
    presence: DataFrame,
    resolved: DataFrame,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Facts per local day that missed their lookup, by kind."""
    key = ["kpart", "koffset"]
    parts = [
        _by_day(
            "unknown_teacher",
            works_enriched.join(users.select(F.col("user_id").alias("teacher_id")), "teacher_id", "left_anti"),
            "update_ts",
            zone,
        ),
        _by_day("unmatched_handin", attached_work.filter(~F.col("matched")), "change_ts", zone),
        _by_day("unregistered_room", channel_events.join(attached_room.select(*key), key, "left_anti"), "event_ts", zone),
        _by_day("unknown_group", attached_group.filter(F.col("type0").isNull()), "created_at", zone),
        _by_day("unresolved_client", presence.join(resolved.select(*key), key, "left_anti"), "arrival_ts", zone),
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("kind", "day").agg(F.count(F.lit(1)).alias("n")).filter(
        F.col("n") > 0
    )


REPORT_MEASURES = ["works", "works_num", "handins", "practice_sessions", "messages", "requests", "actions", "classes"]


def school_daily_report(
    homework: DataFrame,
    handins: DataFrame,
    practice: DataFrame,
    messages: DataFrame,
    activity: DataFrame,
    feed: DataFrame,
    history: DataFrame,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """One line per local day and school combining the daily totals of each source."""

    def measures(df: DataFrame, values: dict[str, Column]) -> DataFrame:
        cols = [values.get(m, F.lit(0).cast("bigint")).cast("bigint").alias(m) for m in REPORT_MEASURES]
        return df.select("day", "school_id", *cols)

    feed_days = feed.withColumn("day", local_day(F.col("event_ts"), zone))
    parts = [
        measures(homework, {"works": F.col("works"), "works_num": F.col("works_num")}),
        measures(handins, {"handins": F.col("handin_num")}),
        measures(practice, {"practice_sessions": F.col("sessions")}),
        measures(messages, {"messages": F.col("num")}),
        measures(activity, {"requests": F.col("count")}),
        measures(feed_days, {"actions": F.lit(1)}),
        measures(history, {"classes": F.lit(1)}),
    ]
    return (
        reduce(DataFrame.unionByName, parts)
        .groupBy("day", "school_id")
        .agg(*[F.sum(m).alias(m) for m in REPORT_MEASURES])
    )
