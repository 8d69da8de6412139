"""Who was in the room while a class ran.

Stays and classes are intervals.  They meet in the hours that both touch, so a
room's stays are never paired with all its classes, and a pair counts in the
hour in which its overlap begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuspulse.functions.times import LOCAL_ZONE, local_day, next_midnight
from campuspulse.operators.rooms import ROOM_ORDER
from campuspulse.operators.scan import time_chunk

HOUR = 3600


def room_stays(attached: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """``room_id, user_id, came, went``: from a join to the next leave, at the latest to local midnight.

    Nobody is in a room when a day begins, so each user's day stands alone.
    Joins of users who are in and leaves of users who are out change nothing.
    """
    rows = attached.filter(F.col("user_id").isNotNull()).select("room_id", "user_id", "delta", *ROOM_ORDER)
    rows = rows.withColumn("_day", local_day(F.col("event_ts"), zone))
    day = Window.partitionBy("room_id", "user_id", "_day").orderBy(*ROOM_ORDER)
    changes = rows.filter("delta <> 0").withColumn("_before", F.coalesce(F.lag("delta").over(day), F.lit(-1))).filter("delta <> _before")
    stays = changes.withColumn("went", F.coalesce(F.lead("event_ts").over(day), next_midnight(F.col("event_ts"), zone)))
    return stays.filter("delta = 1").select("room_id", "user_id", F.col("event_ts").alias("came"), "went")


def _hours(start: Column, end: Column) -> Column:
    return F.explode(F.sequence(time_chunk(start, HOUR), time_chunk(end, HOUR)))


def class_attendance(sessions: DataFrame, stays: DataFrame) -> DataFrame:
    """One row per class and user who was there: ``first_seen`` and the whole ``seconds`` of all stays in it."""
    classes = sessions.filter("ended_at > started_at").select("room_id", "started_at", "ended_at")
    classes = classes.withColumn("_hour", _hours(F.col("started_at"), F.col("ended_at")))
    present = stays.filter("went > came").withColumn("_hour", _hours(F.col("came"), F.col("went")))
    begin, end = F.greatest("started_at", "came"), F.least("ended_at", "went")
    return (
        classes.join(present, ["room_id", "_hour"])
        .withColumn("_begin", begin)
        .withColumn("_micros", F.unix_micros(end) - F.unix_micros(begin))
        .filter((F.col("_micros") > 0) & (time_chunk(F.col("_begin"), HOUR) == F.col("_hour")))
        .groupBy("room_id", "started_at", "ended_at", "user_id")
        .agg(F.min("_begin").alias("first_seen"), F.floor(F.sum("_micros") / 1_000_000).cast("bigint").alias("seconds"))
    )
