"""Sessions of users over all topics.

All events of a user within one bucket as long as the longest pause belong to
the same session.  They shrink to one row per task before anything is shuffled,
so even a very busy user has no more rows than there are buckets, and only these
are put in order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campuspulse.operators.scan import time_chunk

PAUSE_SECONDS = 1800


def user_events(requests: DataFrame, room_events: DataFrame, messages: DataFrame, coursework: DataFrame) -> DataFrame:
    """``user_id, ts, topic`` of everything that users did; ``topic`` is a power of two.

    Takes rows of drop_anonymous, decode_channel_log, route_binlog and
    coursework_users.  Events without a user or a time are left out.
    """
    sent = messages.filter(F.col("entity").isin("direct", "group_message"))
    parts = [(requests, "event_ts"), (room_events, "event_ts"), (sent, "created_at"), (coursework, "update_ts")]
    rows = [df.select("user_id", F.col(time).alias("ts"), F.lit(1 << place).alias("topic")) for place, (df, time) in enumerate(parts)]
    return reduce(DataFrame.unionByName, rows).dropna(subset=["user_id", "ts"])


def user_sessions(events: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """One row per session: a pause of more than ``pause_seconds`` ends it, one of exactly that long does not."""
    parts = events.groupBy("user_id", time_chunk(F.col("ts"), pause_seconds).alias("_bucket")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("n"), F.bit_or("topic").alias("topic")
    )
    in_order = Window.partitionBy("user_id").orderBy("_bucket")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begins = F.coalesce(pause > pause_seconds * 1_000_000, F.lit(True)).cast("int")
    number = F.sum("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        parts.withColumn("_begins", begins)
        .withColumn("_session", number)
        .groupBy("user_id", "_session")
        .agg(F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("events"), F.bit_or("topic").alias("topic"))
        .select("user_id", "started_at", "ended_at", "events", F.bit_count("topic").cast("int").alias("topics"))
    )
