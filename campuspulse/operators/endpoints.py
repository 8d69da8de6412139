"""Requests, errors and exact response-time percentiles per path and local hour.

Equal times are counted first, so a percentile needs one row per different time
and not one per request, and no list of a path's times is ever built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuspulse.functions.times import LOCAL_ZONE, local_day, local_hour

KEYS = ["day", "hour", "path"]


def endpoint_health_hourly(responses: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Takes rows of decode_response_times; ``path`` is the request up to its first question mark.

    A percentile is the smallest time that at least so many percent of the
    group's times do not exceed; requests without a time are left out of it.
    """
    ts = F.col("event_ts")
    rows = responses.filter(F.col("request").isNotNull() & ts.isNotNull()).select(
        local_day(ts, zone).alias("day"), local_hour(ts, zone).alias("hour"), F.substring_index("request", "?", 1).alias("path"),
        "time_s", F.col("status").between(500, 599).alias("error"),
    )
    times = rows.groupBy(*KEYS, "time_s").agg(F.count("*").alias("n"), F.count_if("error").alias("errors"))
    times = times.withColumn("timed", F.when(F.col("time_s").isNull(), 0).otherwise(F.col("n")))
    path = Window.partitionBy(*KEYS)
    times = times.withColumn("all_timed", F.sum("timed").over(path)).withColumn(
        "reached", F.sum("timed").over(path.orderBy("time_s").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )

    def percentile(percent: int) -> Column:
        return F.min(F.when(100 * F.col("reached") >= percent * F.col("all_timed"), F.col("time_s")))

    return times.groupBy(*KEYS).agg(
        F.sum("n").alias("requests"), F.sum("errors").alias("errors"), percentile(50).alias("p50_s"), percentile(95).alias("p95_s")
    )
