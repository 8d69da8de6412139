"""Request pulses kept by a streaming window aggregate that closes its windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campuspulse.operators import decode, enrich
from campuspulse.sinks.tables import MergedTable, latest

SCHEMA = "window_start TIMESTAMP, school_id BIGINT, user_type INT, num BIGINT, first_app STRING, first_ts TIMESTAMP, batch BIGINT"
KEYS = ["window_start", "school_id", "user_type"]


def pulse_table(source: DataFrame, path: str) -> MergedTable:
    return MergedTable(source.sparkSession, path, SCHEMA, latest(KEYS))


def start_pulses(source: DataFrame, dim: DataFrame, table: MergedTable, checkpoint: str, allowed_lateness: str = "0 seconds") -> StreamingQuery:
    """Write requests per second, school and role to ``table``, dropping requests whose window is closed.

    After each micro-batch the watermark moves to its newest request less
    ``allowed_lateness``, and closes all windows that end before it.  Copies of a
    broker record have the same request time and go under the same watermark.
    """
    requests = decode.parse_access(source).filter("is_object").select(
        "kpart", "koffset", "user_text", "request", "app", "method", decode.parse_access_time(F.col("time_local")).alias("event_ts")
    )
    first = F.min_by(F.struct(F.col("app").alias("first_app"), F.col("event_ts").alias("first_ts")), F.struct("event_ts", "kpart", "koffset"))
    pulses = (
        enrich.enrich_strict(decode.drop_anonymous(requests), dim)
        .withWatermark("event_ts", allowed_lateness)
        .dropDuplicatesWithinWatermark(["kpart", "koffset"])
        .groupBy(F.window("event_ts", "1 second").alias("w"), "school_id", "user_type")
        .agg(F.count(F.lit(1)).alias("num"), first.alias("f"))
        .select(F.col("w.start").alias("window_start"), "school_id", "user_type", "num", "f.first_app", "f.first_ts")
    )
    return (
        pulses.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: table.append(df.withColumn("batch", F.lit(batch_id)), batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
