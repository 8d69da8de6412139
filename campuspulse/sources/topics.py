"""Broker records: de-duplication and streaming readers.

A topic row is one broker record ``(kpart, koffset)``.  Landing can store a
record twice; such rows are identical, so any one of them stands for the
record.  De-duplication is applied after decoders have projected the few
columns they need, so the shuffle that removes copies moves narrow rows
rather than whole message texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campuspulse.sources.tables import TOPIC_SCHEMA

RECORD_KEY = ["kpart", "koffset"]


def distinct_records(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per broker record (copies landed twice are identical)."""
    return df.dropDuplicates(key or RECORD_KEY)


def read_kafka_topic(spark: SparkSession, brokers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to a Kafka topic as a stream of broker rows.

    Needs the Kafka connector on the classpath.  The columns match the landed
    topic tables, so every job reads either source the same way.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
        .selectExpr(
            "partition AS kpart",
            "offset AS koffset",
            "timestamp AS kafka_ts",
            "CAST(value AS STRING) AS value",
        )
    )
