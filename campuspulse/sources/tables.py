"""Batch access to the landed topics and lookup tables of one data folder.

A data folder holds one Parquet table per topic (``<topic>_msgs``) with the
broker columns ``kpart, koffset, kafka_ts, value`` and one Parquet table per
lookup (users, schools, ...).  Reads are lazy; Catalyst prunes the columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TOPICS = ("oplog", "binlog", "channel", "presence", "access")

TOPIC_SCHEMA = "kpart INT, koffset BIGINT, kafka_ts TIMESTAMP, value STRING"


def topic_table(topic: str) -> str:
    return f"{topic}_msgs"


class Tables:
    """Lazy reader over one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        return os.path.join(self.data_dir, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def topic(self, topic: str) -> DataFrame:
        """Raw broker rows of one topic, copies included."""
        return self.table(topic_table(topic))

    def users(self) -> DataFrame:
        return self.table("users")

    def schools(self) -> DataFrame:
        return self.table("schools")

    def teacher_subjects(self) -> DataFrame:
        return self.table("teacher_subjects")

    def device_bindings(self) -> DataFrame:
        return self.table("device_bindings")

    def chat_groups(self) -> DataFrame:
        return self.table("chat_groups")

    def action_rules(self) -> DataFrame:
        return self.table("action_rules")

    def app_catalog(self) -> DataFrame:
        return self.table("app_catalog")
