"""Messaging: message counts per school, role and hour, and the chat group registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campuspulse.operators import metrics, registry
from campuspulse.plans.inputs import Inputs


def decode_binlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).binlog_rows


def route_binlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).routed_binlog


def attach_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).attached_group


def new_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return registry.new_groups(inputs.routed_binlog, inputs.tables.chat_groups())


def group_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return registry.group_registry(inputs.routed_binlog, inputs.tables.chat_groups())


def group_registry_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return registry.group_registry_compat(inputs.routed_binlog, inputs.tables.chat_groups())


def direct_messages_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return metrics.direct_messages_hourly(inputs.routed_binlog, inputs.dim)


def group_fanout_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return metrics.group_fanout_hourly(inputs.attached_group, inputs.dim)


def messages_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return metrics.messages_hourly(
        metrics.direct_messages_hourly(inputs.routed_binlog, inputs.dim),
        metrics.group_fanout_hourly(inputs.attached_group, inputs.dim),
    )
