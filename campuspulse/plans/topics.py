"""Whole-topic work: rejects and operational reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campuspulse.operators import actions, decode, fields, metrics, record_index, reports, rooms, sessions
from campuspulse.operators.rejects import reject_quarantine as _rejects
from campuspulse.plans.inputs import Inputs


def reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rejects(Inputs(spark, data_dir).raw_topics())


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_delivery_report(Inputs(spark, data_dir).raw_topics())


def topic_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.topic_lag_report(Inputs(spark, data_dir).raw_topics(("oplog", "binlog", "channel", "access")))


def unmatched_lookup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return reports.unmatched_lookup_report(
        i.works_enriched,
        i.tables.users(),
        i.attached_work,
        i.channel,
        i.attached_room,
        i.attached_group,
        i.presence,
        i.resolved,
    )


def school_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    catalog = i.tables.app_catalog()
    return reports.school_daily_report(
        homework=metrics.homework_hourly(i.works_enriched),
        handins=metrics.handin_hourly(i.attached_work),
        practice=metrics.practice_hourly(i.games, i.dim),
        messages=metrics.messages_hourly(
            metrics.direct_messages_hourly(i.routed_binlog, i.dim),
            metrics.group_fanout_hourly(i.attached_group, i.dim),
        ),
        activity=metrics.activity_hourly(i.enriched_requests, catalog),
        feed=actions.action_feed(i.enriched_requests, i.tables.action_rules()),
        history=rooms.class_history(i.room_timeline()),
    )


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """When and how long people use the platform, over requests, rooms, messages and coursework."""
    i = Inputs(spark, data_dir)
    events = sessions.user_events(decode.drop_anonymous(i.access), i.channel, i.routed_binlog, decode.coursework_users(i.raw("oplog")))
    return sessions.user_sessions(events)


def user_record_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed record that names a user."""
    i = Inputs(spark, data_dir)
    return record_index.user_record_index(i.raw_topics(), i.tables.device_bindings())


def collection_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of each collection's documents, to notice when producers change them."""
    return fields.collection_fields(Inputs(spark, data_dir).raw("oplog"))
