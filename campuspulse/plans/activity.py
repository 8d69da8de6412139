"""Activity: requests per school and role, and who performed which teaching action."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campuspulse.operators import actions, columns, decode, endpoints, metrics
from campuspulse.plans.inputs import Inputs


def decode_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).access


def drop_anonymous(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.drop_anonymous(Inputs(spark, data_dir).access)


def normalize_log_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return columns.normalize_log_time(Inputs(spark, data_dir).access)


def enrich_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).enriched_requests


def classify_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    requests = inputs.access.select("kpart", "koffset", "request", "app", "method")
    return actions.classify_actions(requests, inputs.tables.action_rules()).select("kpart", "koffset", "action")


def action_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return actions.action_feed(inputs.enriched_requests, inputs.tables.action_rules())


def interacting_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return actions.interacting_users(action_feed(spark, data_dir))


def user_daily_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return actions.user_daily_actions(action_feed(spark, data_dir))


def activity_pulse(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.activity_pulse(Inputs(spark, data_dir).enriched_requests)


def activity_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return metrics.activity_hourly(inputs.enriched_requests, inputs.tables.app_catalog())


def activity_hourly_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return metrics.activity_hourly_compat(metrics.activity_pulse(inputs.enriched_requests), inputs.tables.app_catalog())


def label_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return metrics.label_apps(inputs.access, inputs.tables.app_catalog())


def content_usage_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.content_usage_hourly(Inputs(spark, data_dir).enriched_requests)


def county_activity_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.county_activity_hourly(Inputs(spark, data_dir).enriched_requests)


def teacher_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.teacher_requests(Inputs(spark, data_dir).enriched_requests)


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_active_users(Inputs(spark, data_dir).enriched_requests)


def daily_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_active_users_approx(Inputs(spark, data_dir).enriched_requests)


def endpoint_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, server errors and response times per path and local hour."""
    return endpoints.endpoint_health_hourly(decode.decode_response_times(Inputs(spark, data_dir).raw("access")))
