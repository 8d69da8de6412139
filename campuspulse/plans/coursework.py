"""Coursework: homework set, hand-ins, practice and classroom registries from the oplog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.operators import columns, decode, enrich, metrics, registry
from campuspulse.plans.inputs import Inputs


def decode_oplog(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.decode_oplog(Inputs(spark, data_dir).raw("oplog"))


def decode_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).patches.drop("oplog_ts")


def route_oplog(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.route_oplog(Inputs(spark, data_dir).raw("oplog"))


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.require_fields(Inputs(spark, data_dir).raw("oplog"))


def add_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return columns.add_time_buckets(decode.require_fields(Inputs(spark, data_dir).raw("oplog")))


def user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).dim


def enrich_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).works_enriched.select(
        "kpart", "koffset", "work_id", "teacher_id", "school_id", "school_name", "province", "city", "county"
    )


def label_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    return columns.label_subjects(Inputs(spark, data_dir).works_enriched)


def homework_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: homework set per local hour, teacher's school and subject."""
    return metrics.homework_hourly(Inputs(spark, data_dir).works_enriched)


def work_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).work_registry.drop("first_ts")


def attach_work(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).attached_work.drop("oplog_ts")


def handin_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.handin_progress(Inputs(spark, data_dir).attached_work)


def handin_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.handin_hourly(Inputs(spark, data_dir).attached_work)


def practice_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return metrics.practice_hourly(inputs.games, inputs.dim)


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    return columns.fill_defaults(Inputs(spark, data_dir).games)


def valid_question_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return columns.valid_question_count(Inputs(spark, data_dir).games)


def answer_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    subs = decode.submissions(Inputs(spark, data_dir).raw("oplog"))
    return metrics.answer_histogram(subs)


def auto_graded_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.auto_graded_hourly(Inputs(spark, data_dir).timed_submissions)


def patch_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return columns.patch_item_counts(decode.parse_oplog(Inputs(spark, data_dir).raw("oplog")))


def room_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).room_registry


def fill_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    first = inputs.room_registry.select("room_id", "teacher_id")
    inserted = (
        inputs.room_inserts.groupBy("room_id")
        .agg(F.min_by("subject", F.struct("oplog_ts", "kpart", "koffset")).alias("subject"))
        .join(first, "room_id")
    )
    return enrich.fill_subject(inserted, inputs.tables.teacher_subjects())


def apply_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).room_rosters


def homework_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fully each assignment was handed in by its deadline and in the end."""
    inputs = Inputs(spark, data_dir)
    return metrics.homework_completion(inputs.work_registry, inputs.attached_work)
