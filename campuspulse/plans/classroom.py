"""Classroom: room occupancy, class status, attendance and history from the channel log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campuspulse.operators import attendance, columns, registry, rejects, rooms
from campuspulse.plans.inputs import Inputs
from campuspulse.sinks.lineage import cut


def decode_channel_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).channel


def attach_room(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).attached_room


def unregistered_room_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joins and leaves of rooms that no registry row knew at that moment, with the message as it came."""
    inputs = Inputs(spark, data_dir)
    dropped = registry.without_room(inputs.channel, inputs.room_inserts)
    return rejects.room_events(dropped, inputs.raw("channel"))


def room_events_windowed(spark: SparkSession, data_dir: str) -> DataFrame:
    return columns.room_events_windowed(Inputs(spark, data_dir).channel)


def room_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return rooms.room_occupancy(rooms.room_occupancy_rows(Inputs(spark, data_dir).attached_room))


def class_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return rooms.class_status(Inputs(spark, data_dir).room_timeline())


def room_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    return rooms.room_attendance(Inputs(spark, data_dir).room_timeline())


def class_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return rooms.class_history(Inputs(spark, data_dir).room_timeline())


def class_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rooms.class_sessions(Inputs(spark, data_dir).room_timeline())


def room_utilization_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return rooms.room_utilization_daily(class_sessions(spark, data_dir))


def class_status_hysteresis(spark: SparkSession, data_dir: str) -> DataFrame:
    timeline = rooms.room_occupancy_rows(Inputs(spark, data_dir).attached_room)
    return rooms.class_status_hysteresis(timeline)


def room_state_update(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return rooms.room_state_update(inputs.room_rosters, rooms.room_final_state(inputs.room_timeline()))


def student_class_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attendance list of every class: who was there, since when and for how long."""
    attached = cut(Inputs(spark, data_dir).attached_room)
    sessions = rooms.class_sessions(rooms.room_timeline(attached))
    return attendance.class_attendance(sessions, attendance.room_stays(attached))
