"""Attaching user, school and region attributes.

All lookups are equi-joins that Catalyst plans from sizes measured at run
time: adaptive execution broadcasts a dimension only when it is measured
small, and otherwise keeps a sort-merge join whose skewed partitions (the hot
shared account) it splits.  Nothing here forces a broadcast of a table that
grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GEO = ["school_name", "province", "city", "county"]


def active_schools(schools: DataFrame) -> DataFrame:
    """Schools open for business: not deleted and status 1 or 2."""
    return schools.filter((F.col("deleted") == 0) & F.col("status").isin(1, 2)).select("school_id", *GEO)


def user_dimension(users: DataFrame, schools: DataFrame) -> DataFrame:
    """Every account with role, and its school's names and place when that school is active."""
    return users.select("user_id", "user_name", "user_type", "school_id").join(
        active_schools(schools), "school_id", "left"
    ).select("user_id", "user_name", "user_type", "school_id", *GEO)


def complete_users(dim: DataFrame) -> DataFrame:
    """Users described fully enough to be credited with requests."""
    return dim.dropna(subset=["user_name", "user_type", "school_id", *GEO])


def enrich_strict(requests: DataFrame, dim: DataFrame) -> DataFrame:
    """Requests of known, fully described users with the user's attributes.

    ``requests`` are rows of drop_anonymous; rows without a time are dropped.
    """
    return (
        requests.filter(F.col("event_ts").isNotNull())
        .join(complete_users(dim), "user_id", "inner")
        .select(
            "kpart",
            "koffset",
            "user_id",
            "user_name",
            "user_type",
            "school_id",
            *GEO,
            "request",
            "app",
            "method",
            "event_ts",
        )
    )


def school_of(dim: DataFrame, key: str, prefix: str = "") -> DataFrame:
    """The school columns of ``dim`` keyed by ``key`` (renamed user id)."""
    cols = [F.col("user_id").alias(key)] + [F.col(c).alias(prefix + c) for c in ["school_id", *GEO]]
    return dim.select(*cols)


def enrich_lookup(works: DataFrame, dim: DataFrame) -> DataFrame:
    """Assignments with their teacher's school; unknown teachers keep null attributes."""
    return works.join(school_of(dim, "teacher_id"), "teacher_id", "left")


def resolve_client(presence: DataFrame, bindings: DataFrame, users: DataFrame, schools: DataFrame) -> DataFrame:
    """Presence lines with the account bound to their client, its school, role and county.

    A client maps to its smallest bound account.  The account needs a school
    and a role; the county comes from the school only when it is active.
    """
    client_user = bindings.groupBy("client_id").agg(F.min("user_id").alias("user_id")).filter(
        F.col("user_id").isNotNull()
    )
    accounts = users.filter(F.col("school_id").isNotNull() & F.col("user_type").isNotNull()).select(
        "user_id", "school_id", "user_type", "school_name"
    )
    county = active_schools(schools).select("school_id", "county")
    return (
        presence.join(client_user, "client_id", "inner")
        .join(accounts, "user_id", "inner")
        .join(county, "school_id", "left")
        .select(
            "kpart",
            "koffset",
            "client_id",
            "user_id",
            "school_id",
            "user_type",
            "school_name",
            "county",
            "delta",
            "arrival_ts",
        )
    )


def teacher_lowest_subject(teacher_subjects: DataFrame) -> DataFrame:
    return teacher_subjects.groupBy("teacher_id").agg(F.min("subject_id").alias("teacher_subject"))


def fill_subject(rooms: DataFrame, teacher_subjects: DataFrame) -> DataFrame:
    """Room subject, else the teacher's lowest subject, else 0.

    ``rooms`` has room_id, teacher_id and subject as inserted.
    """
    subject = F.coalesce(F.nullif(F.col("subject"), F.lit(0)), F.col("teacher_subject"), F.lit(0))
    return rooms.join(teacher_lowest_subject(teacher_subjects), "teacher_id", "left").select(
        "room_id", "teacher_id", subject.cast("int").alias("subject")
    )
