"""Decoding the five topics into typed rows.

Each topic value is parsed once with an explicit, narrow schema.  A
corrupt-record column marks values that are not one JSON object, so the
decoders and the rejects table share a single parse.  Decoders return one row
per broker record (copies removed after projection).  They take raw rows, or the
judged records of a micro-batch (``rejects.judged``), which are parsed and come once each.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuspulse.functions.pairs import PAIR_LISTS, PAIRS, has_pair, last_pair_per_name, pair_value
from campuspulse.functions.times import millis_to_ts, oplog_change_ts, oplog_ordinal, parse_access_time, valid_millis
from campuspulse.functions.values import parse_int, parse_long
from campuspulse.sources.topics import RECORD_KEY, distinct_records

_CORRUPT = "_corrupt"
_PARSE_OPTIONS = {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE"}

OPLOG_SCHEMA = f"ts STRING, op STRING, ns STRING, o {PAIRS}, o2 STRUCT<_id: STRING>, {_CORRUPT} STRING"
BINLOG_SCHEMA = f"table STRING, type STRING, es STRING, data ARRAY<MAP<STRING, STRING>>, {_CORRUPT} STRING"
ACCESS_SCHEMA = f"UserId STRING, request STRING, appName STRING, method STRING, time_local STRING, {_CORRUPT} STRING"
CHANNEL_SCHEMA = f"message STRING, {_CORRUPT} STRING"


def is_judged(rows: DataFrame) -> bool:
    """Whether ``rows`` are judged records, not raw ones."""
    return "reason" in rows.columns


def _once(raw: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` decoded from ``raw``, one per broker record."""
    return rows if is_judged(raw) else distinct_records(rows)


def _parsed(raw: DataFrame, schema: str) -> DataFrame:
    """``raw`` with its parsed value ``j``; the generator keeps filters on ``j`` from parsing it again."""
    parsed = F.from_json("value", schema, _PARSE_OPTIONS)
    return raw.select("kpart", "koffset", "kafka_ts", "value", F.explode(F.array(parsed)).alias("j"))


# Put behind a text to tell whether the text ended where an object ends.
_END = "nothing follows the object"


def valid_object(value: Column) -> Column:
    """Whether a text is one JSON object and nothing else.

    As the first element of an array, it must leave the second place to what was put behind it.
    """
    second = F.get_json_object(F.concat(F.lit("["), value, F.lit(f',"{_END}"]')), "$[1]")
    return F.coalesce(F.ltrim(value).startswith("{") & (second == _END), F.lit(False))


def _is_object() -> Column:
    """Whether the value is one JSON object whose fields have the expected types."""
    return F.col("j").isNotNull() & F.col(f"j.{_CORRUPT}").isNull() & valid_object(F.col("value"))


# --------------------------------------------------------------------------
# Oplog (document-store change records)


@dataclass(frozen=True)
class OplogRoutes:
    """Which collections carry which business entity (case-sensitive)."""

    work_ns: tuple[str, ...] = ("cw_parts.work", "cw_exam.teacherExam")
    submission_ns: tuple[str, ...] = ("cw_parts.studentWork", "cw_exam.studentExam")
    game_ns: tuple[str, ...] = ("drill.game",)
    room_ns_marker: str = "ClassroomBase"
    remote_room_marker: str = "classroom_platform_air"


DEFAULT_ROUTES = OplogRoutes()


def parse_oplog(raw: DataFrame) -> DataFrame:
    """Raw oplog rows -> kpart, koffset, kafka_ts, value, is_object, oplog_ts, op, ns, o, o2_id, change_ts.

    Copies are not removed here; callers project and then de-duplicate.  Rows that
    are parsed already stay as they are, so that several decoders can share them.
    """
    if "is_object" in raw.columns:
        return raw
    ts = parse_long(F.col("j.ts"))
    return _parsed(raw, OPLOG_SCHEMA).select(
        "kpart",
        "koffset",
        "kafka_ts",
        "value",
        valid_object(F.col("value")).alias("is_object"),
        ts.alias("oplog_ts"),
        F.col("j.op").alias("op"),
        F.col("j.ns").alias("ns"),
        F.col("j.o").alias("o"),
        F.col("j.o2._id").alias("o2_id"),
        oplog_change_ts(ts).alias("change_ts"),
    )


def entity_of(routes: OplogRoutes = DEFAULT_ROUTES) -> Column:
    ns, op = F.col("ns"), F.col("op")
    is_work = ns.isin(*routes.work_ns)
    is_room = ns.contains(routes.room_ns_marker)
    return (
        F.when(is_work & (op == "i"), "work")
        .when(is_work & (op == "u"), "handin")
        .when(ns.isin(*routes.submission_ns), "submission")
        .when(ns.isin(*routes.game_ns), "game")
        .when(is_room & (op == "i"), "room")
        .when(is_room & (op == "u"), "roster")
        .otherwise("other")
    )


def routed_oplog(raw: DataFrame, routes: OplogRoutes = DEFAULT_ROUTES) -> DataFrame:
    """Decodable oplog records labelled with their entity (copies kept)."""
    return parse_oplog(raw).filter("is_object").withColumn("entity", entity_of(routes))


def route_oplog(raw: DataFrame, routes: OplogRoutes = DEFAULT_ROUTES) -> DataFrame:
    """One row per decodable record: kpart, koffset, entity."""
    return distinct_records(routed_oplog(raw, routes).select("kpart", "koffset", "entity"))


def decode_oplog(raw: DataFrame) -> DataFrame:
    """One row per record and field name (last pair of a name wins)."""
    records = distinct_records(
        parse_oplog(raw)
        .filter(F.col("is_object") & F.col("o").isNotNull())
        .select(
            "kpart",
            "koffset",
            "op",
            "ns",
            F.when(F.col("op") == "u", F.col("o2_id")).otherwise(pair_value(F.col("o"), "_id")).alias("doc_id"),
            "change_ts",
            oplog_ordinal(F.col("oplog_ts")).alias("ordinal"),
            last_pair_per_name(F.col("o")).alias("pairs"),
        )
    )
    return records.select(
        "kpart", "koffset", "op", "ns", "doc_id", "change_ts", "ordinal", F.inline("pairs")
    ).withColumnsRenamed({"Name": "name", "Value": "value"})


def timed_records(raw: DataFrame, routes: OplogRoutes = DEFAULT_ROUTES) -> DataFrame:
    """Work, submission and game records with an integer top-level updateTime.

    Returns kpart, koffset, entity, oplog_ts, ns, op, o, update_ts (copies kept).
    Updates that only ``$set`` fields have no top-level updateTime; deletes
    are dropped explicitly.
    """
    update_ms = parse_long(pair_value(F.col("o"), "updateTime"))
    return (
        routed_oplog(raw, routes)
        .filter(F.col("entity").isin("work", "submission", "game") & (F.col("op") != "d"))
        .withColumn("update_ts", millis_to_ts(update_ms))
        .filter(F.col("update_ts").isNotNull())
    )


def require_fields(raw: DataFrame, routes: OplogRoutes = DEFAULT_ROUTES) -> DataFrame:
    return distinct_records(timed_records(raw, routes).select("kpart", "koffset", "entity", "update_ts"))


def coursework_users(raw: DataFrame, routes: OplogRoutes = DEFAULT_ROUTES) -> DataFrame:
    """Timed records with the user who made them: ``kpart, koffset, user_id, update_ts``."""
    name = F.col("entity")
    text = F.when(name == "work", pair_value(F.col("o"), "teacherId")).when(name == "submission", pair_value(F.col("o"), "userId"))
    text = text.otherwise(pair_value(F.col("o"), "studentId"))
    return distinct_records(timed_records(raw, routes).select("kpart", "koffset", parse_long(text).alias("user_id"), "update_ts"))


def decode_patch(raw: DataFrame, routes: OplogRoutes = DEFAULT_ROUTES) -> DataFrame:
    """Hand-in counts and rosters set by update records.

    Columns: kpart, koffset, entity ('handin' | 'roster'), doc_id, value,
    change_ts, oplog_ts.
    """
    patched = (
        parse_oplog(raw)
        .filter(F.col("is_object") & (F.col("op") == "u"))
        .withColumn("set_pairs", F.from_json(pair_value(F.col("o"), "$set"), PAIRS))
        .filter(F.col("set_pairs").isNotNull())
    )
    is_work = F.col("ns").isin(*routes.work_ns)
    is_room = F.col("ns").contains(routes.room_ns_marker)
    roster_len = F.json_array_length(pair_value(F.col("set_pairs"), "totalIds")).cast("bigint")
    entity = F.when(is_work & has_pair(F.col("set_pairs"), "handIn"), "handin").when(
        is_room & roster_len.isNotNull(), "roster"
    )
    value = F.when(entity == "handin", parse_long(pair_value(F.col("set_pairs"), "handIn"))).otherwise(roster_len)
    return _once(
        raw,
        patched.select(
            "kpart",
            "koffset",
            entity.alias("entity"),
            F.col("o2_id").alias("doc_id"),
            value.alias("value"),
            "change_ts",
            "oplog_ts",
        ).filter(F.col("entity").isNotNull())
    )


def works(raw: DataFrame, routes: OplogRoutes = DEFAULT_ROUTES) -> DataFrame:
    """Work inserts with integer handInNum, topicNum, subject, teacherId and updateTime."""
    o = F.col("o")
    return _once(
        raw,
        timed_records(raw, routes)
        .filter(F.col("entity") == "work")
        .select(
            "kpart",
            "koffset",
            "oplog_ts",
            "update_ts",
            pair_value(o, "_id").alias("work_id"),
            parse_long(pair_value(o, "handInNum")).alias("hand_in_num"),
            parse_long(pair_value(o, "topicNum")).alias("topic_num"),
            parse_int(pair_value(o, "subject")).alias("subject"),
            parse_long(pair_value(o, "teacherId")).alias("teacher_id"),
            parse_int(pair_value(o, "proofreadState")).alias("proofread_state"),
            millis_to_ts(parse_long(pair_value(o, "uptoTime"))).alias("upto_time"),
        )
        .filter(
            F.col("hand_in_num").isNotNull()
            & F.col("topic_num").isNotNull()
            & F.col("subject").isNotNull()
            & F.col("teacher_id").isNotNull()
        )
    )


def games(raw: DataFrame, routes: OplogRoutes = DEFAULT_ROUTES) -> DataFrame:
    """Timed practice-game records with their counters as text and as numbers."""
    o = F.col("o")
    return _once(
        raw,
        timed_records(raw, routes)
        .filter(F.col("entity") == "game")
        .select(
            "kpart",
            "koffset",
            "update_ts",
            parse_long(pair_value(o, "studentId")).alias("student_id"),
            parse_int(pair_value(o, "subjectId")).alias("subject"),
            parse_int(pair_value(o, "isHomeWork")).alias("is_homework"),
            pair_value(o, "questionCount").alias("question_count_text"),
            pair_value(o, "timeConsuming").alias("time_consuming_text"),
            parse_long(pair_value(o, "questionCount")).alias("questions"),
            parse_long(pair_value(o, "timeConsuming")).alias("time_spent"),
            pair_value(o, "questionList").alias("question_list"),
        )
    )


def submissions(raw: DataFrame, routes: OplogRoutes = DEFAULT_ROUTES, timed_only: bool = False) -> DataFrame:
    """Submission records with user, work kind and the question type of every answer.

    ``answer_types`` holds one entry per answer that has an integer third
    pair; ``has_answers`` tells whether the record carries an answers array.
    """
    base = timed_records(raw, routes) if timed_only else routed_oplog(raw, routes).withColumn("update_ts", F.lit(None).cast("timestamp"))
    answers = F.from_json(pair_value(F.col("o"), "answers"), PAIR_LISTS)
    types = F.filter(
        F.transform(answers, lambda a: parse_int(F.get(a, 2)["Value"])),
        lambda t: t.isNotNull(),
    )
    return _once(
        raw,
        base.filter(F.col("entity") == "submission").select(
            "kpart",
            "koffset",
            "update_ts",
            parse_long(pair_value(F.col("o"), "userId")).alias("user_id"),
            parse_int(pair_value(F.col("o"), "workFlag")).alias("work_flag"),
            answers.isNotNull().alias("has_answers"),
            types.alias("answer_types"),
        )
    )


def rooms(raw: DataFrame, routes: OplogRoutes = DEFAULT_ROUTES) -> DataFrame:
    """Room inserts with an integer userId and a totalIds array."""
    o = F.col("o")
    roster = F.json_array_length(pair_value(o, "totalIds")).cast("bigint")
    app = F.when(F.col("ns").contains(routes.remote_room_marker), "remote_class").otherwise("cloud_classroom")
    return _once(
        raw,
        routed_oplog(raw, routes)
        .filter(F.col("entity") == "room")
        .select(
            "kpart",
            "koffset",
            "oplog_ts",
            "change_ts",
            pair_value(o, "_id").alias("id"),
            pair_value(o, "classroomId").alias("room_id"),
            pair_value(o, "classroomName").alias("room_name"),
            parse_long(pair_value(o, "userId")).alias("teacher_id"),
            parse_int(pair_value(o, "subject")).alias("subject"),
            roster.alias("pre_count"),
            app.alias("app"),
        )
        .filter(F.col("teacher_id").isNotNull() & F.col("pre_count").isNotNull())
    )


# --------------------------------------------------------------------------
# Binlog (relational change messages)


def parse_binlog(raw: DataFrame) -> DataFrame:
    if is_judged(raw):
        return raw
    return _parsed(raw, BINLOG_SCHEMA).select(
        "kpart",
        "koffset",
        "kafka_ts",
        "value",
        _is_object().alias("is_object"),
        F.col("j.table").alias("table_name"),
        F.col("j.type").alias("op"),
        millis_to_ts(parse_long(F.col("j.es"))).alias("es"),
        F.col("j.data").alias("data"),
    )


def decode_binlog(raw: DataFrame) -> DataFrame:
    """One row per row image: kpart, koffset, pos, table_name, op, es, row."""
    records = _once(
        raw,
        parse_binlog(raw)
        .filter(F.col("is_object") & F.col("data").isNotNull())
        .select("kpart", "koffset", "table_name", "op", "es", "data")
    )
    return records.select(
        "kpart", "koffset", F.posexplode("data").alias("pos", "row"), "table_name", "op", "es"
    ).select("kpart", "koffset", "pos", "table_name", "op", "es", "row")


@dataclass(frozen=True)
class BinlogRoutes:
    direct_marker: str = "immessage"
    group_message_marker: str = "imgroup_message"
    group_table: str = "imgroup"


DEFAULT_BINLOG_ROUTES = BinlogRoutes()


def route_binlog(rows: DataFrame, routes: BinlogRoutes = DEFAULT_BINLOG_ROUTES) -> DataFrame:
    """Row images of decode_binlog -> direct messages, group messages and group changes."""
    t = F.col("table_name")
    row = F.col("row")
    entity = (
        F.when(t.contains(routes.group_message_marker), "group_message")
        .when(t.contains(routes.direct_marker), "direct")
        .when(t == routes.group_table, "group")
    )
    e = F.col("entity")
    return (
        rows.withColumn("entity", entity)
        .filter(e.isNotNull())
        .select(
            "kpart",
            "koffset",
            "pos",
            "entity",
            F.when(e == "direct", parse_long(row["from_id"]))
            .when(e == "group_message", parse_long(row["user_id"]))
            .alias("user_id"),
            F.when(e == "group_message", parse_long(row["group_id"]))
            .when(e == "group", parse_long(row["id"]))
            .alias("group_id"),
            F.when(e == "group", parse_int(row["type"])).alias("type0"),
            F.when(e == "group", parse_int(row["user_count"])).alias("user_count"),
            millis_to_ts(parse_long(row["created_date"])).alias("created_at"),
        )
    )


# --------------------------------------------------------------------------
# Access log


def parse_access(raw: DataFrame) -> DataFrame:
    if is_judged(raw):
        return raw
    return _parsed(raw, ACCESS_SCHEMA).select(
        "kpart",
        "koffset",
        "kafka_ts",
        "value",
        _is_object().alias("is_object"),
        F.col("j.UserId").alias("user_text"),
        F.col("j.request").alias("request"),
        F.col("j.appName").alias("app"),
        F.col("j.method").alias("method"),
        F.col("j.time_local").alias("time_local"),
    )


def decode_access_log(raw: DataFrame) -> DataFrame:
    return _once(
        raw,
        parse_access(raw)
        .filter("is_object")
        .select(
            "kpart",
            "koffset",
            "user_text",
            "request",
            "app",
            "method",
            "time_local",
            parse_access_time(F.col("time_local")).alias("event_ts"),
        )
    )


def drop_anonymous(requests: DataFrame) -> DataFrame:
    """Keep requests whose user id text is a 64-bit integer."""
    return (
        requests.withColumn("user_id", parse_long(F.col("user_text")))
        .filter(F.col("user_id").isNotNull())
        .select("kpart", "koffset", "user_id", "request", "app", "method", "event_ts")
    )


def decode_response_times(raw: DataFrame) -> DataFrame:
    """Requests with their outcome: ``request, event_ts, status, time_s``; anonymous users included.

    ``time_s`` is null where the log has no decimal number.
    """
    seconds = F.regexp_extract("j.request_time", r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$", 1)
    return distinct_records(
        _parsed(raw, f"request STRING, time_local STRING, status STRING, request_time STRING, {_CORRUPT} STRING")
        .filter(_is_object())
        .select(
            "kpart",
            "koffset",
            F.col("j.request").alias("request"),
            parse_access_time(F.col("j.time_local")).alias("event_ts"),
            parse_long(F.col("j.status")).alias("status"),
            F.when(seconds != "", seconds.cast("double")).alias("time_s"),
        )
    )


# --------------------------------------------------------------------------
# Channel log (room join / leave)

CHANNEL_MIN_FIELDS = 8


def parse_channel(raw: DataFrame) -> DataFrame:
    if is_judged(raw):
        return raw
    fields = F.split(F.col("j.message"), r"\|")
    n_fields = F.coalesce(F.size(fields), F.lit(0))
    return _parsed(raw, CHANNEL_SCHEMA).select(
        "kpart",
        "koffset",
        "kafka_ts",
        "value",
        _is_object().alias("is_object"),
        F.when(F.col("j.message").isNotNull(), n_fields).otherwise(0).alias("n_fields"),
        F.get(fields, 3).alias("room_id"),
        parse_long(F.get(fields, 4)).alias("user_id"),
        parse_int(F.get(fields, 6)).alias("login_type"),
        valid_millis(parse_long(F.get(fields, 7))).alias("event_ms"),
    )


def decode_channel_log(raw: DataFrame) -> DataFrame:
    return _once(
        raw,
        parse_channel(raw)
        .filter(
            F.col("is_object")
            & (F.col("n_fields") >= CHANNEL_MIN_FIELDS)
            & F.col("login_type").isNotNull()
            & F.col("event_ms").isNotNull()
        )
        .select(
            "kpart",
            "koffset",
            "room_id",
            "user_id",
            "login_type",
            millis_to_ts(F.col("event_ms")).alias("event_ts"),
            F.when(F.col("login_type") == 1, 1).otherwise(-1).alias("delta"),
        )
    )


# --------------------------------------------------------------------------
# Presence log (plain text)

PRESENCE_MIN_TOKENS = 12


def parse_presence(raw: DataFrame) -> DataFrame:
    if is_judged(raw):
        return raw
    tokens = F.split(F.btrim("value", F.lit(" \t\r\n\f\v")), r"\s+")
    state = F.replace(F.substring_index(F.get(tokens, 11), ",", 1), F.lit('"'), F.lit(""))
    return raw.select(
        "kpart",
        "koffset",
        "kafka_ts",
        "value",
        F.coalesce(F.size(tokens), F.lit(0)).alias("n_tokens"),
        F.get(tokens, 9).alias("client_id"),
        F.when(state == "online", 1).when(state == "offline", -1).otherwise(0).alias("delta"),
    )


def decode_presence_log(raw: DataFrame) -> DataFrame:
    return _once(
        raw,
        parse_presence(raw)
        .filter(F.col("n_tokens") >= PRESENCE_MIN_TOKENS)
        .select("kpart", "koffset", "client_id", "delta", F.col("kafka_ts").alias("arrival_ts"))
    )


