"""DuckDB SQL that states what some queries return, used to test them.

Each constant is a self-contained query over the topic and lookup tables
registered as views under their own names.  The SQL follows the same rules
as the Spark code but is written independently of it: JSON is read with
DuckDB's JSON functions, and order-dependent results use plain windows.
"""

from __future__ import annotations

# Integer text: optional sign and digits, blanks around allowed.
_INT = r"TRY_CAST(regexp_extract({x}, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)"


def _int(x: str) -> str:
    return _INT.format(x=x)


def _pair(pairs: str, name: str) -> str:
    """Text of the last pair called ``name`` in a list of {Name, Value JSON}."""
    return f"json_extract_string(list_filter({pairs}, lambda p: p.Name = '{name}')[-1].Value, '$')"


_OPLOG_OBJECTS = """
    rec AS (SELECT DISTINCT ON (kpart, koffset) kpart, koffset, value FROM oplog_msgs),
    valid AS (
        SELECT kpart, koffset, CASE WHEN json_valid(value) THEN value END AS value FROM rec
    ),
    obj AS (
        SELECT kpart, koffset,
               json_extract_string(value, '$.op') AS op,
               json_extract_string(value, '$.ns') AS ns,
               TRY_CAST(json_extract_string(value, '$.ts') AS UBIGINT) AS ts,
               from_json(json_extract(value, '$.o'), '[{"Name":"VARCHAR","Value":"JSON"}]') AS o
        FROM valid
        WHERE value IS NOT NULL AND json_type(value) = 'OBJECT'
    )"""

_USER_DIMENSION = """
    dim AS (
        SELECT u.user_id, u.user_name, u.user_type, u.school_id,
               s.school_name, s.province, s.city, s.county
        FROM users u
        LEFT JOIN schools s
          ON u.school_id = s.school_id AND s.deleted = 0 AND s.status IN (1, 2)
    )"""

USER_DIMENSION_SQL = f"WITH {_USER_DIMENSION} SELECT * FROM dim"

ROUTE_OPLOG_SQL = f"""
WITH {_OPLOG_OBJECTS}
SELECT kpart, koffset,
       CASE
         WHEN ns IN ('cw_parts.work', 'cw_exam.teacherExam') AND op = 'i' THEN 'work'
         WHEN ns IN ('cw_parts.work', 'cw_exam.teacherExam') AND op = 'u' THEN 'handin'
         WHEN ns IN ('cw_parts.studentWork', 'cw_exam.studentExam') THEN 'submission'
         WHEN ns = 'drill.game' THEN 'game'
         WHEN contains(ns, 'ClassroomBase') AND op = 'i' THEN 'room'
         WHEN contains(ns, 'ClassroomBase') AND op = 'u' THEN 'roster'
         ELSE 'other'
       END AS entity
FROM obj
"""

HOMEWORK_HOURLY_SQL = f"""
WITH {_OPLOG_OBJECTS},
    {_USER_DIMENSION},
    works AS (
        SELECT {_int(_pair('o', 'handInNum'))} AS hand_in_num,
               {_int(_pair('o', 'topicNum'))} AS topic_num,
               {_int(_pair('o', 'subject'))} AS subject,
               {_int(_pair('o', 'teacherId'))} AS teacher_id,
               epoch_ms({_int(_pair('o', 'updateTime'))}) AS update_ts
        FROM obj
        WHERE ns IN ('cw_parts.work', 'cw_exam.teacherExam') AND op = 'i'
    ),
    kept AS (
        SELECT w.*, d.school_id,
               w.update_ts + INTERVAL 8 HOUR AS local_ts
        FROM works w LEFT JOIN dim d ON d.user_id = w.teacher_id
        WHERE w.hand_in_num IS NOT NULL AND w.topic_num IS NOT NULL AND w.subject IS NOT NULL
          AND w.teacher_id IS NOT NULL AND w.update_ts IS NOT NULL
    )
SELECT CAST(local_ts AS DATE) AS day, CAST(hour(local_ts) AS INTEGER) AS hour, school_id,
       CAST(subject AS INTEGER) AS subject,
       SUM(hand_in_num) AS works, SUM(hand_in_num * topic_num) AS works_num
FROM kept
GROUP BY ALL
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
WITH t AS (
    SELECT 'oplog' AS topic, kpart, koffset, value FROM oplog_msgs
    UNION ALL SELECT 'binlog', kpart, koffset, value FROM binlog_msgs
    UNION ALL SELECT 'channel', kpart, koffset, value FROM channel_msgs
    UNION ALL SELECT 'presence', kpart, koffset, value FROM presence_msgs
    UNION ALL SELECT 'access', kpart, koffset, value FROM access_msgs
),
rec AS (SELECT DISTINCT ON (topic, kpart, koffset) topic, kpart, koffset, value FROM t)
SELECT topic,
       (SELECT COUNT(*) FROM t WHERE t.topic = r.topic) AS rows,
       COUNT(*) AS records,
       (SELECT COUNT(*) FROM t WHERE t.topic = r.topic) - COUNT(*) AS relanded,
       COUNT(*) - COUNT(DISTINCT value) AS repeated_values
FROM rec r
GROUP BY topic
"""

ONLINE_GAUGE_SQL = """
WITH rec AS (SELECT DISTINCT ON (kpart, koffset) kpart, koffset, kafka_ts, value FROM presence_msgs),
tok AS (
    SELECT kpart, koffset, kafka_ts AS arrival_ts, regexp_split_to_array(value, '\\s+') AS t FROM rec
),
lines AS (
    SELECT kpart, koffset, arrival_ts, t[10] AS client_id,
           CASE replace(split_part(t[12], ',', 1), '"', '')
             WHEN 'online' THEN 1 WHEN 'offline' THEN -1 ELSE 0 END AS delta
    FROM tok WHERE len(t) >= 12
),
client_user AS (
    SELECT client_id, MIN(user_id) AS user_id FROM device_bindings GROUP BY client_id HAVING MIN(user_id) IS NOT NULL
),
resolved AS (
    SELECT l.*, u.school_id, u.user_type
    FROM lines l
    JOIN client_user c ON c.client_id = l.client_id
    JOIN users u ON u.user_id = c.user_id
    WHERE u.school_id IS NOT NULL AND u.user_type IS NOT NULL
),
run AS (
    SELECT *, SUM(delta) OVER w AS s
    FROM resolved
    WINDOW w AS (PARTITION BY school_id, user_type ORDER BY arrival_ts, kpart, koffset
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
lvl AS (
    SELECT *, s - LEAST(0, MIN(s) OVER w) AS num
    FROM run
    WINDOW w AS (PARTITION BY school_id, user_type ORDER BY arrival_ts, kpart, koffset
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT school_id, user_type,
       CAST(arg_max(num, (arrival_ts, kpart, koffset)) AS BIGINT) AS num,
       MAX(arrival_ts) AS ts
FROM lvl
GROUP BY school_id, user_type
"""

DIRECT_MESSAGES_HOURLY_SQL = f"""
WITH rec AS (SELECT DISTINCT ON (kpart, koffset) kpart, koffset, value FROM binlog_msgs),
valid AS (SELECT kpart, koffset, CASE WHEN json_valid(value) THEN value END AS value FROM rec),
obj AS (
    SELECT kpart, koffset, json_extract_string(value, '$.table') AS table_name,
           json_extract(value, '$.data') AS data
    FROM valid
    WHERE value IS NOT NULL AND json_type(value) = 'OBJECT'
),
img AS (
    SELECT kpart, koffset, table_name, unnest(from_json(data, '["JSON"]')) AS r
    FROM obj WHERE json_type(data) = 'ARRAY'
),
direct AS (
    SELECT {_int("json_extract_string(r, '$.from_id')")} AS user_id,
           epoch_ms({_int("json_extract_string(r, '$.created_date')")}) AS created_at
    FROM img
    WHERE contains(table_name, 'immessage') AND NOT contains(table_name, 'imgroup_message')
),
{_USER_DIMENSION}
SELECT CAST(created_at + INTERVAL 8 HOUR AS DATE) AS day,
       CAST(hour(created_at + INTERVAL 8 HOUR) AS INTEGER) AS hour,
       d.school_id, d.user_type AS type, COUNT(*) AS num
FROM direct m JOIN dim d ON d.user_id = m.user_id
WHERE d.user_type IN (1, 4) AND m.created_at IS NOT NULL
GROUP BY ALL
"""

PRACTICE_HOURLY_SQL = f"""
WITH {_OPLOG_OBJECTS},
    {_USER_DIMENSION},
    games AS (
        SELECT {_int(_pair('o', 'isHomeWork'))} AS is_homework,
               {_int(_pair('o', 'studentId'))} AS student_id,
               {_int(_pair('o', 'subjectId'))} AS subject,
               {_int(_pair('o', 'questionCount'))} AS questions,
               {_int(_pair('o', 'timeConsuming'))} AS time_spent,
               epoch_ms({_int(_pair('o', 'updateTime'))}) AS update_ts
        FROM obj
        WHERE ns = 'drill.game' AND op <> 'd'
    )
SELECT CAST(update_ts + INTERVAL 8 HOUR AS DATE) AS day,
       CAST(hour(update_ts + INTERVAL 8 HOUR) AS INTEGER) AS hour,
       d.school_id, CAST(subject AS INTEGER) AS subject,
       COUNT(*) AS sessions,
       SUM(COALESCE(questions, 0)) AS questions,
       SUM(COALESCE(time_spent, 0)) AS time_spent
FROM games g LEFT JOIN dim d ON d.user_id = g.student_id
WHERE g.is_homework = 1 AND g.update_ts IS NOT NULL
GROUP BY ALL
"""

DECODE_PRESENCE_LOG_SQL = r"""
WITH rec AS (SELECT DISTINCT ON (kpart, koffset) kpart, koffset, kafka_ts, value FROM presence_msgs),
tok AS (SELECT kpart, koffset, kafka_ts, regexp_split_to_array(value, '\s+') AS t FROM rec)
SELECT kpart, koffset, t[10] AS client_id,
       CAST(CASE replace(split_part(t[12], ',', 1), '"', '')
              WHEN 'online' THEN 1 WHEN 'offline' THEN -1 ELSE 0 END AS INTEGER) AS delta,
       kafka_ts AS arrival_ts
FROM tok
WHERE len(t) >= 12
"""

REFERENCE_SQL = {
    "user_dimension": USER_DIMENSION_SQL,
    "route_oplog": ROUTE_OPLOG_SQL,
    "homework_hourly": HOMEWORK_HOURLY_SQL,
    "duplicate_delivery_report": DUPLICATE_DELIVERY_REPORT_SQL,
    "direct_messages_hourly": DIRECT_MESSAGES_HOURLY_SQL,
    "practice_hourly": PRACTICE_HOURLY_SQL,
}
