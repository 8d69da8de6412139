"""Which landed records name which users, for access and erasure requests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuspulse.functions.pairs import PAIRS
from campuspulse.functions.values import parse_long
from campuspulse.operators import decode

USER_PAIRS = ("teacherId", "userId", "studentId")
ROSTER_PAIR = "totalIds"
IMAGE_FIELDS = ("from_id", "to_id", "user_id")


def _named(pairs: Column) -> Column:
    """Texts of all user ids in a document of pairs."""
    users = F.transform(F.filter(pairs, lambda p: p["Name"].isin(*USER_PAIRS)), lambda p: p["Value"])
    rosters = F.transform(
        F.filter(pairs, lambda p: p["Name"] == ROSTER_PAIR), lambda p: F.coalesce(F.from_json(p["Value"], "ARRAY<STRING>"), F.array())
    )
    return F.coalesce(F.concat(users, F.flatten(rosters)), F.array().cast("array<string>"))


def user_record_index(raw: dict[str, DataFrame], bindings: DataFrame) -> DataFrame:
    """One row per record and user it names: ``topic, kpart, koffset, user_id``.

    Change records name users in their document and in what they set; presence
    lines name every account bound to their client.  Rejected records give no
    rows, and neither does text that is no 64-bit integer.
    """
    sets = F.flatten(F.transform(
        F.filter("o", lambda p: p["Name"] == "$set"), lambda p: F.coalesce(F.from_json(p["Value"], PAIRS), F.array().cast(PAIRS))
    ))
    changes = decode.parse_oplog(raw["oplog"]).filter(F.col("is_object") & F.col("o").isNotNull())
    images = decode.decode_binlog(raw["binlog"])
    clients = decode.decode_presence_log(raw["presence"]).join(bindings.select("client_id", "user_id"), "client_id")
    found = {
        "oplog": changes.select("kpart", "koffset", F.explode(F.concat(_named(F.col("o")), _named(sets))).alias("text")),
        "binlog": images.select("kpart", "koffset", F.explode(F.array(*[F.col("row")[name] for name in IMAGE_FIELDS])).alias("text")),
        "channel": decode.decode_channel_log(raw["channel"]),
        "presence": clients,
        "access": decode.drop_anonymous(decode.decode_access_log(raw["access"])),
    }
    for topic in ("oplog", "binlog"):
        found[topic] = found[topic].withColumn("user_id", parse_long(F.col("text")))
    rows = [df.select(F.lit(topic).alias("topic"), "kpart", "koffset", "user_id") for topic, df in found.items()]
    return reduce(DataFrame.unionByName, rows).filter(F.col("user_id").isNotNull()).distinct()
