"""Teaching actions recognised in web requests.

A rule matches a request when its path fragment is a case-sensitive
substring of the whole request (query string included), the request's app is
one of the rule's apps, and the rule's method is null or equal to the
request's.  The matching rule with the highest number wins.

Rules are data: each app gets an array of its rules, highest number first, and
the requests are joined to it on the app.  A request then picks its rule within
its own row, so its text is never shuffled for that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuspulse.functions.times import LOCAL_ZONE, local_day, local_hour


def rules_by_app(rules: DataFrame) -> DataFrame:
    rule = F.struct("rule_no", "path_fragment", "method", "action")
    per_app = rules.select(F.explode("apps").alias("_rule_app"), rule.alias("rule")).groupBy("_rule_app")
    return per_app.agg(F.sort_array(F.collect_list("rule"), asc=False).alias("_rules"))


def classify_actions(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """``requests`` plus ``action``, null when no rule matches."""

    def matches(rule: Column) -> Column:
        right_method = rule["method"].isNull() | (rule["method"] == F.col("method"))
        return F.contains(F.col("request"), rule["path_fragment"]) & right_method

    joined = requests.join(rules_by_app(rules), F.col("app") == F.col("_rule_app"), "left")
    return joined.select(*requests.columns, F.get(F.filter("_rules", matches), F.lit(0))["action"].alias("action"))


FEED_COLUMNS = [
    "kpart",
    "koffset",
    "user_id",
    "user_name",
    "action",
    "event_ts",
    "user_type",
    "school_id",
    "school_name",
    "province",
    "city",
    "county",
]


def action_feed(enriched: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per request that performs an action, with who, when and where."""
    return classify_actions(enriched, rules).filter(F.col("action").isNotNull()).select(*FEED_COLUMNS)


def interaction_rows(feed: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Actions as days of one action each, for ``merge_interactions``."""
    return feed.select(
        "user_id", local_day(F.col("event_ts"), zone).alias("day"), F.col("event_ts").alias("uptime"),
        F.col("event_ts").alias("last_ts"), "school_id", "county",
    )


def merge_interactions(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id", "day").agg(
        F.min("uptime").alias("uptime"), F.max("last_ts").alias("last_ts"),
        F.any_value("school_id").alias("school_id"), F.any_value("county").alias("county"),
    )


def interacting_days(merged: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    return merged.select("user_id", "day", "uptime", local_hour(F.col("last_ts"), zone).alias("cur_hour"), "school_id", "county")


def interacting_users(feed: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Users with an action each local day: first action time and hour of the last."""
    return interacting_days(merge_interactions(interaction_rows(feed, zone)), zone)


def user_daily_actions(feed: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    return (
        feed.select("user_id", local_day(F.col("event_ts"), zone).alias("day"), "action")
        .groupBy("user_id", "day", "action")
        .agg(F.count(F.lit(1)).alias("n"))
    )
