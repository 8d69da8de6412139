"""Accounts that belong together because they share clients or devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuspulse.sinks.lineage import cut


def _ends_of_moves(moves: DataFrame) -> DataFrame:
    """``cluster_id, target`` with targets that do not move themselves; every step doubles the way covered."""
    while True:
        onward = moves.select(F.col("cluster_id").alias("target"), F.col("target").alias("onward"))
        moves = cut(moves.join(onward, "target", "left").select("cluster_id", F.coalesce("onward", "target").alias("target"), "onward"))
        if moves.filter("onward IS NOT NULL").isEmpty():
            return moves.select("cluster_id", "target")
        moves = moves.select("cluster_id", "target")


def _cluster_labels(members: DataFrame, accounts: DataFrame) -> DataFrame:
    """``user_id, cluster_id`` with the smallest account that is reachable over shared keys.

    All accounts start as clusters of one.  In every round each cluster joins
    the smallest cluster that it shares a key with, and with it the one that
    this cluster joins.  Accounts meet at their keys and never in pairs, so a
    device with very many accounts costs one row each.
    """
    labels = accounts.select("user_id", F.col("user_id").alias("cluster_id"))
    while True:
        at_key = members.join(labels, "user_id")
        least = at_key.groupBy("key").agg(F.min("cluster_id").alias("least"))
        moves = at_key.join(least, "key").groupBy("cluster_id").agg(F.min("least").alias("target")).filter("target < cluster_id")
        moves = cut(moves)
        if moves.isEmpty():
            return labels
        target = F.coalesce("target", "cluster_id").alias("cluster_id")
        labels = cut(labels.join(_ends_of_moves(moves), "cluster_id", "left").select("user_id", target))


def linked_accounts(bindings: DataFrame) -> DataFrame:
    """One row per account: its cluster, and how many accounts and clients the cluster has.

    Accounts are linked by an equal client or device id; null and empty ids
    link nothing.
    """
    bound = bindings.filter("user_id IS NOT NULL").select("user_id", "client_id", "device_id")
    keys = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("id")) for kind in ("client_id", "device_id")]))
    members = cut(bound.select("user_id", keys.alias("key")).filter("key.id <> ''").distinct())
    labels = _cluster_labels(members, cut(bound.select("user_id").distinct()))
    sizes = labels.groupBy("cluster_id").agg(F.count("*").alias("accounts"))
    clients = members.filter("key.kind = 'client_id'").join(labels, "user_id").select("cluster_id", "key").distinct()
    clients = clients.groupBy("cluster_id").agg(F.count("*").alias("clients"))
    return (
        labels.join(sizes, "cluster_id")
        .join(clients, "cluster_id", "left")
        .select("user_id", "cluster_id", "accounts", F.coalesce("clients", F.lit(0)).cast("bigint").alias("clients"))
    )
