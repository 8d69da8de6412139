"""As-of lookup: attach the latest version of a key at or before each fact.

Facts and versions are unioned and ordered by time; versions sort before
facts at equal time.  A single window per key would put every fact of a hot
key (the busy group or room) into one task, so the work is split in two
levels.  Buckets are days, and a busy day of a key is cut into parts of equal
size (``scan.with_chunks``):

1. Within each (key, bucket) a running ``last(ignorenulls)`` finds the
   latest version seen so far in that bucket.
2. Facts whose bucket has no earlier version take the last version of an
   earlier bucket.  That carry comes from a small table with one row per
   (key, bucket) that has facts or versions, so its window per key is
   bounded by the number of buckets, not by the number of facts.

No pairs of facts and versions are ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campuspulse.operators.scan import time_chunk, with_chunks
from campuspulse.sinks.lineage import cut

DAY_SECONDS = 86_400


def asof_last(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    fact_time: str,
    version_time: str,
    version_order: list[str],
    payload: list[str],
    bucket_seconds: int = DAY_SECONDS,
    chunk_rows: int | None = None,
) -> DataFrame:
    """Facts plus ``payload`` columns of the latest version with the same key.

    ``version_order`` breaks ties between versions of equal time; the last
    one wins.  Versions with a null key or time are ignored; facts without a
    version get nulls.
    """
    fact_cols = facts.columns
    version_struct = F.struct(*[F.col(c) for c in payload])
    v = versions.filter(F.col(key).isNotNull() & F.col(version_time).isNotNull()).select(
        F.col(key).alias("_k"),
        F.col(version_time).alias("_t"),
        F.lit(0).alias("_kind"),
        F.struct(*[F.col(c).cast("long") for c in version_order]).alias("_vo"),
        version_struct.alias("_payload"),
        F.lit(None).cast(facts.select(F.struct(*[F.col(c) for c in fact_cols])).schema[0].dataType).alias("_fact"),
    )
    f = facts.select(
        F.col(key).alias("_k"),
        F.col(fact_time).alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast(v.schema["_vo"].dataType).alias("_vo"),
        F.lit(None).cast(v.schema["_payload"].dataType).alias("_payload"),
        F.struct(*[F.col(c) for c in fact_cols]).alias("_fact"),
    )
    both = with_chunks(cut(v.unionByName(f)), ["_k"], "_t", time_chunk(F.col("_t"), bucket_seconds), chunk_rows)
    both = both.withColumnRenamed("_chunk", "_b")

    in_bucket = Window.partitionBy("_k", "_b").orderBy("_t", "_kind", "_vo").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = both.withColumn("_local", F.last("_payload", ignorenulls=True).over(in_bucket)).filter(
        F.col("_kind") == 1
    )

    last_per_bucket = (
        both.filter(F.col("_kind") == 0)
        .groupBy("_k", "_b")
        .agg(F.max_by("_payload", F.struct("_t", "_vo")).alias("_payload"))
        .withColumn("_kind", F.lit(1))
    )
    fact_buckets = (
        both.filter((F.col("_kind") == 1) & F.col("_k").isNotNull())
        .select("_k", "_b")
        .distinct()
        .withColumn("_payload", F.lit(None).cast(v.schema["_payload"].dataType))
        .withColumn("_kind", F.lit(0))
    )
    earlier = Window.partitionBy("_k").orderBy("_b", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        fact_buckets.unionByName(last_per_bucket)
        .withColumn("_carry", F.last("_payload", ignorenulls=True).over(earlier))
        .filter(F.col("_kind") == 0)
        .select("_k", "_b", "_carry")
    )

    joined = local.join(carry, ["_k", "_b"], "left")
    value = F.coalesce(F.col("_local"), F.col("_carry"))
    return joined.select(
        *[F.col("_fact")[c].alias(c) for c in fact_cols],
        *[value[c].alias(c) for c in payload],
    )
