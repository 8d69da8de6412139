"""Running totals floored at zero, computed in parallel for hot keys.

A gauge that is floored at every step, ``level = max(0, level + delta)``,
is not ``max(0, sum(delta))``.  With ``S`` the running sum of the deltas and
``M`` the running minimum of ``S``, the level after each row is
``S - min(0, M)`` (Lindley's recursion).  Started from a level ``x`` instead
of 0 it is ``S - min(-x, M)``.

A single window per key would put every row of a hot key into one task.
Rows are therefore cut into chunks: time buckets per key, and where one bucket
has very many rows, equal parts of it (``with_chunks``).  Each chunk is
scanned on its own, and its effect on the level is summarised by
``A`` (its total delta) and ``m`` (``min(0, min S)``).  The level entering
chunk ``c`` is ``x_c = P_c - min(0, min_{j<c}(m_j + P_j))`` with ``P`` the
sum of ``A`` over earlier chunks: a running sum and a running minimum over
the small summary table, one row per (key, chunk).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_chunk(ts: Column, chunk_seconds: int) -> Column:
    """Chunk number of ``ts``: epoch-aligned buckets of ``chunk_seconds``."""
    return F.floor(F.unix_seconds(ts) / F.lit(chunk_seconds))


# Rows that one chunk holds at most, up to QUANTILES times as many rows in a bucket.
CHUNK_ROWS = 1_000_000
QUANTILES = 256


def _cuts_of_busy_buckets(df: DataFrame, keys: list[str], time: str, chunk_rows: int) -> DataFrame:
    """Times that cut busy buckets into parts of about ``chunk_rows`` rows: ``keys, _bucket, _cuts``.

    Buckets are counted first; quantiles are taken of the busy ones only, from
    sketches that merge before the shuffle.
    """
    busy = df.groupBy(*keys, "_bucket").agg(F.count("*").alias("_rows")).filter(F.col("_rows") > chunk_rows)
    quantiles = F.percentile_approx(F.unix_micros(time), [i / QUANTILES for i in range(1, QUANTILES)], 100 * QUANTILES)
    parts = F.least(F.ceil(F.col("_rows") / chunk_rows), F.lit(QUANTILES))
    share = lambda place: F.floor(place * parts / QUANTILES)
    cuts = df.join(busy, [*keys, "_bucket"]).groupBy(*keys, "_bucket", "_rows").agg(quantiles.alias("_times"))
    return cuts.select(*keys, "_bucket", F.filter("_times", lambda _, i: share(i + 1) > share(i)).alias("_cuts"))


def with_chunks(df: DataFrame, keys: list[str], time: str, bucket: Column, chunk_rows: int | None = None) -> DataFrame:
    """Rows plus ``_chunk``, which never decreases with ``time`` within a key: the bucket, and the part of a busy one.

    ``df`` is read up to three times, so it should be a written table or a checkpoint.
    """
    rows = df.withColumn("_bucket", bucket.cast("long"))
    cuts = _cuts_of_busy_buckets(rows, keys, time, chunk_rows or CHUNK_ROWS)
    part = F.coalesce(F.size(F.filter("_cuts", lambda cut: cut <= F.unix_micros(time))), F.lit(0))
    # The size of a missing list is -1 or null, by the session's settings.
    chunk = F.struct(F.col("_bucket").alias("bucket"), F.greatest(part, F.lit(0)).alias("part"))
    return rows.join(cuts, [*keys, "_bucket"], "left").withColumn("_chunk", chunk).drop("_bucket", "_cuts")


def _row_window(keys: list[str], order: list[str]) -> Window:
    return Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def scan_chunks(
    df: DataFrame, keys: list[str], order: list[str], delta: str, chunk: Column, chunk_rows: int | None = None
) -> DataFrame:
    """Rows plus ``_chunk``, ``_s`` (running sum in chunk) and ``_m`` (running min of ``_s``); ``order`` starts with a time."""
    w = _row_window(keys, order)
    return (
        with_chunks(df, keys, order[0], chunk, chunk_rows)
        .withColumn("_s", F.sum(delta).over(w))
        .withColumn("_m", F.min("_s").over(w))
    )


def chunk_summaries(scanned: DataFrame, keys: list[str], extra_aggs: list[Column] | None = None) -> DataFrame:
    """One row per (key, chunk) with its total ``_a`` and ``_mlow``, the lowest running sum or 0.

    ``scanned`` comes from scan_chunks over rows with a ``_rowid`` giving
    their order; ``extra_aggs`` add further per-chunk aggregates.
    """
    return scanned.groupBy(*keys, "_chunk").agg(
        F.max_by("_s", F.col("_rowid")).alias("_a"),
        F.least(F.min("_s"), F.lit(0)).alias("_mlow"),
        *(extra_aggs or []),
    )


def entry_levels(summary: DataFrame, keys: list[str]) -> DataFrame:
    """Chunk summaries with ``_x_in``, the level entering the chunk, and ``_x_out``, the one leaving it."""
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_p", F.coalesce(F.sum("_a").over(earlier), F.lit(0)))
    summary = summary.withColumn(
        "_x_in", F.col("_p") - F.least(F.lit(0), F.coalesce(F.min(F.col("_mlow") + F.col("_p")).over(earlier), F.lit(0)))
    )
    return summary.withColumn("_x_out", F.col("_a") - F.least(-F.col("_x_in"), F.col("_mlow")))


def bucket_summaries(summary: DataFrame, keys: list[str], extra_aggs: list[Column] | None = None) -> DataFrame:
    """Chunk summaries merged to one per (key, bucket), with the bucket's number as ``_chunk``."""
    earlier = Window.partitionBy(*keys, "_chunk.bucket").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    rows = summary.withColumn("_before", F.coalesce(F.sum("_a").over(earlier), F.lit(0)))
    return rows.groupBy(*keys, F.col("_chunk.bucket").alias("_bucket")).agg(
        F.sum("_a").alias("_a"), F.min(F.least(F.col("_mlow") + F.col("_before"), F.lit(0))).alias("_mlow"), *(extra_aggs or [])
    ).withColumnRenamed("_bucket", "_chunk")


def chunk_entry_levels(scanned: DataFrame, keys: list[str], extra_aggs: list[Column] | None = None) -> DataFrame:
    """One row per (key, chunk) of scan_chunks, with the levels entering and leaving it."""
    return entry_levels(chunk_summaries(scanned, keys, extra_aggs), keys)


def floored_running_sum(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    delta: str,
    chunk: Column,
    out: str = "level",
    chunk_rows: int | None = None,
) -> DataFrame:
    """Every row with ``out``: the floored running sum of ``delta`` per key after that row.

    ``keys`` must not be null.  ``order`` must be a total order within a key,
    and ``chunk`` must not decrease along it.
    """
    scanned = scan_chunks(df.withColumn("_rowid", F.struct(*order)), keys, order, delta, chunk, chunk_rows)
    entry = chunk_entry_levels(scanned, keys).select(*keys, "_chunk", "_x_in")
    return (
        scanned.join(entry, [*keys, "_chunk"], "inner")
        .withColumn(out, F.col("_s") - F.least(-F.col("_x_in"), F.col("_m")))
        .drop("_chunk", "_s", "_m", "_x_in", "_rowid")
    )


def running_total(df: DataFrame, keys: list[str], order: list[str], value: str, chunk: Column, out: str) -> DataFrame:
    """Plain running sum of ``value`` per key (inclusive), computed chunk-wise.

    The in-chunk running sum is offset by the total of all earlier chunks.
    """
    w = _row_window(keys, order)
    rows = df.withColumn("_chunk", chunk).withColumn("_run", F.sum(value).over(w))
    totals = rows.groupBy(*keys, "_chunk").agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_total").over(earlier), F.lit(0))).select(
        *keys, "_chunk", "_offset"
    )
    return (
        rows.join(offsets, [*keys, "_chunk"], "inner")
        .withColumn(out, F.col("_run") + F.col("_offset"))
        .drop("_chunk", "_run", "_offset")
    )
