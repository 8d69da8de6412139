"""Helpers shared by the corpus operators: written tables and fixed-size key filters."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.session import checkpoint_root

# A key filter has FILTER_BITS bits in slots of 32,768 bits (4 KB each), so it
# holds 16 MB at most, however many keys it was made from.
FILTER_BITS = 1 << 27
SLOT_BITS = 1 << 15


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared folder and read it back.

    This cuts the lineage: a lost executor costs a read of the table, not a
    second run of everything before it.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _position(keys: tuple[Column, ...]) -> Column:
    return F.pmod(F.xxhash64(F.lit("filter"), *keys), F.lit(FILTER_BITS))


def key_filter(df: DataFrame, *keys: Column) -> DataFrame:
    """Bits of all keys in ``df``: one row per slot, at most 4,096 rows of 4 KB."""
    position = _position(keys)
    return (
        df.select(position.alias("position"))
        .groupBy(F.floor(F.col("position") / SLOT_BITS).alias("slot"))
        .agg(F.bitmap_construct_agg(F.pmod("position", F.lit(SLOT_BITS))).alias("bits"))
    )


def with_possible_keys(df: DataFrame, bits: DataFrame, *keys: Column) -> DataFrame:
    """``df`` with a boolean column ``possible``: false only where no key in ``bits`` equals the row's.

    The filter is broadcast: its size is fixed, so this never shuffles ``df``.
    A few rows are marked without need; callers settle those exactly.
    """
    position = _position(keys)
    slots = bits.select(F.col("slot").alias("filter_slot"), F.col("bits").alias("filter_bits"))
    offset = F.pmod(position, F.lit(SLOT_BITS))
    byte = F.conv(F.hex(F.substring("filter_bits", (offset / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = byte.bitwiseAND(F.expr("1").cast("int") * F.pow(F.lit(2), F.pmod(offset, F.lit(8))).cast("int")) != 0
    joined = df.join(F.broadcast(slots), F.floor(position / SLOT_BITS) == F.col("filter_slot"), "left")
    return joined.withColumn("possible", F.coalesce(bit, F.lit(False))).drop("filter_slot", "filter_bits")


def packed(docs: DataFrame, **columns: Column) -> DataFrame:
    """Whole rows as one struct ``row`` beside named working columns, so that no names can clash."""
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    return docs.select(row.alias("row"), *[column.alias(name) for name, column in columns.items()])


def without_rows(docs: DataFrame, dropped: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """``docs`` without the rows whose keys are in ``dropped`` (columns named as in ``keys``).

    Only rows that the key filter cannot clear are shuffled for the exact
    anti-join; all other texts stay where they were read.
    """
    names = list(keys)
    marked = with_possible_keys(packed(docs, **keys), key_filter(dropped, *[F.col(k) for k in names]), *[F.col(k) for k in names])
    gone = dropped.select(*[F.col(k).alias(f"dropped_{k}") for k in names])
    match = F.lit(True)
    for k in names:
        match = match & F.col(k).eqNullSafe(F.col(f"dropped_{k}"))
    doubtful = marked.filter("possible").join(gone, match, "left_anti")
    return marked.filter("NOT possible").select("row.*").unionByName(doubtful.select("row.*"))
