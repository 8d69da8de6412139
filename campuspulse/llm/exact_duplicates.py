"""Exact duplicates by progressive refinement.

Texts are compared without ASCII white space.  A first scan groups documents
by length and then by a hash of the first characters.  Only texts whose length
and prefix some other text shares are read again in full and hashed; groups
with equal digests are the duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.llm.tables import documents, key_filter, packed, with_possible_keys, written

PREFIX_CHARS = 64


def squeezed(text: Column) -> Column:
    """The text that is compared: null as empty, without space, \\t, \\n, \\v, \\f and \\r."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \x09-\x0D]+", "")


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Whole rows as ``row`` with the squeezed text, its length and prefix hash."""
    text = F.col(text_col)
    return (
        packed(docs, doc_id=F.col(id_col), chars=F.length(F.coalesce(text, F.lit(""))), squeezed=squeezed(text))
        .withColumn("length", F.length("squeezed"))
        .withColumn("prefix", F.xxhash64(F.substring("squeezed", 1, PREFIX_CHARS)))
    )


def contested_keys(keyed: DataFrame) -> DataFrame:
    """Lengths and prefixes that at least two texts share, as a fixed-size filter.

    Counting by length comes first; prefixes only matter within shared lengths.
    """
    by_prefix = keyed.groupBy("length", "prefix").agg(F.count("*").alias("texts"))
    return key_filter(by_prefix.filter("texts > 1"), F.col("length"), F.col("prefix"))


def _marked(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    keyed = _keyed(docs, id_col, text_col)
    return with_possible_keys(keyed, contested_keys(keyed), F.col("length"), F.col("prefix"))


def _digest() -> Column:
    return F.sha2(F.encode("squeezed", "UTF-8"), 256)


def duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest_all: bool = False
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the one with the most characters stays, then the smallest
    id (null ids last).  Null counts as an empty text, and empty texts equal
    each other.  Of rows that repeat both id and text, one is kept.
    ``text_sha256`` is null for texts that need no full comparison, unless
    ``digest_all`` asks for it.
    """
    wanted = F.lit(True) if digest_all else F.col("possible")
    rows = written(
        _marked(docs, id_col, text_col).select(
            "doc_id", "chars", "length", "possible", F.when(wanted, _digest()).alias("text_sha256"),
            F.monotonically_increasing_id().alias("row_id"),
        ),
        "exact-duplicates",
    )
    order = F.struct(-F.col("chars"), F.col("doc_id").isNull(), F.col("doc_id"), F.col("row_id"))
    groups = (
        rows.filter("possible")
        .groupBy("length", "text_sha256")
        .agg(F.count("*").alias("group_size"), F.min(order).alias("first"))
        .filter("group_size > 1")
        .select(
            F.col("text_sha256").alias("group_sha256"), "group_size",
            F.col("first.doc_id").alias("first_id"), F.col("first.row_id").alias("first_row"),
        )
    )
    grouped = rows.join(groups, F.col("text_sha256") == F.col("group_sha256"), "left")
    alone = F.col("group_size").isNull()
    return grouped.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row_id") == F.col("first_row"))).alias("kept"),
        "text_sha256",
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate group of every document of a data folder, with the digest of every text."""
    return duplicate_groups(documents(spark, data_dir), digest_all=True)


def keep_first(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, chosen as in ``duplicate_groups``.

    Texts that no other can equal stay where they were read; of the others,
    each task first keeps the best row it has of each group.
    """
    marked = _marked(docs, "doc_id", "text")
    order = F.struct(-F.col("chars"), F.col("doc_id").isNull(), F.col("doc_id"))
    best = marked.filter("possible").groupBy(_digest().alias("digest")).agg(F.min_by("row", order).alias("row"))
    return marked.filter("NOT possible").select("row.*").unionByName(best.select("row.*"))
