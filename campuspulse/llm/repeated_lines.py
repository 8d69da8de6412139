"""Removing lines that many documents share, found with two Bloom filters.

A line is compared without white space at its ends and without ASCII case.

1. Every task sends the hashes of its lines to the owners of the filters, each
   hash at most twice.  An owner adds a hash to the filter of hashes seen twice
   when the filter of hashes seen once already has it.
2. Only lines that the second filter has are suspects.  Their digests are
   shuffled, and the documents that hold each line are counted exactly.
3. A line found in enough documents stays in the document with the largest id.
   Only texts that lose a line are shuffled to the digests of what they lose.

The filters have a fixed size, whatever the size of the corpus.  Beyond some
fifty million distinct lines they clear fewer of them, so more digests are
shuffled; the result stays the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.llm.tables import documents, key_filter, with_possible_keys, written

MIN_CHARS = 20
MIN_DOCUMENTS = 3
WHITE_SPACE = " \t\n\v\f\r"

# Each filter has PARTS parts of PART_BITS bits: 16 MB altogether.
PARTS = 64
PART_BITS = 1 << 21


def line_digests(text: str, min_chars: int) -> list[bytes | None]:
    """128-bit digests of a text's lines; None for lines of fewer than ``min_chars`` characters."""
    keys = (line.strip(WHITE_SPACE) for line in text.split("\n"))
    return [hashlib.blake2b(key.encode().lower(), digest_size=16).digest() if len(key) >= min_chars else None for key in keys]


def _positions(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of each hash within its part of a filter."""
    mask = np.uint64(PART_BITS - 1)
    return hashes & mask, (hashes >> np.uint64(21)) & mask


def _part(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(58)).astype(np.int64)


def _at_most_twice(hashes: np.ndarray) -> np.ndarray:
    distinct, counts = np.unique(hashes, return_counts=True)
    return np.repeat(distinct, np.minimum(counts, 2))


def _sent_hashes(min_chars: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [{d[:8] for d in line_digests(text, min_chars) if d} for text in batch.column(0).to_pylist() if text]
            hashes = _at_most_twice(np.frombuffer(b"".join(h for line_set in found for h in line_set), np.uint64))
            cuts = np.searchsorted(_part(hashes), np.arange(PARTS + 1))
            rows = [(part, hashes[a:b].tobytes()) for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            parts, packed = zip(*rows) if rows else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(packed, pa.binary())], names=["part", "hashes"])

    return send


def _seen_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filter of hashes seen twice, part by part; rows are sorted by part."""
    part, once, twice = None, None, None

    def filled() -> pa.RecordBatch:
        bits = pa.array([np.packbits(twice, bitorder="little").tobytes()], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), bits], names=["part", "bits"])

    for batch in batches:
        for number, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if number != part:
                if part is not None:
                    yield filled()
                part, once, twice = number, np.zeros(PART_BITS, bool), np.zeros(PART_BITS, bool)
            hashes, counts = np.unique(np.frombuffer(packed, np.uint64), return_counts=True)
            first, second = _positions(hashes)
            again = (counts > 1) | (once[first] & once[second])
            twice[first[again]] = twice[second[again]] = True
            once[first] = once[second] = True
    if part is not None:
        yield filled()


def repeat_filter(texts: DataFrame, min_chars: int) -> np.ndarray:
    """Bits of the hashes of lines that at least two rows have, and of a few others: 16 MB at most."""
    sent = texts.mapInArrow(_sent_hashes(min_chars), "part int, hashes binary")
    parts = sent.repartition("part").sortWithinPartitions("part").mapInArrow(_seen_twice, "part int, bits binary")
    bits = np.zeros((PARTS, PART_BITS // 8), np.uint8)
    for row in parts.toLocalIterator():
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return bits


def _suspects(bits, min_chars: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = bits.value
        for batch in batches:
            rows, digests = [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                lines = {d for d in line_digests(text or "", min_chars) if d}
                rows += [row] * len(lines)
                digests += lines
            hashes = np.frombuffer(b"".join(d[:8] for d in digests), np.uint64)
            part, hit = _part(hashes), np.ones(hashes.size, bool)
            for position in _positions(hashes):
                place = position.astype(np.int64)
                hit &= (twice[part, place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
            kept = np.flatnonzero(hit)
            ids = batch.column(0).take(pa.array(np.array(rows, np.int64)[kept]))
            yield pa.RecordBatch.from_arrays([ids, pa.array([digests[i] for i in kept], pa.binary())], names=["doc_id", "line"])

    return find


def _removed(min_chars: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, gone in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                text = text or ""
                total = text.count("\n") + 1
                if gone:
                    lost = set(gone)
                    text = [line for line, d in zip(text.split("\n"), line_digests(text, min_chars)) if d not in lost]
                n_lines.append(total)
                n_dropped.append(total - len(text) if gone else 0)
                texts.append("\n".join(text) if gone else text)
            columns = [batch.column(0), pa.array(texts, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text", "n_lines", "n_dropped"])

    return remove


def without_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, what is left of ``text``, ``n_lines`` before and ``n_dropped``.

    A line goes when it has at least ``min_chars`` characters, at least
    ``min_documents`` documents hold it and one with a larger id does too.
    Null and empty texts are one empty line.  Rows with the same id are one
    document; rows without an id are one document too, with the smallest id.
    A text that loses all lines is empty.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    bits = spark.sparkContext.broadcast(repeat_filter(rows.select("text"), min_chars))
    suspects = written(rows.mapInArrow(_suspects(bits, min_chars), f"doc_id {id_type}, line binary"), "line-suspects")

    holders = suspects.distinct()
    repeated = (
        holders.groupBy("line")
        .agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        .filter(F.col("documents") >= min_documents)
    )
    lost = holders.join(repeated, "line").filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    lost = written(lost.groupBy("doc_id").agg(F.collect_list("line").alias("lost")), "lost-lines")

    marked = with_possible_keys(rows, key_filter(lost, F.col("doc_id")), F.col("doc_id"))
    lost = lost.select(F.col("doc_id").alias("lost_id"), "lost")
    losing = marked.filter("possible").join(lost, F.col("doc_id").eqNullSafe(F.col("lost_id")), "left")
    others = marked.filter("NOT possible").withColumn("lost", F.lit(None).cast("array<binary>"))
    both = others.select("doc_id", "text", "lost").unionByName(losing.select("doc_id", "text", "lost"))
    return both.mapInArrow(_removed(min_chars), f"doc_id {id_type}, text string, n_lines bigint, n_dropped bigint")


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document of a data folder before and after, with the digest of what is left."""
    kept = without_repeated_lines(documents(spark, data_dir))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
