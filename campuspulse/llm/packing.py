"""Packing documents into training sequences by best fit.

Documents are cut into pieces no longer than a sequence, range-sorted by length
and numbered within each length.  All pieces of one length, longest first, are
then placed at once: a sweep goes from the smallest gap that is large enough to
larger ones, the pieces' ranks decide which of them gets which gap, the gaps
shrink, and the next length follows.  That gives every piece the place it has
in one-by-one best fit.

The sweeps work on runs, that is all sequences with equal gaps that were
treated alike, so their work depends on the sequence length and not on the
number of documents.  Documents learn their place from their length and rank.
"""

from __future__ import annotations

import bisect
import os
import struct
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from tokenizers import Tokenizer

from campuspulse.llm.tables import documents, written

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
VOCABULARY = "word_bpe_49k.json"
# Distinct words whose ids a task remembers before it starts afresh.
REMEMBERED_WORDS = 800_000
# Bytes of text whose words are encoded together.
SLICE_BYTES = 1 << 24

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _byte_characters() -> dict[int, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones as they are, others from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (byte for byte in range(256) if byte not in printable)
    return {byte: byte for byte in printable} | {byte: 256 + n for n, byte in enumerate(others)}


def _little_endian(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """Token ids of texts as little-endian 32-bit numbers, with each distinct word of a batch encoded once.

    The vocabulary never joins text across blanks and line ends, nor letters
    with the punctuation after them, so these can be encoded alone.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.merges = self.tokenizer.model
        self.characters = _byte_characters()
        self.stems: dict[str, bytes | None] = {}
        self.ends: dict[str, bytes] = {}

    def _any(self, word: str) -> bytes:
        return _little_endian(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def _letters(self, stem: str) -> bytes | None:
        """Ids of a word of letters, which needs no splitting and goes straight to the merges; None for others."""
        lowered = stem.lower()
        if not lowered.isalpha():
            return None
        if stem.isascii():
            if lowered in self.stems:
                return self.stems[lowered]
        else:
            # The capital sigma is the one letter whose lower case depends on its neighbours.
            if "\u03a3" in stem or not is_normalized("NFC", stem):
                return None
            lowered = lowered.encode().decode("latin-1").translate(self.characters)
        return _little_endian([token.id for token in self.merges.tokenize(lowered)])

    def _words(self, words: list[str]) -> Iterator[bytes]:
        stems, ends = self.stems, self.ends
        for word in words:
            stem = word.rstrip(punctuation)
            if stem not in stems:
                stems[stem] = self._letters(stem)
            ids = stems[stem]
            if ids is None:
                ids = self._any(word)
            elif len(stem) < len(word):
                end = word[len(stem) :]
                if end not in ends:
                    ends[end] = self._any(end)
                ids += ends[end]
            yield ids

    def __call__(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each text; null counts as empty."""
        if len(self.stems) + len(self.ends) > REMEMBERED_WORDS:
            self.stems, self.ends = {}, {}
        blanks = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), "\n", " ")
        words = pc.split_pattern(blanks, " ")
        distinct = words.flatten().dictionary_encode()
        encoded = list(self._words(distinct.dictionary.to_pylist()))
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        flat, starts = np.frombuffer(b"".join(encoded), "<u4"), np.cumsum(sizes) - sizes
        places = distinct.indices.to_numpy()
        # Each word's ids are copied from its distinct word's place to its own.
        lengths = sizes[places]
        ends = np.cumsum(lengths)
        ids = flat[np.repeat(starts[places] - ends + lengths, lengths) + np.arange(lengths.sum())]
        borders = np.concatenate([[0], ends])[np.cumsum([0, *pc.list_value_length(words).to_pylist()])]
        for begin, end in pairwise(borders.tolist()):
            yield ids[begin:end].tobytes()


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches' rows in slices of about ``SLICE_BYTES``, or one row where that is longer."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64))
        row = 0
        while row < len(ends):
            before = ends[row - 1] if row else 0
            end = max(row + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
            yield batch.slice(row, end - row)
            row = end


@cache
def encoder(path: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)


def document_pieces(
    docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every piece of every row of ``docs``.

    Null texts count as empty; an empty text is one piece with just the
    separator.  ``vocabulary`` is the path of a tokenizer file on every machine.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        for batch in slices(batches):
            rows = []
            for doc_id, text_ids in zip(batch.column(0), encode(batch.column(1))):
                ids = text_ids + SEPARATOR_ID.to_bytes(4, "little")
                for piece, begin in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[begin : begin + 4 * capacity]
                    rows.append((doc_id.as_py(), piece, begin // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(cut, PIECES)


def placements(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: ``(length, first_rank, end_rank, first_sequence, each, offset)``.

    Pieces ``first_rank`` to ``end_rank`` of a length fill sequences from
    ``first_sequence`` on, ``each`` of them side by side from ``offset``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap: runs of (first sequence, sequences)
    sizes: list[int] = []  # gaps that exist, in order
    plan, opened = [], 0

    def add(gap: int, first: int, sequences: int) -> None:
        if gap and sequences:
            if gap not in gaps:
                gaps[gap] = []
                bisect.insort(sizes, gap)
            gaps[gap].append((first, sequences))

    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            at = bisect.bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, sequences = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            else:
                each = capacity // length
                gap, first, sequences = capacity, opened, -(-(total - rank) // each)
                opened += sequences
            each = gap // length
            full, rest = min(sequences, (total - rank) // each), 0
            if full < sequences:
                rest = total - rank - full * each
            end = rank + full * each + rest
            plan.append((length, rank, end, first, each, capacity - gap))
            add(gap - each * length, first, full)
            if rest:
                add(gap - rest * length, first + full, 1)
            used = full + (rest > 0)
            add(gap, first + used, sequences - used)
            rank = end
    return plan


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; needs ``doc_id``, ``piece`` and ``length`` up to ``capacity``.

    Sequences have no gaps between pieces.  Rows that repeat are packed each.
    """
    spark = pieces.sparkSession
    order = ["length", "doc_id", "piece"]
    ranged = written(pieces, "pieces").repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = written(ranged.withColumn("place", F.monotonically_increasing_id()), "sorted-pieces")
    # A length spans neighbouring partitions: its rows there, summed up, give each partition's first rank.
    part = F.shiftright("place", 33)
    spans = ranged.groupBy("length", part.alias("part")).agg(F.count("*").alias("rows"), F.min("place").alias("first_place"))
    before = F.sum("rows").over(W.partitionBy("length").orderBy("part").rowsBetween(W.unboundedPreceding, -1))
    firsts = spans.withColumn("before", F.coalesce(before, F.lit(0))).drop("rows")
    ranked = ranged.withColumn("part", part).join(firsts, ["length", "part"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("place") - F.col("first_place"))

    counts = {row["length"]: row["count"] for row in ranged.groupBy("length").count().collect()}
    columns = "length long, first_rank long, end_rank long, first_sequence long, each long, first_offset long"
    plan = spark.createDataFrame(placements(counts, capacity), columns)
    here = (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    placed = ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"]) & here).drop(plan["length"])
    nth = F.col("rank") - F.col("first_rank")
    return placed.select(
        *pieces.columns,
        (F.col("first_sequence") + F.floor(nth / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("first_offset") + F.pmod(nth, F.col("each")) * F.col("length")).cast("long").alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all ``docs`` with their places; the vocabulary is read from ``tokenizer_dir`` or ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(document_pieces(docs, os.path.join(folder, VOCABULARY)))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents of a data folder, packed into sequences of 2,048 tokens."""
    return pack_documents(documents(spark, data_dir))
