"""Byte-level BPE: ranked merges over the bytes of distinct words.

Texts are split into words by the vocabulary's pattern.  Step by step, each word's
neighbours whose union has the lowest rank are joined, in all words of a block at
once.  The most frequent words are encoded once and looked up; all others are
encoded once per slice of documents.  So no text is shuffled and the table that
every task holds has a fixed size.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.llm.tables import documents, written

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# How texts are split into words before any merge.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Words never reach across a blank that a visible character follows.  The stretches
# between such blanks, mostly a word and its punctuation, are split into words once.
STRETCH_BORDER = re.compile(r" (?=\S)")
# Words that are encoded once and kept by every task, the most frequent ones.
FREQUENT_WORDS = 400_000
# Different stretches that a task remembers before it starts anew.
KNOWN_STRETCHES = 300_000
# Characters of text whose rare words are encoded together; a longer text stands alone.
SLICE_CHARS = 1 << 22
# Bytes of words that are merged together; a longer word stands alone.
BLOCK_BYTES = 1 << 17
# Above all ranks.
NO_RANK = 1 << 30


def read_ranks(path: str) -> dict[str, int]:
    """Token bytes, as characters, and their ranks, which are also their ids."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in pairs}


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of each range, one range after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


class Merges:
    """Which two parts of a word may be joined, for use in tasks.

    Parts are numbered by their ids.  A byte that is no token has a number above all ids, and
    so has the border between words, which joins with nothing.
    """

    def __init__(self, ranks: dict[str, int]):
        self.ranks = ranks
        self.no_id = max(ranks.values(), default=-1) + 1
        self.border = self.no_id + 256
        single = {chr(byte): ranks.get(chr(byte), self.no_id + byte) for byte in range(256)}
        self.bytes = np.array(list(single.values()), np.int64)
        numbers = single | ranks
        unions = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = numbers.get(token[:i]), numbers.get(token[i:])
                if left is not None and right is not None:
                    unions[left << 32 | right] = rank
        # The last pair is above all others, so that each search ends at some pair.
        self.pairs = np.array([*sorted(unions), 1 << 62], np.int64)
        self.unions = np.array([*[unions[pair] for pair in sorted(unions)], NO_RANK], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the unions of parts."""
        pairs = left << 32 | right
        found = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[found] == pairs, self.unions[found], NO_RANK)

    def _merged(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that are not empty, one word after the other, and how many each has."""
        sizes = np.array([len(word) for word in words])
        # A border stands before each word and after the last.
        parts = self.bytes[np.frombuffer(("\0" + "\0".join(words) + "\0").encode("latin-1"), np.uint8)]
        borders = np.cumsum([0, *(sizes + 1)])
        parts[borders] = self.border
        ranks = np.append(self._rank(parts[:-1], parts[1:]), NO_RANK)
        numbers, done = np.arange(len(words)), []
        while len(numbers):
            lowest = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), borders[:-1])
            joins = lowest < NO_RANK << 32
            if not joins.all():
                ended = np.flatnonzero(~joins)
                sizes = borders[ended + 1] - borders[ended] - 1
                done.append((numbers[ended], sizes, parts[_ranges(borders[ended] + 1, sizes)]))
            at = lowest[joins] & 0xFFFFFFFF
            parts[at] = lowest[joins] >> 32
            ranks[at] = self._rank(parts[at], parts[at + 2])
            ranks[at - 1] = self._rank(parts[at - 1], parts[at])
            # What was joined goes, and so do the words that have ended.
            stay = np.append(np.repeat(joins, np.diff(borders)), True)
            stay[at + 1] = False
            sizes = np.diff(borders)[joins] - 1
            parts, ranks, numbers = parts[stay], ranks[stay], numbers[joins]
            borders = np.concatenate([[0], np.cumsum(sizes)])
        order, sizes, ids = (np.concatenate(arrays) for arrays in zip(*done))
        starts, place = np.cumsum(sizes) - sizes, np.argsort(order)
        return ids[_ranges(starts[place], sizes[place])], sizes[place]

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words, given as characters that stand for their bytes, and how many each has.

        A word that is a token is its own id, whatever its parts would be joined to.
        """
        whole = np.array([self.ranks.get(word, -1) for word in words], np.int64)
        places = np.flatnonzero(whole < 0)
        tokens = whole.copy()
        tokens[places] = -1 - np.arange(len(places))
        ids, sizes, start, size = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0, 0
        split = [words[place] for place in places]
        for end, word in enumerate(split, 1):
            size += len(word)
            if end == len(split) or size + len(split[end]) > BLOCK_BYTES:
                for found, block in zip((ids, sizes), self._merged(split[start:end])):
                    found.append(block)
                start, size = end, 0
        merged = np.concatenate(ids)
        if (merged >= self.no_id).any():
            raise ValueError("the vocabulary has no token for some bytes of the texts")
        return filled(tokens, merged, np.concatenate(sizes))


def filled(tokens: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``tokens`` with the ids of the ``n``-th word in place of each ``-1 - n``, and how many each has become."""
    missing = tokens < 0
    words = -1 - tokens[missing]
    counts = np.ones(len(tokens), np.int64)
    counts[missing] = sizes[words]
    result = np.repeat(tokens, counts)
    result[np.repeat(missing, counts)] = ids[_ranges((np.cumsum(sizes) - sizes)[words], sizes[words])]
    return result, counts


class BytePairs:
    """Encoding and decoding for one vocabulary."""

    def __init__(self, ranks: dict[str, int]):
        self.merges = Merges(ranks)
        tokens = [""] * self.merges.no_id
        for token, rank in ranks.items():
            tokens[rank] = token
        self._tokens = F.from_json(F.lit(json.dumps(tokens)), "array<string>")

    def decode(self, ids: Column) -> Column:
        """The bytes that token ids stand for, one after the other."""
        return F.encode(F.array_join(F.transform(ids, lambda i: F.get(self._tokens, i)), ""), "ISO-8859-1")


def stretches(text: str) -> list[str]:
    """``text`` cut at, and without, the blanks that a visible character follows."""
    parts = text.split(" ")
    plain = len(text.split()) == len(parts) + text.count("\n")  # every white space stands alone
    return parts if plain else STRETCH_BORDER.split(text)


def _as_bytes(word: str) -> str:
    return word if word.isascii() else word.encode().decode("latin-1")


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs, with its bytes as characters."""
    find, counts = regex.compile(WORD_PATTERN).findall, Counter()

    def counted() -> pa.RecordBatch:
        words: Counter = Counter()
        for stretch, n in counts.items():
            for word in find(" " + stretch):
                words[word] += n
        columns = [pa.array(list(words), pa.string()), pa.array([_as_bytes(w) for w in words], pa.string()), pa.array(list(words.values()), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["word", "bytes", "n"])

    for batch in batches:
        for text in batch.column(0):
            counts.update(stretches(text.as_py() or ""))
        if len(counts) > KNOWN_STRETCHES:
            yield counted()
            counts.clear()
    yield counted()


def _lists(ids: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.astype(np.int32)))


def frequent_words(docs: DataFrame, merges: Broadcast, text_col: str = "text", most: int = FREQUENT_WORDS) -> DataFrame:
    """``word, ids`` of the most frequent words, at most ``most``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes = merges.value.encode(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(ids, np.cumsum([0, *sizes]))], names=["word", "ids"])

    counts = docs.select(text_col).mapInArrow(_word_counts, "word string, bytes string, n long")
    top = counts.groupBy("word", "bytes").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most)
    spread = top.select("word", "bytes").repartition(docs.sparkSession.sparkContext.defaultParallelism)
    return written(spread.mapInArrow(encode, "word string, ids array<int>"), "frequent-words")


def _slices(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``SLICE_CHARS`` characters."""
    start = size = 0
    for row, text in enumerate(texts):
        if size and size + len(text) > SLICE_CHARS:
            yield start, row
            start, size = row, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def encoded(
    docs: DataFrame, pairs: BytePairs, id_col: str = "doc_id", text_col: str = "text", most: int = FREQUENT_WORDS
) -> DataFrame:
    """``doc_id`` and token ``ids`` of every row of ``docs``; null and empty texts have none.

    ``most`` bounds what tasks look up; it changes no result.
    """
    context = docs.sparkSession.sparkContext
    merges = context.broadcast(pairs.merges)
    frequent = frequent_words(docs, merges, text_col, most).toArrow()
    ids = frequent.column("ids").combine_chunks()
    known = context.broadcast(
        (frequent.column("word").to_pylist(), ids.flatten().to_numpy().astype(np.int32), ids.value_lengths().to_numpy())
    )

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Ids of known words are looked up; the ``n``-th of a slice's other words is ``-1 - n`` until these are encoded."""
        find = regex.compile(WORD_PATTERN).findall
        names, flat, sizes = known.value
        ends = np.cumsum(sizes)
        table = {s: flat[end - size : end].tobytes() for s, end, size in zip(names, ends.tolist(), sizes.tolist())}
        seen: dict[str, bytes] = {}
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            for start, end in _slices(texts):
                new: dict[str, bytes] = {}

                def other(word: str) -> bytes:
                    return new.setdefault(word, (-1 - len(new)).to_bytes(4, "little", signed=True))

                def split(stretch: str) -> bytes:
                    """Ids of a stretch, which is remembered if all of its words are known."""
                    words = find(stretch)
                    found = [table.get(word) for word in words]
                    if None not in found:
                        if len(seen) > KNOWN_STRETCHES:
                            seen.clear()
                        return seen.setdefault(stretch[1:], b"".join(found)) if stretch[:1] == " " else b"".join(found)
                    return b"".join([ids or other(word) for word, ids in zip(words, found)])

                tokens = []
                for text in texts[start:end]:
                    first, *rest = stretches(text)
                    tokens.append(split(first) + b"".join([seen.get(s) or split(" " + s) for s in rest]))
                borders = np.cumsum([0, *[len(t) // 4 for t in tokens]])
                slice_ids, counts = filled(
                    np.frombuffer(b"".join(tokens), np.int32), *merges.value.encode([_as_bytes(word) for word in new])
                )
                ends = np.concatenate([[0], np.cumsum(counts)])[borders]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), _lists(slice_ids, ends)], names=["doc_id", "ids"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(look_up, "doc_id bigint, ids array<int>")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text they decode to."""
    pairs = BytePairs(read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)))
    return encoded(documents(spark, data_dir), pairs).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.encode(F.array_join(F.col("ids").cast("array<string>"), ","), "UTF-8"), 256).alias("ids_sha256"),
        F.sha2(pairs.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )
