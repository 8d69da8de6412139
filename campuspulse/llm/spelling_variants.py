"""Grouping spelling variants of words with a bit-sliced index of letters by position.

Words are near if they differ by one inserted, deleted or replaced character.
Of two near words, the first half or the second half is equal, so only words
that share a half are compared:

1. All words of the corpus are counted; frequent ones form the vocabulary.
2. Words meet in blocks by a shared half.  A block holds, for each position and
   character, a bit set of its words with that character there.
3. One pass over a word's characters keeps the set of words that match it so
   far without an error, and those that match with one character replaced,
   inserted or deleted, by looking characters up at the same, the next or the
   previous position.  Each step works on all words of the block at once.

A half that very many words share is cut into blocks of bounded size, and each
of its words is looked up in all of them.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuspulse.llm.tables import written

LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 6
MIN_COUNT = 5
# A word's usual form occurs at least this many times as often.
FORM_RATIO = 5
BLOCK_WORDS = 4096
# Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 200_000


def _counts(min_letters: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, words = re.compile(f"[{LETTERS}]{{{min_letters},}}").findall, Counter()

        def counted() -> pa.RecordBatch:
            columns = [pa.array(list(words), pa.string()), pa.array(list(words.values()), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, names=["word", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                # Lower-casing bytes changes A to Z only.
                words.update(find((text or "").encode().lower().decode()))
                if len(words) > COUNTED_WORDS:
                    yield counted()
                    words.clear()
        yield counted()

    return count


def word_counts(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """``word, n``: maximal runs of at least ``min_letters`` letters in lower case, with their occurrences."""
    partial = docs.select(F.col(text_col).alias("text")).mapInArrow(_counts(min_letters), "word string, n bigint")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


class LetterIndex:
    """Words of one block, most frequent first, as bit sets by position and character."""

    def __init__(self, words: list[tuple[int, str]]):
        self.words = sorted(words, key=lambda w: (-w[0], w[1]))
        self.at: defaultdict[tuple[int, str], int] = defaultdict(int)
        self.sized: defaultdict[int, int] = defaultdict(int)
        for place, (_, word) in enumerate(self.words):
            bit = 1 << place
            self.sized[len(word)] |= bit
            for position, letter in enumerate(word):
                self.at[position, letter] |= bit
        self.all = (1 << len(self.words)) - 1

    def near(self, word: str, shorter: int, head: int) -> int:
        """The set of words one error from ``word`` where the shorter of both has ``shorter`` characters.

        With ``head`` above 0, words that share the first ``head`` characters are left out.
        """
        at = self.at.get
        exact = longer = self.all
        replaced = missing = same_head = 0
        for i, letter in enumerate(word):
            here = at((i, letter), 0)
            replaced = replaced & here | exact & ~here
            missing = missing & at((i - 1, letter), 0) | exact
            exact &= here
            longer = longer & at((i + 1, letter), 0) | exact
            if i + 1 == head:
                same_head = exact
        size, sized = len(word), self.sized.get
        if size > shorter:
            found = missing & sized(size - 1, 0)
        else:
            found = replaced & sized(size, 0) | longer & sized(size + 1, 0)
        return found & ~same_head


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word and block: how many words are near, and the most frequent of them.

    Rows are sorted by block, those that the block holds before those that are only looked up in it.
    """
    block, held, index, found = None, [], None, []

    def look_up(word: str) -> None:
        shorter, first_half = block[0], block[1]
        near = index.near(word, shorter, 0 if first_half else shorter // 2)
        if near:
            found.append((word, near.bit_count(), *index.words[(near & -near).bit_length() - 1]))

    def complete() -> None:
        """Index the words of the block, once it has all of them, and look them up too."""
        nonlocal index
        if index is None and held:
            index = LetterIndex(held)
            for _, word in held:
                look_up(word)

    for batch in batches:
        for *place, holds, word, n in zip(*(column.to_pylist() for column in batch.columns)):
            if place != block:
                complete()
                block, held, index = place, [], None
            if holds:
                held.append((n, word))
            else:
                complete()
                look_up(word)
        if found:
            yield _near_batch(found)
            found.clear()
    complete()
    if found:
        yield _near_batch(found)


def _near_batch(found: list[tuple[str, int, int, str]]) -> pa.RecordBatch:
    types = [pa.string(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=["word", "near", "near_n", "near_word"])


def near_words(vocabulary: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``word, n_near, near_n, near_word`` of the words in ``vocabulary`` that have near words; the most frequent one is named."""
    halves = vocabulary.withColumn("size", F.length("word")).select(
        "word", "n", "size", F.explode(F.array("size", F.col("size") - 1)).alias("shorter")
    )
    halves = halves.filter(F.col("shorter") >= min_letters).withColumn("head", F.floor(F.col("shorter") / 2).cast("int"))
    first = F.struct(F.lit(True).alias("first_half"), F.expr("substring(word, 1, head)").alias("half"))
    second = F.struct(F.lit(False).alias("first_half"), F.expr("substring(word, size - shorter + head + 1)").alias("half"))
    halves = halves.select("word", "n", "shorter", F.inline(F.array(first, second)))

    key = ["shorter", "first_half", "half"]
    blocks = halves.groupBy(*key).count().filter("count > 1")
    blocks = blocks.select(*key, F.ceil(F.col("count") / BLOCK_WORDS).cast("int").alias("blocks"))
    placed = halves.join(blocks, key).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.withColumn("holds", F.pmod(F.xxhash64("word"), F.col("blocks")) == F.col("block"))
    place = [*key, "block"]
    found = (
        placed.select(*place, "holds", "word", "n")
        .repartition(*place)
        .sortWithinPartitions(*place, F.col("holds").desc())
        .mapInArrow(_near_words, "word string, near bigint, near_n bigint, near_word string")
    )
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near_word")).alias("best")
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best).select(
        "word", "n_near", (-F.col("best.n")).alias("near_n"), "best.near_word"
    )


def with_roots(words: DataFrame) -> DataFrame:
    """``words`` with ``root``, the last word that following ``form`` leads to.

    A form is several times as frequent as its word, so chains are short; each
    step doubles the length that is covered.
    """
    steps = written(words.filter("form IS NOT NULL").select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(steps.join(ahead, "root", "left"), "word-roots")
        if moved.filter("next IS NOT NULL").isEmpty():
            break
        steps = moved.select("word", F.coalesce("next", "root").alias("root"))
    return words.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(
    docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, form_ratio: int = FORM_RATIO
) -> DataFrame:
    """One row per frequent word of ``docs``: ``word, form, root, n, n_near, form_n``.

    Words are maximal runs of at least ``min_letters`` Latin letters, with A to
    Z in lower case, that occur at least ``min_count`` times.  ``form`` is the
    most frequent near word (of equally frequent ones the first in code-point
    order) if it occurs ``form_ratio`` times as often as the word, else null.
    ``root`` is the last word that following forms leads to.  Null and empty
    texts have no words; repeated rows count again.
    """
    vocabulary = written(word_counts(docs, text_col, min_letters).filter(F.col("n") >= min_count), "vocabulary")
    usual = F.col("near_n") >= form_ratio * F.col("n")
    words = vocabulary.join(near_words(vocabulary, min_letters), "word", "left").select(
        "word",
        F.when(usual, F.col("near_word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(usual, F.col("near_n")).alias("form_n"),
    )
    return with_roots(written(words, "near-words")).select("word", "form", "root", "n", "n_near", "form_n")
