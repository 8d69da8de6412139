"""Removing passages that occur more than once in a corpus, by merging sorted suffix runs.

A byte goes when a string of ``PASSAGE_BYTES`` bytes covers it that also starts
anywhere else.  Sorting every suffix of a corpus would move many times its
size, so suffixes are sorted only where repetition is possible:

1. Every passage has an anchor: of the short grams in it, that with the
   smallest hash.  Equal passages have equal anchors, so only anchors whose
   gram occurs twice matter.
2. For these, the suffix from the anchor on, followed by what lies before it in
   reverse, is sorted into front-coded runs, one string per distinct context.
3. Runs are exchanged by range and merged with a loser tree.  Equal neighbours
   are contexts that repeat as a whole; common prefixes of other neighbours say
   how far a repetition goes, as at the ends of a copied passage.
4. Single passages are compared only where neighbours differ on both sides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.llm.merge_runs import decoded, front_coded, merged
from campuspulse.llm.tables import FILTER_BITS, SLOT_BITS, documents, key_filter, with_possible_keys, written
from campuspulse.llm.text_bytes import byte_slices, mixed

PASSAGE_BYTES = 200
GRAM_BYTES = 32
# Grams in one passage.
GRAMS = PASSAGE_BYTES - GRAM_BYTES + 1
# Contexts of a gram with more occurrences than this are spread over all ranges.
COMMON_GRAM = 100_000
# Strings of one run, about 60 MB.
RUN_STRINGS = 150_000
# Anchors per range of the exchange, so that a range stays near 30 MB.
RANGE_ANCHORS = 100_000
# Never part of UTF-8 text: separates a suffix from what lies before it.
CUT = b"\xff"

_BASE = 0x9E3779B97F4A7C15


class _Hashes:
    """Hashes of all strings of one size in a byte array."""

    def __init__(self) -> None:
        self.powers = np.ones(1, np.uint64), np.ones(1, np.uint64)

    def __call__(self, data: np.ndarray, size: int) -> np.ndarray:
        if data.size > self.powers[0].size:
            count = max(data.size, 1 << 20)
            self.powers = tuple(_powers(base, count) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
        sums = np.zeros(data.size + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[0][: data.size], out=sums[1:])
        return mixed((sums[size:] - sums[:-size]) * self.powers[1][: data.size - size + 1])


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, from running minima within blocks."""
    padded = np.full(-(-values.size // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: values.size] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = values.size - width + 1
    return np.minimum(backward[:count], forward[width - 1 : width - 1 + count])


def anchors(data: np.ndarray, offsets: np.ndarray, hashes: _Hashes) -> tuple[np.ndarray, ...]:
    """``(document, anchor, first passage, last passage, gram hash)`` of all anchors of a slice of texts."""
    empty = np.zeros(0, np.int64)
    if data.size < PASSAGE_BYTES:
        return empty, empty, empty, empty, empty.view(np.uint64)
    grams = hashes(data, GRAM_BYTES)
    place_bits = np.uint64(int(grams.size).bit_length())
    mask = (np.uint64(1) << place_bits) - np.uint64(1)
    least = _sliding_least((grams & ~mask) | np.arange(grams.size, dtype=np.uint64), GRAMS)
    ends = np.repeat(offsets[1:], np.diff(offsets))[: least.size]
    whole = np.flatnonzero(np.arange(PASSAGE_BYTES, PASSAGE_BYTES + least.size) <= ends)
    if not whole.size:
        return empty, empty, empty, empty, empty.view(np.uint64)
    anchor = (least[whole] & mask).astype(np.int64)
    new = np.flatnonzero((anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1] + 1)) + 1
    first, last = np.concatenate([[0], new]), np.concatenate([new - 1, [whole.size - 1]])
    document = np.searchsorted(offsets, whole[first], "right") - 1
    return document, anchor[first], whole[first], whole[last], grams[anchor[first]]


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = _Hashes()
    for batch in batches:
        for _, data, offsets in byte_slices(batch.column(0)):
            grams, counts = np.unique(anchors(data, offsets, hashes)[4], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts)], names=["gram", "n"])


def _gram_filter(grams: DataFrame) -> np.ndarray:
    """Bits of grams by the low bits of their hash: a fixed 16 MB, however many grams there are."""
    position = F.col("gram").bitwiseAND(F.lit(FILTER_BITS - 1))
    slots = grams.groupBy(F.shiftright(position, 15).alias("slot")).agg(
        F.bitmap_construct_agg(position.bitwiseAND(F.lit(SLOT_BITS - 1))).alias("bits")
    )
    bits = np.zeros((FILTER_BITS // SLOT_BITS, SLOT_BITS // 8), np.uint8)
    for row in slots.toLocalIterator():
        bits[row["slot"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def _in_filter(bits: np.ndarray, grams: np.ndarray) -> np.ndarray:
    position = (grams & np.uint64(FILTER_BITS - 1)).astype(np.int64)
    return (bits[position >> 3] >> (position & 7).astype(np.uint8)) & 1 == 1


PLACES = "doc_id long, text_key long, first int, last int, run long, string int"
RUNS = "part int, run long, strings array<int>, counts array<int>, shared array<int>, rests binary, sizes array<int>"


class _Run:
    """Contexts gathered by one task until they are sorted and written."""

    def __init__(self, number: int):
        self.number = number
        self.strings: dict[tuple[int, bytes], list[int]] = {}
        self.places: list[tuple] = []

    def add(self, part: int, context: bytes, place: tuple) -> None:
        entry = self.strings.setdefault((part, context), [len(self.strings), 0])
        entry[1] += 1
        self.places.append((*place, self.number, entry[0]))

    def batches(self) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(_arrow_fields())
        columns = list(zip(*self.places))
        yield _padded(schema, len(self.places), dict(zip(PLACE_COLUMNS, columns)))
        by_part: dict[int, list[bytes]] = {}
        for part, context in sorted(self.strings):
            by_part.setdefault(part, []).append(context)
        for part, contexts in by_part.items():
            shared, rests, sizes = front_coded(contexts)
            entries = [self.strings[part, context] for context in contexts]
            values = (part, self.number, [e[0] for e in entries], [e[1] for e in entries], shared, rests, sizes)
            yield _padded(schema, 1, {name: [value] for name, value in zip(RUN_COLUMNS, values)})


PLACE_COLUMNS = ["doc_id", "text_key", "first", "last", "run", "string"]
RUN_COLUMNS = ["part", "run", "strings", "counts", "shared", "rests", "sizes"]
BOTH = f"{PLACES}, {RUNS.replace('run long, ', '')}"


def _arrow_fields() -> list[tuple[str, pa.DataType]]:
    ints = pa.list_(pa.int32())
    return [
        ("doc_id", pa.int64()), ("text_key", pa.int64()), ("first", pa.int32()), ("last", pa.int32()),
        ("run", pa.int64()), ("string", pa.int32()), ("part", pa.int32()), ("strings", ints), ("counts", ints),
        ("shared", ints), ("rests", pa.binary()), ("sizes", ints),
    ]


def _padded(schema: pa.Schema, rows: int, columns: dict) -> pa.RecordBatch:
    arrays = [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in schema]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _sorted_runs(repeated: object, common: object, parts: int):
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, task = _Hashes(), TaskContext.get().partitionId() << 32
        run = _Run(task)
        for batch in batches:
            ids, keys = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            for row, data, offsets in byte_slices(batch.column(1)):
                found = anchors(data, offsets, hashes)
                found = [column[_in_filter(repeated.value, found[4])] for column in found]
                spread, text = _in_filter(common.value, found[4]), data.tobytes()
                for document, anchor, first, last, gram, hot in zip(*[c.tolist() for c in found], spread.tolist()):
                    context = text[anchor : last + PASSAGE_BYTES] + CUT + text[first:anchor][::-1]
                    if hot:
                        gram = int.from_bytes(hashlib.blake2b(context, digest_size=8).digest(), "little")
                    begin = int(offsets[document])
                    place = ids[row + document], keys[row + document], first - begin, last - begin
                    run.add(gram % parts, context, place)
                if len(run.strings) >= RUN_STRINGS:
                    yield from run.batches()
                    run = _Run(run.number + 1)
        if run.places:
            yield from run.batches()

    return sort


CONTEXTS = "run long, string int, whole boolean, tail int, gram long, passages array<long>"


class _Context:
    """One distinct string of the merged order, with all its places and what it shares with its neighbours."""

    def __init__(self, string: bytes, shared: int):
        self.string, self.before, self.after = string, shared, 0
        self.right = string.index(CUT)
        self.places: list[tuple[int, int]] = []
        self.count = 0


def _described(block: list[_Context], hashes: _Hashes, common: np.ndarray) -> Iterator[tuple]:
    """Rows of contexts that are equal from the anchor on, given with what their neighbours share.

    Among these, the neighbour in order shares most before the anchor, which
    settles every passage from ``tail`` on.  Contexts outside the block differ
    after the anchor, so only passages that end before that need a comparison.
    """
    outside = max(block[0].before, block[-1].after)
    for n, context in enumerate(block):
        right, left = context.string[: context.right], context.string[: context.right : -1]
        data = np.frombuffer(left + right, np.uint8)
        gram = hashes(data[len(left) : len(left) + GRAM_BYTES], GRAM_BYTES)
        starts = data.size - PASSAGE_BYTES + 1
        inside = max(context.before if n else 0, context.after if n + 1 < len(block) else 0)
        tail = 0 if context.count > 1 else min(starts, len(left) + len(right) + 1 - inside) if inside else starts
        if _in_filter(common, gram)[0]:
            compared = starts
        else:
            compared = min(starts, len(left) + outside - PASSAGE_BYTES + 1) if outside >= GRAM_BYTES else 0
        passages = hashes(data[: compared + PASSAGE_BYTES - 1], PASSAGE_BYTES).view(np.int64).tolist() if compared > 0 else None
        for place, (run, string) in enumerate(context.places):
            yield run, string, context.count > 1, tail, int(gram.view(np.int64)[0]), None if place else passages


def _merge(common: object):
    """Merge the runs of one range; says which passages of each context repeat and lists those still to compare."""

    def merge(table: pa.Table) -> pa.Table:
        hashes, rows = _Hashes(), []
        columns = {name: table.column(name).to_pylist() for name in RUN_COLUMNS[1:]}
        runs = [decoded(*parts) for parts in zip(columns["shared"], columns["rests"], columns["sizes"])]
        positions = [0] * len(runs)
        block: list[_Context] = []
        for shared, run, string in merged(runs):
            if not block or string != block[-1].string:
                if block:
                    block[-1].after = shared
                if block and shared <= block[-1].right:
                    rows.extend(_described(block, hashes, common.value))
                    block = []
                block.append(_Context(string, shared))
            at, context = positions[run], block[-1]
            positions[run] += 1
            context.places.append((columns["run"][run], columns["strings"][run][at]))
            context.count += columns["counts"][run][at]
        if block:
            rows.extend(_described(block, hashes, common.value))
        types = [pa.int64(), pa.int32(), pa.bool_(), pa.int32(), pa.int64(), pa.list_(pa.int64())]
        names = ["run", "string", "whole", "tail", "gram", "passages"]
        return pa.table([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 6, types)], names=names)

    return merge


def repeated_places(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Starts of passages that also start elsewhere: ``doc_id, text_key, first, last, places``.

    All starts from ``first`` to ``last`` repeat where ``places`` is null, else
    just those at ``first`` plus each of ``places``.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col), F.xxhash64(text_col))
    grams = texts.select(text_col).mapInArrow(_gram_counts, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    grams = written(grams.filter("n > 1"), "repeated-grams")
    total = grams.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    repeated = context.broadcast(_gram_filter(grams))
    common = context.broadcast(_gram_filter(grams.filter(F.col("n") > COMMON_GRAM)))

    parts = 1 + total // RANGE_ANCHORS
    sorted_runs = written(texts.mapInArrow(_sorted_runs(repeated, common, parts), BOTH), "suffix-runs")
    places = sorted_runs.filter("part IS NULL").select(*PLACE_COLUMNS)
    exchanged = sorted_runs.filter("part IS NOT NULL").select(*RUN_COLUMNS)
    contexts = written(exchanged.groupBy("part").applyInArrow(_merge(common), CONTEXTS), "merged-runs")

    passages = contexts.filter("passages IS NOT NULL").select(
        "run", "string", "tail", "gram", F.posexplode("passages").alias("place", "passage")
    )
    known = F.when(F.col("place") >= F.col("tail"), 2).otherwise(1)
    again = passages.groupBy("gram", "passage").agg(F.sum(known).alias("times")).filter("times > 1").drop("times")
    some = (
        passages.filter("place < tail").join(again, ["gram", "passage"])
        .groupBy("run", "string").agg(F.collect_list("place").alias("places"))
        .withColumn("tail", F.lit(0))
    )
    all_after = contexts.select("run", "string", F.lit(None).cast("array<int>").alias("places"), "tail")
    found = places.join(all_after.unionByName(some), ["run", "string"]).withColumn("first", F.col("first") + F.col("tail"))
    return found.filter("first <= last").drop("run", "string", "tail")


def _removed(size: int, starts: list[dict]) -> np.ndarray:
    """Which bytes of a text repeated passages cover."""
    change = np.zeros(size + 1, np.int64)
    for span in starts:
        if span["places"] is None:
            np.add.at(change, [span["first"], span["last"] + PASSAGE_BYTES], [1, -1])
        else:
            begins = span["first"] + np.array(span["places"])
            np.add.at(change, begins, 1)
            np.add.at(change, begins + PASSAGE_BYTES, -1)
    return np.cumsum(change[:-1]) > 0


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, starts in zip(*[batch.column(i) for i in range(3)]):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            gone = _removed(data.size, starts.as_py() or [])
            spans = int(gone[:1].sum() + np.count_nonzero(gone[1:] & ~gone[:-1]))
            rows.append((doc_id.as_py(), data.size, int(gone.sum()), spans, data[~gone].tobytes()))
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 5, types)], names=names)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` of every row; ``kept`` is the rest of the text in UTF-8.

    Null texts count as empty; texts shorter than a passage lose nothing.
    Passages never span two documents, and a repetition within one document
    counts.  A cut may fall inside a character, so ``kept`` is binary.
    """
    starts = repeated_places(docs, id_col, text_col).groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("first", "last", "places")).alias("starts")
    )
    starts = written(starts, "repeated-starts")
    id_key, text_key = F.col("id"), F.xxhash64("body")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("body"))
    marked = with_possible_keys(rows, key_filter(starts, F.col("doc_id"), F.col("text_key")), id_key, text_key)
    same = id_key.eqNullSafe(F.col("doc_id")) & (text_key == F.col("text_key"))
    cut = marked.filter("possible").join(starts, same, "left").select("id", "body", "starts")
    cut = cut.mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    data = F.encode(F.coalesce("body", F.lit("")), "UTF-8")
    none = F.lit(0).cast("long")
    whole = marked.filter("NOT possible").select(
        id_key.alias("doc_id"), F.octet_length(data).cast("long").alias("n_bytes"), none.alias("n_removed"),
        none.alias("n_spans"), data.alias("kept"),
    )
    return whole.unionByName(cut)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated passages take from every document of a data folder, and the digest of the rest."""
    cut = without_repeats(documents(spark, data_dir))
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
