"""Near duplicates: MinHash bands find candidates, odd sketches weed them out, full sets decide.

A document is the set of its distinct five-word shingles.  Documents with equal
sets form one class, and only classes are compared.  Each class has

* band keys made of MinHash values: similar sets share at least one band;
* an odd sketch: the parity, per bit, of the shingles with the smallest hash
  values.  The bits in which two sketches differ count the shingles that only
  one of the two sets has.

Large bands are not expanded into pairs.  First every class is compared with
the few most connected classes of its bands.  Then only classes that this has
left in different components are compared, inside the join, by their sketches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.llm.components import components
from campuspulse.llm.tables import documents, key_filter, with_possible_keys, without_rows, written
from campuspulse.llm.text_bytes import SLICE_BYTES, byte_slices, mixed

SHINGLE_WORDS = 5
BAND_VALUES = 4
# Sets at the threshold share no band about this often.
MISSED = 1e-5
SKETCH_WORDS = 16
# Larger sets are sampled down to about this many shingles for the sketch.
SKETCH_SHINGLES = 1024
# Most connected classes of a band that all its other classes are compared with first.
HUBS = 3

SKETCH = [f"sketch_{i}" for i in range(SKETCH_WORDS)]
SIGNATURE = "doc_id long, text_key long, n_shingles long, class long, level int, bands array<long>, " + ", ".join(f"{c} long" for c in SKETCH)

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE = mixed(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class _WordHashes:
    """Hashes of all words of a slice at once, from running sums of a polynomial over its bytes."""

    def __init__(self) -> None:
        self.size = 0

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if data.size > self.size:
            self.size = max(data.size, SLICE_BYTES)
            self.up = _powers(int(_BASE), self.size)
            self.down = _powers(pow(int(_BASE), -1, 1 << 64), self.size)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[: data.size])])
        return mixed((sums[ends] - sums[starts]) * self.down[starts])


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text; a text of one to four words is one shingle."""
    word_hashes = _WordHashes()
    for _, data, offsets in byte_slices(texts):
        data = _LOWER[data]
        inside = np.concatenate([[False], ~_SPACE[data], [False]])
        begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < data.size)]
        begins[cuts], ends[cuts - 1] = inside[cuts + 1], inside[cuts]
        starts = np.flatnonzero(begins)
        words = word_hashes(data, starts, np.flatnonzero(ends) + 1)
        firsts = np.searchsorted(starts, offsets)
        for begin, end in zip(firsts[:-1], firsts[1:]):
            own = words[begin:end]
            if own.size >= SHINGLE_WORDS:
                count = own.size - SHINGLE_WORDS + 1
                total = own[:count] * _SHINGLE[0]
                for place in range(1, SHINGLE_WORDS):
                    total += own[place : place + count] * _SHINGLE[place]
                yield np.unique(mixed(total))
            elif own.size:
                yield mixed(np.array([np.sum(own * _SHINGLE[: own.size]) + np.uint64(own.size)], np.uint64))
            else:
                yield own


def band_count(min_percent: int) -> int:
    """Bands that sets at the threshold need to share at least one, but for ``MISSED`` of them."""
    apart = 1 - (min_percent / 100) ** BAND_VALUES
    return max(1, round(math.log(MISSED) / math.log(apart))) if apart else 1


def _multipliers(bands: int) -> np.ndarray:
    return mixed(np.arange(101, 101 + bands * BAND_VALUES, dtype=np.uint64)) | np.uint64(1)


def _band_keys(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    least = np.full(multipliers.size, np.uint64(2**64 - 1))
    for begin in range(0, shingles.size, 4096):
        np.minimum(least, (shingles[begin : begin + 4096, None] * multipliers).min(0), out=least)
    keys = mixed(least).reshape(-1, BAND_VALUES)
    total = np.arange(len(keys), dtype=np.uint64)
    for value in range(BAND_VALUES):
        total = mixed(total * _BASE + keys[:, value])
    return total.astype(np.int64)


def _odd_sketch(shingles: np.ndarray) -> tuple[int, np.ndarray]:
    level = max(0, int(np.ceil(np.log2(shingles.size / SKETCH_SHINGLES))))
    sample = shingles[: np.searchsorted(shingles, np.uint64((1 << (64 - level)) - 1), "right")]
    bits = np.bincount((sample & np.uint64(SKETCH_WORDS * 64 - 1)).astype(np.int64), minlength=SKETCH_WORDS * 64) & 1
    return level, np.packbits(bits.astype(np.uint8)).view(np.int64)


def _class_id(shingles: np.ndarray) -> int:
    return int(mixed(np.array([np.sum(mixed(shingles + _BASE)) + np.uint64(shingles.size)], np.uint64)).view(np.int64)[0])


def _signatures(batches: Iterator[pa.RecordBatch], bands: int) -> Iterator[pa.RecordBatch]:
    none = np.zeros(SKETCH_WORDS, np.int64)
    multipliers = _multipliers(bands)
    for batch in batches:
        rows = []
        for shingles in shingle_sets(batch.column(1)):
            if shingles.size:
                rows.append((shingles.size, _class_id(shingles), *_odd_sketch(shingles), _band_keys(shingles, multipliers)))
            else:
                rows.append((0, None, 0, none, none[:0]))
        sizes, classes, levels, sketches, keys = zip(*rows) if rows else ([], [], [], none[None, :0].T, [])
        sketches = np.array(sketches, np.int64).reshape(len(rows), SKETCH_WORDS)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                batch.column(2),
                pa.array(sizes, pa.int64()),
                pa.array(classes, pa.int64()),
                pa.array(levels, pa.int32()),
                pa.array(keys, pa.list_(pa.int64())),
                *[pa.array(sketches[:, i]) for i in range(SKETCH_WORDS)],
            ],
            names=["doc_id", "text_key", "n_shingles", "class", "level", "bands", *SKETCH],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, held = [], 0
        for shingles in shingle_sets(batch.column(0)):
            if shingles.size:
                rows.append((_class_id(shingles), shingles.tobytes()))
                held += shingles.nbytes
            if held > 8 * SLICE_BYTES:
                yield _set_batch(rows)
                rows, held = [], 0
        yield _set_batch(rows)


def _set_batch(rows: list[tuple[int, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())], names=["class", "shingles"]
    )


def _linked(batches: Iterator[pa.RecordBatch], min_percent: int) -> Iterator[pa.RecordBatch]:
    """Of pairs with both full sets, those that reach the threshold."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column(2), batch.column(3)):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            common = np.intersect1d(x, y, assume_unique=True).size
            keep.append(100 * common >= min_percent * (x.size + y.size - common))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _may_link(x: str, y: str, min_percent: int) -> Column:
    """Whether two sketches allow a similarity at the threshold.

    Linked sets differ in at most ``limit`` shingles, and sketches never differ
    in more bits than their samples do in shingles.  Samples add chance, for
    which five standard deviations are allowed.  Sets sampled at different
    rates can't be compared by sketch and go on to the full comparison.
    """
    differing = F.lit(0)
    for column in SKETCH:
        differing = differing + F.bit_count(F.col(f"{x}.{column}").bitwiseXOR(F.col(f"{y}.{column}")))
    limit = (F.col(f"{x}.n_shingles") + F.col(f"{y}.n_shingles")) * ((100 - min_percent) / (100 + min_percent))
    sampled = limit / F.pow(F.lit(2), F.col(f"{x}.level"))
    allowed = F.when(F.col(f"{x}.level") == 0, limit + 1e-6).otherwise(sampled + 5 * F.sqrt(sampled) + 5)
    return (F.col(f"{x}.level") != F.col(f"{y}.level")) | (differing <= allowed)


def _confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame, id_col: str, text_col: str, min_percent: int) -> DataFrame:
    """Links among ``pairs``, by the full shingle sets, read again for just the classes involved."""
    pairs = written(pairs, "near-pairs")
    involved = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    ids = classes.join(involved, "class", "left_semi").select("first_id")
    texts = with_possible_keys(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body")), key_filter(ids, F.col("first_id")), F.col("id")
    )
    sets = texts.filter("possible").select("body").mapInArrow(_sets, "class long, shingles binary")
    sets = written(sets.join(involved, "class", "left_semi"), "near-sets")
    both = pairs.join(sets.toDF("a", "a_shingles"), "a").join(sets.toDF("b", "b_shingles"), "b")
    both = both.select("a", "b", "a_shingles", "b_shingles")
    return both.mapInArrow(lambda batches: _linked(batches, min_percent), "a long, b long").distinct()


def _first_links(banded: DataFrame, classes: DataFrame, min_percent: int) -> DataFrame:
    """Candidates among a band's members and its most connected classes, a few per band."""
    reach = banded.groupBy("class").agg(F.sum("size").alias("reach"))
    hubs = (
        banded.join(reach, "class")
        .groupBy("band", F.pmod("class", F.lit(HUBS)).alias("part"))
        .agg(F.max(F.struct("reach", "class")).alias("hub"))
        .select(F.col("band").alias("hub_band"), F.col("hub.class").alias("b"))
    )
    pairs = banded.join(hubs, F.col("band") == F.col("hub_band")).filter("class <> b")
    pairs = pairs.select(F.least("class", "b").alias("a"), F.greatest("class", "b").alias("b")).distinct()
    x, y = classes.alias("x"), classes.alias("y")
    joined = pairs.join(x, F.col("a") == F.col("x.class")).join(y, F.col("b") == F.col("y.class"))
    return joined.filter(_may_link("x", "y", min_percent)).select("a", "b")


def _remaining_links(banded: DataFrame, classes: DataFrame, roots: DataFrame, min_percent: int) -> DataFrame:
    """All further candidates: classes of one band that are still in different components.

    The largest component of a band is never compared with itself.  A pair is
    returned for the first band it shares only.
    """
    placed = banded.select("band", "class").join(roots, F.col("class") == F.col("node"), "left")
    placed = placed.select("band", "class", F.coalesce("root", "class").alias("root"))
    main = (
        placed.groupBy("band", "root").agg(F.count("*").alias("members"))
        .groupBy("band").agg(F.max(F.struct("members", "root")).alias("main"), F.count("*").alias("parts"))
        .filter("parts > 1")
        .select("band", F.col("main.root").alias("main_root"))
    )
    open_rows = written(placed.join(main, "band").join(classes, "class"), "near-open-bands")
    x, y = open_rows.filter("root <> main_root").alias("x"), open_rows.alias("y")
    in_order = (F.col("y.root") == F.col("y.main_root")) | (F.col("x.class") < F.col("y.class"))
    first_shared = F.get(F.array_intersect("x.bands", "y.bands"), F.lit(0)) == F.col("x.band")
    match = (F.col("x.band") == F.col("y.band")) & (F.col("x.root") != F.col("y.root"))
    pairs = x.join(y, match & in_order & _may_link("x", "y", min_percent) & first_shared)
    return pairs.select(F.col("x.class").alias("a"), F.col("y.class").alias("b"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_percent: int = 85) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, text_key, n_shingles, component_id, kept``.

    Texts are linked when ``100 * intersection >= min_percent * union`` of their shingle sets.

    ``component_id`` is the smallest id that links lead to, null ids aside, and
    ``kept`` marks the row of that id.  Texts are compared in lower case (A-Z).
    A text of one to four words is one shingle.  Null, empty and blank texts
    have no shingles, are linked with nothing and are kept.  Rows that repeat
    both id and text share their verdict.
    """
    bands = band_count(min_percent)
    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col), F.xxhash64(text_col))
    signatures = written(rows.mapInArrow(lambda batches: _signatures(batches, bands), SIGNATURE), "near-signatures")
    order = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_key")
    details = ["n_shingles", "level", "bands", *SKETCH]
    classes = (
        signatures.filter("class IS NOT NULL")
        .groupBy("class")
        .agg(F.min(order).alias("first"), *[F.any_value(c).alias(c) for c in details])
        .withColumn("first_id", F.col("first.doc_id"))
    )
    classes = written(classes, "near-classes")
    narrow = classes.select("class", "first_id", *details)

    banded = narrow.select("class", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    banded = written(banded.join(shared, "band"), "near-bands")
    first = _first_links(banded, narrow, min_percent)
    links = written(_confirmed(first, narrow, docs, id_col, text_col, min_percent), "near-links")
    remaining = _remaining_links(banded, narrow, components(links), min_percent)
    further = _confirmed(remaining, narrow, docs, id_col, text_col, min_percent)
    roots = components(links.union(further))

    grouped = classes.select("class", "first").join(roots, F.col("class") == F.col("node"), "left")
    grouped = written(grouped.select("class", "first", F.coalesce("root", "class").alias("root")), "near-roots")
    firsts = grouped.groupBy("root").agg(F.min("first").alias("keeper"))
    keepers = grouped.select("class", "root").join(firsts, "root").select(F.col("class").alias("member"), "keeper")
    joined = signatures.join(keepers, F.col("class") == F.col("member"), "left")
    alone = F.col("member").isNull()
    return joined.select(
        "doc_id",
        "text_key",
        "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keeper.doc_id")).alias("component_id"),
        (alone | order.eqNullSafe(F.col("keeper"))).alias("kept"),
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document of a data folder."""
    return near_duplicate_groups(documents(spark, data_dir), min_percent=85).drop("text_key")


def keep_one_of_each(docs: DataFrame, min_percent: int = 85) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that of the smallest id."""
    dropped = near_duplicate_groups(docs, min_percent=min_percent).filter("NOT kept").select("doc_id", "text_key").distinct()
    keys = {"doc_id": F.col("doc_id"), "text_key": F.xxhash64("text")}
    return without_rows(docs, written(dropped, "near-dropped"), keys)
