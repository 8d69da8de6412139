"""Result tables of micro-batch jobs, written in proportion to each batch.

A batch never rewrites what earlier batches wrote.  It adds a *segment* with
its own rows: new counts to add, registry rows to choose from, or new versions
of the keys it touched.  Reading merges the rows of all segments, and after
every ``FAN`` segments they are merged into one of the next level, so that a
table of ``n`` batches is read from some ``FAN * log(n)`` segments and each row
is rewritten ``log(n)`` times.

The tables that a batch adds to are written at the same time where none needs another
(``together``), as most batches are small and would leave a cluster idle.

A segment's place follows from its number, so no list of segments is kept:
``<path>/<level>/<number>/<token>-<attempt>``, complete once Spark has marked it
so.  ``foreachBatch`` delivers a batch again after a failure; a table that has
its token already skips it, and what a broken attempt left is never read.
Merged segments stay where they are; those below a merged one may be cleared by
age.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FAN = 16
BUCKETS = 1024


def key_bucket(*keys: str) -> Column:
    """A number below ``BUCKETS`` for rows with equal keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int")


def together(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run steps that do not need each other's results side by side; returns, or fails, once all have ended."""
    inherit = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        runs = [pool.submit(inherit(step)) for step in steps]
    for run in runs:
        run.result()


def kept(rows: DataFrame) -> DataFrame:
    """``rows``, worked out and persisted, for steps that read them side by side.

    Where rows are only marked to be persisted, each of those steps would work them out on its own executors.
    """
    rows = rows.persist()
    rows.count()
    return rows


class MergedTable:
    """Rows added batch by batch and merged when they are read."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        bucket: Column | None = None,
    ):
        """``merge`` combines rows of equal keys and keeps the columns; without it all rows stay.

        ``bucket``: number by which a segment's rows are sorted, so that ``current`` can skip what it does not need.
        """
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.merge = merge
        self.bucketed = bucket is not None
        self.bucket = F.lit(0) if bucket is None else bucket

    def _complete(self, level: int, number: int) -> str | None:
        """Path of a complete segment, if there is one."""
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{level}/{number}/*/_SUCCESS")
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        return min(status.getPath().getParent().toString() for status in found) if found else None

    def segments(self) -> list[str]:
        """The segments that together hold all rows, oldest first."""
        level, start, found = 0, 0, []
        while self._complete(level + 1, 0):
            level += 1
        while level >= 0:
            segment = self._complete(level, start // FAN**level)
            if segment:
                found.append(segment)
                start += FAN**level
            else:
                level -= 1
        return found

    def size(self) -> int:
        """How many batches the table has."""
        return sum(FAN ** int(segment.split("/")[-3]) for segment in self.segments())

    def _read(self, segments: list[str]) -> DataFrame:
        stored = StructType([*self.schema.fields]).add("_bucket", "integer")
        return self.spark.read.schema(stored).parquet(*segments) if segments else self.spark.createDataFrame([], stored)

    def current(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """The merged rows, of the given buckets only if there are any given."""
        rows = self._read(self.segments())
        if buckets is not None:
            rows = rows.filter(F.col("_bucket").isin(*buckets))
        return self.merge(rows.drop("_bucket"))

    def added_since(self, size: int) -> DataFrame:
        """The rows of all batches after the first ``size``, as they were added."""
        return self._read([self._complete(0, number) for number in range(size, self.size())]).drop("_bucket")

    def has(self, token: object) -> bool:
        """Whether any batch with this token was added; looks at all segments of the first level."""
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.path}/0/*/{token}-*/_SUCCESS")
        return bool(pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern))

    def _write(self, rows: DataFrame, level: int, number: int, token: object) -> None:
        path = f"{self.path}/{level}/{number}/{token}-{uuid.uuid4().hex[:8]}"
        if self.bucketed and level == 0:
            # Kept rows come in as many parts as a shuffle has, mostly tiny ones.
            rows = rows.hint("rebalance", F.col("_bucket"))
        rows.sortWithinPartitions("_bucket").write.parquet(path)

    def append(self, rows: DataFrame, token: object) -> bool:
        """Add a batch's rows, unless the last batch had the same token."""
        number = self.size()
        last = self._complete(0, number - 1) if number else None
        if last and last.rsplit("/", 1)[1].rsplit("-", 1)[0] == str(token):
            return False
        self._write(self.merge(rows.to(self.schema)).withColumn("_bucket", self.bucket), 0, number, token)
        level, done = 0, number + 1
        while done % FAN == 0:
            parts = [self._complete(level, part) for part in range(done - FAN, done)]
            merged = self.merge(self._read(parts).drop("_bucket")).withColumn("_bucket", self.bucket)
            level, done = level + 1, done // FAN
            self._write(merged.repartitionByRange("_bucket"), level, done - 1, "merged")
        return True


def added(keys: list[str], measures: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Rows of equal keys become one with the sums of their measures; null keys are equal."""
    return lambda rows: rows.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def latest(keys: list[str], version: str = "batch") -> Callable[[DataFrame], DataFrame]:
    """Of rows with equal keys the one with the largest ``version`` stays; null keys are equal."""

    def merge(rows: DataFrame) -> DataFrame:
        others = F.struct(*[c for c in rows.columns if c not in keys])
        return rows.groupBy(*keys).agg(F.max_by(others, version).alias("_last")).select(
            *[F.col(c) if c in keys else F.col(f"_last.{c}") for c in rows.columns]
        )

    return merge


def of_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` whose key is in ``keys``, a frame of one column of the same name; null is equal to null."""
    name = keys.columns[0]
    wanted = keys.select(F.col(name).alias("_wanted"))
    return rows.join(wanted, F.col(name).eqNullSafe(F.col("_wanted")), "left_semi")


def buckets_of(keys: DataFrame) -> list[int]:
    """Buckets of a frame of keys: ``BUCKETS`` numbers at most."""
    return [row[0] for row in keys.select(key_bucket(*keys.columns)).distinct().collect()]
