"""A quality score for documents: boosted trees over statistics of the whole text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.llm.boosted_trees import Trees, fit
from campuspulse.llm.tables import documents, written

# Labelled documents that the trees are fitted on, at most; all documents are scored.
TRAINING_ROWS = 30_000
# One fold in this many is held out for measuring accuracy.
FOLDS = 5
GOOD_SCORE = 0.3

_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,;:",
    "cry": b"!?",
    "symbol": b"#*$%&|<>@^~_=+/\\{}[]",
    "line": b"\n",
    "blank": b" \t",
    "high": bytes(range(128, 256)),
}
STATISTICS = [
    "log_words", "word_chars", "distinct_words", "top_word", "same_as_last", "capital_words", "marked_words", "distinct_pairs",
    "log_lines", "distinct_lines", "words_per_line", "stops_per_word", *_CLASSES,
]
_MEMBER = np.array([[byte in members for byte in range(256)] for members in _CLASSES.values()], float)


def statistics(text: str) -> list[float]:
    """The numbers in ``STATISTICS`` for one text; all are 0 for an empty one."""
    words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
    if not words:
        return [0.0] * len(STATISTICS)
    data = np.frombuffer(text.encode(), np.uint8)
    shares = _MEMBER @ np.bincount(data, minlength=256) / data.size
    count, counts = len(words), Counter(words)
    pairs = list(zip(words, words[1:]))
    return [
        np.log1p(count),
        len(text) / count,
        len(counts) / count,
        max(counts.values()) / count,
        sum(a == b for a, b in pairs) / count,
        sum(n for word, n in counts.items() if word.isupper()) / count,
        sum(n for word, n in counts.items() if not word[-1].isalnum() and word[-1] not in ".,") / count,
        len(set(pairs)) / max(len(pairs), 1),
        np.log1p(len(lines)),
        len(set(lines)) / len(lines),
        np.log1p(count / len(lines)),
        shares[2] * data.size / count,
        *shares,
    ]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [statistics(text.as_py() or "") for text in batch.column(1)]
        columns = [batch.column(0), pa.array(rows, pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "statistics"])


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``statistics`` of every row of ``docs``; null texts count as empty."""
    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(_measure, "doc_id long, statistics array<double>")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training; documents without an id are."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % FOLDS == 0, F.lit(True))


def train(measured: DataFrame, labels: DataFrame, label_col: str = "quality", max_rows: int = TRAINING_ROWS) -> Trees:
    """Fit trees on at most ``max_rows`` labelled documents outside the held-out fold, chosen by a hash of the id.

    Rows without a label are left out.  Ids that repeat count once per row.
    """
    known = labels.filter(F.col(label_col).isNotNull() & ~held_out(F.col("doc_id")))
    known = known.select("doc_id", F.col(label_col).cast("double").alias("label"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows)
    rows = measured.join(sample, "doc_id").orderBy("doc_id", "label").limit(2 * max_rows).select("statistics", "label").toPandas()
    matrix = np.array(rows["statistics"].tolist(), float).reshape(-1, len(STATISTICS))
    return fit(matrix, rows["label"].to_numpy())


def scored(measured: DataFrame, trees: Trees) -> DataFrame:
    """``doc_id`` and ``score``, the chance from 0 to 1 that a document is good."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(trees.score(rows))], names=["doc_id", "score"])

    return measured.select("doc_id", "statistics").mapInArrow(walk, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document of a data folder, learned from its ``labels``."""
    measured = written(document_statistics(documents(spark, data_dir)), "text-statistics")
    trees = train(measured, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return scored(measured, trees).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )
