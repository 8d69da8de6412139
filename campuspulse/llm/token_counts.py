"""Token counts of documents in flat token files that have no index.

A flat file is a row of token ids with a separator id after each document.
Every file is cut into blocks, and the separators of a block are found with one
vectorised comparison.  A document may span any number of blocks: a running
maximum over the blocks' last separators tells each block where the document
it begins in has started.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from campuspulse.llm.tables import written

BLOCK_TOKENS = 1 << 18


def _separators(separator: int, token_type: str, block_tokens: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                tokens = np.frombuffer(content.as_buffer(), token_type)
                starts = list(range(0, tokens.size, block_tokens))
                ends = [np.flatnonzero(tokens[s : s + block_tokens] == separator) + s for s in starts]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([path.as_py()] * len(starts), pa.string()),
                        pa.array(starts, pa.int64()),
                        pa.array([min(s + block_tokens, tokens.size) for s in starts], pa.int64()),
                        pa.array(ends, pa.list_(pa.int64())),
                    ],
                    names=["file", "block_start", "block_end", "ends"],
                )

    return scan


def count_tokens(
    spark: SparkSession, folder: str, separator: int, token_type: str = "<u2", block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """``file, start, n_tokens`` of every document in the flat files of ``folder``, separators not counted.

    A document without tokens counts 0.  Tokens after a file's last separator
    are a document too.  An empty file has no documents.  A task reads one file
    at a time, so files should stay well below its memory.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    layout = "file string, block_start long, block_end long, ends array<long>"
    blocks = written(files.mapInArrow(_separators(separator, token_type, block_tokens), layout), "token-blocks")
    in_file = W.partitionBy("file").orderBy("block_start")
    last_end = F.max(F.element_at("ends", -1)).over(in_file.rowsBetween(W.unboundedPreceding, -1))
    is_last = F.lead("block_start").over(in_file).isNull()
    blocks = (
        blocks.withColumn("ends", F.when(F.size("ends") > 0, F.col("ends")))
        .withColumn("before", F.coalesce(last_end, F.lit(-1)))
        .withColumn("is_last", is_last)
        .withColumn("ends", F.coalesce("ends", F.array().cast("array<long>")))
    )
    open_end = F.col("is_last") & (F.coalesce(F.get("ends", F.size("ends") - 1), "before") < F.col("block_end") - 1)
    ends = F.when(open_end, F.array_append("ends", F.col("block_end"))).otherwise(F.col("ends"))
    bounds = blocks.select("file", ends.alias("ends"), F.concat(F.array("before"), ends).alias("begins"))
    spans = bounds.select("file", F.posexplode("ends").alias("n", "end"), "begins")
    begin = F.get("begins", F.col("n")) + 1
    return spans.select("file", begin.alias("start"), (F.col("end") - begin).alias("n_tokens"))
