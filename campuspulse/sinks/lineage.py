"""Cutting long lineages.

Two-level scans join rows with summaries of the same rows; without a cut,
every such join repeats the whole upstream plan.  ``cut`` writes the frame
to the shared checkpoint folder (``spark.checkpoint.dir``) so later stages
read it back, and a lost executor costs a re-read, not a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from campuspulse.session import checkpoint_root


def cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
