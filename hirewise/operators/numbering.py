"""Contiguous row numbers over a large DataFrame without a single-task window.

A ``row_number()`` over an unpartitioned window pulls every row into one task.
Instead the rows are range-partitioned and sorted by the order keys, each task
numbers its own rows, and a small table of per-partition counts (one row per
partition) gives each partition its starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirewise.session import ensure_checkpoint_dir

_INDEX_MASK = (1 << 33) - 1


def with_row_number(df: DataFrame, order: list[Column | str], name: str = "row_number") -> DataFrame:
    """Add a 1-based row number following ``order``, which must be a total order.

    The sorted, numbered rows are checkpointed to the session's checkpoint
    folder so that the per-partition counts and the numbering come from one
    and the same evaluation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order)
    local = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    ).checkpoint(eager=True)
    counts = local.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, ["_offset"])
    numbered = local.join(F.broadcast(offsets), "_part").withColumn(
        name, F.col("_offset") + F.col("_mono").bitwiseAND(F.lit(_INDEX_MASK)) + F.lit(1)
    )
    return numbered.drop("_part", "_mono", "_offset")
