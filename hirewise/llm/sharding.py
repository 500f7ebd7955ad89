"""Lay a corpus out along a Hilbert curve, so that readers can skip files on any of several columns.

Each column is cut into ranges that hold about equally many rows. The ranges a
row falls into are the coordinates of a cell, and the Hilbert curve visits all
cells so that neighbours on the curve are neighbours in every column. Runs of
the curve become shards: each covers a narrow range of every column, which is
what the minimum and maximum in a Parquet footer need to rule a file out.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirewise.llm.tables import saved
from hirewise.operators.numbering import with_row_number

BITS = 5  # a column is cut into 2**BITS ranges
_TEXT_BYTES = 6  # of a string's bytes that order it, after the prefix all values share


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of cells given as one row of coordinates per dimension."""
    x = cells.astype(np.int64)
    # From the coarsest level down, turn and mirror each quadrant into the curve's standard position.
    for level in range(bits - 1, 0, -1):
        half, below = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            upper = (x[i] & half) != 0
            swap = np.where(upper, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(upper, below, swap)
            if i:
                x[i] ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] & (1 << level)) != 0, (1 << level) - 1, 0)
    x ^= flip
    index = np.zeros_like(flip)
    for level in range(bits - 1, -1, -1):
        for row in x:
            index = (index << 1) | ((row >> level) & 1)
    return index


def _ordinals(docs: DataFrame, columns: list[str]) -> list[Column]:
    """A double per column that keeps the column's order; NULL comes first."""
    texts = [c for c in columns if isinstance(docs.schema[c].dataType, T.StringType)]
    ends = [f(c).cast("binary").alias(f"{f.__name__}_{i}") for i, c in enumerate(texts) for f in (F.min, F.max)]
    row = docs.agg(*ends).first() if texts else None
    numbers = {}
    for i, c in enumerate(texts):
        shared = len(os.path.commonprefix([bytes(row[f"min_{i}"] or b""), bytes(row[f"max_{i}"] or b"")]))
        head = F.rpad(F.hex(F.substring(F.col(c).cast("binary"), shared + 1, _TEXT_BYTES)), 2 * _TEXT_BYTES, "0")
        numbers[c] = F.conv(head, 16, 10)
    return [F.coalesce(numbers.get(c, F.col(c)).cast("double"), F.lit(float("-inf"))) for c in columns]


def curve_position(docs: DataFrame, columns: list[str], bits: int = BITS) -> Column:
    """The place of each row of ``docs`` on the Hilbert curve over ``columns``, as a bigint.

    ``columns`` are numbers or strings. The range bounds are quantiles of all
    rows. Columns with few values, or strings that differ only after their first
    bytes, fill fewer ranges. At most 62 / ``bits`` columns fit.
    """
    ordinals = _ordinals(docs, columns)
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    quantiles = docs.agg(*[F.percentile_approx(o, steps, 10_000).alias(f"q{i}") for i, o in enumerate(ordinals)])
    bounds = [np.array(q or [], dtype=float) for q in quantiles.first()]

    @F.pandas_udf("bigint")
    def position(*values: pd.Series) -> pd.Series:
        cells = [np.searchsorted(b, v.to_numpy(), side="left") for b, v in zip(bounds, values, strict=True)]
        return pd.Series(hilbert_index(np.array(cells), bits))

    return position(*ordinals)


def hilbert_runs(rows: DataFrame, columns: list[str], key: str, shards: int, bits: int = BITS) -> DataFrame:
    """Number ``rows`` along the curve and cut them into ``shards`` runs whose counts differ by one at most.

    Adds ``curve``, ``shard`` (0 to ``shards`` - 1) and ``slot``, the 0-based
    place in the shard; columns of these names are replaced. Rows of one cell
    follow each other by ``key``, which should be unique: equal keys are put in
    any order. No rows give no rows.
    """
    placed = saved(rows.withColumn("curve", curve_position(rows, columns, bits)), "curve")
    total = max(placed.count(), 1)
    return (
        with_row_number(placed, ["curve", key], "_place")
        .withColumn("shard", F.expr(f"CAST((_place - 1) * {shards} DIV {total} AS INT)"))
        .withColumn("slot", F.expr(f"_place - 1 - (shard * {total} + {shards - 1}) DIV {shards}"))
        .drop("_place")
    )


def write_order(docs: DataFrame, columns: list[str], key: str, shards: int, bits: int = BITS) -> DataFrame:
    """``docs`` with their ``shard``, partitioned and sorted along the curve, ready to be written.

    Only keys and ``columns`` are numbered; each shard's first row then tells
    where any row belongs, so texts move once. Rows with equal keys stay
    together, which can set the shards' counts apart by as many. A column named
    ``shard`` is replaced.
    """
    rows = docs.select(*dict.fromkeys([key, *columns]))
    runs = hilbert_runs(rows, columns, key, shards, bits)
    firsts = [r[1] for r in runs.groupBy("shard").agg(F.min(F.struct("curve", key))).collect()]
    others = docs.drop("shard")
    if not firsts:
        return others.withColumn("shard", F.lit(0))
    kind = docs.schema[key].dataType
    starts = [F.struct(F.lit(f[0]).alias("curve"), F.lit(f[1]).cast(kind).alias("key")) for f in firsts]
    placed = docs.select(
        F.struct(*others.columns).alias("row"), curve_position(docs, columns, bits).alias("curve"), F.col(key).alias("key")
    )
    shard = sum((F.when(F.struct("curve", "key") >= s, 1).otherwise(0) for s in starts), F.lit(-1))
    ordered = placed.withColumn("shard", F.greatest(shard, F.lit(0))).repartitionByRange("shard", "curve", "key")
    return ordered.sortWithinPartitions("shard", "curve", "key").select("row.*", "shard")
