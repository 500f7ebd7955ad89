"""Mix the sources of a corpus by temperature.

A source's weight is its share of all tokens raised to an exponent between 0
(all sources alike) and 1 (as they come). The exponent is found by bisection, so
that the weights reach a wanted entropy or repeat no source too often. The
weights are then turned into documents: every epoch of a source is a permutation
of its blocks, and the last epoch stops where the source's token budget ends.

The number of sources may be large, so shares stay in a table; the driver sees
only sums over it. The last epoch's end is found by sums over runs of blocks,
then blocks, then documents, so no task ever orders a whole source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirewise.llm.tables import saved

STEP_PRIMES = (2147483647, 2147483629, 2147483587, 2147483579)  # above any number of blocks
_GRID = 16  # exponents tried at once; each step of the search narrows the range by this factor
_STEPS = 7
_RUN = 1024  # blocks summed together first


def word_count(text: Column) -> Column:
    """Runs of characters that are not white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def _search(shares: DataFrame, meets, flattest: bool) -> float:
    """The smallest (``flattest``) or largest exponent in [0, 1] whose sums satisfy ``meets``.

    ``meets(exponent, total, slope)`` gets the sums of p**exponent and of
    p**exponent * ln(p) over all shares p.
    """
    low, high = 0.0, 1.0
    for _ in range(_STEPS):
        tried = [low + (high - low) * i / _GRID for i in range(_GRID + 1)]
        sums = shares.agg(*[
            F.sum(F.pow("share", F.lit(a)) * factor) for a in tried for factor in (F.lit(1.0), F.log("share"))
        ]).first()
        good = [meets(a, sums[2 * i], sums[2 * i + 1]) for i, a in enumerate(tried)]
        if flattest:
            at = good.index(True)
            low, high = tried[max(at - 1, 0)], tried[at]
        else:
            at = max(i for i, g in enumerate(good) if g)
            low, high = tried[at], tried[min(at + 1, _GRID)]
    return high if flattest else low


def source_weights(
    sources: DataFrame,
    max_epochs: float | None = None,
    target_entropy: float | None = None,
    budget: float | None = None,
) -> DataFrame:
    """Weigh ``sources`` (``source``, ``tokens``) and say how often each is shown.

    Give one of ``max_epochs``, the most often any source may repeat (the weights
    are then as even as that allows), or ``target_entropy``, the wanted entropy
    of the weights in nats (then as close to the natural shares as that allows).
    ``budget`` is the number of tokens to show; by default the fewest that show
    every document once. Adds ``weight`` (sums to 1) and ``epochs``. A source
    without tokens has weight 0 and is shown once.
    """
    if (max_epochs is None) == (target_entropy is None):
        raise ValueError("give either max_epochs or target_entropy")
    row = sources.agg(F.sum("tokens"), F.min(F.when(F.col("tokens") > 0, F.col("tokens"))), F.max("tokens")).first()
    total = row[0]
    if not total:
        return sources.select("*", F.lit(0.0).alias("weight"), F.lit(1.0).alias("epochs"))
    least, most = row[1] / total, row[2] / total
    shares = sources.where("tokens > 0").select((F.col("tokens") / F.lit(total)).alias("share"))

    def scale(exponent: float, power_sum: float) -> float:
        """Epochs of a source with share p are scale * p ** (exponent - 1)."""
        return most ** (1 - exponent) if budget is None else budget / total / power_sum

    if max_epochs is not None:
        if max_epochs < (1 if budget is None else budget / total):
            raise ValueError("the budget repeats every source more often than max_epochs")
        fits = lambda a, z, _: scale(a, z) * least ** (a - 1) <= max_epochs * (1 + 1e-12)
        exponent = _search(shares, fits, flattest=True)
    else:
        spread = lambda a, z, slope: math.log(z) - a * slope / z >= target_entropy
        if target_entropy > math.log(shares.count()) + 1e-9:
            raise ValueError("no weights over these sources reach the entropy")
        exponent = _search(shares, lambda a, z, s: a == 0 or spread(a, z, s), flattest=False)
    power_sum = shares.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0]
    share = F.col("tokens") / F.lit(total)
    return sources.select(
        "*",
        F.when(F.col("tokens") > 0, F.pow(share, F.lit(exponent)) / power_sum).otherwise(0.0).alias("weight"),
        F.when(F.col("tokens") > 0, F.pow(share, F.lit(exponent - 1)) * scale(exponent, power_sum))
        .otherwise(1.0).alias("epochs"),
    )


def _block_place(epoch: Column) -> Column:
    """Place of a document's block in the epoch's permutation of the source's ``blocks`` blocks."""
    step = F.get(F.array(*[F.lit(p) for p in STEP_PRIMES]), F.pmod(epoch, F.lit(len(STEP_PRIMES))))
    shift = F.pmod(F.xxhash64(epoch, F.col("tokens")), F.col("blocks"))
    return F.pmod(F.pmod(F.col("draw"), F.col("blocks")) * step + shift, F.col("blocks"))


def _crossing(rows: DataFrame, unit: str) -> DataFrame:
    """Per source the ``unit`` in which the running sum of ``size`` passes ``left``, and what is left there."""
    sums = rows.groupBy("source", unit).agg(F.sum("size").alias("size"), F.first("left").alias("left"))
    before = F.sum("size").over(Window.partitionBy("source").orderBy(unit)) - F.col("size")
    ranged = sums.withColumn("before", before)
    return ranged.where("before <= left AND left < before + size").select(
        "source", unit, (F.col("left") - F.col("before")).alias("left")
    )


def _matched(rows: DataFrame, found: DataFrame, unit: str) -> DataFrame:
    """The rows of each source's ``unit`` found by :func:`_crossing`."""
    found = found.select(F.col("source").alias("_source"), F.col(unit).alias("_unit"), "left")
    return rows.drop("left").join(found, F.col("source").eqNullSafe(F.col("_source")) & (F.col(unit) == F.col("_unit")))


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    max_epochs: float | None = None,
    target_entropy: float | None = None,
    budget: float | None = None,
    block_tokens: int = 1_000_000,
) -> DataFrame:
    """``docs`` as the mixture shows them: one row for each time a document is shown.

    Each row is (``row``: all columns of the document, ``epoch``: from 0,
    ``place``: from 0 to 1, ``weight``: its source's). Sorted by ``place``, any
    stretch of the mixture has the sources at their weights. Tokens are words.
    For the other parameters see :func:`source_weights`. A source's last epoch
    ends within one document of its budget.

    NULL is a source like any other. Rows with equal keys in one source, NULL
    ones included, are shown equally often. No documents give no rows.
    """
    drawn = saved(
        docs.select(
            F.col(source).alias("source"),
            F.xxhash64(F.col(key)).alias("draw"),
            word_count(F.col(text)).alias("size"),
        ),
        "draws",
    )
    totals = saved(drawn.groupBy("source").agg(F.sum("size").alias("tokens")), "sources")
    weights = saved(
        source_weights(totals, max_epochs, target_entropy, budget)
        .withColumn("blocks", F.greatest(F.ceil(F.col("tokens") / block_tokens), F.lit(1)))
        .withColumn("whole", F.floor(F.col("epochs") + 1e-9))
        .withColumn("left", F.greatest((F.col("epochs") - F.col("whole")) * F.col("tokens"), F.lit(0.0))),
        "weights",
    )
    partial = weights.where("left > 0").withColumnRenamed("source", "_source")
    last = (
        drawn.join(partial, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("block", _block_place(F.col("whole")))
        .withColumn("run", F.floor(F.col("block") / _RUN))
        .select("source", "draw", "size", "run", "block", "left")
    )
    blocks = saved(
        last.groupBy("source", "run", "block").agg(F.sum("size").alias("size"), F.first("left").alias("left")), "blocks"
    )
    end_block = saved(_crossing(_matched(blocks, _crossing(blocks, "run"), "run"), "block"), "end_block")
    end_draw = _crossing(_matched(last, end_block, "block"), "draw").drop("left")
    ends = saved(
        weights.join(
            end_block.select(F.col("source").alias("_s1"), F.col("block").alias("end_block")),
            F.col("source").eqNullSafe(F.col("_s1")), "left",
        ).join(
            end_draw.select(F.col("source").alias("_s2"), F.col("draw").alias("end_draw")),
            F.col("source").eqNullSafe(F.col("_s2")), "left",
        ).drop("_s1", "_s2").withColumnRenamed("source", "_source"),
        "ends",
    )

    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"), F.xxhash64(F.col(key)).alias("draw"))
    block = _block_place(F.col("whole"))
    in_last = (block < F.col("end_block")) | ((block == F.col("end_block")) & (F.col("draw") < F.col("end_draw")))
    times = (F.col("whole") + F.coalesce(in_last.cast("int"), F.lit(0))).cast("int")
    shown = rows.join(ends, F.col("source").eqNullSafe(F.col("_source"))).select(
        "row", "draw", "tokens", "blocks", "epochs", "weight",
        F.posexplode(F.array_repeat(F.lit(True), times)).alias("epoch", "_"),
    )
    jitter = F.pmod(F.xxhash64("draw", "epoch"), F.lit(1 << 20)) / (1 << 20)
    within = (_block_place(F.col("epoch")) + jitter) / F.col("blocks")
    place = F.least((F.col("epoch") + within) / F.col("epochs"), F.lit(1.0))
    return shown.select("row", "epoch", place.alias("place"), "weight")
