"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits, each the majority of that bit over the hashes of all
word shingles. To find fingerprints at most ``max_bits`` apart without comparing
all pairs, the bits are cut into three segments. Two such fingerprints differ by
very few bits in at least one segment, so each fingerprint looks up a small
Hamming ball around its own segment value and the complete distance is checked
on what it meets.

Equal fingerprints are one row throughout, however many documents share them.
Where many different fingerprints crowd around one, as with an often-copied and
lightly edited text, each is tied to that one, and pairs tied to the same
fingerprint are not listed: they are linked already.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirewise.llm.components import connected_components
from hirewise.llm.linking import near_links
from hirewise.llm.tables import saved

HASH_SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width of each segment
_BLOCK = 1 << 15  # shingles whose bits are counted at once


def _text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    words = (text or b"").lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    line = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[shingle_words - 1 :] if len(words) > shingle_words else ends[-1:]
    hashed = xxhash.xxh64_intdigest
    hashes = np.array(
        [hashed(line[a:b], HASH_SEED) for a, b in zip(starts.tolist(), last.tolist(), strict=False)], dtype="<u8"
    )
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), _BLOCK):
        octets = hashes[i : i + _BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """The 64-bit SimHash of a text as a bigint.

    Words are runs without ASCII white space, A-Z lower-cased. Shingles are
    ``shingle_words`` words joined by single spaces, repeats included; a shorter
    text is one shingle. A NULL, empty or blank text has fingerprint 0.
    """

    @F.pandas_udf("bigint")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([_text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text.cast("binary"))


def _segment(fingerprint: str, first: int, width: int) -> Column:
    return F.shiftrightunsigned(F.col(fingerprint), first).bitwiseAND(F.lit((1 << width) - 1))


def _ball(width: int, radius: int) -> list[int]:
    """All bit masks of ``width`` bits with at most ``radius`` ones."""
    return [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def fingerprint_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (``a``, ``b``) that join all of ``prints`` (``fp``, ``n``) at most ``max_bits`` apart.

    ``fp`` is unique and ``n`` its number of documents. Not every such pair is
    listed, but following the links reaches the same fingerprints as following
    all pairs.
    """
    keys = F.array(*[
        F.struct(F.lit(i).alias("segment"), _segment("fp", *s).alias("value")) for i, s in enumerate(SEGMENTS)
    ])
    # Two fingerprints that differ by max_bits cannot differ by more than radius bits in every segment.
    share, rest = divmod(max_bits + 1, len(SEGMENTS))
    radii = [share - 1 + (i < rest) for i in range(len(SEGMENTS))]
    looked_up = F.array(*[
        F.struct(F.lit(i).alias("segment"), _segment("fp", first, width).bitwiseXOR(F.lit(mask)).alias("value"))
        for i, ((first, width), radius) in enumerate(zip(SEGMENTS, radii, strict=True))
        for mask in _ball(width, radius)
    ])
    return near_links(prints, keys, looked_up, lambda a, b: _distance(a, b) <= max_bits)


def simhash_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Group documents whose fingerprints are joined by links of at most ``max_bits`` bits.

    Returns one row per row of ``docs``: ``key``, ``fingerprint`` (bigint) and
    ``component_id``, the smallest key reachable over links, its own included.
    Texts without words share fingerprint 0 and are linked like any other.
    Repeated rows come back repeated. A NULL key is never the smallest; a group
    with only NULL keys has a NULL ``component_id``. No documents give no rows.
    """
    prints = saved(
        docs.select(F.col(key).alias("id"), simhash(F.col(text), shingle_words).alias("fp")), "simhash"
    )
    distinct = saved(prints.groupBy("fp").agg(F.count("*").alias("n"), F.min("id").alias("first")), "distinct")
    roots = connected_components(fingerprint_links(distinct.select("fp", "n"), max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root")
    )
    groups = saved(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "smallest")
    named = saved(rooted.join(groups, "root").select("fp", "component_id"), "groups")
    return prints.join(named, "fp").select(F.col("id").alias(key), F.col("fp").alias("fingerprint"), "component_id")


def drop_near_copies(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest key.

    Of rows that repeat a key, one stays. Rows with a NULL key cannot be told
    apart by key and all stay.
    """
    groups = simhash_groups(docs.select(key, text), key, text, shingle_words, max_bits)
    first = groups.where(F.col(key) == F.col("component_id")).select(F.col(key).alias("id")).distinct()
    rows = docs.select(F.col(key).alias("id"), F.struct("*").alias("row"))
    turn = F.row_number().over(Window.partitionBy("id").orderBy("id"))
    once = rows.join(first, "id").withColumn("turn", turn).where("turn = 1")
    return once.select("row.*").union(docs.where(F.col(key).isNull()))
