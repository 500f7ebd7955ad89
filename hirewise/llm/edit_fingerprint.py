"""Fingerprints that tell how far a text was edited.

A random walk copies a text's characters, staying on a character or moving on by
a coin that all texts share for each step and character. Two texts that differ
by few insertions, deletions and changes fall back into step after each, so
edits become places where the walks differ. A fingerprint keeps one bit of the
character at each of 256 places of the walk, drawn so that texts of other
lengths mostly keep the same places. The share of equal bits then estimates the
likeness of whole texts.

Near copies are found by banding: texts that agree on a sample of the bits meet,
and all their bits are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirewise.llm.linking import near_groups
from hirewise.llm.tables import saved

SLOTS = 256
CLASSES = 64  # characters are told apart by 6 hashed bits
STRIDE = 64  # steps between looks for texts that have ended
STRETCH = 1 << 14  # steps whose coins are made at once
BANDS, BAND_BYTES = 40, 4  # at 12 differing bits about 1 pair in 10,000 agrees on no band


class Walk:
    """The coins and places that all walks share."""

    def __init__(self, seed: int = 11):
        self.rng = np.random.default_rng(seed)
        self.slot_bits = self.rng.integers(0, 2, (SLOTS, CLASSES), dtype=np.uint8)
        self.places: dict[int, list[int]] = {}
        # A slot keeps the last of its places that a walk reaches. The next place after step j lies beyond
        # step m with chance j / m, so at every length all steps are equally likely to be kept.
        for slot in range(SLOTS):
            step = 0
            while step < 1 << 40:
                self.places.setdefault(step, []).append(slot)
                step = int((step + 1) / (1 - self.rng.random()))

    @staticmethod
    @lru_cache(maxsize=4)
    def _stretch(i: int) -> np.ndarray:
        return np.random.default_rng([i * STRETCH, 5]).integers(0, 2, (STRETCH, CLASSES), dtype=np.uint8)

    def coins_from(self, step: int) -> np.ndarray:
        """The coins of the next ``STRIDE`` steps. Stretches are made anew as needed, so long texts take no more memory."""
        return self._stretch(step // STRETCH)[step % STRETCH :][:STRIDE]

    def fingerprints(self, texts: list[str]) -> np.ndarray:
        """32 bytes for each text. All texts are walked side by side."""
        bits = np.zeros((SLOTS, len(texts)), np.uint8)
        sizes = np.array([len(t) for t in texts])
        order = np.argsort(-sizes, kind="stable")  # those still walking stay in front
        pad = "\0" * STRIDE
        points = np.frombuffer("".join(t for i in order for t in (texts[i], pad)).encode("utf-32-le", "surrogatepass"), "<u4")
        letters = ((points * np.uint32(2654435761)) >> np.uint32(26)).astype(np.uint8)
        ends = np.cumsum(sizes[order] + STRIDE) - STRIDE
        at, live, step = ends - sizes[order], int((sizes > 0).sum()), 0
        at, ends, own = at[:live], ends[:live], order[:live]
        while len(at):
            for i, coins in enumerate(self.coins_from(step), step):
                letter = letters.take(at)
                for slot in self.places.get(i, ()):
                    bits[slot, own] = self.slot_bits[slot].take(letter)
                at += coins.take(letter)
            step += STRIDE
            walking = at < ends
            if not walking.all():
                at, ends, own = at[walking], ends[walking], own[walking]
        return np.packbits(bits, axis=0).T


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """From 0 to 1: 1 for equal fingerprints, about 0 where the bits agree by chance."""
    differing = np.bitwise_count(a ^ b).sum(axis=1)
    return np.maximum(0.0, 1 - 2 * differing / SLOTS)


def edit_fingerprint(text: Column) -> Column:
    """The 256-bit fingerprint of a text as 64 hexadecimal digits; NULL counts as empty."""
    walks: list[Walk] = []

    @F.pandas_udf("string")
    def fingerprints(texts: pd.Series) -> pd.Series:
        if not walks:
            walks.append(Walk())
        return pd.Series([row.tobytes().hex() for row in walks[0].fingerprints(texts.tolist())], dtype=object)

    return fingerprints(F.coalesce(text, F.lit("")))


def _as_numbers(fingerprint: Column) -> Column:
    """A fingerprint in hexadecimal digits as an array of numbers of seven bytes each."""
    return F.array(*[
        F.conv(F.substring(fingerprint, i, 14), 16, 10).cast("bigint") for i in range(1, SLOTS // 4 + 1, 14)
    ])


def _bits_apart(a: str, b: str) -> Column:
    parts = [F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(-(-SLOTS // 56))]
    return sum(parts[1:], parts[0])


def edit_groups(prints: DataFrame, min_likeness: float = 0.9) -> DataFrame:
    """Group equal and nearly equal fingerprints.

    ``prints`` has (``id``, ``fingerprint``). Fingerprints meet if they agree on
    one of 40 samples of 32 bits, and are linked if their likeness is
    ``min_likeness`` or more. Returns (``fingerprint``, ``group_id``: the smallest
    id reachable over links), one row per fingerprint.
    """
    node = F.xxhash64("fingerprint").alias("node")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("id").alias("first")).select("*", node), "distinct")
    rng = np.random.default_rng(3)
    # Each shuffle of the bytes is cut into samples, so all bytes are used equally often.
    rounds = BANDS * BAND_BYTES * 8 // SLOTS
    samples = np.concatenate([rng.permutation(SLOTS // 8).reshape(-1, BAND_BYTES) for _ in range(rounds)]).tolist()
    byte = lambda i: F.shiftright(F.col("fp")[i // 7], 8 * (min(6, SLOTS // 8 - 1 - i // 7 * 7) - i % 7)).bitwiseAND(F.lit(255))
    bands = F.array(*[F.xxhash64(F.lit(i), *map(byte, sample)) for i, sample in enumerate(samples)])
    most = int((1 - min_likeness) * SLOTS / 2)
    numbers = distinct.select("node", _as_numbers(F.col("fingerprint")).alias("fp"))
    roots = near_groups(numbers, bands, lambda a, b: _bits_apart(a, b) <= most)
    rooted = saved(
        distinct.join(roots, "node", "left").select("fingerprint", "first", F.coalesce("root", "node").alias("root")), "rooted"
    )
    groups = saved(rooted.groupBy("root").agg(F.min("first").alias("group_id")), "smallest")
    return rooted.join(groups, "root").select("fingerprint", "group_id")


def splice(text: str, following: str) -> str:
    """``text`` with its second half replaced by as many first characters of ``following``, or all it has."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def in_key_order(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Documents by falling key in ranges, each range followed by the document that comes next.

    Returns (``bucket``, ``next``, ``id``, ``text``), partitioned and sorted; ``next``
    marks the added row. The document after the last is the first.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id"))
    steps = [i / parts for i in range(1, parts)]
    row = ids.agg(F.percentile_approx("id", steps or [0.5], 10_000)).first()
    bounds = np.unique(np.array(row[0] or [], dtype=np.int64))

    @F.pandas_udf("int")
    def bucket(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(), side="left").astype(np.int32))

    tops = ids.select("id", bucket("id").alias("bucket")).groupBy("bucket").agg(F.max("id").alias("top"))
    tops = sorted((r["bucket"], r["top"]) for r in tops.collect())  # one row per range
    above = [(top, tops[(i + 1) % len(tops)][0]) for i, (_, top) in enumerate(tops)]
    lookahead = docs.sparkSession.createDataFrame(above, "top bigint, above int")
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.join(F.broadcast(lookahead), F.col("id") == F.col("top"), "left")
    places = F.array_compact(F.array(
        F.struct(bucket("id").alias("bucket"), F.lit(False).alias("next")),
        F.when(F.col("above").isNotNull(), F.struct(F.col("above").alias("bucket"), F.lit(True).alias("next"))),
    ))
    spread = rows.select(F.explode(places).alias("place"), "id", "text").select("place.*", "id", "text")
    return spread.repartitionByRange(parts, "bucket").sortWithinPartitions("bucket", "next", F.desc("id"))


def compare_with_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text, an edited version of it, and compare.

    The edited text has its second half replaced by the beginning of the next
    document, by falling key (see :func:`splice`); the last is followed by the
    first. Returns (``key``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited``, ``near_next``), the last two being the
    likeness of the text's fingerprint to the edited text's and the next
    document's.

    Keys are integers and should be unique; of rows that repeat a key any may
    come first. Rows with a NULL key have no place in the order and are left
    out. A NULL text is empty. A single document is its own next. No documents
    give no rows.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        walk, held = Walk(), None
        for batch in batches:
            if held is not None:
                batch = pd.concat([held, batch], ignore_index=True)
            held = batch.iloc[-1:]
            rows = batch.iloc[:-1]
            # A row added to lead out of its range is compared with nothing.
            own = np.nonzero(~rows["next"].to_numpy(dtype=bool))[0]
            texts = batch["text"].tolist()
            edited = [splice(texts[i], texts[i + 1]) for i in own]
            prints = walk.fingerprints(texts + edited)
            changed = prints[len(texts) :]
            yield pd.DataFrame({
                "id": rows["id"].to_numpy()[own],
                "n_chars": [len(texts[i]) for i in own],
                "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
                "fingerprint": [prints[i].tobytes().hex() for i in own],
                "edited_fingerprint": [p.tobytes().hex() for p in changed],
                "near_edited": likeness(prints[own], changed),
                "near_next": likeness(prints[own], prints[own + 1]),
            })

    ordered = in_key_order(docs, key, text)
    return ordered.mapInPandas(
        compare,
        "id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double",
    ).withColumnRenamed("id", key)
