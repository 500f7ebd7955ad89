"""Draw documents that resemble a target collection, by importance weights over hashed n-grams.

Each text is brought to words with single spaces between them. A regular
expression, bounded by lookarounds and matched at every word even where matches
overlap, then yields the n-grams as stretches of the text, ready to be hashed
into buckets. How much more often a bucket occurs in the target than in the
corpus is its gain; a document's weight is the mean gain of its n-grams. Adding
Gumbel noise to the weights and taking the highest scores draws documents
without replacement, in proportion to their weights.

Texts are scanned once. All later steps read the buckets, two bytes a word.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirewise.llm.tables import saved
from hirewise.operators.numbering import with_row_number

# Every ASCII character that is neither a digit nor a letter to a space, A-Z to a-z.
_FOLDED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def ngram_patterns(max_words: int) -> list[regex.Pattern]:
    """For each length up to ``max_words``, the pattern of a run of whole words with single spaces."""
    return [regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % n) for n in range(max_words)]


def ngram_buckets(text: bytes | None, patterns: list[regex.Pattern], buckets: int) -> np.ndarray:
    """The bucket of every n-gram of a UTF-8 text, repeats included, shorter n-grams first."""
    line = b" ".join((text or b"").translate(_FOLDED).split())
    crc = zlib.crc32
    found = [crc(match[0]) for pattern in patterns for match in pattern.finditer(line, overlapped=True)]
    return (np.array(found, dtype=np.uint32) % np.uint32(buckets)).astype("<u4" if buckets > 1 << 16 else "<u2")


def hashed_ngrams(rows: DataFrame, text: str, max_words: int, buckets: int) -> DataFrame:
    """``rows`` with ``text`` replaced by ``n_words``, ``n_features`` and ``buckets``, the packed bucket numbers."""

    @F.pandas_udf("n_words long, n_features long, buckets binary")
    def scanned(texts: pd.Series) -> pd.DataFrame:
        patterns = ngram_patterns(max_words)
        found = [ngram_buckets(t, patterns, buckets) for t in texts]
        # n words hold n - 1 pairs, n - 2 triples and so on, so the first n entries are the words.
        sizes = np.array([len(f) for f in found], dtype=np.int64)
        words = sizes if max_words == 1 else [_word_count(n, max_words) for n in sizes.tolist()]
        return pd.DataFrame({"n_words": words, "n_features": sizes, "buckets": [f.tobytes() for f in found]})

    others = [c for c in rows.columns if c != text]
    return rows.select(*others, scanned(F.col(text).cast("binary")).alias("scan")).select(*others, "scan.*")


def _word_count(features: int, max_words: int) -> int:
    """How many words a text has that holds so many n-grams of up to ``max_words`` words."""
    words, left = 0, features
    while left > 0:
        words += 1
        left -= min(words, max_words)  # each further word ends this many n-grams
    return words


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all rows. Every task adds up its own rows first."""
    width = "<u4" if buckets > 1 << 16 else "<u2"

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for packed in batch["buckets"]:
                total += np.bincount(np.frombuffer(packed, width), minlength=buckets)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    counts = np.zeros(buckets, dtype=np.int64)
    per_task = hashed.select("buckets").mapInPandas(count, "bucket long, n long")
    for row in per_task.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row per bucket
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much likelier each bucket is in the target, rounded down; every bucket counts one more."""
    size = len(corpus)
    odds = (target + 1.0) * (corpus.sum() + size) / ((corpus + 1.0) * (target.sum() + size))
    return np.floor(1000 * np.log(odds)).astype(np.int64)


def draw_like_target(
    docs: DataFrame,
    target: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    max_words: int = 1,
    buckets: int = 10_000,
    min_words: int = 20,
    percent: int = 10,
    seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, favouring those like ``target``.

    Words are runs of digits, letters and non-ASCII characters, A-Z lower-cased;
    features are all runs of up to ``max_words`` words. Returns one row per row of
    ``docs``: ``key``, ``n_features``, ``weight`` and ``score`` (both times 1000)
    and ``rank``, the place in the draw, NULL if not drawn. The noise of a
    document depends on ``seed`` and its key only.

    A NULL or wordless text has no features and weight 0. Rows that repeat a key
    are judged one by one, with the same noise; equal scores go by the smaller
    key. A NULL key counts as an empty one. No documents give no rows, and an
    empty target favours what is rare in the corpus.
    """
    hashed = saved(hashed_ngrams(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), "text", max_words, buckets), "ngrams")
    wanted = hashed_ngrams(target.select(F.col(text).alias("text")), "text", max_words, buckets)
    gains = bucket_gains(bucket_counts(hashed, buckets), bucket_counts(wanted, buckets))
    width = "<u4" if buckets > 1 << 16 else "<u2"

    @F.pandas_udf("long")
    def weight(packed: pd.Series) -> pd.Series:
        held = (np.frombuffer(p, width) for p in packed)
        return pd.Series([int(gains[b].sum()) // len(b) if len(b) else 0 for b in held], dtype="int64")

    drawn_at = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(seed), "id").cast("binary"), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn_at.cast("double") + 0.5) / float(1 << 32))))
    weighed = hashed.select("id", "n_words", "n_features", weight("buckets").alias("weight"))
    scored = saved(weighed.withColumn("score", F.col("weight") + noise).withColumn("open", F.col("n_words") >= min_words), "scores")
    size = scored.where("open").count() * percent // 100
    ranked = with_row_number(scored, [F.desc("open"), F.desc("score"), "id", "n_features", "weight"], "rank")
    return ranked.select(
        F.col("id").alias(key), "n_features", "weight", "score", F.when(F.col("open") & (F.col("rank") <= size), F.col("rank")).alias("rank")
    )
