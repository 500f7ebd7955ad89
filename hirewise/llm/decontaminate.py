"""Find benchmark passages in training documents, also where they were edited or paraphrased.

Word n-grams of the test items are counted over the whole corpus. Where a document
shares n-grams with an item, it is aligned with it by the Smith-Waterman algorithm,
which tolerates changed, missing and added words, and the share of the item that
aligns is its score. The place of the rarest shared n-gram comes first, as it is the
likeliest copy. Other places follow only while they hold enough of the item's words
to score higher, so no match is lost to a stock phrase or to an edited n-gram.

Benchmarks are small beside a corpus: they are sent to all tasks in blocks of a
fixed size, so texts are read where they lie and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirewise.llm.tables import saved

# Every ASCII character that is neither a digit nor a letter to a space.
_SPACES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)  # an odd constant that spreads word numbers over 64 bits


def folded_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text, without ASCII punctuation and without case in any script."""
    return (text or b"").decode("utf-8", "replace").casefold().encode().translate(_SPACES).split()


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the runs that begin at ``starts``, one run after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Benchmark:
    """Test items as arrays of word numbers, with the items that hold each n-gram."""

    def __init__(self, items: list[tuple[int, bytes]], gram_words: int):
        self.gram_words = gram_words
        self.vocabulary: dict[bytes, int] = {}
        kept = {}
        self.short: dict[bytes, list[int]] = {}  # items without a gram, by all their words
        for item, text in items:
            words = folded_words(text)
            numbers = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]
            if len(words) >= gram_words:
                kept[item] = np.array(numbers, dtype=np.int64)
            elif words:
                self.short.setdefault(np.array(numbers, dtype=np.int64).tobytes(), []).append(item)
        self.items = list(kept)
        self.sizes = np.array([len(n) for n in kept.values()], dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.words = np.concatenate([np.zeros(0, np.int64), *kept.values()])
        grams = np.concatenate([np.zeros(0, np.uint64), *map(self.all_grams, kept.values())])
        order = np.argsort(grams, kind="stable")
        self.grams, first = np.unique(grams[order], return_index=True)
        self.first = np.append(first, len(grams))  # where each gram's items begin in holders
        self.documents = np.zeros(len(self.grams), dtype=np.int64)  # how many documents hold each gram
        self.holders = np.repeat(np.arange(len(kept), dtype=np.int32), self.sizes - gram_words + 1)[order]

    def numbers(self, text: bytes | None) -> np.ndarray:
        """A text's words as numbers; -1 for a word that no item has."""
        known = self.vocabulary.get
        return np.array([known(w, -1) for w in folded_words(text)], dtype=np.int64)

    def all_grams(self, numbers: np.ndarray) -> np.ndarray:
        n = len(numbers) - self.gram_words + 1
        value = np.zeros(max(n, 0), dtype=np.uint64)
        for i in range(self.gram_words if n > 0 else 0):
            value = (value + numbers[i : i + n].astype(np.uint64) + np.uint64(1)) * _MIX
            value ^= value >> np.uint64(29)
        return value

    def found(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``numbers`` where a gram of any item begins, and those grams, sorted by gram."""
        known = np.concatenate(([0], np.cumsum(numbers >= 0)))
        starts = np.nonzero(known[self.gram_words :] - known[: -self.gram_words] == self.gram_words)[0]
        if not len(starts) or not len(self.grams):
            return starts[:0], self.grams[:0]
        grams = self.all_grams(numbers)[starts]
        hit = self.grams[np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)] == grams
        order = np.argsort(grams[hit], kind="stable")
        return starts[hit][order], grams[hit][order]

    def sharing(self, numbers: np.ndarray, grams: np.ndarray, min_score: float) -> np.ndarray:
        """Items that have one of ``grams`` and, in a text of ``numbers``, enough of their words for ``min_score``."""
        at = np.searchsorted(self.grams, np.unique(grams))
        items = np.unique(self.holders[_runs(self.first[at], self.first[at + 1] - self.first[at])])
        if not len(items):
            return items
        sizes, distinct = self.sizes[items], np.unique(numbers)
        words = self.words[_runs(self.starts[items], sizes)]
        held = distinct[np.minimum(np.searchsorted(distinct, words), len(distinct) - 1)] == words
        return items[np.add.reduceat(held, np.cumsum(sizes) - sizes, dtype=np.int64) >= min_score * sizes]


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Smith-Waterman over words: best score, and one past its last word in ``item`` and in ``passage``.

    An equal word counts 1, a changed, missing or added one -1.
    """
    steps = np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1, dtype=np.int64), (0, 0, 0)
    for i, word in enumerate(item):
        new = np.maximum(row - 1, 0)
        np.maximum(new[1:], row[:-1] + np.where(passage == word, 1, -1), out=new[1:])
        row = np.maximum.accumulate(new + steps) - steps  # words added to the passage
        at = int(row.argmax())
        if row[at] > best[0]:
            best = (int(row[at]), i + 1, at)
    return best


def _passages(offsets: np.ndarray, documents: np.ndarray, item_words: int, text_words: int) -> Iterator[tuple[int, int]]:
    """Stretches of a text where an item may begin at one of ``offsets``, overlapping ones joined.

    ``documents`` tells how many documents hold the gram behind each offset; the
    stretch with the rarest gram comes first.
    """
    order, slack = np.argsort(offsets, kind="stable"), item_words // 2
    low = np.maximum(offsets[order] - slack, 0)
    high = np.minimum(offsets[order] + item_words + slack, text_words)
    first = np.flatnonzero(np.append(True, low[1:] > high[:-1]))
    last = np.append(first[1:], len(low)) - 1
    for i in np.argsort(np.minimum.reduceat(documents[order], first), kind="stable"):
        yield int(low[first[i]]), int(high[last[i]])


def _matches(bench: Benchmark, numbers: np.ndarray, min_score: float, known: dict) -> Iterator[tuple]:
    """Best alignment of each item with a text, from ``min_score``: item, score, first word, one past the last word."""
    for item in bench.short.get(numbers.tobytes(), ()):
        yield item, 1.0, 0, len(numbers)
    places, grams = bench.found(numbers)
    for item in bench.sharing(numbers, grams, min_score).tolist() if len(grams) else ():
        words = bench.words[bench.starts[item] :][: bench.sizes[item]]
        own = bench.all_grams(words)
        first = np.searchsorted(grams, own)
        times = np.searchsorted(grams, own, side="right") - first
        offsets = places[_runs(first, times)] - np.repeat(np.arange(len(own)), times)
        documents = np.repeat(bench.documents[np.searchsorted(bench.grams, own)], times)
        best = (0.0, 0, 0)
        for low, high in _passages(offsets, documents, len(words), len(numbers)):
            if best[0] == 1:
                break
            passage = numbers[low:high]
            if (found := known.get(memo := (item, passage.tobytes()))) is None:
                found = (0.0, 0, 0)
                # Each word that aligns adds 1 to the score at most.
                most = np.isin(words, passage).sum() / len(words)
                if min_score <= most <= best[0]:
                    continue
                if most >= min_score:
                    score, item_end, end = align(words, passage)
                    _, _, length = align(words[:item_end][::-1], passage[:end][::-1])
                    found = (score / len(words), end - length, end)
                if len(known) < 10_000:
                    known[memo] = found
            if found[0] > best[0]:
                best = (found[0], low + found[1], low + found[2])
        if best[0] >= min_score:
            yield bench.items[item], *best


def _count_documents(docs: DataFrame, bench: Benchmark) -> None:
    """Fill in how many documents hold each gram of one block of test items."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(len(bench.grams), dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                held[np.searchsorted(bench.grams, np.unique(bench.found(bench.numbers(text))[1]))] += 1
        yield pd.DataFrame({"gram": np.flatnonzero(held), "n": held[held > 0]})

    # At most a row for each gram of the block.
    found = docs.select("text").mapInPandas(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    bench.documents[found["gram"].to_numpy()] = found["n"].to_numpy()


def _scan(docs: DataFrame, bench: Benchmark, min_score: float) -> DataFrame:
    """Alignments with one block of test items."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict = {}  # a passage that many documents share is aligned once
        for batch in batches:
            rows = [
                (i, *match)
                for i, text in zip(batch["id"], batch["text"], strict=True)
                for match in _matches(bench, bench.numbers(text), min_score, known)
            ]
            yield pd.DataFrame(rows, columns=["id", "item", "score", "first_word", "end_word"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInPandas(scan, f"id {kind}, item bigint, score double, first_word bigint, end_word bigint")


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    gram_words: int = 4,
    min_score: float = 0.5,
    block_bytes: int = 32_000_000,
) -> DataFrame:
    """Passages of ``docs`` that align with a test item.

    Returns one row per document and item found in it: ``key``, ``item``,
    ``score`` (words that align less those that differ, over the item's words;
    1 for an exact copy), ``first_word`` and ``end_word`` (where the best passage
    begins and ends among the document's words). ASCII punctuation and
    case, by Unicode's rules, are ignored.

    An item is found where it scores ``min_score`` and ``gram_words`` of its words
    in a row are unchanged. An item under ``gram_words`` words is found only where it
    is all that a document says, as such words occur anywhere. NULL texts and
    items without a word match nothing. If an item scores alike at several places of
    a document, the one with the rarest n-gram is given.
    Repeated items each match; repeated documents each give rows. Items with a
    NULL id are left out.
    """
    texts = docs.select(F.col(key).alias("id"), F.col(text).cast("binary").alias("text")).where("text IS NOT NULL")
    items = saved(
        benchmark.where(F.col(item).isNotNull() & F.col(text).isNotNull())
        .select(F.col(item).cast("bigint").alias("item"), F.col(text).cast("binary").alias("text")).distinct(),
        "benchmark",
    )
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        bench = Benchmark([(r[0], bytes(r[1])) for r in own], gram_words)
        _count_documents(texts, bench)
        part = _scan(texts, bench, min_score)
        found = part if found is None else found.union(part)
    return found.withColumnsRenamed({"id": key, "item": item})


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """``docs`` without those in which a test item is found (see :func:`benchmark_matches`).

    Documents with a NULL key are kept: they cannot be told apart by key.
    """
    leaks = saved(benchmark_matches(docs, benchmark, key, **options).select(F.col(key).alias("_leak")).distinct(), "leaks")
    return docs.join(leaks, docs[key] == leaks["_leak"], "left_anti")
