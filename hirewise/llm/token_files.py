"""Tokenise documents and keep their ids in compact files that can be read from any place.

A folder of token files holds three Parquet tables:

``code``    ``id``, ``bits``: the length of each id's code word. Frequent ids have short
            ones. Words of one length follow each other by id, shorter words come
            first, so the lengths alone tell the words.
``blocks``  ``part``, ``first``, ``n_tokens``, ``keys``, ``sizes``, ``stream``, ``marks``: whole
            documents, one after another, of about 130,000 ids in all. ``first`` is the
            place of the block's first id within its part, and ``marks`` is the bit in
            ``stream`` at which every 128th id begins.
``parts``   ``part``, ``start``: the place of each part's first id among all ids.

A block is read with ``code`` and nothing else. All its marks are followed side by
side, looking up each next word in a table.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hirewise.llm.tables import saved

MOST_BITS = 20  # longest code word
MARK_EVERY = 128
BLOCK_TOKENS = 1 << 17
GROUP_CHARS = 1 << 22  # of texts whose words are looked up at once
ENCODED_WORDS = 1 << 14  # words that are encoded at once
BLOCKS = "part int, first long, n_tokens long, keys array<long>, sizes array<long>, stream binary, marks binary"


class Words:
    """Ids of texts by a tokenizer, with a memory for words.

    The tokenizer must cut texts at every space, tab and line end, and between a
    letter and a punctuation mark. Words it has not met are encoded together.
    All else is done on whole columns, so that no word is a Python object for long.
    """

    LETTERS = r"^\p{L}+$"
    MARKED = r"\p{L}[.,;:!?]$"

    def __init__(self, path: str, most: int = 1_000_000, longest: int = 40):
        self.tokenizer = Tokenizer.from_file(path)
        self.width = id_width(self.tokenizer.get_vocab_size())
        self.most, self.longest = most, longest
        self.known = pa.array([], pa.large_string())
        self.known_ids, self.known_sizes = np.zeros(0, self.width), np.zeros(0, np.int64)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype=self.width) for e in encoded]

    def _encode_words(self, words: pa.Array, between: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after another, and how many each has. ``between`` parts words encoded together."""
        listed = words.to_numpy(zero_copy_only=False).tolist()
        ids, parting = self._encode([between.join(listed), between])
        parts = ids == parting[0]
        if len(parting) != 1 or parts.sum() != len(listed) - 1:  # a word holds what should part them
            own = self._encode(listed)
            return np.concatenate(own), np.array([len(i) for i in own])
        return ids[~parts], np.diff(np.flatnonzero(parts), prepend=-1, append=len(ids)) - 1

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of different words one after another, and how many each has."""
        known, ids, sizes = [self.known], [self.known_ids], [self.known_sizes]
        at = pc.fill_null(pc.index_in(words, value_set=self.known), -1).to_numpy().copy()
        letters = pc.match_substring_regex(words, self.LETTERS).to_numpy(zero_copy_only=False)
        for kind, between in ((letters, ","), (~letters, " \0 ")):
            missing = np.flatnonzero(kind & (at < 0))
            for first in range(0, len(missing), ENCODED_WORDS):
                new = missing[first : first + ENCODED_WORDS]
                at[new] = sum(map(len, known)) + np.arange(len(new))
                known.append(words.take(pa.array(new)))
                for column, part in zip((ids, sizes), self._encode_words(known[-1], between), strict=True):
                    column.append(part)
        every, sizes = pa.concat_arrays(known), np.concatenate(sizes)
        ids = np.concatenate(ids)
        found = _runs(ids, sizes, at), sizes[at]
        if len(every) > self.most:  # only the words of these texts are remembered
            every, (ids, sizes) = words, found
        short = pc.less_equal(pc.utf8_length(every), self.longest).to_numpy(zero_copy_only=False)
        self.known, self.known_ids, self.known_sizes = every.filter(pa.array(short)), ids[np.repeat(short, sizes)], sizes[short]
        return found

    def ids(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text as little-endian numbers of ``width``, without special tokens."""
        spaced = pa.array(texts, pa.large_string())
        for white in "\n\t\r":
            spaced = pc.replace_substring(spaced, white, " ")
        split = pc.split_pattern(spaced, " ")
        coded = split.flatten().dictionary_encode()
        words, places = coded.dictionary, coded.indices.to_numpy()
        # A mark after a word is a word of its own; an empty one follows the others.
        marked = pc.match_substring_regex(words, self.MARKED)
        stems = pc.if_else(marked, pc.utf8_slice_codeunits(words, 0, -1), words)
        marks = pc.if_else(marked, pc.utf8_slice_codeunits(words, -1), "")
        halves = pa.concat_arrays([stems, marks]).dictionary_encode()
        ids, sizes = self._look_up(halves.dictionary)
        at = halves.indices.to_numpy().reshape(2, -1).T
        ids, sizes = _runs(ids, sizes, at.ravel()), sizes[at].sum(axis=1)
        packed = _runs(ids, sizes, places).tobytes()
        ends = np.concatenate(([0], np.cumsum(sizes[places])))[split.offsets.to_numpy()] * ids.itemsize
        return [packed[begin:end] for begin, end in pairwise(ends.tolist())]


def _runs(values: np.ndarray, sizes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``values`` are runs of ``sizes``, one after another. Joins the runs at ``places``."""
    begins, joined = np.cumsum(sizes) - sizes, [values[:0]]
    for first in range(0, len(places), 1 << 16):  # so that the row numbers stay few
        at = places[first : first + (1 << 16)]
        taken = sizes[at]
        shift = begins[at] - np.cumsum(taken) + taken
        joined.append(values[np.repeat(shift, taken) + np.arange(taken.sum())])
    return np.concatenate(joined)


def id_width(vocabulary: int) -> str:
    """The type that ids are kept in between steps: two bytes where they fit."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


@cache
def _words(path: str) -> Words:
    """One tokenizer for all tasks of a process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return Words(path)


def token_ids(docs: DataFrame, text: str, tokenizer: str, end_id: int) -> DataFrame:
    """``docs`` with ``text`` replaced by ``ids`` (little-endian numbers of :func:`id_width`) and their number ``n_tokens``."""

    @F.pandas_udf("ids binary, n_tokens long")
    def encoded(texts: pd.Series) -> pd.DataFrame:
        words, texts = _words(tokenizer), texts.tolist()
        end = np.array([end_id], dtype=words.width).tobytes()
        groups = np.cumsum([len(t) for t in texts]) // GROUP_CHARS
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(texts)]
        ids = [i + end for first, last in pairwise(cuts) for i in words.ids(texts[first:last])]
        return pd.DataFrame({"ids": ids, "n_tokens": [len(i) // len(end) for i in ids]})

    others = [c for c in docs.columns if c != text]
    return docs.select(*others, encoded(F.coalesce(text, F.lit(""))).alias("e")).select(*others, "e.*")


def id_counts(tokens: DataFrame, width: str) -> dict[int, int]:
    """How often each id occurs. Every task adds up its own rows, and the result has one entry an id."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch["ids"]), width), minlength=len(total))
            found[: len(total)] += total
            total = found
        held = np.flatnonzero(total)
        yield pd.DataFrame({"id": held, "n": total[held]})

    per_task = tokens.select("ids").mapInPandas(count, "id long, n long")
    return {r["id"]: r["n"] for r in per_task.groupBy("id").agg(F.sum("n").alias("n")).collect()}


def code_lengths(counts: np.ndarray, most_bits: int = MOST_BITS) -> np.ndarray:
    """Code lengths of at most ``most_bits`` that make the coded ids shortest (package-merge).

    All ``counts`` must be positive. A single id gets one bit.
    """
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    if n > 1 << most_bits:
        raise ValueError(f"{n} ids need more than {most_bits} bits")
    order = np.argsort(counts, kind="stable")
    leaves = counts[order]
    rows, weights = [], np.zeros(0, np.int64)
    for _ in range(most_bits):
        pairs = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
        weights = np.concatenate((leaves, pairs))
        merged = np.argsort(weights, kind="stable")
        weights = weights[merged]
        rows.append(merged < n)  # whether each is an id or a pair of the row before
    lengths, taken = np.zeros(n, np.int64), 2 * n - 2
    for is_leaf in reversed(rows):
        ids = int(is_leaf[:taken].sum())
        lengths[:ids] += 1  # the rarest ids come first in every row
        taken = 2 * (taken - ids)
    out = np.zeros(n, np.int64)
    out[order] = lengths
    return out


class Code:
    """The code words that belong to code lengths, and the table to read them by."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids, self.lengths = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        self.most_bits = int(self.lengths.max(initial=1))
        # Words as numbers of most_bits bits: each begins where the one before ends.
        self.spans = np.int64(1) << (self.most_bits - self.lengths)
        self.begins = np.cumsum(self.spans) - self.spans

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bit stream of ``ids`` and the bit at which every 128th of them begins."""
        place = np.zeros(int(self.ids.max(initial=0)) + 1, np.int64)
        place[self.ids] = np.arange(len(self.ids))
        rows = place[ids]
        lengths = self.lengths[rows]
        ends = np.cumsum(lengths)
        at = ends - lengths
        # A word touches at most two 32-bit numbers. Words do not overlap, so adding them up joins them.
        shifted = self.begins[rows] << (64 - self.most_bits - (at & 31))
        size = int(ends[-1] >> 5) + 2 if len(ids) else 0
        high = np.bincount(at >> 5, (shifted.view(np.uint64) >> np.uint64(32)).astype(np.float64), size)
        low = np.bincount((at >> 5) + 1, (shifted & 0xFFFFFFFF).astype(np.float64), size)
        return (high + low).astype(">u4").tobytes(), at[::MARK_EVERY].astype("<u4")

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """For every number of most_bits bits, the id whose word it begins with and that word's length."""
        size = 1 << self.most_bits
        ids, lengths = np.zeros(size, np.uint32), np.ones(size, np.uint8)
        used = int(self.spans.sum())
        ids[:used] = np.repeat(self.ids, self.spans)
        lengths[:used] = np.repeat(self.lengths, self.spans)
        return ids, lengths


def decode(
    stream: bytes, marks: np.ndarray, n_tokens: int, most_bits: int, table: tuple[np.ndarray, np.ndarray],
    first: int = 0, last: int | None = None,
) -> np.ndarray:
    """The ids from ``first`` up to ``last`` of a block, reading only from the mark before ``first``."""
    last = n_tokens if last is None else min(last, n_tokens)
    begin = first // MARK_EVERY
    at = marks[begin : -(-last // MARK_EVERY)].astype(np.int64)
    numbers = np.frombuffer(stream, ">u4").astype(np.uint64)
    pairs = (numbers[:-1] << np.uint64(32)) | numbers[1:]
    ids, lengths = table
    out = np.zeros((MARK_EVERY, len(at)), "<u4")
    mask = np.uint64((1 << most_bits) - 1)
    top = 64 - most_bits
    ended = (len(pairs) << 5) - 1  # walks past the last id wait here
    for step in range(MARK_EVERY if len(at) else 0):
        word = (pairs[at >> 5] >> (top - (at & 31)).astype(np.uint64)) & mask
        out[step] = ids[word]
        at = np.minimum(at + lengths[word], ended)
    skipped = begin * MARK_EVERY
    return out.T.ravel()[first - skipped : last - skipped]


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Write the ids of all documents to the new folder ``path``, by rising key.

    ``tokenizer`` is a tokenizer file that every executor can read; see :class:`Words` for
    where it must cut texts. ``end_id`` follows every document.

    A NULL or empty text has the end id only. Rows that repeat a key all stay, the
    shorter first; a NULL key comes before all others. No documents give tables
    without rows.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    tokens = saved(token_ids(rows, "text", tokenizer, end_id).withColumn("row", F.monotonically_increasing_id()), "ids")
    width = id_width(Tokenizer.from_file(tokenizer).get_vocab_size())
    counts = id_counts(tokens, width)
    ids = np.array(sorted(counts), dtype=np.int64)
    lengths = code_lengths(np.array([counts[i] for i in ids.tolist()], dtype=np.int64))
    spark = docs.sparkSession
    code_rows = pd.DataFrame({"id": ids, "bits": lengths})
    spark.createDataFrame(code_rows, "id long, bits long").coalesce(1).write.parquet(f"{path}/code")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        code, first, held, size = Code(ids, lengths), 0, [], 0

        def block() -> pd.DataFrame:
            stream, marks = code.encode(np.frombuffer(b"".join(h[2] for h in held), width))
            keys, sizes = [h[0] for h in held], [h[1] for h in held]
            return pd.DataFrame({
                "part": [part], "first": [first], "n_tokens": [size], "keys": [keys], "sizes": [sizes],
                "stream": [stream], "marks": [marks.tobytes()],
            })

        for batch in batches:
            keys = batch["key"].astype(object).where(batch["key"].notna(), None)
            rows = zip(batch["part"].tolist(), keys.tolist(), batch["n_tokens"].tolist(), batch["ids"].tolist(), strict=True)
            for part, key_, n, ids_ in rows:
                held.append((None if key_ is None else int(key_), n, ids_))
                size += n
                if size >= BLOCK_TOKENS:
                    yield block()
                    first, held, size = first + size, [], 0
        if held:
            yield block()

    order = ["key", "n_tokens", "row"]
    ordered = tokens.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = ordered.select("key", "n_tokens", "ids", F.spark_partition_id().alias("part"))
    ordered.mapInPandas(pack, BLOCKS).write.parquet(f"{path}/blocks")

    sizes = spark.read.schema(BLOCKS).parquet(f"{path}/blocks").groupBy("part").agg(F.sum("n_tokens").alias("n")).toPandas()
    sizes = sizes.sort_values("part")  # one row a part
    starts = pd.DataFrame({"part": sizes["part"], "start": (sizes["n"].cumsum() - sizes["n"]).astype("int64")})
    spark.createDataFrame(starts, "part int, start long").coalesce(1).write.parquet(f"{path}/parts")


def _blocks(spark: SparkSession, path: str) -> tuple[DataFrame, Code]:
    """The blocks with the place ``start`` of their first id among all ids, and their code."""
    code = spark.read.schema("id long, bits long").parquet(f"{path}/code").toPandas()
    parts = spark.read.schema("part int, start long").parquet(f"{path}/parts")
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks").join(F.broadcast(parts), "part")
    return blocks.withColumn("start", F.col("start") + F.col("first")), Code(code["id"].to_numpy(), code["bits"].to_numpy())


def read_documents(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """All documents of token files: ``key``, ``start`` (ids before it), ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``ids`` are little-endian 32-bit numbers, as is what ``ids_crc32`` is taken of; without ``with_ids`` they are left out.
    """
    blocks, code = _blocks(spark, path)
    schema = "key long, start long, n_tokens long, ids_crc32 long" + (", ids binary" if with_ids else "")

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = code.table()
        for batch in batches:
            for b in batch.itertuples():
                ids = decode(b.stream, np.frombuffer(b.marks, "<u4"), b.n_tokens, code.most_bits, table).tobytes()
                sizes = np.asarray(b.sizes, dtype=np.int64)
                ends = np.cumsum(sizes)
                own = [ids[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)]
                out = {
                    "key": pd.Series(list(b.keys), dtype="Int64"), "start": b.start + ends - sizes, "n_tokens": sizes,
                    "ids_crc32": [zlib.crc32(i) for i in own], "ids": own,
                }
                yield pd.DataFrame(out if with_ids else {k: v for k, v in out.items() if k != "ids"})

    return blocks.select("start", "n_tokens", "keys", "sizes", "stream", "marks").mapInPandas(unpack, schema)


def read_span(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """The ids from place ``start`` up to ``stop`` among all ids, as rows (``start``, ``ids``: array) of a block each.

    Only blocks that hold some of them are decoded, and only from the mark before the first wanted id.
    """
    blocks, code = _blocks(spark, path)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = code.table()
        for batch in batches:
            for b in batch.itertuples():
                first, last = max(0, start - b.start), min(b.n_tokens, stop - b.start)
                ids = decode(b.stream, np.frombuffer(b.marks, "<u4"), b.n_tokens, code.most_bits, table, first, last)
                yield pd.DataFrame({"start": [b.start + first], "ids": [ids.astype(np.int64)]})

    held = blocks.where((F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start))
    return held.select("start", "n_tokens", "stream", "marks").mapInPandas(cut, "start long, ids array<long>")
