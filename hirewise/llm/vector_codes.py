"""Compress vectors to one byte a part, by codebooks fitted to all vectors.

Components become integers and vectors are cut into equal parts. Each part's
position has its own codebook, refined in rounds: every part goes to its nearest
entry, every entry to the mean of its parts.

The nearest entry is found through a grid. A part's coarse cell is hashed, and
for each cell seen the entries are kept that could be nearest to some point of
it: those whose least distance to the cell's box is no more than the smallest of
all entries' greatest distances. Only these are measured exactly, so the result
is that of measuring all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256
LARGEST = 1 << 27  # larger components count as this, so that squared distances fit 64 bits
_MIX = np.uint64(0x9E3779B97F4A7C15)  # an odd constant that spreads cell numbers over 64 bits


def as_integers(vectors: np.ndarray) -> np.ndarray:
    """``floor(256 * x)`` of every component."""
    return np.floor(np.clip(vectors.astype(np.float64) * SCALE, -LARGEST, LARGEST)).astype(np.int64)


class CellMemo:
    """The entries of one codebook that can be nearest within each grid cell met so far."""

    def __init__(self, book: np.ndarray, cell_bits: int = 5, most_cells: int = 50_000):
        self.book, self.cell_bits, self.most_cells = book, cell_bits, most_cells
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # sorted
        self.cells = np.zeros((0, self.book.shape[1]), np.int64)
        self.near = np.zeros((0, len(self.book)), bool)

    def _rivals(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, which entries no other entry beats everywhere in its box."""
        low = (cells << self.cell_bits)[:, None, :]
        high = low + (1 << self.cell_bits) - 1
        least = np.maximum(0, np.maximum(low - self.book, self.book - high))
        most = np.maximum(high - self.book, self.book - low)
        return (least**2).sum(axis=2) <= (most**2).sum(axis=2).min(axis=1)[:, None]

    def _rows(self, cells: np.ndarray) -> np.ndarray:
        """The memo's row for each cell; cells not met before are added."""
        hashes = np.zeros(len(cells), np.uint64)
        for column in cells.T:
            hashes = (hashes ^ column.astype(np.uint64)) * _MIX
            hashes ^= hashes >> np.uint64(29)
        new, first = np.unique(hashes, return_index=True)
        unmet = ~np.isin(new, self.hashes, assume_unique=True)
        if unmet.any():
            if len(self.hashes) + unmet.sum() > self.most_cells:
                self.clear()
                unmet[:] = True
            added = cells[first[unmet]]
            all_hashes = np.concatenate((self.hashes, new[unmet]))
            order = np.argsort(all_hashes)
            self.hashes = all_hashes[order]
            self.cells = np.concatenate((self.cells, added))[order]
            self.near = np.concatenate((self.near, self._rivals(added)))[order]
        return np.searchsorted(self.hashes, hashes)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part and its squared distance; ties go to the lower index."""
        cells = parts >> self.cell_bits
        rows = self._rows(cells)
        rivals = self.near[rows]
        rivals[(self.cells[rows] != cells).any(axis=1)] = True  # another cell has the same hash: measure all
        part, entry = np.nonzero(rivals)  # by part, then by entry
        distance = ((parts[part] - self.book[entry]) ** 2).sum(axis=1)
        starts = np.searchsorted(part, np.arange(len(parts)))
        best = np.minimum.reduceat(distance, starts)
        hits = np.flatnonzero(distance == best[part])
        return entry[hits[np.searchsorted(hits, starts)]], best


def _batches(batch: pa.RecordBatch, parts: int, rows: int = 2_000) -> Iterator[tuple[int, np.ndarray]]:
    """The vectors of an Arrow batch as integers, cut into parts: (first row, rows x parts x components)."""
    column = batch.column("vector")
    flat = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), parts, -1)
    for i in range(0, len(flat), rows):
        yield i, as_integers(flat[i : i + rows])


def first_books(rows: DataFrame, parts: int, entries: int) -> np.ndarray:
    """Codebooks (parts x entries x components) from the vectors with the smallest ids."""
    first = rows.orderBy("id", "vector").limit(entries).select("vector").collect()
    return as_integers(np.array([r["vector"] for r in first])).reshape(len(first), parts, -1).transpose(1, 0, 2)


def refined_books(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry moved to the rounded-down mean of the parts nearest to it; entries without parts stay.

    Each task adds up its own parts, so one row per entry and task is shuffled.
    """
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memos = [CellMemo(book) for book in books]
        sums = np.zeros((parts, entries, width), np.int64)
        sizes = np.zeros((parts, entries), np.int64)
        for batch in batches:
            for _, vectors in _batches(batch, parts):
                for p, memo in enumerate(memos):
                    entry, _ = memo.nearest(vectors[:, p])
                    np.add.at(sums[p], entry, vectors[:, p])
                    sizes[p] += np.bincount(entry, minlength=entries)
        used = np.argwhere(sizes)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(used[:, 0], pa.int32()), "entry": pa.array(used[:, 1], pa.int32()),
            "size": pa.array(sizes[sizes > 0], pa.int64()), "sums": pa.array(list(sums[sizes > 0]), pa.list_(pa.int64())),
        })

    per_task = rows.select("vector").mapInArrow(add_up, "part int, entry int, size long, sums array<long>")
    totals = per_task.groupBy("part", "entry").agg(
        F.sum("size").alias("size"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums")
    )
    moved = books.copy()
    for row in totals.collect():  # one row per codebook entry
        moved[row["part"], row["entry"]] = np.array(row["sums"]) // row["size"]
    return moved


def coded(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """``id`` and ``label`` of every row with its ``code`` (two hexadecimal digits a part) and squared ``error``."""
    parts = len(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memos = [CellMemo(book) for book in books]
        for batch in batches:
            codes = np.zeros((batch.num_rows, parts), np.uint8)
            errors = np.zeros(batch.num_rows, np.int64)
            for i, vectors in _batches(batch, parts):
                for p, memo in enumerate(memos):
                    entry, distance = memo.nearest(vectors[:, p])
                    codes[i : i + len(entry), p] = entry
                    errors[i : i + len(entry)] += distance
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(errors)],
                ["id", "label", "code", "error"],
            )

    kinds = dict(rows.dtypes)
    return rows.select("id", "label", "vector").mapInArrow(encode, f"id {kinds['id']}, label {kinds['label']}, code string, error long")


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal text, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
) -> tuple[DataFrame, np.ndarray]:
    """Fit codebooks of up to 256 ``entries`` to all vectors and encode every one with them.

    Returns the coded rows (``key``, ``label``, ``code``, ``error``) and the codebooks
    (parts x entries x components, in 256ths).

    Vectors that are NULL, empty, hold a NULL, NaN or infinite component, or differ
    in length from the first usable one are left out; that length must be a multiple of ``parts``.
    Fewer vectors than ``entries`` give smaller codebooks, and no vectors give no
    rows and empty codebooks. Rows that repeat a key are all coded. Components
    beyond 524,288 count as that.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    rows = rows.where((F.size("vector") > 0) & (F.size("vector") % parts == 0) & finite)
    first = rows.orderBy("id", "vector").select(F.size("vector").alias("n")).first()
    rows = rows.where(F.size("vector") == (first["n"] if first else 0))
    books = first_books(rows, parts, entries) if first else np.zeros((parts, 0, 0), np.int64)
    for _ in range(rounds if first else 0):
        books = refined_books(rows, books)
    return coded(rows, books).withColumnsRenamed({"id": key, "label": label}), books


def with_label_error(codes: DataFrame, label: str = "label", error: str = "error") -> DataFrame:
    """``codes`` with ``label_error``, the error summed over all rows of the same label; NULL labels are one group."""
    totals = codes.groupBy(F.col(label).alias("of_label")).agg(F.sum(error).alias("label_error"))
    return codes.join(totals, F.col(label).eqNullSafe(F.col("of_label"))).drop("of_label")
