"""Vector codes against measuring every part with every codebook entry, on vectors made up for the tests."""

import math

import numpy as np
import pytest

from hirewise.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, code string, vector int"


def plain_codes(rows, parts, entries, rounds):
    """Rows of (key, label, code, error) and the codebooks, measuring everything."""
    rows = sorted(rows, key=lambda r: (r[0], r[1]))
    cut = np.floor(256 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(int).reshape(len(rows), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        apart = ((cut[:, :, None] - books[None]) ** 2).sum(axis=3)
        nearest = apart.argmin(axis=2)
        for p in range(parts) if turn < rounds else ():
            for e in set(nearest[:, p].tolist()):
                own = cut[nearest[:, p] == e, p]
                books[p, e] = own.sum(axis=0) // len(own)
    codes = [(r[0], r[2], bytes(n.tolist()).hex(), int(d.min(axis=1).sum())) for r, n, d in zip(rows, nearest, apart, strict=True)]
    return codes, books


def table(spark, rows):
    return spark.createDataFrame([(k, v, x, "a", "b", 3) for k, v, x in rows], SCHEMA)


@pytest.mark.parametrize("n, width, spread", [(400, 8, 0.2), (300, 4, 30.0), (5, 8, 0.2)])
def test_codes_equal_full_measuring(spark, n, width, spread):
    rng = np.random.default_rng(n)
    rows = [(i // 2 * 2, (rng.normal(size=width) * spread).tolist(), [None, 1, 2][i % 3]) for i in range(n)]
    rows += [(1_000 + i, rows[0][1], 2) for i in range(40)]  # ties
    bad = [(1, None, 1), (2, [], 1), (3, [math.nan] * width, 1), (4, [math.inf] + [0.0] * (width - 1), 1)]
    bad += [(5, [None] * width, 1), (6_000, [0.5] * width * 2, 1), (7, [0.5], 1)]
    codes, books = vector_codes.compress_vectors(table(spark, rows + bad), parts=2, entries=16)
    expected, expected_books = plain_codes(rows, 2, 16, 2)
    assert (books == expected_books).all()
    order = lambda r: (r[0], r[1] or 0, *r[2:])
    assert sorted(map(tuple, codes.collect()), key=order) == sorted(expected, key=order)
    by_label = {}
    for _, label, _, error in expected:
        by_label[label] = by_label.get(label, 0) + error
    summed = vector_codes.with_label_error(codes).collect()
    assert len(summed) == len(rows) and all(r["label_error"] == by_label[r["label"]] for r in summed)


def test_memo_is_exact_when_it_fills_up():
    rng = np.random.default_rng(2)
    book = rng.integers(-90, 90, (64, 4))
    memo = vector_codes.CellMemo(book, cell_bits=4, most_cells=300)
    for _ in range(6):
        parts = rng.integers(-120, 120, (250, 4))
        apart = ((parts[:, None] - book) ** 2).sum(axis=2)
        entry, distance = memo.nearest(parts)
        assert (entry == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()
        assert len(memo.hashes) <= 300


def test_no_vectors(spark):
    codes, books = vector_codes.compress_vectors(table(spark, [(1, None, 1)]))
    assert codes.collect() == [] and books.size == 0
