"""Stores written as CSV files and loaded back; all rows are made up for the tests."""

import csv
import glob
import os

import pytest

from hirewise.plans.handover import hand_over, write_csv_store
from tests.landing_helpers import make_store, rows

TEXTS = [
    None, "", " ", "plain", "Doe, Jane", 'say "hi"', '"', '""', '",', ",", "\\", 'back\\"slash', "two\nlines", "\n", "\r", "a\r\nb",
    "\r\n", 'x\r\n"y"\r\n', "cr\r", " both ends ", "É", "É", "日本", "﻿mark", "a b", "\x00", "long, " * 5_000, "'",
]


def test_every_character_survives(spark, scratch):
    hires = [(i, t, TEXTS[-i], None if i % 3 else i, i) for i, t in enumerate(TEXTS)]
    hires += [(1 << 40, "twin", "2021", 1, 1), (-5, "twin", "2021", 1, 1)]
    names = list(enumerate(TEXTS))
    st = make_store(spark, os.path.join(scratch, "store"), departments=names, jobs=names[:3], hires=hires)
    got = sorted(tuple(r) for r in hand_over(spark, st, os.path.join(scratch, "one")).collect())
    assert got == sorted((i, n or "", d or "", dep, job) for i, n, d, dep, job in hires)
    received = os.path.join(scratch, "one", "store")
    assert rows(spark, received, "departments") == [(i, t or "") for i, t in names]
    assert sorted(tuple(r) for r in hand_over(spark, received, os.path.join(scratch, "two")).collect()) == got

    # Another reader of CSV files sees the same texts.
    found = []
    for path in glob.glob(os.path.join(scratch, "one", "csv", "*", "departments.csv")):
        with open(path, encoding="utf-8", newline="") as f:
            found += [(int(i), t) for i, t in csv.reader(f)]
    assert sorted(found) == [(i, t or "") for i, t in names]


def test_a_used_folder_is_left_alone(spark, scratch):
    st = make_store(spark, os.path.join(scratch, "store"))
    with pytest.raises(FileExistsError):
        write_csv_store(spark, st, scratch)
    assert hand_over(spark, st, os.path.join(scratch, "empty")).isEmpty()
