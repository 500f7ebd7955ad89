"""Loads stopped part-way and run again give the same store as one uninterrupted run."""

import os

import pytest
from pyspark.sql import functions as F

import hirewise.plans.load_log as load_log
from hirewise.plans.folder import folder_load
from hirewise.sources.tables import TABLES, read_table, table_path
from tests.landing_helpers import make_landing, make_store, rows
from tests.test_loaders import FILES


class Stop(Exception):
    pass


def _append_staged_hires_then_stop(spark, stage, store_dir, log_dir):
    """A commit that dies after appending the hires, before other tables and statuses."""
    load_log.mark(spark, stage, load_log.APPENDING)
    spec = TABLES["hired_employees"]
    staged = spark.read.parquet(os.path.join(stage, "hired_employees")).select(*spec.columns)
    stored = read_table(spark, store_dir, "hired_employees").select("id")
    staged.join(stored, "id", "left_anti").select(
        *[F.col(f.name).cast(f.dataType) for f in spec.schema.fields]
    ).write.mode("append").parquet(table_path(store_dir, "hired_employees"))
    raise Stop()


@pytest.mark.parametrize("loader", [folder_load])
def test_restart_after_a_stop_in_the_commit(spark, scratch, monkeypatch, loader):
    root = os.path.join(scratch, "landing")
    manifest = make_landing(spark, root, FILES)
    stored = [(100, "S", "2021-01-01", 1, 1)]
    clean = make_store(spark, os.path.join(scratch, "clean"), hires=stored)
    expected = sorted(tuple(r) for r in loader(spark, root, manifest, clean, os.path.join(scratch, "l0")).collect())

    st = make_store(spark, os.path.join(scratch, "store"), hires=stored)
    log = os.path.join(scratch, "log")
    monkeypatch.setattr(load_log, "commit", _append_staged_hires_then_stop)
    with pytest.raises(Stop):
        loader(spark, root, manifest, st, log)
    monkeypatch.undo()

    status = sorted(tuple(r) for r in loader(spark, root, manifest, st, log).collect())
    assert status == expected
    for t in TABLES:
        assert rows(spark, st, t) == rows(spark, clean, t)
    loader(spark, root, manifest, st, log)
    assert rows(spark, st, "hired_employees") == rows(spark, clean, "hired_employees")


@pytest.mark.parametrize("loader", [folder_load])
def test_files_are_judged_again_after_another_writer_took_their_ids(spark, scratch, monkeypatch, loader):
    root = os.path.join(scratch, "landing")
    manifest = make_landing(spark, root, FILES)
    taken = [(50, "T", "2021-01-01", 1, 1), (101, "T", "2021-01-01", 1, 1)]
    st = make_store(spark, os.path.join(scratch, "store"), hires=[(100, "S", "2021-01-01", 1, 1)], jobs=[(3, "J")])
    log = os.path.join(scratch, "log")
    real = load_log.commit

    def another_writer_first(spark, stage, store_dir, log_dir):
        spec = TABLES["hired_employees"]
        spark.createDataFrame(taken, spec.schema).write.mode("append").parquet(table_path(store_dir, spec.name))
        real(spark, stage, store_dir, log_dir)

    monkeypatch.setattr(load_log, "commit", another_writer_first)
    with pytest.raises(load_log.KeyViolation):
        loader(spark, root, manifest, st, log)
    monkeypatch.undo()
    clashes = {tuple(r) for r in load_log.clashing_ids(spark, log).collect()}
    assert clashes == {("hired_employees", 50 if loader is folder_load else 101)}
    assert rows(spark, st, "jobs") == [(3, "J")]

    clean = make_store(
        spark, os.path.join(scratch, "clean"), hires=[(100, "S", "2021-01-01", 1, 1), *taken], jobs=[(3, "J")]
    )
    expected = loader(spark, root, manifest, clean, os.path.join(scratch, "l0"))
    got = loader(spark, root, manifest, st, log)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    for t in TABLES:
        assert rows(spark, st, t) == rows(spark, clean, t)


def test_staged_files_are_stored_by_the_next_load(spark, scratch):
    root = os.path.join(scratch, "landing")
    manifest = make_landing(spark, root, FILES)
    st, log = make_store(spark, os.path.join(scratch, "store")), os.path.join(scratch, "log")
    assert folder_load(spark, root, manifest, st, log, stage_only=True).isEmpty()
    assert rows(spark, st, "jobs") == []
    folder_load(spark, root, manifest, st, log)
    assert (1, "A") in rows(spark, st, "jobs")
