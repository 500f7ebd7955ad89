import os

import pytest
from pyspark.sql import functions as F

from hirewise.operators import store
from hirewise.operators.numbering import with_row_number
from tests.landing_helpers import make_store, rows

HIRE = "id bigint, name string, datetime string, department_id bigint, job_id bigint"


def test_append_strict_rejects_and_writes_nothing(spark, scratch):
    st = make_store(spark, scratch, hires=[(1, "A", "2021-01-01", 1, 1)])
    for bad in ([(1, "B", "x", 1, 1)], [(2, "B", "x", 1, 1), (2, "C", "x", 1, 1)], [(None, "B", "x", 1, 1)]):
        with pytest.raises(store.AppendRejected):
            store.append_strict(spark, st, "hired_employees", spark.createDataFrame(bad, HIRE))
    assert rows(spark, st, "hired_employees") == [(1, "A", "2021-01-01", 1, 1)]
    store.append_strict(spark, st, "hired_employees", spark.createDataFrame([(2, "B", "x", None, 1)], HIRE))
    assert len(rows(spark, st, "hired_employees")) == 2


def test_insert_if_absent_first_row_wins_and_is_idempotent(spark, scratch):
    st = make_store(spark, scratch, departments=[(1, "Stored")])
    batch = spark.createDataFrame(
        [(1, "New", 1), (2, "First", 2), (2, "Second", 3), (3, "Only", 4)],
        "id bigint, department string, pos int",
    )
    store.insert_if_absent(spark, st, "departments", batch, ["pos"])
    expected = [(1, "Stored"), (2, "First"), (3, "Only")]
    assert rows(spark, st, "departments") == expected
    store.insert_if_absent(spark, st, "departments", batch, ["pos"])
    assert rows(spark, st, "departments") == expected


def test_generated_ids_are_contiguous_in_order(spark, scratch):
    st = make_store(spark, scratch, hires=[(40, "A", "d", 1, 1), (7, "B", "d", 1, 1)])
    batch = spark.createDataFrame(
        [(9, "x", "d", 1, 1, 2), (9, "y", "d", 1, 1, 1), (None, "z", "d", 1, 1, 3)], HIRE + ", pos int"
    )
    out = store.append_generated_ids(spark, st, batch, ["pos"])
    assert sorted((r.pos, r.id) for r in out.collect()) == [(1, 41), (2, 42), (3, 43)]
    assert [r[0] for r in rows(spark, st, "hired_employees")] == [7, 40, 41, 42, 43]


def test_row_numbers_span_partitions(spark):
    df = spark.range(0, 5000, 1, 13).withColumn("k", (F.col("id") * 7919) % 5000)
    got = with_row_number(df, ["k"], "n").select("k", "n").collect()
    assert sorted((r.k + 1) == r.n for r in got) == [True] * 5000


def test_declare_tables_creates_only_missing(spark, scratch):
    from hirewise.sources.tables import table_path

    spark.createDataFrame([(5, "Kept")], "id bigint, job string").write.parquet(table_path(scratch, "jobs"))
    cols = store.declare_tables(spark, scratch).collect()
    assert len(cols) == 9
    assert [(r.column_name, r.data_type, r.is_key) for r in cols if r.table_name == "hired_employees"] == [
        ("id", "bigint", True), ("name", "string", False), ("datetime", "string", False),
        ("department_id", "bigint", False), ("job_id", "bigint", False),
    ]
    assert rows(spark, scratch, "jobs") == [(5, "Kept")]
    assert rows(spark, scratch, "departments") == []


def test_preview_and_lookup(spark):
    df = spark.createDataFrame([(i, str(i), "d", 1, 1) for i in (9, 3, 7, 1, 5, 2)], HIRE)
    assert [r.id for r in store.table_preview(df, 3).collect()] == [1, 2, 3]
    assert sorted(r.id for r in store.lookup_by_id(spark, df, [3, 3, 4, 9]).collect()) == [3, 9]


def test_declaring_over_a_table_with_other_columns_fails(spark, scratch):
    spark.createDataFrame([(1, 2.0)], "code bigint, price double").write.parquet(os.path.join(scratch, "jobs.parquet"))
    with pytest.raises(ValueError, match="other columns"):
        store.declare_tables(spark, scratch)


def test_lookup_of_scattered_ids_skips_row_groups_within_their_range(spark, scratch):
    from hirewise.operators.store import lookup_by_id
    from hirewise.sources.tables import append_rows, read_table

    rows = spark.range(0, 600_000, 2, 1).selectExpr("id", "'x' AS name", "'' AS datetime", "1L AS department_id", "1L AS job_id")
    append_rows(rows, scratch, "hired_employees")

    def look_up(ids):
        found = lookup_by_id(spark, read_table(spark, scratch, "hired_employees"), ids)
        got = sorted(r["id"] for r in found.collect())
        return got, found._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()

    assert look_up([101, 400_001, 101]) == ([], 0)
    got, scanned = look_up([100, 100, 400_001, 900_000])
    assert got == [100] and scanned > 0
    assert lookup_by_id(spark, read_table(spark, scratch, "hired_employees"), list(range(0, 3_000, 3))).count() == 500
