"""Repairs of hires and dimensions, over rows made up for the tests."""

import os

from hirewise.plans.dimensions import infer_departments, merge_dimension_copies
from tests.landing_helpers import make_store, rows


def test_departments_are_inferred_from_jobs_with_only_one(spark):
    hires = [(1, 5, 1), (2, 5, 1), (3, None, 1), (4, 5, 2), (5, 6, 2), (6, None, 2), (7, None, None), (8, None, 3), (9, 7, None)]
    found = infer_departments(spark.createDataFrame(hires, "id bigint, department_id bigint, job_id bigint"))
    assert sorted(map(tuple, found.collect())) == [(3, 1, 5, 2), (6, 2, None, 0), (7, None, None, 0), (8, 3, None, 0)]


def test_copies_of_dimension_rows_are_merged_in_any_spelling(spark, scratch):
    departments = [(9, "Sales"), (2, " SALES　"), (3, "Ｓａｌｅｓ"), (4, "Sâles"), (5, None), (6, ""), (7, " "), (8, None), (10, "Maß"), (11, "MASS")]
    jobs = [(1, "Sales"), (2, "Head  of\tOps"), (3, "head of ops")]
    hires = [(1, "A", None, 9, 3), (2, "B", None, 3, 2), (3, "C", None, None, 77), (4, "D", None, 11, None), (5, "E", None, 8, 1)]
    st, target = make_store(spark, os.path.join(scratch, "store"), departments, jobs, hires), os.path.join(scratch, "merged")
    merged = merge_dimension_copies(spark, st, target)
    assert sorted(map(tuple, merged.collect())) == [(1, 2, 2), (2, 2, 2), (3, None, 77), (4, 10, None), (5, 8, 1)]
    assert [r[0] for r in rows(spark, target, "departments")] == [2, 4, 5, 6, 7, 8, 10]
    assert rows(spark, target, "jobs") == [(1, "Sales"), (2, "Head  of\tOps")]
    ids = spark.read.parquet(os.path.join(target, "merged_ids.parquet")).collect()
    assert {tuple(r) for r in ids} == {("departments", 9, 2), ("departments", 3, 2), ("departments", 11, 10), ("jobs", 3, 2)}
