from hirewise.operators import quality
from tests.fixture import frames


def test_profile(spark):
    h, _, _ = frames(spark)
    got = {r.column_name: (r.data_type, r.null_count, r.empty_count) for r in quality.column_profile(h, "hired_employees").collect()}
    assert got == {
        "id": ("bigint", 0, 0),
        "name": ("string", 1, 1),
        "datetime": ("string", 0, 1),
        "department_id": ("bigint", 1, 0),
        "job_id": ("bigint", 1, 0),
    }


def test_nulls_and_empties(spark):
    h, _, _ = frames(spark)
    assert sorted(r.id for r in quality.rows_with_nulls(h).collect()) == [5, 9, 12]
    assert sorted(r.id for r in quality.rows_with_empties(h).collect()) == [5, 12]


def test_impute_is_idempotent(spark):
    h, _, _ = frames(spark)
    once = quality.impute_hires(h)
    twice = quality.impute_hires(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    rows = {r.id: r for r in once.collect()}
    assert rows[5].name == "Unknown" and rows[5].job_id == 0
    assert rows[9].department_id == 0
    assert rows[12].name == "Unknown" and rows[12].datetime == "2020-12-31"
    assert rows[15].datetime == "2021/03/03"


def test_empty_to_null_is_idempotent(spark):
    df = spark.createDataFrame([(1, "", " "), (2, None, "x")], "id bigint, a string, b string")
    once = quality.empty_to_null(df)
    assert sorted(once.collect()) == sorted(quality.empty_to_null(once).collect())
    assert once.where("id = 1").first().a is None and once.where("id = 1").first().b == " "


def test_duplicate_content_treats_null_as_equal(spark):
    df = spark.createDataFrame(
        [(1, None, "d", 1, None), (2, None, "d", 1, None), (3, "A", "d", 1, 1), (4, "a", "d", 1, 1), (5, None, "d", 1, None)],
        "id bigint, name string, datetime string, department_id bigint, job_id bigint",
    )
    got = sorted(tuple(r) for r in quality.duplicate_hire_content(df).collect())
    assert got == [(1, 1, 3), (2, 1, 3), (5, 1, 3)]


def test_orphans_and_unparseable(spark):
    h, d, j = frames(spark)
    got = sorted(tuple(r) for r in quality.orphan_references(h, d, j).collect())
    assert got == [(10, 99, 2, True, False), (14, 6, 77, False, True)]
    assert [tuple(r) for r in quality.unparseable_hire_times(h).collect()] == [(15, "2021/03/03")]


def test_key_violations_and_shared_names(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, "a"), (3, None)], "id bigint, job string")
    got = sorted(quality.key_violations(df, "jobs").collect(), key=lambda r: (r.id is not None, r.id))
    assert [(r.id, r.copies) for r in got] == [(None, 1), (1, 2)]
    names = quality.shared_dimension_names(df, "jobs", "job").collect()
    assert [(r.name, r.id_count, r.ids) for r in names] == [("a", 2, [1, 2])]


def test_distinct_estimates_are_close(spark):
    df = spark.range(0, 20000).selectExpr("id", "cast(id % 5000 as string) as s")
    got = {r.column_name: r.distinct_estimate for r in quality.column_distinct_estimates(df).collect()}
    assert abs(got["id"] - 20000) / 20000 < 0.05
    assert abs(got["s"] - 5000) / 5000 < 0.05
