import datetime as dt

from pyspark.sql import functions as F

from hirewise.functions.legacy_dates import legacy_quarter, legacy_year
from hirewise.plans import reports

CASES = [
    # text, year, quarter
    ("2021-01-15T10:30:00Z", 2021, 1),
    ("2021-02-30", 2021, 1),  # day 30 rolls into March; the quarter still reads "02"
    ("2021-12-31T23:00:00-05:00", 2022, 4),
    ("2021-12-31 23:00", 2021, 4),
    ("2021-06-01T10:30z", 2021, 2),
    ("2459215.5", 2021, 5),  # Julian day of 2021-01-01; characters 6-7 are "15"
    ("2021/03/03", None, 1),
    ("2021-1-5", None, 1),
    ("2021-13-01", None, 5),
    (None, None, 1),
]


def test_legacy_reading(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "t string")
    got = df.select("t", legacy_year(F.col("t")).alias("y"), legacy_quarter(F.col("t")).alias("q")).collect()
    for (text, year, quarter), row in zip(CASES, got):
        assert row.y == year, text
        if year is not None:
            assert row.q == quarter, text


def test_now_is_the_current_year(spark):
    row = spark.createDataFrame([("now",)], "t string").select(legacy_year(F.col("t"))).first()
    assert row[0] == dt.datetime.now(dt.timezone.utc).year


def test_pairs_with_only_out_of_range_quarters_show_zeros(spark):
    hires = spark.createDataFrame(
        [(1, "a", "2459215.5", 1, 1), (2, "b", "2021-02-30", 1, 2)],
        "id bigint, name string, datetime string, department_id bigint, job_id bigint",
    )
    d = spark.createDataFrame([(1, "Eng")], "id bigint, department string")
    j = spark.createDataFrame([(1, "Dev"), (2, "Ops")], "id bigint, job string")
    got = [tuple(r) for r in reports.hires_by_quarter_legacy_dates(hires, d, j).collect()]
    assert got == [("Eng", "Dev", 0, 0, 0, 0), ("Eng", "Ops", 1, 0, 0, 0)]
