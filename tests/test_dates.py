from pyspark.sql import functions as F

from hirewise.functions.dates import hire_time_shape, hire_timestamp, text_quarter, utc_year

CASES = [
    # text, valid, utc year
    ("2021-01-15T10:30:00Z", True, 2021),
    ("2021-01-15", True, 2021),
    ("2021-01-15 10:30", True, 2021),
    ("2021-01-15T10:30", True, 2021),
    ("2021-03-31T23:59:59.123456789+14:00", True, 2021),
    ("2022-01-01T01:00:00+05:00", True, 2021),
    ("2021-12-31T23:00:00-05:00", True, 2022),
    ("2021-01-15T10:30:00.123+00:00", True, 2021),
    ("2021-02-30", False, None),
    ("2021-13-01", False, None),
    ("2021-01-15T24:00:00Z", False, None),
    ("2021-03", False, None),
    ("2021-1-5", False, None),
    ("2021/03/03", False, None),
    (" 2021-01-15", False, None),
    ("2021-01-15t10:30:00z", False, None),
    ("now", False, None),
    ("2459300.5", False, None),
    ("", False, None),
    (None, False, None),
]


def test_hire_timestamp_validity_and_utc_year(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(c[0],) for c in CASES], "t string")
        rows = df.select("t", utc_year(hire_timestamp("t")).alias("y")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = {r.t: r.y for r in rows}
    for text, valid, year in CASES:
        assert (got[text] is not None) == valid, text
        assert got[text] == year, text


def test_quarter_comes_from_the_written_month(spark):
    df = spark.createDataFrame([("2022-01-01T01:00:00+05:00",), ("2021-04-01",), ("2021-12-31",)], "t string")
    assert [r[0] for r in df.select(text_quarter("t")).collect()] == [1, 2, 4]


def test_shapes(spark):
    texts = ["2021-01-15T10:30:00Z", "2021-01-15T10:30:00+09:30", "2021-01-15 10:30", "2021-01-15", "x", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(hire_time_shape(F.col("t"))).collect()]
    assert got == ["utc", "offset", "local", "date", "invalid", "empty", "null"]
