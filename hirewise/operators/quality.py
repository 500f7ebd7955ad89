"""Data-quality operators over the store tables.

All of them are single-pass DataFrame plans: profiles are one aggregate per
table with partial aggregation on the executors, checks are filters, and
group-level checks aggregate first and join the (much smaller) result back
rather than holding a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirewise.functions.dates import hire_time_shape, hire_timestamp

HIRE_COLUMNS = ["id", "name", "datetime", "department_id", "job_id"]

# Defaults written into missing hire values.
IMPUTE_DEFAULTS = {
    "name": "Unknown",
    "datetime": "2020-12-31",
    "department_id": 0,
    "job_id": 0,
}


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: type name, NULL count and empty-string count.

    Computed in one aggregate over the table, then unpivoted. A string of
    spaces is not empty; non-string columns have an empty count of 0.
    """
    strings = set(_string_columns(df))
    aggs = []
    for f in df.schema.fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"{f.name}__null"))
        empty = F.count_if(F.col(f.name) == "") if f.name in strings else F.lit(0).cast("bigint")
        aggs.append(empty.alias(f"{f.name}__empty"))
    counts = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"{f.name}__null").alias("null_count"),
            F.col(f"{f.name}__empty").alias("empty_count"),
        )
        for f in df.schema.fields
    ]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def rows_with_nulls(df: DataFrame) -> DataFrame:
    """Rows with a NULL in any column. Empty strings and spaces are not NULL."""
    cond = F.lit(False)
    for c in df.columns:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def rows_with_empties(df: DataFrame) -> DataFrame:
    """Rows whose text columns hold an empty string; spaces and NULL are not empty."""
    cond = F.lit(False)
    for c in _string_columns(df):
        cond = cond | F.coalesce(F.col(c) == "", F.lit(False))
    return df.where(cond)


def empty_to_null(df: DataFrame) -> DataFrame:
    """Empty strings become NULL in every text column; idempotent."""
    strings = set(_string_columns(df))
    return df.select(
        *[
            F.when(F.col(c) != "", F.col(c)).alias(c) if c in strings else F.col(c)
            for c in df.columns
        ]
    )


def impute_hires(hires: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Fill NULL or empty hire values with fixed defaults; idempotent.

    Text values of only spaces, junk hire times and unmatched ids are kept.
    """
    defaults = dict(IMPUTE_DEFAULTS if defaults is None else defaults)
    strings = set(_string_columns(hires))
    cols = []
    for c in hires.columns:
        if c in defaults:
            v = F.lit(defaults[c])
            missing = F.col(c).isNull()
            if c in strings:
                missing = missing | (F.col(c) == "")
            cols.append(F.when(missing, v.cast(hires.schema[c].dataType)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return hires.select(*cols)


def orphan_references(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Hires whose department or job id is set but matches no row.

    The dimensions are reduced to their distinct ids before the joins.
    """
    d = departments.select(F.col("id").alias("department_id")).distinct()
    d = d.withColumn("_d", F.lit(True))
    j = jobs.select(F.col("id").alias("job_id")).distinct().withColumn("_j", F.lit(True))
    out = (
        hires.select("id", "department_id", "job_id")
        .join(d, "department_id", "left")
        .join(j, "job_id", "left")
        .select(
            "id",
            "department_id",
            "job_id",
            (F.col("department_id").isNotNull() & F.col("_d").isNull()).alias("orphan_department"),
            (F.col("job_id").isNotNull() & F.col("_j").isNull()).alias("orphan_job"),
        )
    )
    return out.where(F.col("orphan_department") | F.col("orphan_job"))


def duplicate_hire_content(hires: DataFrame) -> DataFrame:
    """Hires stored more than once under different ids.

    Hires group by equal name, datetime, department_id and job_id (NULL equal
    to NULL, exact string comparison). Groups are aggregated first; only the
    groups with two or more hires are joined back, by null-safe equality. A
    very large group is split across tasks by adaptive skew-join handling
    because the other side holds a single row per group.
    """
    keys = ["name", "datetime", "department_id", "job_id"]
    groups = (
        hires.groupBy(*keys)
        .agg(F.min("id").alias("first_id"), F.count("*").alias("group_size"))
        .where(F.col("group_size") > 1)
    )
    g = groups.select(*[F.col(k).alias(f"g_{k}") for k in keys], "first_id", "group_size")
    cond = None
    for k in keys:
        c = hires[k].eqNullSafe(g[f"g_{k}"])
        cond = c if cond is None else cond & c
    return hires.join(g, cond, "inner").select("id", "first_id", "group_size")


def unparseable_hire_times(hires: DataFrame) -> DataFrame:
    """Hires with a datetime that is present (not NULL, not empty) but not a valid hire time."""
    dt = F.col("datetime")
    return hires.where(dt.isNotNull() & (dt != "") & hire_timestamp(dt).isNull()).select(
        "id", "datetime"
    )


def hire_time_shape_counts(hires: DataFrame) -> DataFrame:
    """Number of hires per hire-time shape: null, empty, utc, offset, local, date, invalid."""
    return hires.groupBy(hire_time_shape("datetime").alias("shape")).agg(
        F.count("*").alias("hires")
    )


def shared_dimension_names(dimension: DataFrame, dimension_name: str, name_column: str) -> DataFrame:
    """Names held by two or more ids in a dimension, with the ids in ascending order.

    Names compare exactly; NULL names are left out. The id list is bounded by
    the dimension table's own size.
    """
    return (
        dimension.where(F.col(name_column).isNotNull())
        .groupBy(F.col(name_column).alias("name"))
        .agg(F.count("*").alias("id_count"), F.array_sort(F.collect_list("id")).alias("ids"))
        .where(F.col("id_count") > 1)
        .select(F.lit(dimension_name).alias("dimension"), "name", "id_count", "ids")
    )


def column_distinct_estimates(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-NULL values per column, in one pass.

    Uses mergeable HyperLogLog sketches (``hll_sketch_agg``): each task builds
    a fixed-size sketch per column and only the sketches are shuffled. With
    2^14 buckets the relative standard error is about 0.8%, so estimates stay
    well inside 5% of the exact count.
    """
    est = df.agg(
        *[F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k)).alias(c) for c in df.columns]
    )
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("distinct_estimate"))
        for c in df.columns
    ]
    return est.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def key_violations(df: DataFrame, table_name: str, key: str = "id") -> DataFrame:
    """Key values that are NULL or held by more than one row, with the row count."""
    return (
        df.groupBy(key)
        .agg(F.count("*").alias("copies"))
        .where(F.col(key).isNull() | (F.col("copies") > 1))
        .select(F.lit(table_name).alias("table_name"), F.col(key).alias("id"), "copies")
    )
