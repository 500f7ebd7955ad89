"""Keyed store operations on Parquet tables.

Plain Parquet has no primary key or MERGE, so keys are enforced by the write
operators themselves: conflicts are found with joins and aggregates before
anything is written, and a batch is appended in one write job. The store is
meant for one writer at a time.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewise.operators.numbering import with_row_number
from hirewise.operators.quality import key_violations
from hirewise.session import ensure_checkpoint_dir
from hirewise.sources.tables import TABLES, append_rows, read_table, stored_keys, table_path


class AppendRejected(Exception):
    """A strict append found NULL, repeated or already stored ids; nothing was written."""

    def __init__(self, table: str, offending: DataFrame, sample: list):
        self.table = table
        self.offending = offending
        self.sample = sample
        super().__init__(f"append to {table} rejected; offending ids include {sample}")


class KeyViolation(Exception):
    """The store holds NULL or repeated keys."""


def declare_tables(spark: SparkSession, store_dir: str) -> DataFrame:
    """Create any missing store table with its fixed schema; existing tables are untouched.

    Returns one row per declared column: table_name, position, column_name,
    data_type and is_key, as stored. A stored table with other columns is an error.
    """
    rows = []
    for spec in TABLES.values():
        path = table_path(store_dir, spec.name)
        if not _exists(spark, path):
            spark.createDataFrame([], spec.schema).write.mode("errorifexists").parquet(path)
        actual = spark.read.parquet(path).schema
        if [(f.name, f.dataType) for f in actual] != [(f.name, f.dataType) for f in spec.schema]:
            raise ValueError(f"{path} has other columns than declared: {actual.simpleString()}")
        for i, f in enumerate(actual.fields, start=1):
            rows.append((spec.name, i, f.name, f.dataType.simpleString(), f.name == spec.key))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, is_key boolean"
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def table_preview(df: DataFrame, n: int = 5, key: str = "id") -> DataFrame:
    """The n rows with the smallest keys, ordered by key (a top-k, not a full sort)."""
    return df.orderBy(key).limit(n)


def lookup_by_keys(df: DataFrame, keys: DataFrame, key: str = "id", few: int = 100) -> DataFrame:
    """Stored rows whose key is among ``keys``; repeated keys give one row, misses none.

    Up to ``few`` keys are looked for one by one, so that Parquet skips every row
    group whose range or Bloom filter excludes them all. Of more keys, only the
    range is scanned.
    """
    wanted = keys.select(F.col(keys.columns[0]).alias(key)).where(F.col(key).isNotNull())
    first = [r[0] for r in wanted.distinct().limit(few + 1).collect()]
    if len(first) <= few:
        # Parquet gets a long IN list as a range only, but equalities one by one.
        return df.where(reduce(or_, [F.col(key) == k for k in first], F.lit(False)))
    low, high = wanted.agg(F.min(key), F.max(key)).first()
    return df.where(F.col(key).between(low, high)).join(wanted, key, "left_semi")


def lookup_by_id(spark: SparkSession, df: DataFrame, ids: list[int], key: str = "id") -> DataFrame:
    """Stored rows for a list of requested ids."""
    keys = spark.createDataFrame([(int(i),) for i in ids], f"{key} bigint")
    return lookup_by_keys(df, keys, key)


def append_strict(spark: SparkSession, store_dir: str, table: str, batch: DataFrame) -> int:
    """Append a batch keeping its ids; reject it whole if any id is NULL, repeated or stored.

    On rejection raises :class:`AppendRejected` carrying the offending ids and
    writes nothing. Returns the number of rows appended.
    """
    ensure_checkpoint_dir(spark)
    spec = TABLES[table]
    batch = batch.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields])
    # Materialised first, so that the rows checked are the rows written.
    batch = batch.checkpoint(eager=True)
    repeated = (
        batch.groupBy(spec.key)
        .agg(F.count("*").alias("n"))
        .where(F.col(spec.key).isNull() | (F.col("n") > 1))
        .select(spec.key)
    )
    taken = stored_keys(spark, store_dir, table, batch.select(spec.key))
    offending = repeated.unionByName(taken).distinct()
    sample = [r[0] for r in offending.limit(20).collect()]
    if sample:
        raise AppendRejected(table, offending, sample)
    n = batch.count()
    append_rows(batch, store_dir, table)
    return n


def insert_if_absent(
    spark: SparkSession, store_dir: str, table: str, batch: DataFrame, order: list[Column | str]
) -> DataFrame:
    """Insert the first batch row (by ``order``) of each id that is not stored.

    Stored rows always win. The first row per id is picked by an aggregate
    (``min_by`` over the order), which combines map-side, so an id repeated in
    a large share of the batch is still reduced in parallel. Returns the rows
    that were written.
    """
    ensure_checkpoint_dir(spark)
    spec = TABLES[table]
    cols = spec.columns
    key = spec.key
    others = [c for c in cols if c != key]
    rank = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    firsts = (
        batch.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min_by(F.struct(*others), rank).alias("_row"))
        .select(key, *[F.col(f"_row.{c}").alias(c) for c in others])
        .checkpoint(eager=True)
    )
    stored = stored_keys(spark, store_dir, table, firsts.select(key))
    new_rows = firsts.join(stored, key, "left_anti").select(
        *[F.col(f.name).cast(f.dataType) for f in spec.schema.fields]
    )
    new_rows = new_rows.checkpoint(eager=True)
    append_rows(new_rows, store_dir, table)
    return new_rows


def append_generated_ids(
    spark: SparkSession,
    store_dir: str,
    batch: DataFrame,
    order: list[Column | str],
    table: str = "hired_employees",
) -> DataFrame:
    """Append batch rows with fresh ids max(stored id)+1, +2, ... in ``order``.

    The batch's own ids are ignored. Ids are contiguous; the numbering avoids
    a single-task window (see :func:`with_row_number`). Returns the appended
    rows with any extra batch columns (such as file and line) kept.
    """
    ensure_checkpoint_dir(spark)
    spec = TABLES[table]
    stored_max = read_table(spark, store_dir, table).agg(F.max(spec.key)).collect()[0][0] or 0
    numbered = with_row_number(batch.drop(spec.key), order, "_k")
    out = numbered.withColumn(spec.key, F.lit(stored_max) + F.col("_k")).drop("_k")
    extra = [c for c in out.columns if c not in spec.columns]
    out = out.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields], *extra)
    out = out.checkpoint(eager=True)
    append_rows(out.select(*spec.columns), store_dir, table)
    return out


def store_key_violations(spark: SparkSession, store_dir: str) -> DataFrame:
    """NULL or repeated keys in any store table, with the number of rows holding each."""
    parts = [key_violations(read_table(spark, store_dir, t), t, TABLES[t].key) for t in TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assert_store_keys(spark: SparkSession, store_dir: str) -> None:
    """Fail with :class:`KeyViolation` when a store table has NULL or repeated keys."""
    sample = store_key_violations(spark, store_dir).limit(20).collect()
    if sample:
        raise KeyViolation(f"store {store_dir} has key violations: {[tuple(r) for r in sample]}")


def copy_store(spark: SparkSession, source_dir: str, target_dir: str) -> None:
    """Write a copy of the three store tables into a new store folder."""
    for t in TABLES:
        read_table(spark, source_dir, t).write.mode("errorifexists").parquet(
            table_path(target_dir, t)
        )
