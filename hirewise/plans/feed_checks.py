"""Checks of the incoming landing feed against the upload rules and the store.

They read the feed as tables (``landing_files``, ``landing_lines``) and the
store tables; nothing is written except where a quarantine table is asked for.
Each check joins by key: the files table is one row per file, and of the stored
hires only those that the feed names are kept before any aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewise.functions.integers import is_strict_bigint, strict_bigint
from hirewise.functions.lines import field
from hirewise.session import ensure_checkpoint_dir
from hirewise.sources.landing import feed_lines, target_table
from hirewise.sources.tables import TABLES, stored_keys


def _min_fields(table_col="table"):
    return F.when(F.col(table_col) == "hired_employees", F.lit(5)).otherwise(F.lit(2))


def bad_line_reasons(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of routed files that the upload rules cannot take, with the first reason.

    Reasons in order: bad_utf8, blank, short (under 2 fields, 5 for hires),
    bad_id (field 1 not an integer), bad_reference (hires: field 4 or 5 not an
    integer). A header line shows as bad_id.
    """
    fl = feed_lines(files, lines)
    n = F.size("fields")
    hires = F.col("table") == "hired_employees"
    reason = (
        F.when(~F.col("valid_utf8"), F.lit("bad_utf8"))
        .when(F.length("raw") == 0, F.lit("blank"))
        .when(n < _min_fields(), F.lit("short"))
        .when(~is_strict_bigint(field("fields", 1)), F.lit("bad_id"))
        .when(
            hires & ~(is_strict_bigint(field("fields", 4)) & is_strict_bigint(field("fields", 5))),
            F.lit("bad_reference"),
        )
    )
    return fl.withColumn("reason", reason).where(F.col("reason").isNotNull())


def upload_duplicate_hires(hires: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Incoming hire lines repeating a stored hire's name, datetime and both keys.

    Of the stored hires only those with an incoming content are reduced to one
    row per content (smallest id and count), so a large store is not shuffled
    for a small feed. NULL stored values match nothing.
    """
    ensure_checkpoint_dir(hires.sparkSession)
    fl = feed_lines(files, lines).where(
        (F.col("table") == "hired_employees")
        & F.col("valid_utf8")
        & (F.size("fields") >= 5)
        & is_strict_bigint(field("fields", 4))
        & is_strict_bigint(field("fields", 5))
    )
    incoming = fl.select(
        "file_id",
        "line_no",
        field("fields", 2).alias("name"),
        field("fields", 3).alias("datetime"),
        strict_bigint(field("fields", 4)).alias("department_id"),
        strict_bigint(field("fields", 5)).alias("job_id"),
    ).checkpoint()
    keys = ["name", "datetime", "department_id", "job_id"]
    stored = hires.join(incoming.select(*keys), keys, "left_semi").groupBy(*keys).agg(
        F.min("id").alias("stored_id"), F.count("*").alias("matches")
    )
    return incoming.join(stored, keys, "inner").select("file_id", "line_no", "stored_id", "matches")


def incoming_ids_already_stored(
    spark: SparkSession, store_dir: str, files: DataFrame, lines: DataFrame
) -> DataFrame:
    """Hire lines whose first field is an integer id already in the store."""
    ensure_checkpoint_dir(spark)
    fl = feed_lines(files, lines).where(F.col("table") == "hired_employees")
    head = F.substring_index(F.col("content").cast("string"), ",", 1)
    head = F.regexp_replace(head, "^\\x{FEFF}", "")
    incoming = fl.select("file_id", "line_no", strict_bigint(head).alias("id")).where(
        F.col("id").isNotNull()
    ).checkpoint()
    stored = stored_keys(spark, store_dir, "hired_employees", incoming.select("id"))
    return incoming.join(stored, "id", "left_semi").select("file_id", "line_no", "id")


def dimension_batch(files: DataFrame, lines: DataFrame, table: str) -> DataFrame:
    """Valid dimension lines of one table: id = field 1 (integer), name = field 2."""
    spec = TABLES[table]
    name_col = spec.columns[1]
    fl = feed_lines(files, lines).where(
        (F.col("table") == table)
        & F.col("valid_utf8")
        & (F.size("fields") >= 2)
        & is_strict_bigint(field("fields", 1))
    )
    return fl.select(
        "file_id",
        "line_no",
        "arrived_at",
        strict_bigint(field("fields", 1)).alias("id"),
        field("fields", 2).alias(name_col),
    )


def hire_batch(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Valid hire lines: at least 5 fields with integer fields 4 and 5."""
    fl = feed_lines(files, lines).where(
        (F.col("table") == "hired_employees")
        & F.col("valid_utf8")
        & (F.size("fields") >= 5)
        & is_strict_bigint(field("fields", 4))
        & is_strict_bigint(field("fields", 5))
    )
    return fl.select(
        "file_id",
        "line_no",
        "arrived_at",
        strict_bigint(field("fields", 1)).alias("id"),
        field("fields", 2).alias("name"),
        field("fields", 3).alias("datetime"),
        strict_bigint(field("fields", 4)).alias("department_id"),
        strict_bigint(field("fields", 5)).alias("job_id"),
    )


def ignored_dimension_updates(
    departments: DataFrame, jobs: DataFrame, files: DataFrame, lines: DataFrame
) -> DataFrame:
    """Incoming dimension rows whose id is stored under a different name.

    Insert-if-absent keeps the stored row, so these updates are ignored. A
    NULL stored name differs from any text.
    """
    parts = []
    for table, stored in (("departments", departments), ("jobs", jobs)):
        name_col = TABLES[table].columns[1]
        b = dimension_batch(files, lines, table)
        s = stored.select("id", F.col(name_col).alias("stored_name"))
        parts.append(
            b.join(s, "id", "inner")
            .where(~F.col("stored_name").eqNullSafe(F.col(name_col)))
            .select(
                F.lit(table).alias("dimension"),
                "file_id",
                "line_no",
                "id",
                "stored_name",
                F.col(name_col).alias("incoming_name"),
            )
        )
    return parts[0].unionByName(parts[1])


def duplicate_landing_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Non-empty files whose bytes equal an earlier file's with the same name.

    A file's bytes are its lines in order, each followed by a line feed. Each
    file is reduced to a fingerprint in one aggregate: line count, byte count
    and two 64-bit XOR-combined hashes of (line number, content), which fixes
    both the lines and their order. Files then group by name and fingerprint,
    and the earliest by (arrived_at, file_id) is the first copy.
    """
    fp = lines.groupBy("file_id").agg(
        F.count("*").alias("n_lines"),
        F.sum(F.length("content")).alias("n_bytes"),
        F.bit_xor(F.xxhash64("line_no", "content")).alias("h1"),
        F.bit_xor(F.xxhash64("content", "line_no", F.lit("fp"))).alias("h2"),
    )
    f = files.select("file_id", "file_name", "arrived_at").join(fp, "file_id", "inner")
    key = ["file_name", "n_lines", "n_bytes", "h1", "h2"]
    first = f.groupBy(*key).agg(
        F.min_by("file_id", F.struct("arrived_at", "file_id")).alias("first_file_id"),
        F.count("*").alias("copies"),
    ).where(F.col("copies") > 1)
    return (
        f.join(first, key, "inner")
        .where(F.col("file_id") != F.col("first_file_id"))
        .select("file_id", "first_file_id")
    )


def landing_drop_summary(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per drop: files, files routed to a table, zero-byte files, lines and arrival window.

    Lines are counted per file first (one row per file), then rolled up per
    drop, so a file holding a large share of the lines is reduced in parallel.
    """
    per_file = lines.groupBy("file_id").agg(F.count("*").alias("n_lines"))
    f = files.join(per_file, "file_id", "left")
    return f.groupBy("drop_id", "drop_name").agg(
        F.count("*").alias("files"),
        F.count_if(target_table("file_name").isNotNull()).alias("routed_files"),
        F.count_if(F.col("n_lines").isNull()).alias("empty_files"),
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )
