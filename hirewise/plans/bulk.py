"""Upload of landing files of any length: good lines enter the store, bad ones go to quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewise.operators.numbering import with_row_number
from hirewise.plans.feed_checks import bad_line_reasons, dimension_batch, hire_batch
from hirewise.plans.load_log import run_load, staged_rows
from hirewise.session import ensure_checkpoint_dir
from hirewise.sources.landing import target_table
from hirewise.sources.tables import TABLES, read_table, stored_keys

COUNTS_SCHEMA = "file_id bigint, lines bigint, rows_added bigint, already_stored bigint, quarantined bigint"
QUARANTINE_SCHEMA = "file_id bigint, line_no bigint, reason string, content binary"


def plan_bulk_upload(spark: SparkSession, files: DataFrame, lines: DataFrame, store_dir: str):
    """The tables a bulk upload of ``files`` adds to, and the statuses of the files; nothing is written.

    Besides the store tables these are ``quarantine`` and ``counts``.
    """
    bad = bad_line_reasons(files, lines).select("file_id", "line_no", "reason", "content").checkpoint(eager=True)
    new_rows = {"quarantine": bad}
    order = ["arrived_at", "file_id", "line_no"]
    known = []  # lines whose id is stored, or was on an earlier line
    for table in ("departments", "jobs"):
        name = TABLES[table].columns[1]
        batch = dimension_batch(files, lines, table)
        firsts = batch.groupBy("id").agg(
            F.min_by(F.struct("file_id", "line_no", name), F.struct(*order)).alias("first")
        ).checkpoint(eager=True)
        taken = stored_keys(spark, store_dir, table, firsts.select("id"))
        entering = firsts.join(taken, "id", "left_anti").select("id", "first.*")
        new_rows[table] = entering.drop("line_no")
        known.append(batch.join(entering, ["file_id", "line_no"], "left_anti").select("file_id"))
    top = read_table(spark, store_dir, "hired_employees").agg(F.max("id")).first()[0] or 0
    hires = with_row_number(hire_batch(files, lines).where("id IS NOT NULL").drop("id"), order, "place")
    new_rows["hired_employees"] = hires.withColumn("id", F.lit(top) + F.col("place")).select(
        *TABLES["hired_employees"].columns, "file_id"
    )

    counts = files.select("file_id")
    entered = [new_rows[t].select("file_id") for t in TABLES]
    counted = {"lines": lines, "quarantined": bad, "rows_added": reduce(DataFrame.union, entered), "already_stored": reduce(DataFrame.union, known)}
    for name, rows in counted.items():
        counts = counts.join(rows.groupBy("file_id").agg(F.count("*").alias(name)), "file_id", "left")
    counts = counts.fillna(0).checkpoint(eager=True)
    new_rows["counts"] = counts
    status = counts.select(
        "file_id",
        F.when(F.col("quarantined") == 0, "loaded").when(F.col("rows_added") > 0, "partial").otherwise("rejected").alias("status"),
        F.when(F.col("quarantined") > 0, F.format_string("%d lines are in quarantine", "quarantined")).alias("reason"),
        F.lit(None).cast("bigint").alias("line_no"),
        "rows_added",
    )
    return new_rows, lambda _: status


def bulk_upload(spark: SparkSession, files: DataFrame, lines: DataFrame, store_dir: str, log_dir: str) -> DataFrame:
    """Upload the landing feed line by line, in order of arrival; returns the counts per file.

    Lines that the upload rules cannot take go to quarantine with their bytes
    and reason (see :func:`quarantined_lines`); the other lines of the file
    still enter. Department and job rows enter if their id is not taken yet,
    hires always do, with new ids. Only files named as a store table count.
    A restart finishes what a stopped run had staged and repeats no line.
    """
    ensure_checkpoint_dir(spark)
    routed = files.where(target_table("file_name").isNotNull())
    run_load(spark, routed, store_dir, log_dir, lambda pending, _: plan_bulk_upload(spark, pending, lines, store_dir))
    return staged_rows(spark, log_dir, "counts", COUNTS_SCHEMA)


def quarantined_lines(spark: SparkSession, log_dir: str) -> DataFrame:
    """All lines that uploads under ``log_dir`` could not take, with their bytes and reason."""
    return staged_rows(spark, log_dir, "quarantine", QUARANTINE_SCHEMA)
