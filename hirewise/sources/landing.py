"""The landing area: headerless CSV files delivered in drops.

Two views of the same data are supported.

* The landing feed as tables: ``landing_files`` (one row per delivered file,
  with its drop and arrival time) and ``landing_lines`` (one row per line, as
  bytes). :func:`feed_lines` cleans these lines the way the checks read them.
* The landing folder itself: ``<root>/<drop_name>/<file_name>`` files plus the
  ``landing_files`` manifest that maps each path to its file id and arrival.
  :func:`read_folder_lines` reads it with Spark's splittable text source and
  recovers exact per-file line numbers without a per-file window.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from hirewise.functions.lines import as_text, split_fields, strip_bom, strip_trailing_cr
from hirewise.sources.tables import FILE_ROUTES

LANDING_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("drop_id", T.LongType()),
        T.StructField("drop_name", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)
LANDING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def read_landing_feed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The landing feed tables ``landing_files`` and ``landing_lines`` of a folder."""
    files = spark.read.schema(LANDING_FILES_SCHEMA).parquet(
        os.path.join(tables_dir, "landing_files.parquet")
    )
    lines = spark.read.schema(LANDING_LINES_SCHEMA).parquet(
        os.path.join(tables_dir, "landing_lines.parquet")
    )
    return files, lines


def target_table(file_name) -> F.Column:
    """Target store table for an exact landing file name, else NULL."""
    name_col = F.col(file_name) if isinstance(file_name, str) else file_name
    expr = F.lit(None).cast("string")
    for name, table in FILE_ROUTES.items():
        expr = F.when(name_col == F.lit(name), F.lit(table)).otherwise(expr)
    return expr


def route_by_file_name(files: DataFrame) -> DataFrame:
    """Each landing file with the store table its exact name routes to (NULL if none)."""
    return files.select("file_id", target_table("file_name").alias("target_table"))


def feed_lines(files: DataFrame, lines: DataFrame, routed_only: bool = True) -> DataFrame:
    """Lines of the landing feed as the checks read them.

    Adds the file's name, target table, arrival and drop; ``raw`` (a trailing
    CR removed, and a byte-order mark opening line 1 removed), ``valid_utf8``,
    ``text`` and ``fields`` (split at every comma). With ``routed_only`` only
    files whose exact name routes to a store table are kept. The file table is
    one row per file and is joined by key; the lines are never grouped.
    """
    f = files.select(
        "file_id", "file_name", "arrived_at", "drop_id", target_table("file_name").alias("table")
    )
    if routed_only:
        f = f.where(F.col("table").isNotNull())
    raw = strip_bom(strip_trailing_cr("content"), F.col("line_no") == 1)
    out = lines.join(f, "file_id", "inner").withColumn("raw", raw)
    text = as_text("raw")
    return out.withColumn("valid_utf8", F.is_valid_utf8(text)).withColumn("text", text).withColumn(
        "fields", split_fields("text")
    )


def path_below(spark: SparkSession, root: str, path: F.Column, encoded: bool = True) -> F.Column:
    """A file's path relative to ``root``, whichever way the root is written.

    ``root`` may be plain, relative or have a scheme. ``encoded`` says that
    ``path`` is a URL, as in Spark's file metadata. A path outside the root is
    an error, so that no file is lost unnoticed.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    system = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    top = system.makeQualified(folder).toUri().getPath().rstrip("/") + "/"
    plain = F.regexp_replace(path, r"^[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?", "")
    if encoded:
        plain = F.url_decode(F.replace(plain, F.lit("+"), F.lit("%2B")))
    outside = F.raise_error(F.concat(F.lit(f"not below {top}: "), path))
    return F.when(plain.startswith(top), F.substring(plain, len(top) + 1, 1 << 30)).otherwise(outside)


def folder_manifest(files: DataFrame) -> DataFrame:
    """The manifest with each file's path relative to the landing root."""
    folder = F.when(F.col("drop_name") == "", "").otherwise(F.concat("drop_name", F.lit("/")))
    return files.withColumn("rel_path", F.concat(folder, "file_name"))


def list_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """A manifest made from the files below ``root``, zero-byte ones included.

    A file's id is a hash of its path, so it stays the same from run to run.
    The folder's name serves as the drop's id and all files count as arrived at
    once, so drops follow each other by name. Files and folders whose name
    begins with ``_`` or ``.`` are left out, as in all of Spark's readers.
    """
    found = spark.createDataFrame([(f,) for f in scan_folder(spark.read, root).inputFiles()], "path string")
    path = path_below(spark, root, F.col("path"))
    folder = F.regexp_extract(path, r"(?s)^(.*)/[^/]*$", 1)
    names = found.select(folder.alias("drop_name"), F.substring_index(path, "/", -1).alias("file_name"), path.alias("rel_path"))
    names = names.where(~F.col("rel_path").rlike("(^|/)[_.]"))
    return names.select(
        F.xxhash64("drop_name", "file_name").alias("file_id"),
        F.col("drop_name").alias("drop_id"),
        "drop_name",
        "file_name",
        F.lit(0).cast("timestamp").alias("arrived_at"),
    )


def scan_folder(reader: DataFrameReader | DataStreamReader, root: str | list[str], line_sep: str | None = None) -> DataFrame:
    """The text lines below ``root`` with their file's path and the start of their file split."""
    reader = reader.format("text").option("recursiveFileLookup", "true")
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.load(root).select(
        "value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block")
    )


FEW_FOLDERS = 100
SCAN_SCHEMA = "value binary, path string, block bigint, mono bigint"  # of with_scan_order


def scan_files(spark: SparkSession, root: str, manifest: DataFrame, line_sep: str | None = None) -> DataFrame:
    """:func:`scan_folder` for the files of ``manifest``, maybe with others.

    If they lie in few folders, only these are listed and read. A name that Spark
    would take for a pattern, or passes over as hidden, leaves the choice to it.
    """
    folders = [r[0] for r in manifest.select("drop_name").distinct().limit(FEW_FOLDERS + 1).collect()]
    if len(folders) <= FEW_FOLDERS and all(f and not re.search(r"^/|(^|/)[_.]|[{}\[\]*?\\]", f) for f in folders):
        paths = [spark._jvm.org.apache.hadoop.fs.Path(os.path.join(root, f)) for f in folders]
        found = [p.toString() for p in paths if p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)]
        if found:
            return scan_folder(spark.read, found, line_sep)
    return scan_folder(spark.read, root, line_sep)


def with_scan_order(scan: DataFrame) -> DataFrame:
    """The lines of :func:`scan_folder` as bytes, with their order (``mono``), so that a table can keep them."""
    return scan.select(
        F.col("value").cast("binary").alias("value"), "path", "block", F.monotonically_increasing_id().alias("mono")
    )


def read_folder_lines(spark: SparkSession, root: str, manifest: DataFrame, line_sep: str | None = None) -> DataFrame:
    """Every line of every file under the landing root (see :func:`number_lines`)."""
    return number_lines(scan_folder(spark.read, root, line_sep), root, manifest, line_sep)


def number_lines(scan: DataFrame, root: str, manifest: DataFrame, line_sep: str | None = None) -> DataFrame:
    """The lines of :func:`scan_folder` with their file and 1-based line number.

    ``line_sep=None`` ends lines at LF, CR LF or CR; ``line_sep="\\n"`` ends them
    at LF only and removes one trailing CR (so CR LF also ends a line). A final
    line break does not start an extra line, and a byte-order mark opening a
    file is dropped.

    Line numbers: the text source splits large files across tasks. Each row
    gets ``monotonically_increasing_id()`` straight off the scan, which is
    contiguous within a task, so a row's index inside its file split is its id
    minus the split's smallest id. A small table of per-split counts (one row
    per split) gives each split its starting line. No window ever holds a whole
    file.

    Returns file_id, split (the start offset of the file split holding the
    line), line_no, ``raw`` bytes, ``cr`` (whether a trailing CR was removed),
    ``valid_utf8``, ``text`` and the manifest columns. Zero-byte files have no lines.
    """
    scanned = scan if "mono" in scan.columns else with_scan_order(scan)
    scanned = scanned.withColumnRenamed("value", "content")
    # The path comes out of the aggregate a second time, so that what is worked
    # out from it below is worked out per split; from a key it would be per line.
    splits = scanned.groupBy("path", "block").agg(
        F.min("mono").alias("mono0"), F.count("*").alias("n"), F.min("path").alias("file")
    )
    per_path = Window.partitionBy("path").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.select(
        "path", "block", "file", "mono0", F.coalesce(F.sum("n").over(per_path), F.lit(0)).alias("start")
    )
    # Files are matched to the manifest on this small table (one row per
    # split), so the lines themselves are never shuffled by file path.
    m = folder_manifest(manifest)
    offsets = offsets.withColumn("rel_path", path_below(scan.sparkSession, root, F.col("file"))).join(m, "rel_path", "inner")
    out = scanned.join(F.broadcast(offsets), ["path", "block"]).select(
        *[c for c in m.columns if c != "rel_path"],
        "rel_path",
        F.col("block").alias("split"),
        (F.col("start") + F.col("mono") - F.col("mono0") + F.lit(1)).alias("line_no"),
        "content",
    )
    raw = F.col("content")
    if line_sep is not None:
        raw = strip_trailing_cr(raw)
    cut = F.length(raw) < F.length("content")
    raw = strip_bom(raw, F.col("line_no") == 1)
    text = as_text("raw")
    return (
        out.withColumn("raw", raw)
        .withColumn("cr", cut)
        .withColumn("text", text)
        .withColumn("valid_utf8", F.is_valid_utf8(text))
        .drop("content")
    )


def plain_csv_lines(lines: DataFrame) -> DataFrame:
    """The plain CSV view: lines of valid UTF-8 files, split at every comma.

    A file with any invalid line is left out whole: the per-file verdict is an
    aggregate (one row per file) joined back as a semi join.
    """
    bad_files = lines.where(~F.col("valid_utf8")).select("file_id").distinct()
    good = lines.join(bad_files, "file_id", "left_anti")
    return good.select("file_id", "line_no", split_fields("text").alias("fields"))
