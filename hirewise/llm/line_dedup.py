"""Drop lines that many documents repeat: menus, licence notes, cookie notices.

Built from DataFrame functions only. Each document contributes every long line
once, as a 128-bit hash, so counting the documents of a line is a plain grouped
count with map-side sums, whatever share of the corpus holds the line. Texts
themselves move once, to meet the positions of the lines they lose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirewise.llm.tables import saved

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _line_hash(line: Column) -> Column:
    return F.struct(F.xxhash64(line).alias("h1"), F.xxhash64(F.lit(1), line).alias("h2"))


def long_lines(docs: DataFrame, key: str, text: str, min_chars: int) -> DataFrame:
    """Every line of ``min_chars`` or more characters as (``id``, ``pos``, ``line``).

    A line is stripped of ASCII white space and A-Z are lower-cased; ``line`` is
    its 128-bit hash and ``pos`` its 0-based place in the text.
    """
    folded = F.translate(F.col(text), UPPER, LOWER)
    lines = docs.select(F.col(key).alias("id"), F.posexplode(_lines(folded)).alias("pos", "line"))
    stripped = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
    return stripped.where(F.char_length("line") >= min_chars).withColumn("line", _line_hash(F.col("line")))


def dedup_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Remove lines of ``min_chars`` characters that ``min_docs`` documents share, but for the largest key's.

    Returns (``key``, ``kept_text``, ``n_lines``, ``n_dropped``), one row per row
    of ``docs``. The remaining lines keep their order and are joined by line
    feeds; a document that loses all lines has an empty text. A NULL or empty
    text is one empty line. Rows that repeat a key count as one document and
    lose the same lines. A document with a NULL key is left as it is and does
    not count. No documents give no rows.
    """
    lines = saved(long_lines(docs.where(F.col(key).isNotNull()), key, text, min_chars), "lines")
    # Saved, so that the join can split the rows of a line that much of the corpus holds.
    common = saved(
        lines.select("line", "id").distinct()
        .groupBy("line").agg(F.count("*").alias("docs"), F.max("id").alias("keeper"))
        .where(F.col("docs") >= min_docs).select("line", "keeper"),
        "common_lines",
    )
    dropped = (
        lines.join(common, "line").where("id <> keeper")
        .groupBy("id").agg(F.collect_set("pos").alias("dropped"))
    )
    placed = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(dropped, "id", "left")
    parts = placed.select("id", "dropped", "text", _lines(F.col("text")).alias("parts"))
    left = F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), F.col("dropped"))
    kept = F.when(
        F.col("dropped").isNotNull(), F.array_join(F.transform(left, lambda i: F.get("parts", i)), "\n")
    ).otherwise(F.coalesce("text", F.lit("")))
    return parts.select(
        F.col("id").alias(key),
        kept.alias("kept_text"),
        F.size("parts").cast("bigint").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
    )
