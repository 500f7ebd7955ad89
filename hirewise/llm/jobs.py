"""Corpus jobs over a folder of Parquet tables (``documents``, ``pages``, ``benchmark``, ``labels``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewise.llm import (
    decontaminate,
    edit_fingerprint,
    html_text,
    importance,
    language_id,
    line_dedup,
    mixing,
    sharding,
    simhash,
    token_files,
    toxicity,
    url_filter,
    vector_codes,
)
from hirewise.llm.tables import read_table, saved
from hirewise.session import new_work_dir


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document (4-word shingles, 4 bits)."""
    groups = simhash.simhash_groups(read_table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and the hash of what is left of every document without widely shared lines."""
    kept = line_dedup.dedup_lines(read_table(spark, folder, "documents"), min_chars=40, min_docs=5)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


LAYOUT = ["source", "lang", "n_chars", "doc_id"]  # the columns readers filter documents by


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus as a mixture of its sources, as even as showing no document more than twice allows."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"), max_epochs=2.0)
    return mixed.select("row.doc_id", "row.source", "epoch", "place", "weight")


def curve_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards along a Hilbert curve over source, language, length and key."""
    docs = read_table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        *LAYOUT, (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    runs = sharding.hilbert_runs(rows, LAYOUT, "doc_id", shards=16)
    return runs.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item or an edited copy of one, with the passage and its score."""
    return decontaminate.benchmark_matches(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int = 10_000) -> DataFrame:
    """Texts with a toxicity label, from at most ``most`` labels outside the held-out fifth of keys."""
    taught = labels.where(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) != 0).where("toxic IS NOT NULL")
    picked = taught.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth of keys."""
    docs = read_table(spark, folder, "documents")
    scores = toxicity.score_toxicity(docs, labelled_texts(docs, read_table(spark, folder, "labels")))
    return scores.select(
        "doc_id",
        (F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "terms",
    )


URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its address, its redirects and its canonical link."""
    judged = url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "inherited")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    texts = html_text.extract_main_text(read_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"), "path")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from all but a held-out third of keys."""
    docs = read_table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    found = language_id.identify_languages(docs.select("doc_id", "text"), docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and the group of near copies it is in."""
    compared = saved(edit_fingerprint.compare_with_next(read_table(spark, folder, "documents")), "edits")
    groups = edit_fingerprint.edit_groups(compared.select(F.col("doc_id").alias("id"), "fingerprint"))
    return compared.join(groups, "fingerprint").select(*compared.columns, "group_id")


def tokenised_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Place, number and checksum of every document's token ids, read back from the files they were written to.

    ``tokenizer`` is a tokenizer file, by default the 49,000-word one in ``TOKENIZER_DIR``.
    """
    path = new_work_dir(spark, "tokens")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, tokenizer, end_id=1)
    return token_files.read_documents(spark, path, with_ids=False).withColumnRenamed("key", "doc_id")


def benchmark_like_draw(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the longer documents, drawn in favour of those worded like the benchmark."""
    return importance.draw_like_target(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def vector_compression(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen-byte codes of all usable vectors, with their error alone and by label."""
    codes, books = vector_codes.compress_vectors(read_table(spark, folder, "embeddings"))
    totals = vector_codes.with_label_error(saved(codes, "codes"))
    return totals.select("vec_id", "code", "error", "label_error", F.lit(vector_codes.books_digest(books)).alias("codebooks_sha256"))
