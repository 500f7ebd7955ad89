"""Turn raw documents into a training corpus: five stages, each written before the next begins.

Toxic documents go, then all but one of each group of near copies, then those
that leak benchmark items. The rest is mixed by source and laid out in shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirewise.llm import decontaminate, jobs, mixing, sharding, simhash, toxicity
from hirewise.llm.tables import read_table, saved


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    return toxicity.drop_toxic(docs, jobs.labelled_texts(docs, read_table(spark, sf_dir, "labels")))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_copies(docs, shingle_words=4, max_bits=4)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, edited ones included."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mixture shows them: each once at least, none more than twice."""
    return mixing.mix_sources(docs, max_epochs=2.0).select("row.*")


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their shard, sorted along the curve that readers prune files by."""
    return sharding.write_order(docs, jobs.LAYOUT, "doc_id", shards=16)


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("benchmark leaks", without_benchmark),
    ("source mixture", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if i < len(STAGES) - 1:
            docs = saved(docs, "corpus")
    return docs
