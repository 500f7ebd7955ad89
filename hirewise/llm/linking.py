"""Find near copies among fingerprints without comparing, or listing, all pairs of a crowd."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirewise.llm.components import connected_components
from hirewise.llm.tables import saved


def near_links(
    prints: DataFrame, keys: Column, looked_up: Column, near: Callable[[str, str], Column]
) -> DataFrame:
    """Links (``a``, ``b``) that join all of ``prints`` (``fp``, ``n``) that meet under a key and are ``near``.

    ``fp`` is unique and ``n`` its number of documents. ``keys`` is the array of
    keys a fingerprint is filed under and ``looked_up`` that of the keys it looks
    for. Where many fingerprints share a key,
    those near the most common one are tied to it first, and pairs tied to the
    same one are not listed, as they are linked already. So following the links
    reaches the same fingerprints as following all near pairs.
    """
    filed = prints.select("fp", "n", F.explode(keys).alias("key"))
    # Saved, so that the join can split a key that many fingerprints share.
    common = saved(
        filed.groupBy("key").agg(F.max(F.struct("n", "fp")).alias("common"), F.count("*").alias("size"))
        .where("size > 1").drop("size"),
        "common",
    )
    ties = (
        filed.join(common, "key").select("fp", "common", F.col("common.fp").alias("hub"))
        .where(near("fp", "hub")).groupBy("fp").agg(F.max("common")["fp"].alias("hub"))
    )
    tied = saved(prints.join(ties, "fp", "left").select("fp", F.coalesce("hub", "fp").alias("hub")), "fingerprints")

    probes = tied.select(F.col("fp").alias("a"), F.col("hub").alias("hub_a"), F.explode(looked_up).alias("key"))
    table = tied.select(F.col("fp").alias("b"), F.col("hub").alias("hub_b"), F.explode(keys).alias("key"))
    apart = (F.col("a") < F.col("b")) & (F.col("hub_a") != F.col("hub_b")) & near("a", "b")
    pairs = probes.join(table, (probes["key"] == table["key"]) & apart).select("a", "b")
    return pairs.union(tied.where("fp <> hub").select("fp", "hub"))


def near_groups(prints: DataFrame, keys: Column, near: Callable[[str, str], Column]) -> DataFrame:
    """Group ``prints`` (``node``: bigint, ``fp``) that are ``near`` each other and share one of their ``keys``.

    Returns (``node``, ``root``) for every row that is near another. First only
    keys and nodes are shuffled, to find the few keys that several rows share.
    Two rows alone under a key are compared at once. Of more, all are compared
    with one of them. Rows that are still outside the largest group of their key
    are then compared with all of the key, and only links between groups are
    kept. So a crowd around one fingerprint costs no more than its size.
    """
    filed = prints.select("node", F.explode(keys).alias("key"))
    shared = filed.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("node"), F.count("*").alias("size"))
    shared = saved(shared.where("size > 1"), "keys")
    crowds = saved(filed.join(shared.where("size > 2").select("key", "hub"), "key"), "crowds")
    pairs = shared.where("size = 2").select("node", "hub").union(crowds.select("node", "hub")).where("node <> hub").distinct()
    hubs = prints.select(F.col("node").alias("hub"), F.col("fp").alias("hub_fp"))
    ties = pairs.join(prints, "node").join(hubs, "hub").where(near("fp", "hub_fp"))
    tied = connected_components(ties.select(F.col("node").alias("a"), F.col("hub").alias("b")))

    rooted = crowds.select("key", "node").join(tied, "node", "left").withColumn("root", F.coalesce("root", "node"))
    rooted = saved(rooted.join(prints, "node"), "rooted")
    sizes = rooted.groupBy("key", "root").count()
    largest = sizes.groupBy("key").agg(F.max(F.struct("count", "root"))["root"].alias("main"), F.count("*").alias("groups"))
    split = saved(largest.where("groups > 1").select("key", "main"), "split")
    outside = rooted.join(split, "key").where("root <> main").select("key", F.col("fp").alias("fp_a"), F.col("root").alias("a"))
    others = rooted.join(split, "key", "left_semi").select("key", F.col("fp").alias("fp_b"), F.col("root").alias("b"))
    links = outside.join(others, "key").where((F.col("a") != F.col("b")) & near("fp_a", "fp_b")).select("a", "b").distinct()
    merged = saved(connected_components(links).select(F.col("node").alias("root"), F.col("root").alias("merged")), "merged")
    alone = merged.join(tied, "root", "left_anti").select(F.col("root").alias("node"), F.col("merged").alias("root"))
    return tied.join(merged, "root", "left").select("node", F.coalesce("merged", "root").alias("root")).union(alone)
