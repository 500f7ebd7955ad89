"""Toxicity scores by weak supervision.

Many crude voters look for toxic language: short word lists, and words and word
beginnings that labelled toxic texts have far more often than clean ones. None
is trusted by itself. A generative label model finds, from how the votes fall
over the whole corpus, how often each voter fires on toxic and on clean texts,
and which voters merely repeat each other. Its posterior labels train a linear
classifier over the single terms, which scores every text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirewise.llm.tables import saved

# Plain insults, contempt, disgust, swearing and threats, by voter.
LEXICONS = {
    "stupidity": "idiot idiots moron morons stupid dumb fool imbecile cretin dumm trottel stupide estúpido idiota",
    "contempt": "worthless pathetic loser losers clown useless wertlos erbärmlich minable patético inútil",
    "disgust": "disgusting scum trash filth vermin garbage abschaum widerlich ordure dégoûtant basura asqueroso",
    "swearing": "bastard bitch asshole shit fuck fucking bullshit arschloch scheiße connard merde cabrón mierda",
    "threats": "kill murder hang shoot töten umbringen tuer matar",
}
BEGINNINGS = (4, 6, 8)  # lengths of the word beginnings that are tried
WORD_VOTERS = 4  # voters that the learned words are dealt to

# ASCII characters that are neither digits nor letters, each to a space.
_SPACES = {c: " " for c in range(128) if not chr(c).isalnum()}


def text_words(text: str | None) -> list[str]:
    return (text or "").lower().translate(_SPACES).split()


def _contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every word of a labelled text once, with a hash of the words around it."""
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            words = text_words(text)
            near = dict(zip(words, zip(["", *words], words[1:] + [""], strict=False), strict=True))
            yield pd.DataFrame(
                {"term": list(near), "before": [a for a, _ in near.values()], "after": [b for _, b in near.values()]}
            ).assign(toxic=toxic)


def telling_terms(labelled: DataFrame) -> list[tuple[str, bool]]:
    """The terms that mark toxic texts in ``labelled`` (``text``, ``toxic``), best first.

    Returns (term, whether it is a word beginning). A term counts once for each
    different pair of neighbours, so a text that was copied many times does not
    turn its ordinary words into signs of toxicity. A term is taken if chance
    would hardly give even one such term among all words. All such terms are
    returned: a bounded ``labelled`` bounds their number.
    """
    rows = labelled.mapInPandas(_contexts, "term string, before string, after string, toxic int")
    context = F.xxhash64("before", "after").alias("context")
    once = rows.groupBy("term", context).agg(F.min("toxic").alias("toxic"))
    words = saved(once.groupBy("term").agg(F.count("*").alias("n"), F.sum("toxic").alias("bad")), "words")
    starts = words.select(
        F.explode(F.array(*[F.substring("term", 1, n) for n in BEGINNINGS])).alias("start"), "term", "n", "bad"
    ).where("char_length(term) > char_length(start)")
    grown = starts.groupBy("start").agg(F.sum("n"), F.sum("bad")).toDF("term", "n", "bad")
    totals = words.agg(F.count("*"), F.sum("n"), F.sum("bad")).first()
    if not totals[2] or totals[1] == totals[2]:
        return []
    rate, surprise = totals[2] / totals[1], math.log(totals[0]) + 3
    share = F.col("bad") / F.col("n")
    clean = F.col("n") - F.col("bad")
    # Relative entropy of the term's share of toxic contexts to the overall share, times its contexts.
    evidence = F.col("bad") * F.log(share / rate) + F.when(clean > 0, clean * F.log((1 - share) / (1 - rate))).otherwise(0)
    terms = words.withColumn("start", F.lit(False)).unionByName(grown.withColumn("start", F.lit(True)))
    telling = terms.where((F.col("bad") > 0) & (share >= max(0.85, 2 * rate))).withColumn("evidence", evidence)
    best = telling.where(F.col("evidence") >= surprise).orderBy(F.desc("evidence"), "term", "start")
    return [(r["term"], r["start"]) for r in best.collect()]


@dataclass
class Voters:
    """Terms by number, and the voters each belongs to as a bit mask."""

    words: dict[str, int]
    starts: dict[str, int]
    masks: list[int]
    count: int

    @classmethod
    def build(cls, learned: list[tuple[str, bool]]) -> Voters:
        words: dict[str, int] = {}
        starts: dict[str, int] = {}
        masks: list[int] = []

        def add(terms: dict[str, int], term: str, voter: int) -> None:
            if term not in terms:
                terms[term] = len(masks)
                masks.append(0)
            masks[terms[term]] |= 1 << voter

        for voter, listed in enumerate(LEXICONS.values()):
            for word in listed.split():
                add(words, word, voter)
        first = len(LEXICONS)
        for i, (term, start) in enumerate(learned):
            if start:
                add(starts, term, first + WORD_VOTERS + BEGINNINGS.index(max(n for n in BEGINNINGS if n <= max(4, len(term)))))
            else:
                add(words, term, first + i % WORD_VOTERS)
        return cls(words, starts, masks, first + WORD_VOTERS + len(BEGINNINGS))

    def found(self, text: str | None) -> list[int]:
        """Numbers of the terms a text holds."""
        own = set(text_words(text))
        hits = [self.words[w] for w in self.words.keys() & own]
        if self.starts:
            for n in {len(s) for s in self.starts}:
                hits += [self.starts[s] for s in self.starts.keys() & {w[:n] for w in own if len(w) > n}]
        return sorted(hits)


def label_model(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that a text with each vote pattern is toxic.

    ``votes`` has a row of 0 and 1 per pattern, ``counts`` its number of texts.
    Expectation maximisation over two classes estimates each voter's rate of
    firing in each class. Voters that fire together beyond what the class
    explains share their weight, so agreement among them counts once.
    """
    fired = votes.any(axis=1)
    if not fired.any():
        return np.zeros(len(votes))
    toxic = np.where(fired, 0.9, 0.01)
    for _ in range(rounds):
        rates, residual = [], np.zeros((votes.shape[1], votes.shape[1]))
        for chance in (toxic, 1 - toxic):
            weight = chance * counts
            rate = np.clip((weight @ votes + 0.1) / (weight.sum() + 1), 1e-6, 1 - 1e-6)
            rates.append(rate)
            off = votes - rate
            residual += (off * weight[:, None]).T @ off
        spread = np.sqrt(np.maximum(np.diag(residual), 1e-9))
        together = np.clip(residual / np.outer(spread, spread), 0, 1)
        trust = 1 / np.maximum(together.sum(axis=1), 1)
        (on_toxic, on_clean), prior = rates, np.clip((toxic @ counts) / counts.sum(), 1e-4, 0.5)
        odds = np.log(prior / (1 - prior)) + votes @ (trust * np.log(on_toxic / on_clean)) + (1 - votes) @ (
            trust * np.log((1 - on_toxic) / (1 - on_clean))
        )
        toxic = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return toxic


def fit_linear(terms: list[list[int]], labels: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """Logistic regression on which terms a text holds; the last coefficient is the intercept.

    Memory grows with the terms that the texts hold, not with texts times terms.
    """
    text = np.repeat(np.arange(len(terms)), [len(held) + 1 for held in terms])
    term = np.array([t for held in terms for t in (*held, size)], dtype=np.int64)
    beta, ridge = np.zeros(size + 1), np.full(size + 1, 0.5)
    ridge[-1] = 1e-3

    def by_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text, values[term], len(terms))

    def by_term(values: np.ndarray) -> np.ndarray:
        return np.bincount(term, values[text], size + 1)

    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(by_text(beta), -30, 30)))
        spread = weights * p * (1 - p)
        # Each step solves its linear equations by conjugate gradients.
        left = by_term(weights * (labels - p)) - ridge * beta
        scale = by_term(spread) + ridge
        step, way, size_left = np.zeros(size + 1), left / scale, left @ (left / scale)
        enough = 1e-20 * size_left
        for _ in range(10 * len(step)):
            if size_left <= enough:
                break
            bent = by_term(spread * by_text(way)) + ridge * way
            length = size_left / (way @ bent)
            step += length * way
            left = left - length * bent
            before, size_left = size_left, left @ (left / scale)
            way = left / scale + size_left / before * way
        beta += step * min(1, 4 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-9:
            break
    return beta


def score_toxicity(
    docs: DataFrame,
    labelled: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    max_labelled: int = 10_000,
    max_fitted: int = 10_000,
) -> DataFrame:
    """Score every text of ``docs`` from 0 to 1; a toxic text is likelier to score high.

    ``labelled`` has (``text``, ``toxic``: 0 or 1). Terms are learned from
    ``max_labelled`` of its rows at most, and the classifier is fitted to as many
    as ``max_fitted`` documents of either kind; both are picked by hash. The
    label model counts votes over all documents.

    Returns (``key``, ``score``, ``terms``: the number of terms found), one row
    per row of ``docs``. A NULL or empty text holds no term and gets the lowest
    score. Labelled rows with a NULL are ignored; without labels only the word
    lists vote. No documents give no rows.
    """
    sample = (
        labelled.where("text IS NOT NULL AND toxic IS NOT NULL").select("text", F.col("toxic").cast("int"))
        .orderBy(F.xxhash64("text"), "toxic").limit(max_labelled)
    )
    tasks = docs.sparkSession.sparkContext.defaultParallelism
    voters = Voters.build(telling_terms(saved(sample, "labelled").repartition(tasks)))

    @F.pandas_udf("array<int>")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(voters.found)

    masks = F.array(*[F.lit(m) for m in voters.masks])
    votes = F.aggregate("terms", F.lit(0), lambda a, t: a.bitwiseOR(F.get(masks, t)))
    held = docs.select(F.col(key).alias("id"), found(F.coalesce(text, F.lit(""))).alias("terms"))
    held = saved(held.withColumn("votes", votes), "terms")

    patterns = held.groupBy("votes").count().collect()  # at most 2**voters rows
    cast = np.array([[r["votes"] >> i & 1 for i in range(voters.count)] for r in patterns]).reshape(-1, voters.count)
    counts = np.array([r["count"] for r in patterns], dtype=float)
    toxic = label_model(cast, counts) if patterns else np.zeros(0)
    posterior = {r["votes"]: p for r, p in zip(patterns, toxic, strict=True)}

    terms, labels, weights = [], [], []
    for kind in (True, False):
        of_kind = [v for v, p in posterior.items() if (p >= 0.5) == kind]
        rows = held.where(F.col("votes").isin(of_kind)).select("terms", "votes", F.xxhash64("id", "terms").alias("draw"))
        picked = rows.orderBy("draw").limit(max_fitted).collect() if of_kind else []
        stands_for = sum(c for r, c in zip(patterns, counts, strict=True) if r["votes"] in set(of_kind)) / max(len(picked), 1)
        terms += [r["terms"] for r in picked]
        labels += [posterior[r["votes"]] for r in picked]
        weights += [stands_for] * len(picked)
    scale = len(weights) / max(sum(weights), 1)
    beta = fit_linear(terms, np.array(labels), np.array(weights) * scale, len(voters.masks))
    return held.select(F.col("id").alias(key), _logistic(beta).alias("score"), F.size("terms").alias("terms"))


def _logistic(beta: np.ndarray) -> Column:
    each = F.array(*[F.lit(float(b)) for b in beta[:-1]])
    return 1 / (1 + F.exp(-F.aggregate("terms", F.lit(float(beta[-1])), lambda a, t: a + F.get(each, t))))


def drop_toxic(docs: DataFrame, labelled: DataFrame, key: str = "doc_id", threshold: float = 0.5, **options) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more.

    Rows that share a key go together if one of them is toxic; rows with a NULL
    key are kept, as they cannot be told apart by key.
    """
    scores = score_toxicity(docs, labelled, key, **options)
    toxic = saved(scores.where(F.col("score") >= threshold).select(F.col(key).alias("_toxic")).distinct(), "toxic")
    return docs.join(toxic, docs[key] == toxic["_toxic"], "left_anti")
