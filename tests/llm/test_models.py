"""Models and alignments against plain versions of the same reckoning, on texts made up for the tests."""

import numpy as np

from hirewise.llm import decontaminate, language_id, toxicity


def test_long_texts_read_in_chunks_as_in_one_go(monkeypatch):
    rng = np.random.default_rng(5)
    words = {"x": ["sho", "zhe", "éto", "nash", "rué"], "y": ["kab", "tok", "bük", "dak", "oko"]}
    texts = {k: [" ".join(rng.choice(w, 60)).encode() for _ in range(30)] for k, w in words.items()}
    tagger = language_id.ByteTagger(["x", "y"])
    tagger.train([t for k in "xy" for t in texts[k]], [0] * 30 + [1] * 30, steps=60)
    one_language = [b" ".join(texts[k]) for k in "xy"] + [texts["x"][0][:n] for n in (3, 128, 129, 200)]
    # A network that reads on without end clings to a text's first language; chunks give each its share.
    for n in (9, 30):
        share = tagger.pooled([b" ".join(texts["x"] + texts["y"][:n])])[0, 0]
        assert abs(share - 30 / (30 + n)) < 0.05
    in_chunks = tagger.pooled(one_language)
    for text, found in zip(one_language, in_chunks, strict=True):
        monkeypatch.setattr(language_id, "CHUNK", len(text))
        assert np.abs(tagger.pooled([text])[0] - found).max() < 0.01


def test_classifier_solves_the_full_equations():
    rng = np.random.default_rng(3)
    terms = [sorted(rng.choice(30, rng.integers(0, 6), replace=False).tolist()) for _ in range(400)]
    labels, weights = np.array([min(1.0, 0.3 * sum(t < 8 for t in held)) for held in terms]), rng.uniform(0.2, 3, 400)
    beta = toxicity.fit_linear(terms, labels, weights, 30)
    x = np.array([[t in held for t in range(30)] + [True] for held in terms], dtype=float)
    slope = x.T @ (weights * (labels - 1 / (1 + np.exp(-x @ beta)))) - np.append(np.full(30, 0.5), 1e-3) * beta
    assert np.abs(slope).max() < 1e-6  # zero at the one optimum


def test_classifier_takes_many_terms():
    rng = np.random.default_rng(4)
    terms = [sorted(set(rng.integers(0, 50_000, 20).tolist())) for _ in range(5_000)]
    beta = toxicity.fit_linear(terms, np.array([float(min(t) < 1000) for t in terms]), np.ones(5_000), 50_000)
    assert beta[:1000].mean() > 0.1 > beta[1000:].mean()


def test_leaks_equal_those_of_aligning_every_pair(spark):
    rng = np.random.default_rng(8)
    words = np.array([f"w{i}" for i in range(60)])
    items = [list(rng.choice(words, n)) for n in (4, 9, 15, 30, 30)] + [["yes"], ["w1", "w2"]]
    stock = items[3][:6]  # a phrase of an item that most documents hold
    texts = [["yes"], ["w1", "w2"], ["w1", "w2", "w3"], []]
    for _ in range(60):
        item = items[rng.integers(0, 5)]
        edited = [w if rng.random() > 0.15 else rng.choice(words) for w in item]
        texts.append([*stock, *rng.choice(words, 40), *edited, *rng.choice(words, 20), *item[: len(item) // 2]])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in decontaminate.benchmark_matches(docs, bench).collect()}
    number = {w: i for i, w in enumerate([*words, "yes"])}
    expected = {(0, 5): 1.0, (1, 6): 1.0}
    for d, text in enumerate(texts):
        for i, item in enumerate(items[:5]):
            grams = {tuple(item[k : k + 4]) for k in range(len(item) - 3)}
            if any(tuple(text[k : k + 4]) in grams for k in range(len(text) - 3)):
                score = decontaminate.align(*(np.array([number[w] for w in t]) for t in (item, text)))[0] / len(item)
                if score >= 0.5:
                    expected[d, i] = score
    assert {k: r["score"] for k, r in found.items()} == expected
