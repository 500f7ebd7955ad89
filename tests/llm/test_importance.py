"""Importance draws against a plain version of the same sums, over texts made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from hirewise.llm import importance

WORD = re.compile("[^\\x00-/:-`{-\x7f]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id bigint, text string, id string, weight string, rank int, open int"


def features(text, max_words, buckets):
    words = WORD.findall((text or "").translate(FOLD))
    runs = [" ".join(words[i : i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]


def plain_draw(rows, target, max_words, buckets, percent):
    held = [(k, *features(t, max_words, buckets)) for k, t in rows]
    s, t = Counter(b for h in held for b in h[2]), Counter(b for x in target for b in features(x, max_words, buckets)[1])
    ratio = lambda b: (t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))
    out = []
    for key, words, own in held:
        weight = sum(math.floor(1000 * math.log(ratio(b))) for b in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        out.append([key, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, words])
    long = sorted((r for r in out if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for i, row in enumerate(long[: len(long) * percent // 100], 1):
        row[4] = i
    return sorted(tuple(r[:5]) for r in out)


@pytest.mark.parametrize("max_words, buckets", [(1, 10_000), (3, 100_000)])
def test_draw_matches_the_plain_sums(spark, max_words, buckets):
    rng = random.Random(5)
    texts = [" ".join(rng.choice(["Maß", "x1", "É", "the", "quiz", "B-side"]) for _ in range(rng.randrange(60))) for _ in range(80)]
    texts += [None, "", " ... ", "ab--cd\n\nEF\x7fgh {i}", "long tail " * 4_000]
    rows = list(enumerate(texts))
    target = ["the quiz of x1", None, "quiz the quiz"]
    docs = spark.createDataFrame([(k, t, "a", "b", 1, 2) for k, t in rows], SCHEMA)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance.draw_like_target(docs, wanted, max_words=max_words, buckets=buckets, percent=40)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(tuple(r) for r in got.collect()) == plain_draw(rows, target, max_words, buckets, 40)


def test_repeated_keys_and_empty_tables(spark):
    text = "word " * 25
    docs = spark.createDataFrame([(k, text, "a", "b", 1, 2) for k in (3, 3, None, 4)], SCHEMA)
    none = docs.where("false")
    got = importance.draw_like_target(docs, none.select("text"), percent=100).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3, 4]
    assert importance.draw_like_target(none, docs.select("text")).collect() == []
