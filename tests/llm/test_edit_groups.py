"""Groups of edit fingerprints against comparing all pairs, on fingerprints made up for the tests."""

import itertools
import random

from hirewise.llm import edit_fingerprint


def test_a_crowd_wider_than_the_limit_groups_as_all_pairs_do(spark):
    rng = random.Random(4)
    prints = [rng.getrandbits(256) for _ in range(3)]
    for i in range(240):  # walks away from each start by few bits at a time, and loners in between
        start = prints[rng.randrange(len(prints))]
        prints.append(start ^ sum(1 << b for b in rng.sample(range(256), rng.choice([2, 5, 9, 30]))))
    group = list(range(len(prints)))
    pairs = [(i, j) for i, j in itertools.combinations(range(len(prints)), 2) if (prints[i] ^ prints[j]).bit_count() <= 12]
    while any(group[i] != group[j] for i, j in pairs):
        for i, j in pairs:
            group[i] = group[j] = min(group[i], group[j])
    rows = [(i, f"{p:064x}") for i, p in enumerate(prints)] + [(500, f"{prints[7]:064x}")]
    found = edit_fingerprint.edit_groups(spark.createDataFrame(rows, "id bigint, fingerprint string")).collect()
    got = {r["fingerprint"]: r["group_id"] for r in found}
    assert [got[f] for _, f in rows] == [*group, group[7]]
