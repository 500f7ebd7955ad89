"""The corpus operators against brute-force versions, on small rows made up for the tests."""

import hashlib
import itertools
import random

import numpy as np
import pytest
import xxhash

from hirewise.llm import decontaminate, edit_fingerprint, html_text, language_id, line_dedup
from hirewise.llm import mixing, sharding, simhash, toxicity, url_filter
from hirewise.llm.components import connected_components

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, row string, fp int"


def documents(spark, texts, sources=("a",)):
    """Documents with extra columns whose names the operators use inside."""
    rows = [
        (i, t, None if i % 7 == 3 else "en", sources[i % len(sources)], len(t or ""), "x", "y", 5)
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCS)


def prose(seed, words=60, vocabulary=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="module")
def odd_texts():
    long = prose(1, 30_000)
    return [prose(2), prose(2), prose(2) + " end", "", None, "  \n ", "one", "\U0001f600 é\n" * 3, long, long + " x", prose(3)]


def test_components_of_chain_hub_and_cycle(spark):
    chain = [(i, i + 1) for i in range(40)]
    hub = [(100, i) for i in range(101, 160)]
    rows = chain + hub + [(200, 201), (201, 202), (202, 200), (300, 300), (400, None), (7, 8)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(rows, "a bigint, b bigint")).collect()}
    assert len({found[i] for i in range(41)}) == 1
    assert len({found[i] for i in range(100, 160)}) == 1
    assert len({found[i] for i in (200, 201, 202)}) == 1
    assert len(set(found.values())) == len({found[0], found[100], found[200]} | ({found[300]} if 300 in found else set()))
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(spark, odd_texts):
    texts = odd_texts + [prose(4, 200) + f" v{i}" for i in range(12)]
    prints = [plain_simhash(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, j in itertools.product(range(len(texts)), repeat=2):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                group[i] = min(group[i], group[j])
    got = {r["doc_id"]: r for r in simhash.simhash_groups(documents(spark, texts)).collect()}
    assert [got[i]["fingerprint"] % (1 << 64) for i in range(len(texts))] == prints
    assert [got[i]["component_id"] for i in range(len(texts))] == group
    kept = simhash.drop_near_copies(documents(spark, texts).union(documents(spark, texts)))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))
    assert kept.columns == documents(spark, []).columns


@pytest.mark.parametrize("bits", [1, 2, 3, 4])
def test_links_reach_every_near_fingerprint(spark, bits):
    rng = random.Random(bits)
    centre = rng.getrandbits(63)
    prints = {centre}
    while len(prints) < 150:  # a crowd around one fingerprint
        flipped = rng.choice(sorted(prints)) ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63))
        prints.add(flipped)
    rows = spark.createDataFrame([(p, 1) for p in prints], "fp bigint, n bigint")
    links = [(r["a"], r["b"]) for r in simhash.fingerprint_links(rows, bits).collect()]
    assert all((a ^ b).bit_count() <= bits for a, b in links)

    def classes(pairs):
        label = {p: p for p in prints}
        for _ in prints:
            changed = False
            for a, b in pairs:
                low = min(label[a], label[b])
                changed |= label[a] != low or label[b] != low
                label[a] = label[b] = low
            if not changed:
                return label

    near = [(a, b) for a, b in itertools.combinations(prints, 2) if (a ^ b).bit_count() <= bits]
    assert classes(links) == classes(near)


def test_line_dedup_matches_brute_force(spark):
    shared, rare = "Shared notice: " + "x" * 40, "seen twice only " + "y" * 40
    texts = [f"{prose(i, 5)}\n {shared.upper() if i % 2 else shared}\t\n{rare if i < 2 else i}\n{shared}" for i in range(7)]
    texts += [None, "", "\n\n", shared]
    fold = lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    holders = {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders.setdefault(fold(line), set()).add(i)
    got = {r["doc_id"]: r for r in line_dedup.dedup_lines(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(fold(x)) < 40 or len(holders[fold(x)]) < 5 or i == max(holders[fold(x)])]
        assert (got[i]["kept_text"], got[i]["n_lines"], got[i]["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_hilbert_curve_visits_neighbours():
    cells = np.array(list(itertools.product(range(8), repeat=3))).T
    order = np.argsort(sharding.hilbert_index(cells, 3))
    assert (np.abs(np.diff(cells[:, order], axis=1)).sum(axis=0) == 1).all()


def test_shards_are_even_runs(spark, odd_texts):
    docs = documents(spark, odd_texts * 5, sources=("a", "b", None))
    runs = sharding.hilbert_runs(docs, ["source", "lang", "n_chars"], "doc_id", shards=4).collect()
    by_shard = {}
    for r in runs:
        by_shard.setdefault(r["shard"], []).append((r["slot"], r["curve"]))
    assert sorted(map(len, by_shard.values())) == [13, 14, 14, 14]
    assert all(sorted(s for s, _ in rows) == list(range(len(rows))) for rows in by_shard.values())
    curves = [c for shard in sorted(by_shard) for _, c in sorted(by_shard[shard])]
    assert curves == sorted(curves)
    written = sharding.write_order(docs, ["source", "lang", "n_chars"], "doc_id", shards=4).collect()
    assert {r["doc_id"]: r["shard"] for r in written} == {r["doc_id"]: r["shard"] for r in runs}
    assert sharding.write_order(documents(spark, []), ["source"], "doc_id", 4).count() == 0


def test_mixture_keeps_to_its_budget(spark):
    texts = [prose(i, 10) for i in range(400)] + [None, ""]
    sources = ["big"] * 7 + ["small", None]
    docs = documents(spark, texts, sources)
    rows = mixing.mix_sources(docs, max_epochs=1.5, block_tokens=50).collect()
    times = {}
    for r in rows:
        times.setdefault(r["row"]["source"], []).append(r["row"]["doc_id"])
    assert {r["row"]["doc_id"] for r in rows} == set(range(402))
    assert len(times["big"]) == len(set(times["big"]))  # the largest source is shown once
    least = min(times, key=lambda s: len(set(times[s])) if s != "big" else 1e9)
    assert len(times[least]) / len(set(times[least])) == pytest.approx(1.5, abs=0.05)
    assert all(0 <= r["place"] <= 1 for r in rows)
    assert mixing.mix_sources(documents(spark, []), max_epochs=2).count() == 0


def test_weights_reach_the_entropy(spark):
    tokens = {"a": 800, "b": 150, "c": 50, "none": 0}
    table = spark.createDataFrame(list(tokens.items()), "source string, tokens bigint")
    weights = {r["source"]: r["weight"] for r in mixing.source_weights(table, target_entropy=1.0).collect()}
    assert sum(weights.values()) == pytest.approx(1)
    assert -sum(w * np.log(w) for w in weights.values() if w) == pytest.approx(1.0, abs=1e-4)
    with pytest.raises(ValueError):
        mixing.source_weights(table, target_entropy=2.0)


def plain_alignment(item, passage):
    best, table = 0, np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in itertools.product(range(1, len(item) + 1), range(1, len(passage) + 1)):
        same = 1 if item[i - 1] == passage[j - 1] else -1
        table[i, j] = max(0, table[i - 1, j - 1] + same, table[i - 1, j] - 1, table[i, j - 1] - 1)
        best = max(best, table[i, j])
    return best


def test_alignment_matches_the_full_table():
    rng = np.random.default_rng(1)
    for _ in range(50):
        item, passage = rng.integers(0, 4, rng.integers(1, 12)), rng.integers(0, 4, rng.integers(1, 20))
        assert decontaminate.align(item, passage)[0] == plain_alignment(item, passage)


def test_leaks_are_found_exact_and_edited(spark):
    item = prose(50, 40, 5000)
    words = item.split()
    edited = " ".join(w if i % 13 else "changed" for i, w in enumerate(words))
    texts = [prose(1, 300) + " " + item.upper() + ". " + prose(2, 300), f"{prose(3)} {edited}", prose(4, 500), None, "", item]
    bench = spark.createDataFrame([(9, item), (8, "too short"), (7, None), (None, item)], "item_id bigint, text string")
    docs = documents(spark, texts)
    found = {r["doc_id"]: r for r in decontaminate.benchmark_matches(docs, bench).collect()}
    assert set(found) == {0, 1, 5} and {r["item_id"] for r in found.values()} == {9}
    assert found[0]["score"] == 1 and (found[0]["first_word"], found[0]["end_word"]) == (300, 340)
    assert 0.6 < found[1]["score"] < 1
    assert sorted(r["doc_id"] for r in decontaminate.drop_contaminated(docs, bench).collect()) == [2, 3, 4]
    assert decontaminate.benchmark_matches(docs, bench.limit(0)).count() == 0


def test_leaks_are_found_where_every_stretch_was_edited(spark):
    items = [prose(i, 45, 5000) for i in range(80, 90)]
    edited = [" ".join("changed" if i % 9 == 8 else w for i, w in enumerate(item.split())) for item in items]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    # An exact copy elsewhere must not hide the edited ones.
    docs = documents(spark, [f"{prose(i)} {text} {prose(i + 50)}" for i, text in enumerate([*edited, items[0]])])
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in decontaminate.benchmark_matches(docs, bench).collect()}
    assert set(found) == {(i, i) for i in range(10)} | {(10, 0)}
    assert found[10, 0] == 1 and found[0, 0] == pytest.approx(36 / 45, abs=0.03)


def test_leaks_are_found_in_capitals_of_any_script(spark):
    items = ["El niño pequeño comió jamón en el salón", "Größere Straßen führen über schöne Brücken", "Ο δρόμος προς τους μεγάλους ουρανούς"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = decontaminate.benchmark_matches(documents(spark, [t.upper() for t in items]), bench).collect()
    assert sorted((r["doc_id"], r["item_id"], r["score"]) for r in found) == [(0, 0, 1), (1, 1, 1), (2, 2, 1)]


def test_toxic_texts_score_higher_than_clean_ones(spark):
    # Made-up texts: word salad, with mild insults and invented toxic words in the toxic ones.
    marks = ["idiot", "scum", "zorgfoo", "zorgbar", "zorgbaz"]
    rng = random.Random(0)

    def text(i):
        words = prose(i, 40, 3000).split()
        for _ in range(3 if i % 4 == 0 else 0):
            words.insert(rng.randrange(40), rng.choice(marks))
        return " ".join(words)

    texts = [text(i) for i in range(400)]
    labelled = spark.createDataFrame([(t, int(i % 4 == 0)) for i, t in enumerate(texts[:300])] + [(None, 1), ("x", None)], "text string, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(documents(spark, texts + [None, ""]), labelled).collect()}
    right = [(scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400)]
    assert np.mean(right) > 0.95
    assert scores[400] == scores[401] == min(scores.values())
    assert toxicity.score_toxicity(documents(spark, []), labelled).count() == 0
    assert toxicity.score_toxicity(documents(spark, texts), labelled.limit(0)).count() == 400


def test_every_telling_term_is_learned(spark):
    # Made-up texts: invented words stand for toxic ones, each in 30 toxic texts.
    marks = [f"{i}zorg" for i in range(1000, 1300)]
    toxic = [" ".join(f"{m} {w}" for m, w in zip(marks[i % 10 :: 10], prose(i, 30, 3000).split())) for i in range(300)]
    rows = [(t, 1) for t in toxic] + [(prose(i, 60, 3000), 0) for i in range(1000, 1600)]
    learned = toxicity.telling_terms(spark.createDataFrame(rows, "text string, toxic int"))
    assert {(m, False) for m in marks} <= set(learned)


def test_language_of_unseen_texts(spark):
    sounds = {"aa": ["ba", "na", "lo"], "bb": ["sch", "ein", "ung"], "cc": ["que", "eau", "oi"]}
    rng = random.Random(5)
    write = lambda k, n: " ".join("".join(rng.choices(sounds[k], k=3)) for _ in range(n))
    rows = [(i, write(k, 30), k) for i, k in enumerate(list(sounds) * 20)]
    labelled = spark.createDataFrame([*rows, (998, None, "aa"), (999, "ba", None)], "doc_id bigint, text string, lang string")
    fresh = [(i, write(k, 5 + i * 20), k) for i, k in enumerate(list(sounds) * 5)]
    asked = spark.createDataFrame([*fresh, (100, None, ""), (101, "12 !?", ""), (102, "", "")], "doc_id bigint, text string, row string")
    got = {r["doc_id"]: r for r in language_id.identify_languages(asked, labelled).collect()}
    assert [got[i]["lang_pred"] for i, _, _ in fresh] == [k for _, _, k in fresh]
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (100, 101, 102))
    assert {r["lang_pred"] for r in language_id.identify_languages(asked, labelled.limit(0)).collect()} == {"und"}


def test_only_letters_have_a_language():
    assert not any(map(language_id.has_letter, ["", "12 _ %", "½ ² ① Ⅷ ٣", "🎉"]))
    assert all(map(language_id.has_letter, ["1a", "é", "日", "½ ß"]))


def test_recurrent_gradients_match_differences():
    tagger = language_id.ByteTagger(["x", "y"], size=3)
    layer, read = tagger.forth, np.array([[1, 2], [3, 1], [2, 2]], np.uint8)
    slopes = np.random.default_rng(0).normal(size=(3, 2, 3)).astype(np.float32)
    trace = []
    layer.run(read, trace)
    grads = layer.learn(read, slopes, trace)
    for weights, grad in zip(layer.weights(), grads, strict=True):
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        kept, change = weights[at], 1e-2
        ends = []
        for w in (kept + change, kept - change):
            weights[at] = w
            ends.append((layer.run(read) * slopes).sum())
        weights[at] = kept
        assert (ends[0] - ends[1]) / (2 * change) == pytest.approx(grad[at], rel=0.02)


def test_blocks_reach_aliases_and_allows_come_first(spark):
    canonical = '<head><link rel="canonical" href="{}"></head>'
    refresh = '<meta http-equiv="refresh" content="0; url={}">'
    pages = [
        (1, "http://bad.net/x", None),
        (2, "https://mirror.org/x", canonical.format("http://bad.net/x")),
        (3, "https://other.org/y", refresh.format("https://mirror.org/x")),
        (4, "https://good.example.net/en/1", canonical.format("http://bad.net/x")),
        (5, "https://free.org/z", ""),
        (6, None, None),
        (7, "no address", "<p>"),
        (8, "http://www.free.org/z/?utm_source=a#top", None),
        (9, "https://A.NET", None),
        (10, "https://lone.org/a", canonical.format("//worse.net/b")),
    ]
    rules = [("block", "net", "/"), ("allow", "fine.example.net", "/en/")]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(table, rules).collect()}
    assert [got[i]["verdict"] for i in range(1, 11)] == ["block"] * 4 + ["allow"] * 5 + ["block"]
    assert [got[i]["rule"] for i in (1, 2, 4, 9)] == ["net/", None, "net/", None]
    assert (got[8]["host"], got[8]["path"], got[9]["host"], got[6]["host"]) == ("www.free.org", "/z/", "a.net", "")
    allowed = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(table, [("allow", "good.example.net", "/en/"), *rules]).collect()}
    assert (allowed[1], allowed[2], allowed[3], allowed[4]) == ("block", "allow", "allow", "allow")
    assert url_filter.judge_urls(table.limit(0), rules).count() == 0


def test_every_redirect_and_relative_link_is_followed(spark):
    canonical, refresh = '<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'
    pages = [
        (1, "http://a.org/x/1", refresh.format("http://free.org/") + canonical.format("http://bad.net/1")),
        (2, "http://b.org/x/old.html", refresh.format("next.html")),
        (3, "http://b.org/x/next.html", canonical.format("http://bad.net/2")),
        (4, "http://c.org/x/page?id=4", canonical.format("?id=3")),
        (5, "http://c.org/x/page?id=3", canonical.format("http://bad.net/3")),
        (6, "http://d.org/x/y/z", canonical.format("../../w/./v")),
        (7, "http://d.org/w/v", canonical.format("http://bad.net/4")),
        (8, "http://e.org/x", canonical.format("#top") + refresh.format("mailto:a@bad.net")),
        (9, "http://f.org", canonical.format("g?to=http://free.org/")),
        (10, "http://f.org/g?to=http://free.org/", canonical.format("http://bad.net/5")),
    ]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    got = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(table, [("block", "net", "/")]).collect()}
    assert [i for i in got if got[i] == "allow"] == [8]


def test_main_text_follows_the_host(spark):
    page = (
        "<html><body><nav>Menu</nav><header>Site</header><div class='post-{}'><h1>A &amp; B</h1><p>{}<br>next  line<p>Last</div>"
        "<div class='comments'><p>{}</p></div><div class=ad>Buy</div><script>var t='</p>';</script><footer>End</footer>"
    )
    pages = [(i, "http://h.org/a", page.format(i, "word " * 50, "comment " * 9)) for i in range(4)]
    pages += [(4, "http://h.org/b", page.format(4, "x", "").replace("</body>", "<section><p>" + "teaser " * 90 + "</section>"))]
    pages += [(5, None, None), (6, "http://h.org/c", ""), (7, "http://h.org/d", "just <b>text</b>")]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    got = {r["page_id"]: r["text"] for r in html_text.extract_main_text(table).collect()}
    assert got[0] == "A & B\n" + "word " * 50 + "next line\nLast"
    assert got[4] == "A & B\nx next line\nLast"
    assert (got[5], got[6], got[7]) == ("", "", "just text")


@pytest.mark.parametrize("article", [
    "<article><h1>Title</h1><p>{lead}</p><div class='share'>Share</div><div class='body'><p>{story}</p></div></article>",
    "<div class='post'><h1>Title</h1><section class='lead'><p>{lead}</p></section><section class='story'><p>{story}</p></section>"
    "<div class='comments'><p>Nice</p></div></div>",
])
def test_main_text_keeps_heading_and_lead_beside_the_longest_box(article):
    lead, story = "lead " * 50 + "end", "story " * 300 + "end"
    page = f"<html><body><nav>Menu</nav>{article.format(lead=lead, story=story)}<div>Unmarked</div><footer>End</footer></body></html>"
    scores = html_text.container_scores(html_text.text_blocks(page))
    assert html_text.main_text(page, max(scores, key=scores.get)) == f"Title\n{lead}\n{story}"


@pytest.mark.parametrize("wrapper", ["site has-sidebar", "no-sidebar", "layout-with-sidebar", "content fixed-header", "post comments-open"])
def test_wrappers_named_after_the_layout_keep_their_text(wrapper):
    story = "story " * 60 + "end"
    page = (
        f"<body><nav>Menu</nav><div class='{wrapper}'><div class='text'><p>{story}</p></div><div class='sidebar'>More</div>"
        f"<div class='comments'><p>{'reply ' * 200}</p></div></div></body>"
    )
    assert html_text.main_text(page, None) == story


def test_edit_fingerprints_compare_with_the_next_document(spark, odd_texts):
    texts = odd_texts + [prose(i, 300) for i in range(20, 40)]
    got = {r["doc_id"]: r for r in edit_fingerprint.compare_with_next(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(t or "" for t in texts):
        following = texts[i - 1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert got[0]["fingerprint"] == got[1]["fingerprint"] and got[1]["near_next"] == 1
    assert all(got[i]["near_edited"] > got[i]["near_next"] + 0.1 for i in range(12, len(texts)))
    assert edit_fingerprint.compare_with_next(documents(spark, [])).count() == 0


def test_pairs_at_the_likeness_threshold_group(spark):
    rng = np.random.default_rng(6)
    prints = rng.integers(0, 256, (600, 32), dtype=np.uint8)
    flips = np.zeros((600, 256), np.uint8)
    for row in flips:
        row[rng.choice(256, 12, replace=False)] = 1
    rows = [(i, p.tobytes().hex()) for i, p in enumerate(np.concatenate((prints, prints ^ np.packbits(flips, axis=1))))]
    found = edit_fingerprint.edit_groups(spark.createDataFrame(rows, "id bigint, fingerprint string")).collect()
    groups = {r["fingerprint"]: r["group_id"] for r in found}
    assert [groups[f] for _, f in rows] == [*range(600)] * 2


def test_few_edits_change_few_bits_and_copies_group(spark):
    text = prose(70, 500, 3000)
    changed = text.replace("w1", "w", 3)
    walk = edit_fingerprint.Walk()
    prints = walk.fingerprints([text, changed, prose(71, 500, 3000)])
    near = edit_fingerprint.likeness(prints[[0, 0]], prints[[1, 2]])
    assert near[0] > 0.8 and near[1] < 0.35
    rows = [(i, p.tobytes().hex()) for i, p in enumerate(prints[[0, 0, 2]])] + [(9, prints[0].tobytes()[:-1].hex() + "00")]
    groups = {r["fingerprint"]: r["group_id"] for r in edit_fingerprint.edit_groups(spark.createDataFrame(rows, "id bigint, fingerprint string")).collect()}
    assert [groups[f] for _, f in rows] == [0, 0, 2, 0]
