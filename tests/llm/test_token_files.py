"""Token files: exact round trips over texts made up for the tests."""

import heapq
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from hirewise.llm import token_files


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


ODD = [
    None, "", "  \n\t ", "One two,three\x1cfour!\x85five  six", "ΟΔΟΣ ΟΔΟΣ. été ́x 🎉🎉 don't I'LL 12345",
    "line\r\nbreaks\rhere", "word " * 3_000, "x" * 5_000, "日本語" * 200, "a<|endoftext|>b <|endoftext|>",
    "\0 a\0b \0", "stop. Stop, don't. x'. wait... no!? ½. é: 3. ...", ". , ;",
]


def test_words_give_the_ids_of_whole_texts(tokenizer):
    texts = [t or "" for t in ODD]
    plain = Tokenizer.from_file(tokenizer)
    words = token_files.Words(tokenizer, most=20, longest=4)
    for _ in range(2):
        got = [np.frombuffer(i, words.width).tolist() for i in words.ids(texts)]
        assert got == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_words_of_the_last_texts_are_not_encoded_again(tokenizer):
    words, texts = token_files.Words(tokenizer, most=3), ["One two, three four.", "five, six. one"]
    first = words.ids(texts)
    words.tokenizer = None
    assert words.ids(texts) == first


def documents(spark, rows):
    return spark.createDataFrame([(k, t, "x", 7, 8) for k, t in rows], "doc_id bigint, text string, ids string, row int, part int")


def expected_documents(rows, tokenizer):
    plain, start, out = Tokenizer.from_file(tokenizer), 0, []
    ids = [(k, plain.encode(t or "", add_special_tokens=False).ids + [1]) for k, t in rows]
    for key, own in sorted(ids, key=lambda r: (r[0] is not None, r[0] or 0, len(r[1]))):
        out.append((key, start, len(own), zlib.crc32(np.array(own, "<u4").tobytes()), own))
        start += len(own)
    return out


@pytest.mark.parametrize("block", [50, 1 << 17])
def test_written_files_read_back(spark, scratch, tokenizer, monkeypatch, block):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", block)
    rows = [(i * 3, t) for i, t in enumerate(ODD)] + [(9, "repeated key"), (None, "no key"), (-5, "first of all keys")]
    token_files.write_token_files(documents(spark, rows), f"{scratch}/t", tokenizer, end_id=1)
    expected = expected_documents(rows, tokenizer)
    got = token_files.read_documents(spark, f"{scratch}/t").orderBy("start").collect()
    assert [(*r[:4], np.frombuffer(r["ids"], "<u4").tolist()) for r in got] == expected

    every = [i for row in expected for i in row[4]]
    for start, stop in [(0, 1), (127, 129), (130, 3_000), (len(every) - 5, len(every) + 5), (7, 7), (0, len(every))]:
        pieces = token_files.read_span(spark, f"{scratch}/t", start, stop).orderBy("start").collect()
        assert [i for p in pieces for i in p["ids"]] == every[start:stop]


def test_no_documents(spark, scratch, tokenizer):
    token_files.write_token_files(documents(spark, []), f"{scratch}/t", tokenizer, end_id=1)
    assert token_files.read_documents(spark, f"{scratch}/t").collect() == []


def huffman_cost(counts):
    heap, cost = list(counts), 0
    heapq.heapify(heap)
    while len(heap) > 1:
        pair = heapq.heappop(heap) + heapq.heappop(heap)
        cost += pair
        heapq.heappush(heap, pair)
    return cost


def limited_cost(counts, most_bits):
    """The least coded size, by trying every falling run of lengths that fits a code."""
    counts = sorted(counts, reverse=True)

    def best(i, least, room):
        if i == len(counts):
            return 0
        fits = [b for b in range(least, most_bits + 1) if room >= 1 << (most_bits - b)]
        return min((counts[i] * b + best(i + 1, b, room - (1 << (most_bits - b))) for b in fits), default=10**9)

    return best(0, 1, 1 << most_bits)


def test_code_lengths_are_the_shortest_within_the_limit():
    rng = random.Random(1)
    for n in range(2, 9):
        counts = np.array([int(3 ** rng.uniform(0, 8)) for _ in range(n)])
        for most_bits in (3, 4, 5):
            lengths = token_files.code_lengths(counts, most_bits)
            assert lengths.max() <= most_bits and sum(2.0**-lengths) <= 1
            assert (counts * lengths).sum() == limited_cost(counts.tolist(), most_bits)
        assert (counts * token_files.code_lengths(counts, 30)).sum() == huffman_cost(counts.tolist())
    assert token_files.code_lengths(np.array([5])).tolist() == [1]
    with pytest.raises(ValueError):
        token_files.code_lengths(np.ones(9, int), 3)
