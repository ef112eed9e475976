"""Removal of long repeated strings against a brute-force version.  All texts are invented for the tests."""

import random
from collections import Counter

import numpy as np
import pytest

from offerlens.llm import suffix_dedup
from offerlens.llm.suffix_dedup import LENGTH


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeé", k=draw.randint(2, 7))) for _ in range(n))


def brute_force(texts):
    count = Counter(t[i : i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    for text in texts:
        gone = np.zeros(len(text) + 1, dtype=bool)
        for i in range(len(text) - LENGTH + 1):
            if count[text[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        yield int(gone.sum()), int((gone[:-1] & ~np.roll(gone, 1)[:-1]).sum()), kept


def check(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, kept string, start int")
    got = [(r.doc_id, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffix_dedup.remove_repeats(docs).collect()]
    want = [(i, *w) for (i, _), w in zip(rows, brute_force([(t or "").encode() for _, t in rows]))]
    assert sorted(got, key=str) == sorted(want, key=str)
    return want


def test_repeats_of_every_kind(spark):
    passage = prose(1, 150).encode()[:LENGTH].decode(errors="ignore")
    passage += "x" * (LENGTH - len(passage.encode()))  # exactly the length that counts
    rows = [
        (1, prose(2, 40) + passage + prose(3, 90)), (2, prose(4, 70) + passage), (3, prose(5, 200) + passage[1:]),  # one byte short
        (4, prose(6, 300)), (5, prose(6, 300)), (5, prose(6, 300)), (None, prose(6, 200)),  # copies and a part of them
        (6, prose(7, 120) * 2), (7, "ha " * 400), (8, "ha" * 150), (9, None), (10, ""), (None, None), (11, "\0" * 900), (12, prose(8, 60000)),
    ]
    want = check(spark, rows)
    assert want[0][1] >= LENGTH and want[2][1] == 0 and want[-1][1] == 0


@pytest.mark.parametrize("shard", [3, 50])
def test_passage_of_many_texts_is_dealt_over_shards(spark, monkeypatch, shard):
    monkeypatch.setattr(suffix_dedup, "SHARD", shard)
    passage = prose(9, 110)
    rows = [(i, prose(100 + i, 30 + i) + passage[i % 9 :] + prose(200 + i, 60)) for i in range(40)]
    check(spark, rows + [(50, rows[0][1]), (51, prose(10, 200))])


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert suffix_dedup.remove_repeats(docs).count() == 0


@pytest.mark.parametrize("letters", [1, 2, 20])
def test_suffixes_and_their_common_prefixes(letters):
    data = np.random.default_rng(letters).integers(65, 65 + letters, 700).astype(np.uint8)
    data[400:600] = data[:200]
    order, text = suffix_dedup.suffix_array(data), data.tobytes()
    assert order.tolist() == sorted(range(700), key=lambda i: text[i:])
    shared = suffix_dedup.common_prefixes(data, order, np.arange(0, 700, 50), 1000)
    for a, b in zip(order[:-1], order[1:]):
        n = int(shared[b])
        assert text[a : a + n] == text[b : b + n] and text[a + n : a + n + 1] != text[b + n : b + n + 1]
