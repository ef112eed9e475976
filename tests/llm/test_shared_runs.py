"""Repeated runs of words against a plain comparison of every run."""

import random

from offerlens.llm.shared_runs import RUN, repeated_runs
from offerlens.session import new_work_dir


def plain_runs(texts: dict[int, str]) -> dict[int, tuple[set, set, set]]:
    """For each owner the repeated runs, those to take out, and the owners of the first copies."""
    places: dict[tuple, list] = {}
    for owner, text in texts.items():
        words = (text or "").split()
        for i in range(len(words) - RUN + 1):
            places.setdefault(tuple(words[i : i + RUN]), []).append((owner, i))

    def overlap(later, first):
        return later[0] == first[0] and later[1] - first[1] < RUN

    found: dict[int, tuple[set, set, set]] = {}
    for copies in places.values():
        first = min(copies)
        if overlap(max(copies), first):
            continue
        for owner, word in copies:
            runs, cut, firsts = found.setdefault(owner, (set(), set(), set()))
            runs.add(word)
            firsts.add(first[0])
            if not overlap((owner, word), first):
                cut.add(word)
    return found


def test_repeated_runs_match_a_plain_comparison(spark):
    rng = random.Random(3)

    def words(n):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))

    passages = [words(n) for n in (49, 50, 51, 75, 140)]
    texts = {i: " ".join([words(rng.randrange(30)), rng.choice(passages), words(rng.randrange(3)), rng.choice(passages)]) for i in range(60)}
    long = passages[4].split()
    # Parts of a passage that overlap each other, so that stretches are equal in part only.
    texts |= {100 + i: " ".join([words(5), *long[i * 7 : i * 7 + 60], words(5)]) for i in range(11)}
    texts |= {200: "a " * 200, 201: "a b c " * 40, 202: "a " * 70, 203: "x y " * 30, 204: "", 205: None, 206: texts[3]}
    rows = [(owner, 0, text) for owner, text in texts.items()]
    rows.append(rows[5])  # a row that is there twice is no copy of itself
    table = spark.createDataFrame(rows, "owner long, text_hash long, text string")
    got: dict[int, tuple[set, set, set]] = {}
    for row in repeated_runs(table, new_work_dir(spark, "test-runs")).where("size(runs) > 0").collect():
        for known, more in zip(got.setdefault(row.owner, (set(), set(), set())), (row.runs, row.cut, row.firsts)):
            known.update(more)
    assert got == plain_runs(texts)
