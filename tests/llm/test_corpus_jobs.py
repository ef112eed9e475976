"""Small rows against plain versions of each job.  All texts are invented for the tests."""

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from offerlens.llm import chat, contamination, line_dedup, mixture, near_dup, order_minhash, paragraph_dedup, secrets, toxicity, url_filter

DOCS = "doc_id long, text string, source string, kept string, size int"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(seed, n):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=4)) for _ in range(n)]


def table(spark, texts):
    """Documents with two columns whose names the jobs also use."""
    rows = [(i, t, None if i == 2 else f"s{(i or 0) % 3}", "x", 1) for i, t in texts]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def docs(spark):
    base = words(1, 200)
    edited = base[:100] + ["Changed"] + base[101:]
    texts = [
        (0, " ".join(base)), (1, " ".join(edited)), (2, " ".join(base)), (3, None), (4, ""), (5, " \n\t"), (6, "Two words"),
        (7, "two WORDS"), (8, "\n".join(["A line that repeats"] * 3 + ["own line of eight"])), (9, "a line that repeats \nshort\nÉtat É"),
        (10, " ".join(words(2, 30000))), (None, "a line that repeats"), (11, "short\n" + " ".join(words(3, 60))),
        (12, "other\n" + " ".join(words(3, 60))), (12, "other\n" + " ".join(words(3, 60))),
    ]
    return table(spark, texts).cache()


def test_lines_stay_with_the_first_document(docs):
    got = {(r.doc_id, r.text, r.n_dropped) for r in line_dedup.dedup_lines(docs, batches=3).collect()}
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    first = {}
    for i, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        for line in text.split("\n"):
            first.setdefault(line.strip(" \t\v\f\r").translate(LOWER), i)
    want = set()
    for i, text in rows:
        lines = text.split("\n")
        kept = [x for x in lines if len(k := x.strip(" \t\v\f\r").translate(LOWER)) < 10 or first[k] == i]
        want.add((i, "\n".join(kept), len(lines) - len(kept)))
    assert got == want


def test_near_duplicates_match_all_pairs(docs):
    got = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_dup.near_duplicate_documents(docs).collect()}
    sets = {}
    for r in docs.where("doc_id is not null").collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").translate(LOWER))
        sets[r.doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    want = {(None, 0, None, True)}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    want |= {(i, len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert got == want


def test_near_copies_around_one_text_are_one_group(spark):
    base = words(9, 300)
    texts = [(50, " ".join(base))]
    for k in range(40):  # each is close to the base; two of them are not close to each other
        copy = list(base)
        for j in range(6):
            copy[(k * 7 + j * 49) % 300] = f"new{k}x{j}"
        texts.append((k, " ".join(copy)))
    groups = near_dup.near_duplicate_documents(table(spark, texts))
    assert [tuple(r) for r in groups.groupBy("component_id").count().collect()] == [(0, 41)]


def test_texts_that_share_a_passage_lose_no_link(spark):
    """Many texts are half alike, so they fill the same buckets; some also have a near copy."""
    passage, texts = words(50, 40), []
    for i in range(240):
        own = words(1000 + i, 22)
        texts.append((i, " ".join(passage + own)))
        if i % 12 == 0:
            texts.append((1000 + i, " ".join(passage + own[:-1] + ["end"])))
    got = {r.doc_id: r.component_id for r in near_dup.near_duplicate_documents(table(spark, texts)).collect()}
    assert got == {i: i % 1000 for i, _ in texts}


def test_paragraphs_stay_once(docs):
    got = {r.doc_id: (r.n_shared, r.n_removed, r.shared_from) for r in paragraph_dedup.dedup_paragraphs(docs).collect()}
    assert got[11] == (1, 0, [11]) and got[12] == (1, 1, [11])
    assert got[0] == (1, 0, [0]) and got[1] == (1, 1, [0]) and got[3] == (0, 0, [])


def test_passages_inside_other_lines_stay_once(spark):
    passage = words(20, 55)
    around = [words(21 + i, 90) for i in range(6)]
    wrapped = "\n".join(" ".join(passage[i : i + 5]) for i in range(0, 55, 5))
    texts = [
        (0, " ".join(around[0] + passage + around[1])), (1, " ".join(around[2] + passage + around[3])),
        (3, " ".join(around[4]) + "\n" + wrapped + "\nend"), (4, " ".join(around[5] + passage[:49])), (5, "ha " * 80),
    ]
    got = {r.doc_id: (r.n_shared, r.n_removed, r.shared_from, r.text) for r in paragraph_dedup.dedup_paragraphs(table(spark, texts)).collect()}
    assert got[0] == (1, 0, [0], texts[0][1])
    assert got[1] == (1, 1, [0], " ".join(around[2] + around[3]))
    assert got[3] == (11, 11, [0], " ".join(around[4]) + "\nend")
    assert got[4] == (0, 0, [], texts[3][1]) and got[5] == (0, 0, [], texts[4][1])


def test_texts_without_id_keep_what_occurs_once(spark):
    """Such rows, and rows that share an id, are told apart by their whole texts."""
    line, passage = " ".join(words(40, 12)), words(41, 60)
    texts = [(None, line + "\n" + " ".join(words(50 + i, 12))) for i in range(40)]
    texts += [(7, " ".join(words(100, 30) + passage)), (7, " ".join(words(101, 30) + passage + words(102, 5) + passage)), (8, line), (8, line)]
    rows = paragraph_dedup.dedup_paragraphs(table(spark, texts)).collect()
    assert len(rows) == len(texts) and [r.n_removed for r in rows if r.doc_id == 8] == [0, 0]
    assert sorted(r.text for r in rows if r.doc_id is None) == sorted(t.split("\n")[1] for i, t in texts if i is None)
    kept = " ".join(r.text for r in rows if r.doc_id == 7).split()
    assert kept.count(passage[30]) == 1 and set(words(100, 30) + words(101, 30) + words(102, 5)) <= set(kept)


def test_contamination_finds_every_shared_window(spark, docs):
    items = [(1, " ".join(words(1, 200)[150:160]).upper()), (2, "two, words!"), (3, None), (4, " ".join(words(3, 60)[:9] + ["end"])), (1, " ".join(words(2, 9)))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.n_hit, tuple(r.item_ids)) for r in contamination.find_contamination(docs, benchmark).collect() if r.n_hit}
    assert got == {(0, 10, ("1",)), (1, 10, ("1",)), (2, 10, ("1",)), (6, 2, ("2",)), (7, 2, ("2",)), (10, 9, ("1",))}


def test_fingerprints_follow_edits(docs):
    rows = {r.doc_id: r for r in order_minhash.fingerprint_documents(docs).collect()}
    assert rows[0].fingerprint == rows[2].fingerprint and rows[3].fingerprint == []
    assert rows[0].near_edited > 0.2 and rows[2].near_next == 0 and rows[3].near_next == 1
    text = " ".join(words(1, 200))
    assert rows[2].edited_text == text[: len(text) - len(text) // 4]  # the next text is empty


def test_mixture_meets_targets(spark):
    texts = [(i, " ".join(words(i, 100 + i % 7 * 100))) for i in range(300)] + [(900, None), (901, "")]
    rows = mixture.document_shares(table(spark, texts)).collect()
    by_source = {}
    for r in rows:
        assert r.taken <= 3 * r.size
        by_source.setdefault(r.source, []).append(r)
    assert len(rows) == len(texts)
    for group in by_source.values():
        assert sum(r.taken for r in group) == pytest.approx(group[0].target, abs=3 * mixture.BLOCK_WORDS)
    assert sum(g[0].target for g in by_source.values()) == pytest.approx(sum(r.size for r in rows))


def test_permutation_is_one_to_one(spark):
    for size in (1, 2, 3, 1000):
        moved = spark.range(size).select(mixture.permuted(F.col("id"), F.lit(size).cast("long"), F.lit("k")).alias("p"))
        assert sorted(r.p for r in moved.collect()) == list(range(size))


def test_chat_windows_read_back(spark):
    rows = [(1, 0, "system", "Be <|im_end|> brief.")]
    rows += [(1, t, "user" if t % 2 else "assistant", f"[INST] <\\s> {t} " + "word " * (t % 40)) for t in range(1, 600)]
    rows += [(2, None, None, None), (2, 1, "assistant", "one"), (2, 1, "assistant", "one"), (None, 3, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_conversations(turns, budget=300, history_tokens=60).cache()
    assert windows.agg(F.max("n_tokens")).first()[0] <= 300
    long = windows.where("conv_id = 1").orderBy("part", "window").select(
        "n_repeated", chat.read_turns(F.col("text")).alias("turns"), chat.read_loss(F.col("text"), F.col("loss_spans")).alias("loss")
    ).collect()
    assert all(w.turns[0].text == "Be <|im_end|> brief." for w in long)
    assert [tuple(t) for w in long for t in w.turns[w.n_repeated :]] == [r[2:] for r in rows[:600]]
    assert "".join(w.loss for w in long) == "".join(r[3] for r in rows[:600] if r[2] == "assistant")
    sizes = {r.conv_id: r.n_turns for r in chat.formatted_digests(turns).collect()}
    assert sizes == {1: 600, 2: 3, None: 1}


def test_secrets_follow_names():
    # Made-up credentials.
    text = 'k = "9fQ2xLr7TbVz0a"\ncolor = "lightgoldenrod"\ndb_password = k\ntoken: "abcdefABCDEF123"'
    found = [(kind, text[a:b]) for kind, a, b in secrets.find_secrets(text)]
    assert found == [("literal", "9fQ2xLr7TbVz0a"), ("assign", 'token: "abcdefABCDEF123')]
    assert secrets.find_secrets(None) == [] and secrets.find_secrets("AKIA" + "A1" * 7) == [("access", 0, 18)]
    assert secrets.find_secrets("password=" + "a.-" * 50_000)[0][0] == "assign"


def test_literals_beside_other_spans_match_all_pairs():
    draw = random.Random(3)
    for _ in range(200):
        taken, spans = ([("x", a, a + draw.randint(1, 9)) for a in draw.choices(range(90), k=draw.randint(0, 12))] for _ in range(2))
        assert secrets.outside(spans, taken) == [s for s in spans if not any(a < s[2] and s[1] < b for _, a, b in taken)]


def test_long_texts_full_of_secrets_are_scanned_in_time():
    # Made-up credentials: a base span and a literal on each line.
    text = "".join(f'token = "{i:016x}"\nmy_pwd = "Zq{i}xK9mP"\n' for i in range(100_000))
    assert len(secrets.find_secrets(text)) >= 200_000


@pytest.mark.parametrize("word", secrets.SENSITIVE)
def test_every_sensitive_name_reports_a_random_literal(word):
    literal = "q7RmZ2xVb9KqLw4T"  # made up for the test
    for name in (word, f"my_{word}"):
        text = f'{name} = "{literal}"'
        assert any(a <= text.index(literal) and b >= text.index(literal) + len(literal) for _, a, b in secrets.find_secrets(text))


def test_keys_that_are_plain_names_are_no_secrets():
    for literal in ("customer_id", "primaryKeyColumn2", "2024-01-01T00:00", "aes-128-cbc"):
        assert secrets.find_secrets(f'key = "{literal}"') == []


def test_toxicity_learns_marked_words(spark):
    rows = [(i, " ".join(words(i, 60)) + (" rotten zebra " if i % 3 == 0 else " ") + " ".join(words(-i, 30))) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    docs = table(spark, rows)
    weights = toxicity.train(docs, labels)
    scored = docs.where("doc_id >= 200").select("doc_id", toxicity.score(F.col("text"), weights).alias("score")).collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 3 == 0) for r in scored) >= 95
    assert toxicity.train(docs.limit(0), labels).sum() == 0


def test_url_rules_and_host_trust(spark):
    link = '<a href="http://bad.test/x">'
    pages = [(1, "http://A.bad.test/x?q", ""), (2, None, None), (3, "no scheme", ""), (4, "https://good.test/ok/1#f", ""), (5, "https://good.test", "")]
    pages += [(10 + i, f"http://farm.example/{i}", link) for i in range(3)] + [(30 + i, f"http://bad.test/{i}", "") for i in range(20)]
    rules = url_filter.rule_table(spark, [("bad.test", "/", "block"), ("test", "/ok/", "allow"), ("a.bad.test", "/x", "allow")])
    got = {r.page_id: r for r in url_filter.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert (got[1].host, got[1].path, got[1].rule, got[1].verdict) == ("a.bad.test", "/x", "a.bad.test/x", "allow")
    assert (got[2].host, got[3].path, got[3].verdict) == ("", "", "allow")
    assert got[4].rule == "test/ok/" and got[5].rule is None and got[5].path == ""
    assert {got[10 + i].verdict for i in range(3)} == {"block"}  # links to blocked pages


def test_hosts_with_mostly_blocked_pages_are_blocked(spark):
    urls = ["bets.site.test/de/1", "bets.site.test/de/2", "bets.site.test/en", "news.site.test/de/1"] + [f"news.site.test/en/{i}" for i in range(3)]
    urls += [f"{host}.site.test/en/{i}" for host in "abcdefgh" for i in range(3)]
    pages = spark.createDataFrame([(i, f"https://{url}", "") for i, url in enumerate(urls)], "page_id long, url string, html string")
    judged = url_filter.judge_pages(pages, url_filter.rule_table(spark, [("site.test", "/de/", "block")]))
    got = {(r.host, r.verdict) for r in judged.where("rule is null").collect()}
    assert got == {("bets.site.test", "block"), ("news.site.test", "allow")} | {(f"{host}.site.test", "allow") for host in "abcdefgh"}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (
        line_dedup.dedup_lines(none), near_dup.near_duplicate_documents(none), contamination.find_contamination(none, items),
        order_minhash.fingerprint_documents(none), mixture.document_shares(none), secrets.scan_secrets(none), paragraph_dedup.dedup_paragraphs(none),
    ):
        assert result.count() == 0
    assert contamination.find_contamination(docs, items).where("n_hit > 0").count() == 0
