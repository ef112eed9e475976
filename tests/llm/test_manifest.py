"""Proofs of a document table against a plain version.  All rows are invented for the tests."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from offerlens.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string, n int"


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def plain_leaf(row, more=0):
    values = [row[0], row[1], row[2], None if row[3] is None else row[3] + more, row[4]]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    """The root, and the runs and places on every leaf's way to it."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at):
            way.append((nodes[i // 2 * 2 : i // 2 * 2 + 2], i % 2))
        at = [i // 2 for i in at]
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], ways


def plain_audit(rows, wrong):
    languages = defaultdict(list)
    for row in rows:
        languages[row[2]].append((row[0] is not None, row[0] or 0, plain_leaf(row), row))
    order = sorted(languages, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: plain_tree([leaf for *_, leaf, _ in sorted(languages[x], key=lambda r: r[:3])]) for x in order}
    root, ups = plain_tree([trees[x][0] for x in order])
    for language, up in zip(order, ups):
        for (*_, leaf, row), way in zip(sorted(languages[language], key=lambda r: r[:3]), trees[language][1]):
            proof = digest(*(node for run, i in way + up for j, node in enumerate(run) if j != i))
            top = plain_leaf(row, 1) if wrong(row) else leaf
            for run, i in way + up:
                top = digest(*run[:i], top, *run[i + 1 :])
            yield row[0], leaf, trees[language][0], root, proof, top, top == root


@pytest.mark.parametrize("levels", [2, 10])
def test_proofs_match_a_plain_version(spark, levels):  # small blocks give many tiers
    rows = [(i * 3, "s", "en", i, f"text {i}") for i in range(37)] + [(i, None, None, None, None) for i in range(5)]
    rows += [(7, "s", "de", 4, "Ärger"), (7, "s", "é", 4, ""), (None, "s", "en", 1, "x"), (3, "s", "en", 1, "text 1"), (3, "s", "en", 1, "text 1")]
    rows += [(i, "s", f"l{i}", 1, "y" * 5000) for i in range(9)]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    wrong = F.when(F.col("doc_id") % 2 == 0, manifest.leaf_digest(n_chars=F.col("n_chars") + 1)).otherwise(manifest.leaf_digest())
    got = sorted(map(str, map(tuple, manifest.audit(docs, wrong, levels).collect())))
    assert got == sorted(map(str, plain_audit(rows, lambda r: r[0] is not None and r[0] % 2 == 0)))


def test_versions_share_untouched_nodes():
    tree = manifest.build([digest(str(i)) for i in range(11)], 4)
    version = manifest.replaced(tree, 4, 2, digest("other"))
    assert version.digest != tree.digest and version.right is tree.right and version.left.right is tree.left.right
    assert manifest.replaced(version, 4, 2, digest("2")) == tree


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(1, "s", "en", 1, "x", "", 1)], SCHEMA)
    row = manifest.audit(docs).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and row.proof_sha256 == digest()
    assert manifest.audit(docs.where("false")).count() == 0
