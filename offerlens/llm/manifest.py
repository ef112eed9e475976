"""A Merkle tree over a document table: one root digest vouches for every row.

The documents of a language form a binary tree in order of doc_id, and the
languages' roots form one more.  Trees are cut into aligned blocks of
``2**levels`` nodes.  A task builds a block, the blocks' tops are the leaves of the
next, much smaller tier, and the digests beside each block's way up come back down.

Within a block the tree is persistent.  A leaf as a receiver has it makes a new
version: only the leaf's ancestors are copied, all other nodes are shared.  The
version's top then goes on up by the digests beside the block's way, so no task
ever sees more than a block, however many versions there are.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.operators.ranking import row_number_global
from offerlens.session import materialize, new_work_dir

LEVELS = 10
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_NODES = "tree string, n long, pos long, digest string"


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a document's fields, each with its length in bytes; ``changed`` replaces columns by name."""
    texts = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Node(NamedTuple):
    digest: str
    left: Node | None = None
    right: Node | None = None  # missing under the last node of a level of odd length


def digest_of(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _parent(left: Node, right: Node | None) -> Node:
    return Node(digest_of(left.digest, right.digest) if right else digest_of(left.digest), left, right)


def build(digests: list[str], height: int) -> Node:
    nodes = [Node(d) for d in digests]
    for _ in range(height):
        nodes = [_parent(nodes[i], nodes[i + 1] if i + 1 < len(nodes) else None) for i in range(0, len(nodes), 2)]
    return nodes[0]


def replaced(node: Node, height: int, at: int, digest: str) -> Node:
    """The version of a tree whose leaf ``at`` is ``digest``; it shares all nodes but that leaf's ancestors."""
    if not height:
        return Node(digest)
    if at >> (height - 1) & 1:
        return _parent(node.left, replaced(node.right, height - 1, at, digest))
    return _parent(replaced(node.left, height - 1, at, digest), node.right)


def way_up(node: Node, height: int, at: int) -> list[str]:
    """For each level above leaf ``at``, lowest first: the sibling's digest after its side, < or >, or nothing."""
    steps = []
    for level in reversed(range(height)):
        if at >> level & 1:
            steps.append("<" + node.left.digest)
            node = node.right
        else:
            steps.append(">" + node.right.digest if node.right else "")
            node = node.left
    return steps[::-1]


def folded(digest: str, steps: list[str]) -> str:
    """The root that ``digest`` leads to by the siblings in ``steps``."""
    for step in steps:
        digest = digest_of(step[1:], digest) if step[:1] == "<" else digest_of(digest, step[1:])
    return digest


def _blocks(nodes: DataFrame, levels: int):
    """``nodes`` by block, with their tree's number of blocks and the levels that a block has above its leaves."""
    needed = F.when(F.col("n") > 1, F.length(F.bin(F.col("n") - 1))).otherwise(0)  # levels over all n nodes
    blocks = F.shiftright(F.col("n") - 1, levels) + 1
    placed = nodes.withColumns({"block": F.shiftright("pos", levels), "blocks": blocks, "height": F.least(needed, F.lit(levels))})
    return placed.groupBy("tree", "block")


def _top(rows: pd.DataFrame) -> pd.DataFrame:
    first = rows.iloc[0]
    top = build(rows.sort_values("pos")["digest"].tolist(), int(first["height"]))
    return pd.DataFrame({"tree": [first["tree"]], "n": first["blocks"], "pos": first["block"], "digest": top.digest})


def _ways(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    rows, height = rows.sort_values("pos"), int(rows["height"].iloc[0])
    top, rest = build(rows["digest"].tolist(), height), list(above["steps"].iloc[0])
    ways = [way_up(top, height, i) + rest for i in range(len(rows))]
    return pd.DataFrame({"tree": rows["tree"], "pos": rows["pos"], "subroot": above["subroot"].iloc[0], "root": above["root"].iloc[0], "steps": ways})


def _ways_to_root(nodes: DataFrame, levels: int, folder: str, at_top: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """tree, pos, subroot, root and steps of every node; ``at_top`` gives them for the trees' roots."""
    if (nodes.agg(F.max("n")).first()[0] or 0) <= 1:
        return at_top(nodes)
    tops = materialize(_blocks(nodes, levels).applyInPandas(_top, _NODES), f"{folder}/tops")
    above = _ways_to_root(tops, levels, f"{folder}/up", at_top).withColumnRenamed("pos", "block")
    ways = _blocks(nodes, levels).cogroup(above.groupBy("tree", "block")).applyInPandas(_ways, "tree string, pos long, subroot string, root string, steps array<string>")
    return materialize(ways, f"{folder}/ways")


def _placed(rows: DataFrame, order) -> DataFrame:
    """``rows`` with their position in their tree, and the tree's size."""
    ranked = row_number_global(rows, order, "place")
    trees = ranked.groupBy("tree").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    return ranked.join(trees, "tree").withColumn("pos", F.col("place") - F.col("first")).drop("place", "first")


def _prove(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    rows, height = rows.sort_values("pos"), int(rows["height"].iloc[0])
    top, rest, root = build(rows["leaf"].tolist(), height), list(above["steps"].iloc[0]), above["root"].iloc[0]
    upper = "".join(step[1:] for step in rest)
    proofs = [digest_of(*(step[1:] for step in way_up(top, height, i)), upper) for i in range(len(rows))]
    roots = [folded(replaced(top, height, i, leaf).digest, rest) for i, leaf in enumerate(rows["received"])]
    return pd.DataFrame(
        {
            "doc_id": rows["doc_id"], "leaf": rows["leaf"], "subroot": above["subroot"].iloc[0], "root": root,
            "proof_sha256": proofs, "folded_root": roots, "verified": [r == root for r in roots],
        }
    )


def audit(docs: DataFrame, received: Column | None = None, levels: int = LEVELS) -> DataFrame:
    """Every document's leaf, its tree's and the whole table's root, and whether ``received`` leads to that root.

    ``received`` is the leaf digest of the row as somebody else has it, by
    default the row's own.  ``folded_root`` is the root that follows from it and the
    siblings on its way, whose digest is ``proof_sha256``.

    Rows of one language ascend by doc_id, a missing one first, then by leaf,
    so repeated rows and keys have a place too.  A missing language is a
    language of its own, before the others.  An empty table gives no rows.
    """
    leaf = leaf_digest()
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),  # sorts like the language, null first
        leaf.alias("leaf"), (leaf if received is None else received).alias("received"),
    )
    folder = new_work_dir(docs.sparkSession, "manifest")
    leaves = materialize(_placed(rows, ["tree", F.col("doc_id").asc_nulls_first(), "leaf"]), f"{folder}/leaves")

    def over_languages(subroots: DataFrame) -> DataFrame:
        whole = _placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("language"), "digest"), ["language"])
        whole = materialize(whole, f"{folder}/languages")
        ways = _ways_to_root(whole.select("tree", "n", "pos", "digest"), levels, f"{folder}/root", lambda top: top.select(
            "tree", "pos", F.col("digest").alias("subroot"), F.col("digest").alias("root"), F.array().cast("array<string>").alias("steps")))
        return whole.join(ways.drop("tree"), "pos").select(F.col("language").alias("tree"), F.lit(0).cast("long").alias("pos"), F.col("digest").alias("subroot"), "root", "steps")

    tops = materialize(_blocks(leaves.withColumnRenamed("leaf", "digest"), levels).applyInPandas(_top, _NODES), f"{folder}/tops")
    above = _ways_to_root(tops, levels, f"{folder}/up", over_languages).withColumnRenamed("pos", "block")
    return _blocks(leaves, levels).cogroup(above.groupBy("tree", "block")).applyInPandas(
        _prove, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    )
