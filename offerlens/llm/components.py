"""Connected components of a graph given as pairs, in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.session import materialize, new_work_dir


ROWS_PER_FILE = 250_000


def connected_components(pairs: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """node, component (the smallest node reachable) for every node of ``pairs`` in a pair of two.

    Alternating star contraction: link every node's larger neighbours to its
    smallest neighbour, then every node and its smaller neighbours to the
    smallest of them, until every component is one star.  The minima are written
    before they are joined back, so Spark can split the rows of a node with very
    many neighbours over tasks.  What is written goes into as many files as its
    rows need, since small graphs would otherwise cost mostly empty tasks.
    """
    folder = new_work_dir(pairs.sparkSession, "components")
    low, high = F.least(a, b), F.greatest(a, b)
    edges = materialize(pairs.where(F.col(a) != F.col(b)).select(high.alias("u"), low.alias("v")).distinct(), f"{folder}/0")
    size, turn = edges.count(), 0

    def keep(df: DataFrame, name: str) -> DataFrame:
        """No step makes more rows than the edges have in both directions."""
        return materialize(df.coalesce(-(-2 * size // ROWS_PER_FILE)), f"{folder}/{turn}-{name}")

    while size:
        turn += 1
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = keep(both.groupBy("u").agg(F.least(F.min("v"), "u").alias("m")), "large")
        large = keep(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "linked")
        least = keep(large.groupBy("u").agg(F.min("v").alias("m")), "small")
        moved = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = keep(moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "edges")
        size = edges.count()
        # In a star the smaller end of an edge is the center, which has no smaller neighbour.
        if edges.join(edges.select(F.col("u").alias("v")).distinct(), "v", "left_semi").isEmpty() and size == least.count():
            break
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def merged_components(groups: DataFrame, pairs: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``groups`` (node, component) after ``pairs`` have linked some of their nodes, or nodes that are in none."""
    ends = pairs.select(F.monotonically_increasing_id().alias("pair"), F.array(a, b).alias("ends")).select("pair", F.explode("ends").alias("node"))
    folder = new_work_dir(pairs.sparkSession, "merged-components")
    ends = materialize(ends, f"{folder}/ends")
    placed = ends.join(groups, "node", "left").select("pair", F.coalesce("component", "node").alias("component"))
    joined = placed.groupBy("pair").agg(F.min("component").alias("a"), F.max("component").alias("b"))
    links = materialize(connected_components(joined).toDF("component", "smallest"), f"{folder}/links")
    known = groups.unionByName(ends.select("node", F.col("node").alias("component")).join(groups, "node", "left_anti").distinct())
    return known.join(links, "component", "left").select("node", F.coalesce("smallest", "component").alias("component"))
