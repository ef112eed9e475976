"""Find benchmark passages in training documents by winnowing.

A text's fingerprints are the smallest hash of ``GRAM`` words in a row in
every window of ``WINDOW_GRAMS`` such hashes.  Two texts that share
``GRAM + WINDOW_GRAMS - 1`` = 10 words in a row therefore share a
fingerprint, although only about two in seven hashes are kept.  Documents
and benchmark items that share one are candidates; in candidate documents the
hits are extended to every word that lies in an occurrence of an item window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.text import ascii_lower, at, keyed_documents, let, runs_of, split_words
from offerlens.session import materialize, new_work_dir
from offerlens.sources.tables import read_table

GRAM = 5
WINDOW_GRAMS = 6
WINDOW = GRAM + WINDOW_GRAMS - 1
#: Everything but a-z, 0-9 and characters beyond ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_KEY = ["owner", "text_hash"]


def words(text: Column) -> Column:
    return split_words(ascii_lower(text), SEPARATORS)


def placed_runs(tokens: Column, length: int) -> Column:
    """The same hashes with the position of their first word."""
    return F.transform(
        runs_of(tokens, length), lambda h, i: F.struct(i.alias("pos"), F.lit(length).alias("length"), h.alias("hash"))
    )


def winnowed(tokens: Column) -> Column:
    """The distinct fingerprints of an array of words."""
    least = let(
        runs_of(tokens, GRAM),
        lambda g: F.slice(
            F.transform(g, lambda x, i: F.least(x, *[at(g, i + j) for j in range(1, WINDOW_GRAMS)])),
            F.lit(1),
            F.greatest(F.size(g) - (WINDOW_GRAMS - 1), F.lit(0)),
        ),
    )
    return F.array_distinct(least)


def item_windows(items: DataFrame) -> DataFrame:
    """item_id, length, hash of every window of WINDOW words; a shorter item is one window."""
    length = F.least(F.size("tokens"), F.lit(WINDOW))
    by_length = F.array(*[runs_of(F.col("tokens"), n) for n in range(1, WINDOW + 1)])
    return (
        items.where(F.size("tokens") > 0)
        .select("item_id", length.alias("length"), F.explode(F.element_at(by_length, length)).alias("hash"))
        .distinct()
    )


def covered(hits: Column) -> Column:
    """How many words the (pos, length) spans of ``hits`` cover together."""
    zero = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).alias("end"))

    def add(done: Column, hit: Column) -> Column:
        end = F.greatest(done["end"], hit["pos"] + hit["length"])
        return F.struct((done["total"] + end - F.greatest(done["end"], hit["pos"])).alias("total"), end.alias("end"))

    return F.aggregate(F.array_sort(hits), zero, add, lambda done: done["total"])


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_words, n_hit, and the items that occur in it.

    ``benchmark`` has item_id and text.  ``item_ids`` is sorted by the ids'
    text.  A text without words, or null, has and hits nothing.  Repeated
    items count once by item_id; repeated documents each get a row.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "contamination")
    tokens = keyed_documents(docs).withColumn("tokens", words(F.col("text"))).drop("text")
    items = benchmark.select("item_id", words(F.col("text")).alias("tokens"))
    # Written first, so Spark knows their size and broadcasts them only if they are small.
    windows = materialize(item_windows(items), f"{work}/item-windows")
    marks = materialize(items.select(F.explode(winnowed(F.col("tokens"))).alias("fingerprint")).distinct(), f"{work}/item-fingerprints")
    prints = tokens.select(*_KEY, F.explode(winnowed(F.col("tokens"))).alias("fingerprint"))
    found = [prints.join(marks, "fingerprint", "left_semi").select(*_KEY)]
    # Items shorter than a window are outside the guarantee: look up all runs of their lengths (at most nine).
    short = sorted(r["length"] for r in windows.where(F.col("length") < WINDOW).select("length").distinct().collect())
    for n in short:
        runs = tokens.select(*_KEY, F.explode(F.array_distinct(runs_of(F.col("tokens"), n))).alias("hash"))
        found.append(runs.join(windows.where(F.col("length") == n), "hash", "left_semi").select(*_KEY))
    candidates = materialize(reduce(DataFrame.unionByName, found).distinct(), f"{work}/candidates")
    runs = tokens.join(candidates, _KEY, "left_semi").select(
        *_KEY, F.explode(F.flatten(F.array(*[placed_runs(F.col("tokens"), n) for n in [*short, WINDOW]]))).alias("run")
    ).select(*_KEY, "run.*")
    hits = (
        runs.join(windows, ["length", "hash"])
        .groupBy(*_KEY)
        .agg(
            covered(F.collect_set(F.struct("pos", "length"))).alias("n_hit"),
            F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"),
        )
    )
    return tokens.select("doc_id", *_KEY, F.size("tokens").cast("long").alias("n_words")).join(hits, _KEY, "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how many of their words."""
    found = find_contamination(
        read_table(spark, data_dir, "documents", ["doc_id", "text"]), read_table(spark, data_dir, "benchmark", ["item_id", "text"])
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
