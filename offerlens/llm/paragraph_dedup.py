"""Remove passages that occur in several documents, exactly or nearly.

Paragraphs (lines of at least ``MIN_WORDS`` words) are banded by MinHash.
``BANDS`` bands of ``ROWS`` minima find 99 of 100 pairs at the threshold, and
practically all closer ones.  Colliding paragraphs are verified by the exact
Jaccard similarity of their word runs.  Connected components of the verified
pairs say which paragraphs go: all but the first one of each.

A passage can also be part of longer lines, or be wrapped into short ones.  So
every run of ``RUN`` words or more that occurred before is taken out as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.line_dedup import without_lines
from offerlens.llm.near_dup import NearDuplicates
from offerlens.llm.shared_runs import repeated_runs, without_runs
from offerlens.llm.text import NO_ID, SPACES, keyed_documents
from offerlens.session import drop_work_dir, materialize, new_work_dir
from offerlens.sources.tables import read_table

MIN_WORDS = 10
SIMILARITY = 0.75
BANDS = 12
ROWS = 4


def paragraphs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every line with ``min_words`` words or more: its place (owner, text_hash, pos), its text and a new id.

    The ids differ between runs, so write the rows before using them twice.
    """
    lines = keyed_documents(docs).select("owner", "text_hash", F.posexplode(F.split("text", "\n")).alias("pos", "text"))
    long_enough = F.regexp_count("text", F.lit(f"[^{SPACES}]+")) >= min_words
    return lines.where(long_enough).select(F.monotonically_increasing_id().alias("id"), "owner", "text_hash", "pos", "text")


def similar_lines(docs: DataFrame, min_words: int, similarity: float, folder: str) -> DataFrame:
    """owner, text_hash, pos, first and removed of every line that has a near copy elsewhere.

    ``first`` is the owner of the first line of its group, the only one that stays.
    """
    spark = docs.sparkSession
    # Written once: candidate search and verification read the paragraphs several times, and cutting texts is slow.
    passing = new_work_dir(spark, "paragraph-texts")
    items = materialize(paragraphs(docs, min_words), f"{passing}/items")
    found = NearDuplicates(items, similarity, BANDS, ROWS)
    groups = materialize(found.groups().select("id", "component"), f"{passing}/groups")
    drop_work_dir(spark, found.folder)
    several = groups.groupBy("component").agg(F.count("*").alias("copies")).where("copies > 1").select("component")
    members = groups.join(several, "component").join(items.drop("text"), "id").drop("id")
    members = materialize(members, f"{folder}/similar-lines")
    drop_work_dir(spark, passing)
    place = F.struct("owner", "text_hash", "pos")
    # A row that is in the table twice is no copy of itself.
    firsts = members.groupBy("component").agg(F.min(place).alias("at"), F.max(place).alias("last")).where("at != last")
    firsts = materialize(firsts.drop("last"), f"{folder}/first-lines")
    return members.join(firsts, "component").select(
        "owner", "text_hash", "pos", F.col("at.owner").alias("first"), (place != F.col("at")).alias("removed")
    )


def dedup_paragraphs(docs: DataFrame, min_words: int = MIN_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): what it shares with other rows, and its text without repeats.

    Returns doc_id, n_lines, n_shared (lines with a near copy anywhere, or with
    words of a repeated run), n_removed (those that go or lose words, as theirs
    is not the first copy), shared_from (the sorted doc_ids that hold the first
    copies, which may be its own) and text.  The first copy is the one in the
    smallest doc_id, then the highest line.  Null or empty text is one empty
    line and shares nothing.
    """
    spark = docs.sparkSession
    folder, passing = new_work_dir(spark, "paragraphs"), new_work_dir(spark, "passages")
    members = similar_lines(docs, min_words, similarity, passing)
    rows = keyed_documents(docs)
    runs = repeated_runs(rows.select("owner", "text_hash", "text"), passing)
    members = members.withColumn("firsts", F.array("first"))
    by_row = members.unionByName(runs, allowMissingColumns=True).groupBy("owner", "text_hash").agg(
        F.collect_set("pos").alias("lines"),
        F.collect_set(F.when(F.col("removed"), F.col("pos"))).alias("gone"),
        F.flatten(F.collect_set("runs")).alias("runs"),
        F.flatten(F.collect_set("cut")).alias("cut"),
        F.array_sort(F.array_except(F.flatten(F.collect_set("firsts")), F.array(F.lit(NO_ID)))).alias("shared_from"),
    )
    by_row = materialize(by_row, f"{folder}/by-row")
    drop_work_dir(spark, passing)
    none = F.array().cast("array<int>")
    joined = rows.join(by_row, ["owner", "text_hash"], "left").withColumns({c: F.coalesce(c, none) for c in ("lines", "gone", "runs", "cut")})
    has_runs = F.size("runs") > 0
    # Only texts with repeated runs go to Python.
    joined = joined.withColumn("rest", without_runs(F.when(has_runs, F.col("text")), "lines", "gone", "runs", "cut"))
    return joined.withColumn("kept", without_lines(F.col("text"), F.col("gone"))).select(
        "doc_id", "kept.n_lines",
        F.when(has_runs, F.col("rest.n_shared")).otherwise(F.size("lines").cast("long")).alias("n_shared"),
        F.when(has_runs, F.col("rest.n_removed")).otherwise(F.size("gone").cast("long")).alias("n_removed"),
        F.coalesce("shared_from", F.array().cast("array<long>")).alias("shared_from"),
        F.when(has_runs, F.col("rest.text")).otherwise(F.col("kept.text")).alias("text"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents share passages, with whom, and a digest of what each keeps."""
    kept = dedup_paragraphs(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return kept.select("doc_id", "n_lines", "n_shared", "n_removed", "shared_from", F.sha2("text", 256).alias("kept_sha256"))
