"""Drop lines that an earlier document already has.

The hashes of all lines seen so far live in sorted runs, as in a
log-structured store.  A batch of documents is one pass: its line hashes are
merge-anti-joined with every run, and the new ones are written as one more
run.  When a level holds ``FANOUT`` runs they are merged into one run of the
next level, so a batch meets few runs and a hash is rewritten rarely.  Runs
are bucketed and sorted by hash; a batch is shuffled to them, they never move.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.text import SPACES, ascii_lower, at, keyed_documents, let
from offerlens.session import materialize, new_work_dir, shuffle_partitions
from offerlens.sources.tables import read_table

MIN_CHARS = 10
FANOUT = 2
BATCHES = 4
_HASH = ["h1", "h2"]


def line_hashes(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """owner, text_hash, pos, h1, h2 of every line long enough to compare.

    A line is compared without white space at its ends and with A-Z in lower
    case.  Two 64-bit hashes identify it.  ``text_hash`` tells apart rows that
    share a doc_id.
    """
    lines = keyed_documents(docs).select(
        "owner", "text_hash", F.posexplode(F.split(ascii_lower(F.col("text")), "\n")).alias("pos", "line")
    )
    key = F.btrim("line", F.lit(SPACES))
    return (
        lines.withColumn("key", key)
        .where(F.length("key") >= min_chars)
        .select("owner", "text_hash", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )


class LineRuns:
    """The line hashes of all batches so far, each with the smallest doc_id of its batch that has it."""

    def __init__(self, spark: SparkSession, fanout: int = FANOUT):
        self.spark = spark
        self.fanout = fanout
        self.buckets = shuffle_partitions(spark)
        self.folder = new_work_dir(spark, "line-runs")
        self.levels: list[list[str]] = [[]]

    def _write(self, hashes: DataFrame, level: int) -> str:
        """Write one sorted run; the table entry only tells Spark how its files are laid out."""
        name = f"line_run_{uuid.uuid4().hex}"
        (
            hashes.repartition(self.buckets, *_HASH)
            .write.format("parquet")
            .bucketBy(self.buckets, *_HASH)
            .sortBy(*_HASH)
            .option("path", f"{self.folder}/{name}")
            .saveAsTable(name)
        )
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(name)
        return name

    def _compact(self) -> None:
        """Merge full levels upwards.  Runs share no hash, so merging is only a union."""
        level = 0
        while level < len(self.levels):
            runs = self.levels[level]
            if len(runs) >= self.fanout:
                merged = self.spark.table(runs[0])
                for name in runs[1:]:
                    merged = merged.unionByName(self.spark.table(name))
                self.levels[level] = []
                self._write(merged, level + 1)
                self._forget(runs)
            level += 1

    def _forget(self, names) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def add(self, batch: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
        """Add ``batch`` and return its repeated lines: owner, text_hash, pos.

        A line repeats if an earlier batch has it, or if another document of
        this batch with a smaller doc_id has it.
        """
        self._compact()
        lines = materialize(line_hashes(batch, min_chars), f"{self.folder}/lines-{uuid.uuid4().hex[:12]}")
        fresh = lines.groupBy(*_HASH).agg(F.min("owner").alias("owner"))
        for runs in self.levels:
            for name in runs:
                fresh = fresh.join(self.spark.table(name).select(*_HASH), _HASH, "left_anti")
        run = self.spark.table(self._write(fresh, 0))
        # With the owner in the key, a line that very many documents share spreads over all tasks.
        return lines.join(run, [*_HASH, "owner"], "left_anti").select("owner", "text_hash", "pos")

    def close(self) -> None:
        """Take the runs out of the session's catalog; their files stay in the work folder."""
        for runs in self.levels:
            self._forget(runs)


def without_lines(text: Column, dropped: Column) -> Column:
    """(n_lines, kept text) after dropping the lines at the 0-based positions in ``dropped``."""
    return let(
        F.split(text, "\n"),
        lambda ls: F.struct(
            F.size(ls).cast("long").alias("n_lines"),
            F.when(F.size(dropped) == 0, F.array_join(ls, "\n"))
            .otherwise(F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(ls) - 1), dropped), lambda i: at(ls, i)), "\n"))
            .alias("text"),
        ),
    )


def dedup_lines(docs: DataFrame, batches: int = BATCHES, min_chars: int = MIN_CHARS, fanout: int = FANOUT, keep=()) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) with its repeated lines gone: doc_id, n_lines, n_dropped, text.

    Lines of ``min_chars`` or more that several documents hold stay only in
    the one with the smallest doc_id, with all their repeats there.  Null or
    empty text is one empty line.  Documents go in by ascending doc_id, in
    ``batches`` passes.  Rows that share a doc_id count as one document.  With
    ``keep``, the result is those columns of ``docs`` and the new text.
    """
    rows, docs = keyed_documents(docs, keep), docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    shares = [i / batches for i in range(1, batches)]
    bounds = docs.agg(F.percentile_approx("doc_id", shares, 1000).alias("b")).first()["b"] if shares else []
    bounds = sorted(set(bounds or []))
    runs = LineRuns(docs.sparkSession, fanout)
    dropped = None
    for low, high in zip([None, *bounds], [*bounds, None]):
        part = F.lit(True)
        if low is not None:
            part = F.col("doc_id") > low
        if high is not None:
            part = part & (F.col("doc_id") <= high)
        else:
            part = part | F.col("doc_id").isNull()
        found = materialize(runs.add(docs.where(part), min_chars), f"{runs.folder}/dropped-{uuid.uuid4().hex[:12]}")
        dropped = found if dropped is None else dropped.unionByName(found)
    runs.close()
    gone = dropped.groupBy("owner", "text_hash").agg(F.collect_set("pos").alias("gone"))
    none = F.array().cast("array<int>")
    joined = rows.join(gone, ["owner", "text_hash"], "left").withColumn("gone", F.coalesce("gone", none))
    kept = joined.withColumn("kept", without_lines(F.col("text"), F.col("gone")))
    if keep:
        return kept.select("others.*", "kept.text")
    return kept.select("doc_id", "kept.n_lines", F.size("gone").cast("long").alias("n_dropped"), "kept.text")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses to earlier ones, and a digest of what it keeps."""
    kept = dedup_lines(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
