"""Find runs of ``RUN`` words or more that occur again, wherever they stand in a text.

A run may begin and end inside a line or go over several lines.  First, the
words choose some places of each text: among every ``RUN - PIECE + 1``
neighbouring pieces of ``PIECE`` words, the one with the smallest hash.  So
every run of ``RUN`` words chooses one piece, and equal runs choose equal ones.
Only runs whose piece occurs again can occur again themselves.

The runs that choose the same place of a text follow each other, and together
they are a stretch.  Most stretches of a copied passage are equal as a whole, so
one of them stands for all when single runs are compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from offerlens.llm.near_dup import rolling_hashes, word_lists
from offerlens.llm.text import SPACES
from offerlens.session import drop_work_dir, materialize, new_work_dir, release_shuffles

RUN = 50
PIECE = 31
_WINDOW = RUN - PIECE + 1
_CUT = StructType([StructField("n_shared", LongType()), StructField("n_removed", LongType()), StructField("text", StringType())])
_WORD = re.compile(f"[^{SPACES}]+")


def chosen_pieces(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every run of ``words`` the number of the piece it chooses, and the hashes of all pieces."""
    if len(words) < RUN:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = rolling_hashes(words, PIECE)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, _WINDOW)
    return windows.argmin(axis=1) + np.arange(len(windows)), hashes


def _rows(keys: list[pa.Array], found: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.RecordBatch:
    """For every text its arrays in ``found``, one row for each element, after the text's ``keys``."""
    source = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
    values = [pa.array(np.concatenate(column)) for column in zip(*found)]
    return pa.RecordBatch.from_arrays([*(key.take(source) for key in keys), *values], names)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for words in word_lists(batch.column("text")):
            chosen, hashes = chosen_pieces(words)
            at = np.unique(chosen)
            found.append((at.astype(np.int32), hashes[at].view(np.int64)))
        if found:
            yield _rows([batch.column("owner"), batch.column("text_hash")], found, ["owner", "text_hash", "word", "piece"])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs that choose each of ``places``: the first one's word, their number, and two hashes of all their words."""
    for batch in batches:
        found = []
        for words, places in zip(word_lists(batch.column("text")), batch.column("places")):
            chosen = chosen_pieces(words)[0]
            at, first, runs = np.unique(chosen, return_index=True, return_counts=True)
            wanted = np.isin(at, np.asarray(places.values))
            first, runs = first[wanted], runs[wanted]
            # The first and the last run overlap, so together they hold every word.
            one, two = (
                h[first] * np.uint64(2 * RUN + 1) + h[first + runs - 1] + runs.astype(np.uint64)
                for h in (rolling_hashes(words, RUN), rolling_hashes(words, RUN, backwards=True))
            )
            found.append((first.astype(np.int32), runs.astype(np.int32), one.view(np.int64), two.view(np.int64)))
        if found:
            yield _rows([batch.column("owner"), batch.column("text_hash")], found, ["owner", "text_hash", "word", "runs", "s1", "s2"])


def _single_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every run of the stretches in ``chosen``, by its place in the stretch, with two hashes."""
    for batch in batches:
        found = []
        for words, chosen in zip(word_lists(batch.column("text")), batch.column("chosen")):
            first, runs, stretch = (np.asarray(chosen.values.field(c)) for c in ("word", "runs", "stretch"))
            nth = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
            at = np.repeat(first, runs) + nth
            h1, h2 = rolling_hashes(words, RUN)[at], rolling_hashes(words, RUN, backwards=True)[at]
            found.append((np.repeat(stretch, runs), nth.astype(np.int32), h1.view(np.int64), h2.view(np.int64)))
        if found:
            yield _rows([], found, ["stretch", "nth", "h1", "h2"])


def candidate_stretches(rows: DataFrame, folder: str) -> DataFrame:
    """owner, text_hash, word, runs, s1 and s2 of the stretches in ``rows`` whose runs may occur again."""
    passing = new_work_dir(rows.sparkSession, "pieces")
    key = "owner long, text_hash long, word int"
    pieces = materialize(rows.mapInArrow(_pieces, f"{key}, piece long"), f"{passing}/pieces")
    common = materialize(pieces.groupBy("piece").agg(F.count("*").alias("n")).where("n > 1").select("piece"), f"{passing}/common")
    places = pieces.join(common, "piece").groupBy("owner", "text_hash").agg(F.collect_set("word").alias("places"))
    around = rows.join(places, ["owner", "text_hash"]).select("owner", "text_hash", "text", "places")
    found = materialize(around.mapInArrow(_stretches, f"{key}, runs int, s1 long, s2 long"), f"{folder}/stretches")
    drop_work_dir(rows.sparkSession, passing)
    return found


def _moved(place: Column, words: Column) -> Column:
    return F.struct(place["owner"].alias("owner"), place["text_hash"].alias("text_hash"), (place["word"] + words).alias("word"))


def _overlap(later: Column, first: Column) -> Column:
    """Whether the run at ``later`` is, or overlaps, the one at ``first``."""
    same_text = (later["owner"] == first["owner"]) & (later["text_hash"] == first["text_hash"])
    return same_text & (later["word"] - first["word"] < RUN)


def repeated_runs(rows: DataFrame, folder: str) -> DataFrame:
    """Where runs of ``rows`` (owner, text_hash, text) occur twice or more, one row for each stretch.

    Returns owner, text_hash and three lists: ``runs``, the first words of the
    repeated runs; ``cut``, those of the runs to take out; and ``firsts``, the
    owners of the first copies.  All three may be empty.  The first copy stays whole: what overlaps it
    in the same text is neither a repeat nor taken out.
    """
    spark = rows.sparkSession
    passing = new_work_dir(spark, "stretches")
    found = candidate_stretches(rows, passing)
    place = F.struct("owner", "text_hash", "word")
    distinct = found.groupBy("s1", "s2", "runs").agg(F.min(place).alias("at"), F.max(place).alias("last"))
    distinct = materialize(distinct.withColumn("stretch", F.monotonically_increasing_id()), f"{passing}/distinct")
    chosen = distinct.groupBy("at.owner", "at.text_hash").agg(F.collect_list(F.struct("at.word", "runs", "stretch")).alias("chosen"))
    texts = rows.join(chosen, ["owner", "text_hash"]).select("text", "chosen")
    runs = materialize(texts.mapInArrow(_single_runs, "stretch long, nth int, h1 long, h2 long"), f"{passing}/runs")
    # Runs that different stretches share have their first and last copy in any of them.
    shared = runs.groupBy("h1", "h2").agg((F.min("stretch") != F.max("stretch")).alias("mixed")).where("mixed").drop("mixed")
    shared = materialize(shared.withColumn("run", F.monotonically_increasing_id()), f"{passing}/shared")
    members = materialize(runs.join(shared, ["h1", "h2"]).select("run", "stretch", "nth"), f"{passing}/members")
    placed = members.join(distinct.select("stretch", "at", "last"), "stretch")
    ends = placed.groupBy("run").agg(*[F.expr(f).alias(name) for f, name in (
        ("min(struct(at.owner, at.text_hash, at.word + nth as word))", "at"), ("max(struct(last.owner, last.text_hash, last.word + nth as word))", "last"))])
    others = members.join(ends, "run").groupBy("stretch").agg(F.map_from_entries(F.collect_set(F.struct("nth", F.struct("at", "last")))).alias("others"))
    known = materialize(distinct.join(others, "stretch", "left").drop("stretch"), f"{passing}/known")
    release_shuffles(spark)

    def copies(nth: Column) -> Column:
        own = F.struct(_moved(F.col("at"), nth).alias("at"), _moved(F.col("last"), nth).alias("last"))
        ends = F.coalesce(F.col("others")[nth], own)
        return F.struct((F.col("word") + nth).alias("word"), ends["at"].alias("at"), ends["last"].alias("last"))

    def first_copy(run: Column) -> Column:
        return _overlap(F.struct("owner", "text_hash", run["word"].alias("word")), run["at"])

    placed = found.join(known, ["s1", "s2", "runs"])
    # A stretch whose runs occur in no other one is judged as a whole, which is much cheaper than run by run.
    alone, none = F.col("others").isNull(), F.array().cast("array<int>")
    every = F.sequence("word", F.col("word") + F.col("runs") - 1)
    repeats = ~_overlap(F.col("last"), F.col("at"))
    cut = repeats & ~_overlap(F.struct("owner", "text_hash", "word"), F.col("at"))
    whole = placed.where(alone & repeats).select(
        "owner", "text_hash", every.alias("runs"), F.when(cut, every).otherwise(none).alias("cut"), F.array("at.owner").alias("firsts")
    )
    each = F.transform(F.sequence(F.lit(0), F.col("runs") - 1), copies)
    single = placed.where(~alone).select("owner", "text_hash", F.filter(each, lambda r: ~_overlap(r["last"], r["at"])).alias("found"))
    single = single.select(
        "owner", "text_hash", F.col("found.word").alias("runs"),
        F.transform(F.filter("found", lambda r: ~first_copy(r)), lambda r: r["word"]).alias("cut"),
        F.array_distinct(F.transform("found", lambda r: r["at"]["owner"])).alias("firsts"),
    )
    repeated = whole.unionByName(single)
    repeated = materialize(repeated, f"{folder}/repeated-runs")
    drop_work_dir(spark, passing)
    return repeated


def _covered(starts, n_words: int) -> np.ndarray:
    """Which words are in the runs that begin at ``starts``."""
    edges = np.zeros(n_words + 1, dtype=np.int64)
    starts = np.asarray(starts, dtype=np.int64)
    edges[starts] += 1
    np.add.at(edges, starts + RUN, -1)
    return np.cumsum(edges)[:n_words] > 0


def cut_text(text: str, lines, gone, runs, cut) -> tuple[int, int, str]:
    """How many lines share something, how many lose something, and what is left of ``text``.

    ``lines`` are the shared lines and ``gone`` those to drop; ``runs`` are the
    first words of the shared runs and ``cut`` those of the runs to take out.
    A line that loses all its words is dropped.
    """
    lines, gone = set(lines), set(gone)
    split = text.split("\n")
    spans = [[m.span() for m in _WORD.finditer(line)] for line in split]
    ends = np.cumsum([0, *map(len, spans)])
    in_run, in_cut = _covered(runs, ends[-1]), _covered(cut, ends[-1])
    shared, lost = (np.diff(np.concatenate([[0], np.cumsum(c)])[ends]).tolist() for c in (in_run, in_cut))
    n_shared = n_removed = 0
    kept = []
    for i, (line, words) in enumerate(zip(split, spans)):
        n_shared += i in lines or shared[i] > 0
        n_removed += i in gone or lost[i] > 0
        if i in gone or (words and lost[i] == len(words)):
            continue
        if lost[i]:
            loses = in_cut[ends[i] : ends[i + 1]]
            until = [a for a, _ in words[1:]] + [len(line)]
            left = line[: words[0][0]] + "".join(line[a:end] for (a, _), end, gone_word in zip(words, until, loses) if not gone_word)
            line = left.rstrip(SPACES) if loses[-1] else left
        kept.append(line)
    return n_shared, n_removed, "\n".join(kept)


@F.pandas_udf(_CUT)
def without_runs(text: pd.Series, lines: pd.Series, gone: pd.Series, runs: pd.Series, cut: pd.Series) -> pd.DataFrame:
    """:func:`cut_text` for each row; a null text stays null."""
    rows = [(0, 0, None) if row[0] is None else cut_text(*row) for row in zip(text, lines, gone, runs, cut)]
    return pd.DataFrame(rows, columns=["n_shared", "n_removed", "text"])
