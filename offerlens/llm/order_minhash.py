"""Fingerprints of documents that follow edit distance, by order MinHash.

A plain MinHash forgets the order of a text.  Here every run of ``WORDS``
words is numbered by its occurrence, so repeats count; the ``TUPLE`` smallest
hashes of each of ``BINS`` parts of the hash space are taken back into text
order and hashed together.  Moving, inserting or deleting text changes the
tuples it touches and leaves the others.  One hash serves all bins, so the
cost of a text does not depend on the length of its fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.llm.text import at, keyed_documents, let, runs_of, split_words
from offerlens.session import shuffle_partitions
from offerlens.sources.tables import read_table

WORDS = 3
TUPLE = 2
BINS = 32
_PLACE_BITS = 20  # of a long, for the place in the text; the rest is hash
_BIN_SHIFT = 64 - 5
_PLACE = (1 << _PLACE_BITS) - 1


def _hash(packed: Column) -> Column:
    return F.shiftright(packed, _PLACE_BITS)


def _bin(packed: Column) -> Column:
    return F.shiftrightunsigned(packed, _BIN_SHIFT)


def _occurrence(packed: Column, i: Column, x: Column) -> Column:
    """How many equal hashes stand before place ``i`` of the sorted array: a search by halving steps."""
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(_PLACE_BITS + 1))])

    def further(done: Column, step: Column) -> Column:
        return F.when((i >= done + step) & (_hash(at(packed, i - done - step)) == _hash(x)), done + step).otherwise(done)

    repeated = (i > 0) & (_hash(at(packed, i - 1)) == _hash(x))
    return F.when(repeated, F.aggregate(steps, F.lit(0), further)).otherwise(F.lit(0))


def _tuples(packed: Column) -> Column:
    """For each bin of the sorted array, its number and the hash of its smallest members in text order."""

    def first(x: Column, i: Column) -> Column:
        same = F.filter(F.slice(packed, i + 1, F.lit(TUPLE)), lambda y: _bin(y) == _bin(x))
        ordered = F.array_sort(F.transform(same, lambda y: F.struct(y.bitwiseAND(F.lit(_PLACE)).alias("place"), _hash(y).alias("hash"))))
        value = F.xxhash64(F.transform(ordered, lambda y: y["hash"])).bitwiseAND(F.lit(0xFFFFFFFF))
        starts = (i == 0) | (_bin(at(packed, i - 1)) != _bin(x))
        return F.when(starts, F.shiftleft(_bin(x), 32).bitwiseOR(value))

    return F.array_compact(F.transform(packed, first))


def order_minhash(text: Column) -> Column:
    """The fingerprint of ``text``: one long for each bin in use, its number in the high half.

    Words are what white space separates.  A text of fewer than ``WORDS``
    words is one run; a text without words has an empty fingerprint.
    """

    def runs(ws: Column) -> Column:
        short = F.when(F.size(ws) > 0, F.array(F.xxhash64(ws))).otherwise(F.array().cast("array<long>"))
        return F.when(F.size(ws) >= WORDS, runs_of(ws, WORDS)).otherwise(short)

    def placed(grams: Column) -> Column:
        scale = F.greatest(F.size(grams), F.lit(_PLACE)).cast("long")
        return F.transform(
            grams, lambda g, i: g.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(F.floor(i.cast("long") * _PLACE / scale))
        )

    def numbered(packed: Column) -> Column:
        return F.transform(
            packed,
            lambda x, i: F.xxhash64(_hash(x), _occurrence(packed, i, x)).bitwiseAND(F.lit(~_PLACE)).bitwiseOR(x.bitwiseAND(F.lit(_PLACE))),
        )

    in_order = F.sort_array(let(let(split_words(text), runs), placed))
    return let(F.sort_array(let(in_order, numbered)), _tuples)


def likeness(a: Column, b: Column) -> Column:
    """The share of bins in use by either fingerprint that agree; two empty ones are alike."""
    bins = F.array_union(F.transform(a, lambda x: F.shiftright(x, 32)), F.transform(b, lambda x: F.shiftright(x, 32)))
    return F.when(F.size(bins) == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / F.size(bins))


def as_text(fingerprint: Column) -> Column:
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.hex(x))), ".")


def with_next(docs: DataFrame, columns: list[str], blocks: int | None = None) -> DataFrame:
    """Add ``next_<column>`` of the document with the next larger doc_id; the last one's next is the first.

    ``docs`` has owner and text_hash, which order it.  Documents are dealt
    into blocks of consecutive ids, and each block also gets the first
    document of the following one, so every row moves once and no task sees
    the whole table.
    """
    blocks = blocks or 4 * shuffle_partitions(docs.sparkSession)
    shares = [i / blocks for i in range(1, blocks)]
    bounds = docs.agg(F.percentile_approx("owner", shares, 10 * blocks).alias("b")).first()["b"] or []
    block = F.size(F.filter(F.array(*[F.lit(b) for b in sorted(set(bounds))]).cast("array<long>"), lambda b: b < F.col("owner")))
    firsts = sorted((r[1], r[0]) for r in docs.groupBy(block.alias("block")).agg(F.min("owner")).collect())
    earlier = [b for _, b in firsts[-1:] + firsts[:-1]]
    starts = F.array_position(F.array(*[F.lit(f) for f, _ in firsts]).cast("array<long>"), F.col("owner"))
    copy = F.when(starts > 0, F.struct(F.element_at(F.array(*[F.lit(b) for b in earlier]).cast("array<int>"), F.greatest(starts, F.lit(1)).cast("int")).alias("block"), F.lit(True).alias("copy")))
    own = F.struct(block.alias("block"), F.lit(False).alias("copy"))
    dealt = docs.withColumn("to", F.explode(F.array_compact(F.array(own, copy)))).withColumns({"block": F.col("to.block"), "copy": F.col("to.copy")}).drop("to")
    order = Window.partitionBy("block").orderBy("copy", "owner", "text_hash")
    ahead = dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
    return ahead.where(~F.col("copy")).drop("block", "copy")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of each row of ``docs`` (doc_id, text) and of its text after a large edit.

    The edit replaces the last quarter of the text by as much of the start of
    the next document.  Returns doc_id, n_chars, edited_text, fingerprint,
    edited_fingerprint (arrays), near_edited and near_next.  Null text is
    empty; rows without doc_id come last; rows that share one are ordered by
    their text's hash.
    """
    printed = keyed_documents(docs).withColumn("fingerprint", order_minhash(F.col("text")))
    rows = with_next(printed, ["text", "fingerprint"]).withColumn("n_chars", F.length("text").cast("long"))
    moved = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.left("text", F.col("n_chars").cast("int") - moved), F.left("next_text", moved))
    rows = rows.withColumn("edited_text", edited).withColumn("edited_fingerprint", order_minhash(F.col("edited_text")))
    return rows.select(
        "doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each document's fingerprint recognises it after an edit, against the next document."""
    rows = fingerprint_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), as_text(F.col("fingerprint")).alias("fingerprint"),
        as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"), "near_edited", "near_next",
    )
