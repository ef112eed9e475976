"""Mix sources to target weights in fixed-length blocks.

Every source's documents are laid end to end and cut into blocks of a fixed
number of words.  The mix is a sequence of slots, grouped into output
shards.  A keyed pseudorandom permutation of all slot numbers deals the
slots to the sources, so a shard's source counts are a multinomial draw
conditioned on the corpus-wide totals: every shard looks like the mix, and
the totals are met exactly.  The n-th slot of a source takes block
``permutation(n mod blocks)`` of that source, with another permutation for
each pass over it, so no block repeats before all have been used.  All of it
is arithmetic on indexes; slots and blocks meet in one equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.llm.text import SPACES
from offerlens.operators.ranking import running_totals
from offerlens.session import materialize, new_work_dir, shuffle_partitions
from offerlens.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 128
SHARD_SLOTS = 4096
_CHUNK = 65536  # slots that one row unfolds into
_ODD = (2654435, 1640531, 3266489)  # odd multipliers under 2^22, so products of 40-bit indexes fit a long


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """doc_id, source and size (words between ASCII white space; null text has none) of each row."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select("doc_id", "source", F.regexp_count(text, F.lit(f"[^{SPACES}]+")).cast("long").alias("size"))


def source_targets(totals: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``source_no`` and ``target``, the words each source gives to a mix as large as the corpus.

    ``totals`` has one row per source: source, source_size.  Sources take
    ``weights`` in turn, by name in code point order with the null source
    last.  A source stops at ``max_repeats`` times its size and the rest is
    shared again by weight.  Sorted by how soon they fill up, the capped
    sources are a prefix, so running sums settle all of them in one pass.
    The windows see one row per source, never documents.
    """
    all_rows = Window.partitionBy()
    by_fill = Window.orderBy("fill", "source_no")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    filled = (
        totals.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("fill", F.col("cap") / F.col("weight"))
    )
    used = F.coalesce(F.sum("cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights_left = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    leveled = (
        filled.withColumn("turn", F.row_number().over(by_fill))
        # Words for each unit of weight if this source and all that fill up later share what is left.
        .withColumn("level", (F.sum("source_size").over(all_rows) - used) / weights_left)
        .withColumn("open", F.col("fill") > F.col("level"))
    )
    level = F.min(F.when(F.col("open"), F.struct("turn", "level"))).over(all_rows)["level"]
    target = F.when(F.col("open"), F.col("weight") * level).otherwise(F.col("cap"))
    return leveled.select("source", "source_no", "source_size", target.alias("target"))


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """Where a keyed pseudorandom permutation of 0..size-1 puts ``index``.

    Adding a key, multiplying by an odd number and folding the high bits down
    are each one-to-one on the numbers below the next power of two.  A result
    of ``size`` or more goes through again; each pass fails with probability
    under one half, so 64 passes always suffice in practice.
    """
    bits = F.greatest(F.ceil(F.log2(size.cast("double"))), F.lit(2)).cast("int")

    def scramble(x: Column) -> Column:
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        for i, odd in enumerate(_ODD):
            x = (x + F.xxhash64(F.lit(i), *key).bitwiseAND(mask)).bitwiseAND(mask)
            x = (x * F.lit(odd).cast("long")).bitwiseAND(mask)
            x = F.aggregate(  # binds x, which the fold uses twice
                F.array(x), F.lit(0).cast("long"),
                lambda _, v: v.bitwiseXOR(F.call_function("shiftright", v, F.ceil(bits / 2).cast("int"))),
            )
        return x

    return F.aggregate(F.sequence(F.lit(1), F.lit(64)), scramble(index), lambda x, _: F.when(x < size, x).otherwise(scramble(x)))


def mix_slots(sources: DataFrame, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """One row per slot of the mix: shard, slot, source_no and the source's block that fills it."""
    counted = sources.where("source_size > 0").withColumn("blocks", F.ceil(F.col("source_size") / block_words)).withColumn(
        "slots", F.round(F.col("target") / F.col("source_size") * F.col("blocks")).cast("long")
    )
    up_to_here = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    placed = counted.withColumn("first", F.sum("slots").over(up_to_here) - F.col("slots")).withColumn(
        "all_slots", F.sum("slots").over(Window.partitionBy())
    )
    chunks = placed.where("slots > 0").withColumn("chunk", F.explode(F.expr(f"sequence(0L, (slots - 1) div {_CHUNK})")))
    # A fixed count, since these rows are few and small until they unfold.
    numbered = chunks.repartition(shuffle_partitions(sources.sparkSession), "source_no", "chunk").withColumn(
        "n", F.explode(F.expr(f"sequence(chunk * {_CHUNK}, least(slots, (chunk + 1) * {_CHUNK}) - 1)"))
    )
    slot = permuted(F.col("first") + F.col("n"), F.col("all_slots"), F.lit("slots"))
    turn = F.expr("n div blocks")
    return numbered.select("source_no", slot.alias("slot"), permuted(F.col("n") % F.col("blocks"), F.col("blocks"), F.col("source_no"), turn).alias("block")).select(
        F.expr(f"slot div {shard_slots}").alias("shard"), "slot", "source_no", "block"
    )


def mix_sources(
    docs: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS
) -> tuple[DataFrame, DataFrame]:
    """Mix ``docs`` (doc_id, source, text) and return ``(rows, pieces)``.

    ``rows`` has one row per document: row_id, doc_id, size, source,
    source_size, target.  ``pieces`` lists what the mix is made of, in the
    order of (shard, slot, place): which words of which row, counted from 0.
    Rows without words are in ``rows`` only; an empty table gives two empty
    tables.  Repeated rows count as separate documents.
    """
    spark = docs.sparkSession
    sized = materialize(
        word_counts(docs).withColumn("row_id", F.monotonically_increasing_id()), new_work_dir(spark, "mix-sizes")
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(source_targets(totals, weights, max_repeats), new_work_dir(spark, "mix-sources"))
    same_source = sized["source"].eqNullSafe(sources["source"])
    rows = sized.join(sources, same_source).select(sized["*"], "source_no", "source_size", "target")
    placed = running_totals(
        rows.where("size > 0").select("row_id", "doc_id", "size", "source_no", F.struct("doc_id", "size", "row_id").alias("place")),
        ["source_no"], "place", ["size"], descending=False,
    ).withColumn("start", F.col("cum_size") - F.col("size"))
    blocks = placed.withColumn(
        "block", F.explode(F.expr(f"sequence(start div {block_words}, (cum_size - 1) div {block_words})"))
    ).select(
        "source_no", "block", "row_id", "doc_id",
        F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0)).alias("from_word"),
        F.least((F.col("block") + 1) * block_words - F.col("start"), F.col("size")).alias("to_word"),
        F.greatest(F.col("start") - F.col("block") * block_words, F.lit(0)).alias("place"),
    )
    # Slots grow with the corpus although they come from one row per source, so they must not be broadcast.
    pieces = mix_slots(sources, block_words, shard_slots).hint("merge").join(blocks, ["source_no", "block"])
    return rows, pieces.select("shard", "slot", "place", "row_id", "doc_id", "from_word", "to_word")


def mixed_texts(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """The words of every slot, joined by single spaces: shard, slot, text.

    ``docs`` has unique doc_ids.  A slot holds at most one block of words.
    """
    words = F.split(F.btrim("text", F.lit(SPACES)), f"[{SPACES}]+")
    cut = pieces.join(docs.select("doc_id", "text"), "doc_id").withColumn("words", words).select(
        "shard", "slot", "place", F.expr("slice(words, int(from_word) + 1, int(to_word - from_word))").alias("words")
    )
    parts = F.array_sort(F.collect_list(F.struct("place", "words")))
    return cut.groupBy("shard", "slot").agg(F.array_join(F.flatten(parts["words"]), " ").alias("text"))


def document_shares(docs: DataFrame) -> DataFrame:
    """Per document its size, its source's size and target, and the words the mix takes of it."""
    rows, pieces = mix_sources(docs)
    taken = pieces.groupBy("row_id").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    return rows.join(taken, "row_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the mix of all documents by source weight uses each document."""
    return document_shares(read_table(spark, data_dir, "documents", ["doc_id", "source", "text"]))
