"""Near-duplicate texts by b-bit MinHash.

Each text is the set of its distinct runs of five words.  ``HASHES`` minima of
that set, in bands of ``ROWS``, find candidates; two low bits of each minimum,
packed into longs, estimate a candidate pair's similarity by counting equal
bits, corrected for chance.  Pairs that pass are confirmed on the full sets.

Equal sets collapse first, so thousands of copies cost as much as one.  Within
a band's bucket every member is compared with the most central one only, never
all with all.  Some buckets still hold several components then, mostly because very
many texts share a passage.  Their texts meet again on their rarest runs: of two sets
that share 75% of their union, each has a common run among its rarest quarter, where
a widespread passage is not.  So no link between two components is missed.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.components import connected_components, merged_components
from offerlens.llm.text import SPACES
from offerlens.session import materialize, new_work_dir
from offerlens.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.75
BANDS = 32
ROWS = 5
FINE_HASHES = 2048  # for texts of crowded buckets, where a rough estimate leaves too many pairs
_BITS = 2  # kept of each minimum
_MARGIN = 4.5  # standard errors that an estimate may lie under the threshold
_BLOCK = 1 << 16  # shingles hashed at a time, to stay in the cache
_CHUNK_BYTES = 1 << 17  # text hashed at a time, to bound memory
_SPACE = np.isin(np.arange(256), list(SPACES.encode()))
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: A random number for each byte, the same for a letter's two cases.
_BYTE = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_ODD = np.random.default_rng(7).integers(1 << 20, 1 << 32, 4096, dtype=np.uint64) | np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.cache
def _power_table(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, dtype=np.uint64))


def _powers(base: int, count: int) -> np.ndarray:
    """The first powers of ``base`` modulo 2**64; only the usual length is kept."""
    table = _power_table if count <= _CHUNK_BYTES else _power_table.__wrapped__
    return table(base, max(count, _CHUNK_BYTES))[:count]


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted without repeats; much faster here than the general function."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])]


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word in UTF-8 ``data``, and how many words precede each of ``ends``.

    ``ends`` are the bounds of the texts in ``data``, from 0 to its length.
    A word's hash is a difference of running sums, so no word is cut out.
    """
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[ends] = True
    first = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])))
    last = np.flatnonzero(inside & (edge[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * _powers(_BASE, len(data)), out=sums[1:])
    hashes = _mix((sums[last] - sums[first]) * _powers(_INVERSE, len(data))[first])
    return hashes, np.searchsorted(first, ends)


def _runs(words: np.ndarray, n: int) -> np.ndarray:
    count = len(words) - n + 1
    total = np.full(count, n, dtype=np.uint64)
    for j in range(n):
        total = _mix(total + words[j : j + count])
    return total


def rolling_hashes(words: np.ndarray, n: int, backwards: bool = False) -> np.ndarray:
    """One hash for each run of ``n`` words, at the same cost for any ``n``; ``backwards`` gives a second, independent one."""
    base, inverse = (_INVERSE, _BASE) if backwards else (_BASE, _INVERSE)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * _powers(base, len(words)), out=sums[1:])
    return _mix((sums[n:] - sums[:-n]) * _powers(inverse, len(words))[: len(words) - n + 1])


def _word_chunks(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """:func:`word_hashes` of some texts of ``column`` at a time."""
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if pa.types.is_large_string(column.type) else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _CHUNK_BYTES, "right")) - 1)
        yield word_hashes(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def word_lists(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text the hashes of its words, in order."""
    for words, ends in _word_chunks(column):
        for a, b in zip(ends[:-1], ends[1:]):
            yield words[a:b]


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text its sorted distinct runs of SHINGLE words, as hashes; fewer words are one run.

    Words are what ASCII white space separates, with A-Z in lower case.
    """
    for words, ends in _word_chunks(column):
        runs = _runs(words, SHINGLE) if len(words) >= SHINGLE else words[:0]
        for a, b in zip(ends[:-1], ends[1:]):
            if b - a >= SHINGLE:
                yield _distinct(runs[a : b - SHINGLE + 1])
            else:
                yield _runs(words[a:b], b - a) if b > a else words[:0]


def minima(sets: list[np.ndarray], count: int) -> np.ndarray:
    """``count`` minima, one row each, under multiply-and-keep-32-bits hashes, for every non-empty set."""
    out = np.empty((len(sets), count), dtype=np.uint32)
    first = 0
    while first < len(sets):
        last, size = first, 0
        while last < len(sets) and (last == first or size + len(sets[last]) <= _BLOCK):
            size += len(sets[last])
            last += 1
        part = sets[first:last]
        values = np.concatenate(part).astype(np.uint32)
        starts = np.cumsum([0, *(len(s) for s in part[:-1])])
        for j in range(count):
            out[first:last, j] = np.minimum.reduceat(values * np.uint32(_ODD[j]) ^ np.uint32(_ODD[-1 - j]), starts)
        first = last
    return out


def band_keys(low: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash for each band of minima; the band's number is part of it."""
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(low), 1))
    for j in range(rows):
        keys = _mix(keys + low[:, j::rows][:, :bands].astype(np.uint64))
    return keys.view(np.int64)


def packed_bits(low: np.ndarray) -> np.ndarray:
    """Two bits of each minimum, 32 minima to a long."""
    bits = (low * np.uint32(2654435761)) >> np.uint32(32 - _BITS)
    per = 64 // _BITS
    padded = np.zeros((len(low), -(-low.shape[1] // per) * per), dtype=np.uint64)
    padded[:, : low.shape[1]] = bits
    shifts = (np.arange(per, dtype=np.uint64) * np.uint64(_BITS))
    return np.bitwise_or.reduce(padded.reshape(len(low), -1, per) << shifts, axis=2).view(np.int64)


def _lists(values: np.ndarray) -> pa.Array:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))


def _similar(percent: int):
    """Keeps the pairs whose sets share ``percent`` of their union or more."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for x, y in zip(shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b"))):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                near.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return keep


def _sketcher(bands: int, rows: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text")))
            full = np.flatnonzero([len(s) > 0 for s in sets])
            if not len(full):
                continue
            sets = [sets[i] for i in full]
            low = minima(sets, bands * rows)
            digest = np.frombuffer(b"".join(hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets), np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(full)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(digest[::2]),
                    pa.array(digest[1::2]),
                    _lists(band_keys(low, bands, rows)),
                    _lists(packed_bits(low)),
                ],
                ["id", "n_shingles", "d1", "d2", "keys", "bits"],
            )

    return sketch


def _fine_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """node, the packed bits of FINE_HASHES minima and the whole set, of every text with words."""
    for batch in batches:
        for start in range(0, len(batch), 1024):
            part = batch.slice(start, 1024)
            sets = list(shingle_sets(part.column("text")))
            full = [i for i, s in enumerate(sets) if len(s)]
            if full:
                sets = [sets[i] for i in full]
                ends = pa.array(np.cumsum([0, *(len(s) for s in sets)]), pa.int32())
                runs = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(sets).view(np.int64)))
                bits = _lists(packed_bits(minima(sets, FINE_HASHES)))
                yield pa.RecordBatch.from_arrays([part.column("node").take(pa.array(full)), bits, runs], ["node", "fine", "runs"])


def differing(a: str, b: str) -> Column:
    """In how many minima the packed bits of ``a`` and ``b`` differ."""
    low = F.lit(0x5555555555555555)

    def count(total: Column, pair: Column) -> Column:
        return total + F.bit_count((pair.bitwiseOR(F.shiftright(pair, 1))).bitwiseAND(low))

    return F.aggregate(F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y)), F.lit(0), count)


def most_differing(hashes: int, similarity: float) -> int:
    """The largest count that a pair at the threshold may show, with a margin for chance."""
    equal = similarity + (1 - similarity) / 2**_BITS
    return int(hashes * (1 - equal) + _MARGIN * (hashes * equal * (1 - equal)) ** 0.5)


class NearDuplicates:
    """Groups of near-duplicate texts among ``items``, which has ``id`` and ``text``.

    ``id`` is of any type that can be compared.  Null and empty texts are in no
    group.  Rows that repeat an id count as one item with all their texts.
    """

    def __init__(self, items: DataFrame, similarity: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS):
        self.percent = round(similarity * 100)
        self.cut = most_differing(bands * rows, similarity)
        self.folder = new_work_dir(items.sparkSession, "near-duplicates")
        self.items = items.where(F.col("id").isNotNull()).select("id", "text")
        self.kind = kind = dict(self.items.dtypes)["id"]
        schema = f"id {kind}, n_shingles long, d1 long, d2 long, keys array<long>, bits array<long>"
        self.sketches = self._keep(self.items.where("text is not null").mapInArrow(_sketcher(bands, rows), schema), "sketches")
        # One item stands for all with the same set: the smallest.
        self.classes = self._keep(self.sketches.groupBy("d1", "d2").agg(F.min("id").alias("id")), "classes")
        chosen = self.sketches.join(self.classes, ["d1", "d2", "id"], "left_semi")
        self.nodes = self._keep(chosen.select(F.col("id").alias("node"), "keys", "bits"), "nodes")

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return materialize(df, f"{self.folder}/{name}")

    def confirmed(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose full sets are similar enough."""
        texts = self.items.where("text is not null").select(F.col("id").alias("node"), "text")

        one = pairs.join(texts, pairs["a"] == texts["node"]).select("a", "b", F.col("text").alias("text_a"))
        two = one.join(texts, one["b"] == texts["node"]).select("a", "b", "text_a", F.col("text").alias("text_b"))
        return two.mapInArrow(_similar(self.percent), f"a {self.kind}, b {self.kind}")

    def links(self) -> DataFrame:
        """node, component for every node linked to another."""
        keyed = self.nodes.select("node", F.explode("keys").alias("key"))
        sizes = self._keep(keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1"), "bucket-sizes")
        placed = self._keep(keyed.join(sizes, "key"), "placed")
        # The text that others were copied from shares buckets with most of them, so it makes the best center.
        company = placed.groupBy("node").agg(F.sum("members").alias("company"))
        centers = placed.join(company, "node").groupBy("key").agg(F.max_by("node", "company").alias("center"))
        centers = self._keep(centers, "centers")
        keyed = placed.join(centers, "key")
        bits = self.nodes.select("node", "bits")
        stars = keyed.where("node != center").select(F.least("center", "node").alias("a"), F.greatest("center", "node").alias("b")).distinct()
        near = (
            stars.join(bits.toDF("a", "bits_a"), "a").join(bits.toDF("b", "bits_b"), "b")
            .where(differing("bits_a", "bits_b") <= self.cut).select("a", "b")
        )
        first = self._keep(self.confirmed(self._keep(near, "star-pairs")), "star-links")
        groups = connected_components(first)
        # Texts of buckets of three or more that still hold several components.
        members = keyed.where("members > 2").join(groups, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
        members = self._keep(members, "members")
        open_buckets = members.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a != b")
        crowd = members.join(self._keep(open_buckets.select("key"), "open-buckets"), "key").select("node", "component").distinct()
        crowd = self._keep(crowd, "crowd")
        texts = self.items.where("text is not null").withColumnRenamed("id", "node").join(crowd.select("node"), "node")
        fine = texts.select("node", "text").mapInArrow(_fine_sketch, f"node {self.kind}, fine array<long>, runs array<long>")
        fine = self._keep(fine.join(crowd, "node"), "fine-bits")
        runs = fine.select("node", "component", F.explode("runs").alias("run"))
        spread = runs.groupBy("run").agg(F.count("*").alias("texts"), (F.min("component") != F.max("component")).alias("mixed"))
        spread = self._keep(spread.where("texts > 1"), "repeated-runs")
        placed = runs.join(spread, "run", "left").groupBy("node", "component").agg(
            F.sort_array(F.collect_list(F.struct(F.coalesce("texts", F.lit(1)).alias("texts"), "run", F.coalesce("mixed", F.lit(False)).alias("mixed")))).alias("runs")
        )
        # Sets that miss all of each other's first runs have too few left to share.
        first = F.slice("runs", F.lit(1), F.size("runs") - F.ceil(F.size("runs") * self.percent / 100).cast("int") + 1)
        rows = placed.select("node", "component", F.size("runs").alias("size"), F.posexplode(first).alias("pos", "first")).where("first.mixed")
        rows = self._keep(rows.select("node", "component", (F.col("size") - F.col("pos")).alias("left"), "size", "first.run"), "rare-runs")
        x, y = (rows.select("run", *[F.col(c).alias(f"{c}_{side}") for c in ("node", "component", "left", "size")]) for side in "xy")
        # What two sets share comes after their first common run, so enough must be left there.
        enough = (100 + self.percent) * F.least("left_x", "left_y") >= self.percent * (F.col("size_x") + F.col("size_y"))
        meeting = x.join(y, (x["run"] == y["run"]) & (F.col("component_x") < F.col("component_y")) & enough)
        low, high = F.least("node_x", "node_y"), F.greatest("node_x", "node_y")
        meeting = self._keep(meeting.select(low.alias("a"), high.alias("b")).distinct(), "fine-pairs")
        sketches = fine.select("node", "fine")
        near = meeting.join(sketches.toDF("a", "fine_a"), "a").join(sketches.toDF("b", "fine_b"), "b").where(
            differing("fine_a", "fine_b") <= most_differing(FINE_HASHES, self.percent / 100)
        )
        more = self._keep(self.confirmed(self._keep(near.select("a", "b"), "cross-pairs")), "cross-links")
        return groups if more.isEmpty() else merged_components(groups, more)

    def groups(self) -> DataFrame:
        """id, n_shingles, component (the smallest id of the group) of every item with words."""
        component = self._keep(
            self.classes.join(self.links(), self.classes["id"] == F.col("node"), "left").select(
                "d1", "d2", F.coalesce("component", "id").alias("component")
            ),
            "class-components",
        )
        return self.sketches.select("id", "n_shingles", "d1", "d2").join(component, ["d1", "d2"]).select("id", "n_shingles", "component")


def near_duplicate_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over links of
    similarity 0.75 or more; only that document is kept.  A text without words
    has no shingles and stands alone.  Rows that share a doc_id are one
    document: they get one component, and ``n_shingles`` of the largest.  A row
    without doc_id links with nothing, has a null component and is kept.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    groups = NearDuplicates(ids.withColumnRenamed("doc_id", "id")).groups()
    grouped = groups.groupBy("id").agg(F.max("n_shingles").alias("n_shingles"), F.min("component").alias("component"))
    joined = ids.select("doc_id").join(grouped, F.col("doc_id") == grouped["id"], "left")
    component = F.coalesce("component", "doc_id")
    return joined.select(
        "doc_id", F.coalesce("n_shingles", F.lit(0)).cast("long").alias("n_shingles"),
        component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and which one of each group to keep."""
    return near_duplicate_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
