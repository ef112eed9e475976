"""Remove every byte of a corpus that lies in a long string occurring more than once.

Suffix arrays find the strings.  One array over everything would not fit a task,
and comparing arrays of all parts of the corpus pairwise would grow with its square.
So the text itself says which parts must meet.  Every string of LENGTH bytes has an
anchor, its smallest hash of GRAM bytes, and equal strings have equal text
around it.  Neighbouring strings with one anchor make a stretch, keyed by what
all of them share.  Stretches whose key occurs nowhere else can't repeat, equal
stretches stand for one, and all others of a key go to the same shard.

A shard sorts its suffixes by Larsson and Sadakane's refinement, and common prefixes
by Kasai's rule show which strings of LENGTH bytes are equal.  A key with more
stretches than a shard takes is dealt over all shards; their sorted lists of
distinct strings are then merged by binary search.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.text import NO_ID
from offerlens.session import materialize, new_work_dir
from offerlens.sources.tables import read_table

LENGTH = 400
GRAM = 16
SHARD = 4096  # stretches of a shard, about 500 bytes each
_LEFT = (LENGTH - GRAM + 1) // 2  # an anchor this far into a string has so many bytes before it, else so many after it
_RIGHT = LENGTH - _LEFT + 1
_CHUNK = 1 << 18  # bytes hashed at a time, to stay in the cache
_PLACE = np.uint64((1 << 20) - 1)  # the low bits of a hash give way to its place in the chunk
_BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.cache
def _powers(base: int, log2: int) -> np.ndarray:
    return np.cumprod(np.full(1 << log2, base, dtype=np.uint64))


class Hashes:
    """Hashes of any substring of ``data``, in two independent versions."""

    def __init__(self, data: np.ndarray):
        self.log2 = max(20, len(data).bit_length())
        self.sums = {}
        for base in (_BASE, _BASE + 2):
            sums = np.zeros(len(data) + 1, dtype=np.uint64)
            np.cumsum(_BYTE[data] * _powers(base, self.log2)[: len(data)], out=sums[1:])
            self.sums[base] = sums

    def of(self, first: np.ndarray, last: np.ndarray, version: int = 0) -> np.ndarray:
        base = _BASE + 2 * version
        return _mix((self.sums[base][last] - self.sums[base][first]) * _powers(pow(base, -1, 1 << 64), self.log2)[first])


def _words(data: np.ndarray, order: str) -> np.ndarray:
    """The 8 bytes from every position of ``data`` as a number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{order}u8", padded, strides=(1,))


def _anchors(data: np.ndarray) -> np.ndarray:
    """For every string of LENGTH bytes in ``data``, where its smallest GRAM-byte hash begins; the first of equal ones."""
    words = _words(data, "<").astype(np.uint64)
    hashes = _mix(words[: len(data) - GRAM + 1] * np.uint64(_BASE) ^ words[8 : len(data) - 7])
    hashes = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64)
    window = LENGTH - GRAM + 1
    padded = np.full(-(-len(hashes) // window) * window, np.iinfo(np.uint64).max)
    padded[: len(hashes)] = hashes
    rows = padded.reshape(-1, window)
    upto = np.minimum.accumulate(rows, axis=1).ravel()
    since = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(data) - LENGTH + 1
    return (np.minimum(since[:count], upto[window - 1 : window - 1 + count]) & _PLACE).astype(np.int64)


def _stretches(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, number of strings, key and content hash of every stretch; texts lie between ``bounds``."""
    anchors = _anchors(data)
    inside = np.ones(len(anchors), dtype=bool)  # strings within one text
    inside[(bounds[1:-1, None] - np.arange(1, LENGTH)).ravel()] = False
    strings = np.flatnonzero(inside)
    anchors = anchors[strings]
    late = anchors - strings >= _LEFT
    new = np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (late[1:] != late[:-1]) | (np.diff(strings) > 1)])
    first = np.flatnonzero(new)
    sizes = np.diff(first, append=len(strings))
    start, anchor, late = strings[first], anchors[first], late[first]
    hashes = Hashes(data)
    key = hashes.of(np.where(late, anchor - _LEFT, anchor), np.where(late, anchor + GRAM, anchor + _RIGHT)) ^ late
    content = _mix(hashes.of(start, start + sizes + LENGTH - 1, 1) + (anchor - start).astype(np.uint64))
    return start, sizes, key, content


def _find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each stretch of the texts, all of LENGTH bytes or more."""
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2], np.uint8) if len(texts) else np.empty(0, np.uint8)
        # Very long texts are cut; the parts overlap so that each string is in exactly one.
        parts = [
            (row, at - low, at, min(at + _CHUNK + LENGTH - 1, high))
            for row, (low, high) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist()))
            for at in range(low, high - LENGTH + 1, _CHUNK)
        ]
        done = 0
        while done < len(parts):
            last, size = done, 0
            while last < len(parts) and (last == done or size + parts[last][3] - parts[last][2] <= _CHUNK):
                size += parts[last][3] - parts[last][2]
                last += 1
            some = parts[done:last]
            done = last
            rows, skipped, low, high = (np.array(x) for x in zip(*some))
            bounds = np.concatenate([[0], np.cumsum(high - low)])
            start, sizes, key, content = _stretches(np.concatenate([data[a:b] for _, _, a, b in some]), bounds)
            part = np.searchsorted(bounds, start, "right") - 1
            owner = pa.array(rows[part])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("h1").take(owner), batch.column("h2").take(owner), pa.array(start - bounds[part] + skipped[part]),
                    pa.array(sizes), pa.array(key.view(np.int64)), pa.array(content.view(np.int64)),
                ],
                ["h1", "h2", "start", "size", "key", "content"],
            )


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of every stretch that the column ``wanted`` lists for a text."""
    for batch in batches:
        for i in range(len(batch)):
            text = batch.column("text")[i].as_buffer()
            wanted = pa.RecordBatch.from_struct_array(batch.column("wanted")[i].values)
            pieces = [text[a : a + n + LENGTH - 1].to_pybytes() for a, n in zip(wanted["start"].to_pylist(), wanted["size"].to_pylist())]
            ids = [pa.array([batch.column(c)[i].as_py()] * len(wanted), pa.int64()) for c in ("h1", "h2")]
            columns = ["start", "size", "copied", "spread", "shard"]
            yield pa.RecordBatch.from_arrays([*ids, *(wanted[c] for c in columns), pa.array(pieces, pa.binary())], ["h1", "h2", *columns, "piece"])


def suffix_array(data: np.ndarray) -> np.ndarray:
    """The positions of ``data`` in order of the text from there on.

    Each round doubles the sorted length: the rank of what follows splits the
    groups of positions that are still equal.  Positions alone in their
    group are left alone.
    """
    first = _words(data, ">")[:-1].astype(np.uint64)
    order = np.argsort(first)
    key, open_, depth = first[order], np.arange(len(data)), 8
    rank = np.empty(len(data), dtype=np.int64)
    while True:
        new = np.concatenate([[True], key[1:] != key[:-1]])
        rank[order[open_]] = open_[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        open_ = open_[~(new & np.concatenate([new[1:], [True]]))]
        if not len(open_):
            return order
        at = order[open_]
        after = np.where(at + depth < len(data), rank[np.minimum(at + depth, len(data) - 1)] + 1, 0)
        key = rank[at] << 32 | after
        by = np.argsort(key)
        key, order[open_] = key[by], at[by]
        depth *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, cuts: np.ndarray, limit: int) -> np.ndarray:
    """For every position, how many bytes it has in common with the one before it in ``order``.

    By Kasai's rule the position after one with n common bytes has n - 1, unless
    the bytes before the two neighbours differ.  Only there, and at ``cuts``, are
    bytes compared, up to ``limit``.
    """
    place = np.arange(len(data))
    before = np.full(len(data), -1)
    before[order[1:]] = order[:-1]
    follows = (before > 0) & (place > 0) & (data[place - 1] == data[before - 1])
    follows[cuts] = False
    words = _words(np.concatenate([data, np.zeros(limit, np.uint8)]), "<")
    shared = np.zeros(len(data), dtype=np.int64)
    active = np.flatnonzero(~follows & (before >= 0))
    for depth in range(0, limit, 8):
        other = (words[active + depth] ^ words[before[active] + depth]).astype("<u8")
        differs = other != 0
        shared[active] = depth + np.where(differs, np.argmax(other.view(np.uint8).reshape(-1, 8) != 0, axis=1), 8)
        active = active[~differs]
        if not len(active):
            break
    shared = np.minimum(shared, len(data) - np.maximum(place, before))
    known = np.maximum.accumulate(np.where(follows, 0, place))
    return shared[known] - (place - known)


_FOUND = "h1 long, h2 long, low long, high long, repeated boolean, f1 long, f2 long"


def _found(h1, h2, low, high, repeated, f1=None, f2=None) -> pa.Table:
    none = np.zeros(len(low), np.int64)
    columns = [h1, h2, low, high, np.broadcast_to(repeated, len(low)), none if f1 is None else f1.view(np.int64), none if f2 is None else f2.view(np.int64)]
    return pa.table([pa.array(c) for c in columns], names=[c.split()[0] for c in _FOUND.split(", ")])


def _search(shard: pa.Table) -> pa.Table:
    """The repeated bytes of a shard's stretches; also a fingerprint of each distinct string of the dealt ones."""
    pieces = shard["piece"].combine_chunks().cast(pa.large_binary())
    pieces = pieces.chunk(0) if isinstance(pieces, pa.ChunkedArray) else pieces
    bounds = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset : pieces.offset + len(pieces) + 1]
    data = np.frombuffer(pieces.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    h1, h2, start, size, copied, spread = (shard[c].to_numpy() for c in ("h1", "h2", "start", "size", "copied", "spread"))
    order = suffix_array(data)
    prefixes = common_prefixes(data, order, bounds[:-1], LENGTH + int(np.diff(bounds).max()) + 8)

    piece = np.repeat(np.arange(len(start)), np.diff(bounds))
    offset = np.arange(len(data)) - bounds[piece]
    whole = offset < size[piece]  # a string of LENGTH bytes begins here and ends in the same stretch
    group = np.cumsum(prefixes[order] < LENGTH)
    strings, group = order[whole[order]], group[whole[order]]
    heads = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    text = _mix(h1.astype(np.uint64) ^ _mix(h2.astype(np.uint64)))[piece[strings]]
    place = _mix(text + (start[piece[strings]] + offset[strings]).astype(np.uint64))
    repeated = np.minimum.reduceat(place, heads) != np.maximum.reduceat(place, heads)
    repeated |= np.maximum.reduceat(copied[piece[strings]], heads)
    hit = np.zeros(len(data) + 1, dtype=bool)
    hit[strings] = np.repeat(repeated, np.diff(heads, append=len(strings)))

    hits = np.flatnonzero(hit)
    first = hits[np.concatenate([[True], (np.diff(hits) > 1) | (piece[hits[1:]] != piece[hits[:-1]])])] if len(hits) else hits
    last = hits[np.concatenate([(np.diff(hits) > 1) | (piece[hits[1:]] != piece[hits[:-1]]), [True]])] if len(hits) else hits
    at = piece[first]
    out = [_found(h1[at], h2[at], start[at] + offset[first], start[at] + offset[last] + LENGTH, True)]
    if spread.any():
        dealt = np.flatnonzero(spread[piece[strings]])
        one = strings[dealt[np.unique(group[dealt], return_index=True)[1]]]
        at, hashes = piece[one], Hashes(data)
        low = start[at] + offset[one]
        out.append(_found(h1[at], h2[at], low, low + LENGTH, False, hashes.of(one, one + LENGTH), hashes.of(one, one + LENGTH, 1)))
    return pa.concat_tables(out)


def _merge(strings: pa.Table) -> pa.Table:
    """The strings that several shards have, each of which lists a string once."""
    prints = strings["f1"].to_numpy()
    merged = np.sort(prints)
    several = np.searchsorted(merged, prints, "right") - np.searchsorted(merged, prints, "left") > 1
    return strings.select(["h1", "h2", "low", "high"]).filter(pa.array(several))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the bytes in ``spans``; without any byte if it has copies and is long enough."""
    for batch in batches:
        removed, runs, kept = [], [], []
        for i, copies in enumerate(batch.column("copies").to_pylist()):
            text, spans = batch.column("text")[i].as_buffer(), batch.column("spans")[i]
            if copies > 1 and text.size >= LENGTH:
                cuts = [(0, text.size)]
            else:
                cuts = []
                for low, high in sorted(zip(spans.values.field(0).to_pylist(), spans.values.field(1).to_pylist())) if spans.is_valid else ():
                    if cuts and low <= cuts[-1][1]:
                        cuts[-1] = (cuts[-1][0], max(high, cuts[-1][1]))
                    else:
                        cuts.append((low, high))
            edges = [0, *(x for cut in cuts for x in cut), text.size]
            kept.append(b"".join(text[a:b].to_pybytes() for a, b in zip(edges[::2], edges[1::2])))
            removed.append(text.size - len(kept[-1]))
            runs.append(len(cuts))
            if len(kept) == 256 or i == len(batch) - 1:
                columns = [batch.column("doc_id").slice(i + 1 - len(kept), len(kept)), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_removed", "n_spans", "kept"])
                removed, runs, kept = [], [], []


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_removed, n_spans and kept (the remaining bytes) for every row of ``docs`` (doc_id, text).

    A byte goes if a string of LENGTH bytes over it also begins at another place,
    in any text.  No copy stays, and strings are judged on the texts as they were.
    Texts are compared as UTF-8, so a cut may split a character.  Null text is
    empty.  Every row counts as a place of its own, also one that repeats a doc_id
    or has none.
    """
    folder = new_work_dir(docs.sparkSession, "suffix-dedup")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2"))
    owner = F.coalesce("doc_id", F.lit(NO_ID))
    texts = materialize(rows.groupBy("h1", "h2").agg(F.count("*").alias("copies"), F.min(owner).alias("owner")), f"{folder}/texts")
    long_rows = rows.where(F.octet_length("text") >= LENGTH)

    stretches = materialize(
        long_rows.select("h1", "h2", "text").mapInArrow(_find_stretches, "h1 long, h2 long, start long, size long, key long, content long"),
        f"{folder}/stretches",
    ).withColumn("place", F.xxhash64("h1", "h2", "start"))
    keys = stretches.groupBy("key").agg(F.min("place").alias("a"), F.max("place").alias("b")).where("a != b").select("key")
    shared = materialize(stretches.join(keys, "key", "left_semi"), f"{folder}/shared")
    contents = materialize(shared.groupBy("key", "content").agg(F.min("place").alias("first"), F.max("place").alias("last")), f"{folder}/contents")
    # Written, so that Spark can split the join over a key that very many texts share.
    crowds = materialize(contents.groupBy("key").agg(F.count("*").alias("contents")), f"{folder}/crowds")
    contents = contents.join(crowds, "key")
    placed = materialize(shared.join(contents, ["key", "content"]).withColumn("copied", F.expr("first != last")), f"{folder}/placed")
    copied = placed.where("copied").select("h1", "h2", F.col("start").alias("low"), (F.col("start") + F.col("size") + (LENGTH - 1)).alias("high"))

    unlike = placed.where("contents > 1 AND place = first")  # one of equal stretches
    shards = max(1, -(-unlike.count() // SHARD))
    spread = F.col("contents") > SHARD
    shard = F.pmod(F.when(spread, F.col("place")).otherwise(F.col("key")), F.lit(shards))
    listed = unlike.groupBy("h1", "h2").agg(F.collect_set(F.struct("start", "size", "copied", spread.alias("spread"), shard.alias("shard"))).alias("wanted"))
    listed = listed.join(texts, ["h1", "h2"]).select("h1", "h2", "owner", "wanted")
    pieces = long_rows.withColumn("owner", owner).join(listed, ["h1", "h2", "owner"]).select("h1", "h2", "text", "wanted").mapInArrow(
        _cut_out, "h1 long, h2 long, start long, size long, copied boolean, spread boolean, shard long, piece binary"
    )
    found = materialize(pieces.groupBy("shard").applyInArrow(_search, _FOUND), f"{folder}/found")
    dealt = found.where("NOT repeated")
    buckets = max(1, dealt.count() >> 18)
    merged = dealt.withColumn("bucket", F.pmod("f2", F.lit(buckets))).groupBy("bucket").applyInArrow(_merge, "h1 long, h2 long, low long, high long")

    spans = found.where("repeated").select("h1", "h2", "low", "high").unionByName(merged).unionByName(copied)
    spans = spans.groupBy("h1", "h2").agg(F.collect_set(F.struct("low", "high")).alias("spans"))
    state = materialize(texts.join(spans, ["h1", "h2"], "left").select("h1", "h2", "copies", "spans"), f"{folder}/spans")
    return rows.join(state, ["h1", "h2"]).select("doc_id", "text", "copies", "spans").mapInArrow(
        _remove, "doc_id long, n_removed long, n_spans long, kept binary"
    )


def unrepeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of the rest."""
    kept = remove_repeats(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return kept.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
