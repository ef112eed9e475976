"""Text expressions shared by the corpus jobs, all evaluated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space: space, and U+0009 to U+000D.
SPACES = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept.

    Pure ASCII text takes the fast built-in; other text must not go through
    it, since it would also change letters such as U+00C9.
    """
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower())
    )


def split_words(text: Column, separators: str = r"[\x20\x09-\x0D]+") -> Column:
    """The non-empty pieces of ``text`` between matches of ``separators``; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def let(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is evaluated once.

    A function over an array that looks at other elements of the same array
    would otherwise compute the array again for every element whenever the
    optimizer merges the two expressions.
    """
    return F.transform(F.array(value), lambda v: body(v))[0]


def runs_of(words: Column, length: int) -> Column:
    """One hash for each run of ``length`` elements of ``words``, in order; fewer elements give none."""
    return let(
        words,
        lambda ws: F.slice(
            F.transform(ws, lambda w, i: F.xxhash64(w, *[at(ws, i + j) for j in range(1, length)])),
            F.lit(1),
            F.greatest(F.size(ws) - (length - 1), F.lit(0)),
        ),
    )


def at(array: Column, index: Column) -> Column:
    """The element at a 0-based index, null outside the array."""
    return F.get(array, index)


#: Stands for a missing doc_id in joins: all such rows count as one document, the last.
NO_ID = (1 << 63) - 1


def keyed_documents(docs, keep=()):
    """doc_id, text (null becomes empty), and the never-null join key (owner, text_hash).

    The text's hash tells apart rows that share a doc_id.  The columns in
    ``keep`` come along in the struct ``others``; the rest are left out, so
    no name can clash.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    others = [F.struct(*[docs[c] for c in keep]).alias("others")] if keep else []
    return docs.select(
        *others,
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("owner"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )
