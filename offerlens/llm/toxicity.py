"""Score texts for toxicity with a linear classifier over character n-grams.

A text's features are the distinct runs of ``GRAM`` characters it holds,
hashed to ``BUCKETS``.  Each feature is scaled by its naive Bayes log-count
ratio: how much more often toxic training texts have it than others.  A
logistic regression on the scaled features then weighs them together.

The training rows are a sample of at most ``MAX_PER_CLASS`` per label, so one
task fits the model whatever the size of the corpus; scoring runs over all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.sources.tables import read_table

GRAM = 5
BUCKETS = 1 << 18
MAX_PER_CLASS = 2000
_SMOOTHING = 1.0
_PENALTY = 1e-3
_STEPS = 80
_WEIGHTS = np.random.default_rng(11).integers(1, 1 << 32, GRAM, dtype=np.uint32) | np.uint32(1)
_CHUNK = 1 << 20  # characters looked at together


def features(text: str) -> np.ndarray:
    """The sorted distinct buckets of the text's character runs; A-Z count as a-z."""
    found = np.zeros(0, dtype=np.int32)
    for start in range(0, max(len(text), 1), _CHUNK):
        part = f" {text[start : start + _CHUNK + GRAM - 1]} ".encode("utf-32-le", "replace")
        codes = np.frombuffer(part, dtype=np.uint32).copy()
        codes[(codes >= 65) & (codes <= 90)] += 32
        codes[codes <= 32] = 32
        count = len(codes) - GRAM + 1
        if count < 1:
            continue
        mixed = np.zeros(count, dtype=np.uint32)
        for j, w in enumerate(_WEIGHTS):
            mixed = (mixed ^ codes[j : j + count]) * w
            mixed ^= mixed >> np.uint32(15)
        buckets = np.sort((mixed % np.uint32(BUCKETS)).astype(np.int32))
        buckets = buckets[np.concatenate([[True], buckets[1:] != buckets[:-1]])]
        found = np.union1d(found, buckets) if len(found) else buckets
    return found


def fit(texts: list[str], labels: np.ndarray) -> np.ndarray:
    """Weights of all buckets, and the intercept as the last number.

    Without texts of both labels every weight is zero and the intercept
    gives the share of toxic ones.
    """
    weights = np.zeros(BUCKETS + 1)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    weights[-1] = np.log(share / (1 - share))
    if len(set(labels)) < 2:
        return weights
    rows = [features(t) for t in texts]
    lengths = np.array([len(r) for r in rows])
    columns, owner = np.concatenate(rows), np.repeat(np.arange(len(rows)), lengths)
    toxic = _SMOOTHING + np.bincount(columns[labels[owner] == 1], minlength=BUCKETS)
    other = _SMOOTHING + np.bincount(columns[labels[owner] == 0], minlength=BUCKETS)
    ratio = np.log(toxic / toxic.sum()) - np.log(other / other.sum())
    # Long texts have more features; the same length for all keeps the steps stable.
    scaled = ratio[columns]
    norm = np.sqrt(np.bincount(owner, scaled**2, minlength=len(rows)))
    step = 4.0 / max(1e-9, np.mean(norm**2))
    balance = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum()))
    w, b, moved, moved_b = np.zeros(BUCKETS), 0.0, np.zeros(BUCKETS), 0.0
    for t in range(_STEPS):
        ahead, ahead_b = w + 0.9 * moved, b + 0.9 * moved_b
        margin = np.clip(np.bincount(owner, (ahead * ratio)[columns], minlength=len(rows)) + ahead_b, -30, 30)
        wrong = balance * (1 / (1 + np.exp(-margin)) - labels)
        slope = np.bincount(columns, wrong[owner], minlength=BUCKETS) * ratio + _PENALTY * ahead
        moved = 0.9 * moved - step * slope
        moved_b = 0.9 * moved_b - 0.1 * wrong.sum()
        w, b = w + moved, b + moved_b
    weights[:-1], weights[-1] = w * ratio, b
    return weights


def training_rows(docs: DataFrame, labels: DataFrame, max_per_class: int = MAX_PER_CLASS) -> DataFrame:
    """text and toxic of a reproducible sample: the rows of each label with the smallest hashed ids."""
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = [known.where(F.col("toxic") == k).orderBy(order, "doc_id").limit(max_per_class) for k in (0, 1)]
    return docs.where("text is not null").select("doc_id", "text").join(chosen[0].unionByName(chosen[1]), "doc_id").select("doc_id", "text", "toxic")


def train(docs: DataFrame, labels: DataFrame, max_per_class: int = MAX_PER_CLASS) -> np.ndarray:
    """Fit the classifier on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic)."""

    def fit_all(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "text"])
        weights = fit(list(rows["text"]), rows["toxic"].to_numpy().astype(np.int64))
        return pd.DataFrame({"weights": [weights.astype(np.float32).tobytes()]})

    sample = training_rows(docs, labels, max_per_class)
    found = sample.groupBy().applyInPandas(fit_all, "weights binary").first()
    return np.frombuffer(found["weights"], dtype=np.float32) if found else np.zeros(BUCKETS + 1, dtype=np.float32)


def score(text, weights: np.ndarray):
    """A column with the toxicity, 0 to 1, of a text column; null counts as empty text."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def toxicity(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        w = shared.value
        for batch in texts:
            margins = np.array([w[features(t)].sum(dtype=np.float64) for t in batch], dtype=np.float64) + w[-1]
            yield pd.Series(1 / (1 + np.exp(-np.clip(margins, -30, 30))))

    return toxicity(F.coalesce(text, F.lit("")))


def held_out(doc_id):
    """A fifth of all documents, by id; the classifier never learns from them."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def trained_on(spark: SparkSession, data_dir: str) -> np.ndarray:
    """The classifier fitted on the labelled documents of ``data_dir`` that are not held out."""
    labels = read_table(spark, data_dir, "labels", ["doc_id", "toxic"]).where(~held_out(F.col("doc_id")))
    return train(read_table(spark, data_dir, "documents", ["doc_id", "text"]), labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, and whether the classifier could have learnt from it."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    scored = docs.select("doc_id", score(F.col("text"), trained_on(spark, data_dir)).alias("score"))
    return scored.select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
