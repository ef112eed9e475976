"""Clean a document corpus and mix it for training, in five stages.

Every stage works on all that the one before it kept.  A stage's result is
written as Parquet and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.contamination import find_contamination
from offerlens.llm.line_dedup import dedup_lines
from offerlens.llm.mixture import document_shares
from offerlens.llm.near_dup import near_duplicate_documents
from offerlens.llm.toxicity import score, trained_on
from offerlens.session import materialize, new_work_dir
from offerlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones of ``data_dir``, does not call toxic."""
    return docs.where(score(F.col("text"), trained_on(spark, data_dir)) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier one has; n_chars follows the text.

    A document that loses every line keeps an empty text.
    """
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    return dedup_lines(docs, keep=others).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates, the one with the smallest doc_id."""
    gone = near_duplicate_documents(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark in ``data_dir``."""
    found = find_contamination(docs, read_table(spark, data_dir, "benchmark", ["item_id", "text"]))
    return docs.join(found.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """How many words of each document the mix by source weights takes."""
    return document_shares(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixture", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    folder = new_work_dir(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"{folder}/{name}")
    return docs
