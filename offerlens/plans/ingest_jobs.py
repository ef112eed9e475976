"""CSV ingest jobs over the delivered offer CSV lines.

The typed table and the quarantine are written into a new work folder per
run; a rerun over the same lines produces the same two tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.session import materialize, new_work_dir
from offerlens.sources import csv_lines
from offerlens.sources.files import write_parquet
from offerlens.sources.tables import read_csv_lines


def ingest_lines(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse lines once, write the typed offers and the quarantine, return both."""
    spark = lines.sparkSession
    # Parsing costs most, so it is done once.  Of a valid line only the typed columns are kept.
    classified = csv_lines.classify_lines(lines).drop("_text", "_is_header", "_fields")
    classified = classified.withColumn("line", F.when(F.col("_reason").isNotNull(), F.col("line")))
    classified = materialize(classified, f"{out_dir}/parsed")
    offers = write_parquet(csv_lines.valid_rows(classified), f"{out_dir}/offers")
    rejects = write_parquet(csv_lines.rejected_rows(classified), f"{out_dir}/quarantine")
    return spark.read.parquet(offers), spark.read.parquet(rejects)


def ingest_offer_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed offer rows of the valid delivered CSV lines."""
    offers, _ = ingest_lines(read_csv_lines(spark, data_dir), new_work_dir(spark, "csv_ingest"))
    return offers


def offer_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine: invalid non-header lines with the first rule they break."""
    _, rejects = ingest_lines(read_csv_lines(spark, data_dir), new_work_dir(spark, "csv_ingest"))
    return rejects


def offer_csv_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line split into ten text columns by position, header lines kept as data."""
    return csv_lines.named_text_columns(read_csv_lines(spark, data_dir))
