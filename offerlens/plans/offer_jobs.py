"""Offer-level jobs: enrichment, best offers and their summaries, data quality.

Each public function takes a session and the folder holding the landed
tables and returns a DataFrame.  Jobs that leave a table behind write it
under a fresh folder of the shared checkpoint root and return the table
read back.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.operators import hotels, similarity
from offerlens.operators import offers as ops
from offerlens.schema import BEST_OFFER_SCHEMA, OFFER_SCHEMA
from offerlens.session import materialize, new_work_dir
from offerlens.sources.files import read_csv, write_csv, write_parquet
from offerlens.sources.publish import publish
from offerlens.sources.tables import read_offers


def enriched_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers with lead time, weekday, discount amount and percent (lazy)."""
    return ops.enrich(read_offers(spark, data_dir))


def best_offer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best offer per (snapshot time, check-in date, hotel) (lazy)."""
    return ops.best_offers(enriched_offers(spark, data_dir))


def enrich_offers(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the enriched offers table to ``path``, replacing an earlier one, or to a new folder, and return it."""
    offers = enriched_offers(spark, data_dir)
    out = publish(spark, partial(write_parquet, offers), path or new_work_dir(spark, "enriched"))
    return spark.read.parquet(out)


def best_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the best-offers table as CSV with a header (the classifier input),
    and return it read back under its declared schema."""
    out = new_work_dir(spark, "best_offers")
    write_csv(best_offer_table(spark, data_dir), out)
    return read_csv(spark, out, BEST_OFFER_SCHEMA)


def best_offers_by_stay_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best offer per snapshot time, check-in date, hotel and number of nights."""
    return ops.best_offers_by_stay_length(enriched_offers(spark, data_dir))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every time a stay's price under a code went up or down between snapshots."""
    return ops.price_changes(read_offers(spark, data_dir))


def hotel_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One entry per hotel; also writes the table from each spelling to its clean name."""
    folder = new_work_dir(spark, "hotel_directory")
    offers = read_offers(spark, data_dir, ["hotel_name", "hotel_stars", "snapshot_date"])
    counts = materialize(hotels.spelling_counts(offers), f"{folder}/counts")
    write_parquet(counts.select("hotel_name", "clean_name").distinct(), f"{folder}/spellings")
    return hotels.hotel_directory(counts)


def similar_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hotel the five whose prices for the same stays are closest to its own."""
    columns = ["hotel_name", "checkin_date", "days", "discount_code", "discount_price"]
    return similarity.similar_hotels(read_offers(spark, data_dir, columns), new_work_dir(spark, "similar_hotels"))


def best_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each code gives the largest discount, with its share."""
    return ops.code_share(best_offer_table(spark, data_dir), [])


def best_code_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning code counts and shares per check-in weekday."""
    return ops.code_share(best_offer_table(spark, data_dir), ["week_day"])


def hotel_best_code_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel, how often each code is the best one."""
    best = best_offer_table(spark, data_dir).where(
        F.col("hotel_name").isNotNull() & F.col("discount_code").isNotNull()
    )
    return ops.code_share(best, ["hotel_name"])


def discount_by_lead_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average discount by lead time and code over all enriched offers."""
    return ops.discount_by_lead_days(enriched_offers(spark, data_dir))


def distinct_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer rows with exact repeats removed."""
    return ops.distinct_offers(read_offers(spark, data_dir))


def validate_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality report: rows breaking each rule."""
    return ops.validate_offers(read_offers(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that landed more than two full days after their snapshot day."""
    return ops.late_arrivals(read_offers(spark, data_dir))


def offers_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the offers as CSV, write them again over that output (one copy
    remains), and read them back under the declared schema."""
    out = new_work_dir(spark, "offers_csv")
    offers = read_offers(spark, data_dir)
    write_csv(offers, out)
    write_csv(offers, out, replace=True)
    return read_csv(spark, out, OFFER_SCHEMA)


def best_offers_incremental(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-10-01 00:00:00"
) -> DataFrame:
    """Build the best-offers table from rows loaded before ``cutoff``, then merge
    the rows loaded since into it by key; applying the batch twice is harmless."""
    base = new_work_dir(spark, "best_offers_incremental")
    offers = read_offers(spark, data_dir)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    older = ops.best_offers(ops.enrich(offers.where(F.col("loaded_at") < cut)))
    table = write_parquet(older, f"{base}/v0")
    batch = ops.best_offers(ops.enrich(offers.where(F.col("loaded_at") >= cut)))
    batch_path = write_parquet(batch, f"{base}/batch")
    current = spark.read.parquet(table)
    for version in (1, 2):
        merged = ops.merge_best_offers(current, spark.read.parquet(batch_path))
        current = spark.read.parquet(write_parquet(merged, f"{base}/v{version}"))
    return current
