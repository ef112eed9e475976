"""Approximate popularity and price summaries: one pass, bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.operators import sketches
from offerlens.plans.offer_jobs import enriched_offers
from offerlens.schema import VALID_CODES
from offerlens.sources.tables import read_offers


def approx_top_hotels(spark: SparkSession, data_dir: str, k: int = 150) -> DataFrame:
    """Approximate k most-offered hotels with estimated counts."""
    offers = read_offers(spark, data_dir, ["hotel_name"]).where(F.col("hotel_name").isNotNull())
    return sketches.heavy_hitters(offers, "hotel_name", k)


def approx_hotels_per_checkin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct hotels per check-in date (HLL sketches)."""
    offers = read_offers(spark, data_dir, ["checkin_date", "hotel_name"])
    return sketches.distinct_estimate(offers, "checkin_date", "hotel_name").withColumnRenamed("est", "est_hotels")


def approx_discount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the discount percent per valid code."""
    enriched = enriched_offers(spark, data_dir).where(
        F.col("discount_code").isin(*VALID_CODES) & F.col("discount_perc").isNotNull()
    )
    q = sketches.quantiles(enriched, "discount_code", "discount_perc", [0.5, 0.9])
    return q.select("discount_code", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
