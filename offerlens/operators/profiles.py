"""Popularity rankings and hotel price profiles.

The profile job keeps the k most-offered hotels and the k busiest check-in
dates, takes the lowest price per hotel, date and valid code, scales all
cells by one global range and lays them out as a hotel x (date, code)
matrix with -1 for missing cells.

Scale notes: the top-k lists are bounded by k, so they are broadcast into
semi-joins and the fact table is never shuffled for them.  The minimum per
(hotel, date, code) is a hash aggregate with a map-side partial step, which
flattens the hot hotel before the shuffle.  Pivot keys are bounded by
k_dates x 4 codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions.prices import min_scaled, price_text, truncate_toward_zero
from offerlens.schema import VALID_CODES


def key_counts(offers: DataFrame, key: str, count_nulls: bool = False, weight: str | None = None) -> DataFrame:
    """Offers per key value.  With ``count_nulls`` false, a null key counts 0.

    ``weight`` names the column that says how many offers a row stands for.
    """
    if weight is None:
        counted = F.count(F.lit(1)) if count_nulls else F.count(F.col(key))
    else:
        counted = F.sum(F.col(weight) if count_nulls else F.when(F.col(key).isNull(), 0).otherwise(F.col(weight)))
    return offers.groupBy(key).agg(counted.alias("n"))


def top_k(counts: DataFrame, key: str, k: int) -> DataFrame:
    """The k keys with the largest ``n``; ties to the lower key, null keys last.

    Sort-and-limit plans as a bounded top-k (TakeOrderedAndProject): each
    partition keeps only k rows, so the driver-side merge is O(k x partitions).
    """
    order = [F.col("n").desc(), F.col(key).asc_nulls_last()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), key, "n")


def popular_offers(offers: DataFrame, top_hotels: DataFrame, top_dates: DataFrame) -> DataFrame:
    """Offers of a top hotel on a top check-in date (two broadcast semi-joins).

    Both lists are bounded by their k; a null hotel never matches.
    """
    hotels = top_hotels.select("hotel_name").where(F.col("hotel_name").isNotNull())
    dates = top_dates.select("checkin_date")
    return offers.join(F.broadcast(hotels), "hotel_name", "left_semi").join(
        F.broadcast(dates), "checkin_date", "left_semi"
    )


def price_rollup(offers: DataFrame, as_text: bool = False) -> DataFrame:
    """n_offers and the lowest discount price per hotel, check-in date and code over all snapshots.

    With ``as_text`` the lowest price is the one whose text sorts first
    ('1000' before '950'), the comparison a text-typed table makes.
    """
    keys = ["hotel_name", "checkin_date", "discount_code"]
    price = F.col("discount_price")
    if as_text:
        lowest = F.min_by(price, price_text(price))
    else:
        lowest = F.min(price)
    return offers.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_offers"), lowest.alias("min_price"))


def min_prices(offers: DataFrame, as_text: bool = False) -> DataFrame:
    """Lowest discount price per hotel, check-in date and code, as :func:`price_rollup` takes it."""
    return price_rollup(offers, as_text).drop("n_offers")


def date_code_grid(top_dates: DataFrame, offers: DataFrame, codes=VALID_CODES) -> DataFrame:
    """Every pair of a top check-in date and a valid code that occurs, with its key text.

    The valid code list is exploded onto each date and then semi-joined with
    the codes present, so no cartesian product is planned.
    """
    present = offers.select("discount_code").where(F.col("discount_code").isin(*codes)).distinct()
    pairs = top_dates.select(
        "checkin_date", F.explode(F.array(*[F.lit(c) for c in codes])).alias("discount_code")
    )
    pairs = pairs.join(F.broadcast(present), "discount_code", "left_semi")
    return pairs.select("checkin_date", "discount_code", date_code("checkin_date", "discount_code"))


def date_code(day: str, code: str):
    """Profile key text: ISO date, underscore, code ('2025-08-15_3')."""
    return F.concat(F.date_format(F.col(day), "yyyy-MM-dd"), F.lit("_"), F.col(code).cast("string")).alias(
        "date_code"
    )


def price_cells(mins: DataFrame, grid: DataFrame) -> DataFrame:
    """Lowest whole-number price per hotel and (date, code) key.

    The grid holds at most k_dates x 4 rows and is broadcast.
    """
    joined = mins.join(F.broadcast(grid), ["checkin_date", "discount_code"], "inner")
    return joined.select("hotel_name", "date_code", truncate_toward_zero("min_price").alias("discount_price"))


def price_range(cells: DataFrame) -> DataFrame:
    """The single (lo, hi) range of all cell prices."""
    return cells.agg(F.min("discount_price").alias("lo"), F.max("discount_price").alias("hi"))


def scale_cells(cells: DataFrame, lo, hi) -> DataFrame:
    """Scale cell prices to 0..100 by one global range; null on an empty range."""
    lo_c = F.lit(lo).cast("double")
    hi_c = F.lit(hi).cast("double")
    return cells.select("hotel_name", "date_code", min_scaled("discount_price", lo_c, hi_c).alias("price_score"))


def profile_keys(cells: DataFrame) -> list[str]:
    """Observed (date, code) keys in ascending text order: the pivot columns.

    Bounded by k_dates x number of valid codes.
    """
    return sorted(r[0] for r in cells.select("date_code").distinct().collect())


def wide_matrix(scored_cells: DataFrame, keys: list[str], fill: float = -1.0) -> DataFrame:
    """Hotel x key matrix: one row per hotel, one column per key, ``fill`` for gaps."""
    wide = scored_cells.groupBy("hotel_name").pivot("date_code", keys).agg(F.first("price_score"))
    wide = wide.select("hotel_name", *[F.coalesce(F.col(f"`{k}`"), F.lit(fill)).alias(k) for k in keys])
    return wide


def long_matrix(wide: DataFrame, keys: list[str]) -> DataFrame:
    """The wide matrix unpivoted into (hotel_name, date_code, price_score)."""
    if not keys:
        return wide.select("hotel_name").where(F.lit(False)).select(
            "hotel_name", F.lit(None).cast("string").alias("date_code"), F.lit(None).cast("double").alias("price_score")
        )
    return wide.unpivot("hotel_name", keys, "date_code", "price_score")


def profile_vectors(wide: DataFrame, keys: list[str]) -> DataFrame:
    """Each hotel's profile as one array in key order."""
    return wide.select("hotel_name", F.array(*[F.col(f"`{k}`") for k in keys]).alias("profile"))
