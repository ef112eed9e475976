"""Popularity and price-profile jobs.

The profile chain: count offers per hotel and per check-in date, keep the
top 150 hotels and top 40 dates, take the lowest price per hotel, date and
valid code, key the cells as 'yyyy-MM-dd_code', scale all cells by one
global range and lay them out as a hotel x key matrix with -1 for gaps.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.operators import profiles as ops
from offerlens.operators.ranking import row_number_global
from offerlens.schema import VALID_CODES
from offerlens.session import materialize, new_work_dir
from offerlens.sources.publish import publish, read_records, write_single_csv
from offerlens.sources.tables import read_offers

K_HOTELS = 150
K_DATES = 40


def hotel_offer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer rows per hotel name; the null name counts 0."""
    return ops.key_counts(read_offers(spark, data_dir, ["hotel_name"]), "hotel_name")


def checkin_date_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer rows per check-in date over all hotels."""
    return ops.key_counts(read_offers(spark, data_dir, ["checkin_date"]), "checkin_date", count_nulls=True)


def top_hotels(spark: SparkSession, data_dir: str, k: int = K_HOTELS) -> DataFrame:
    """The k hotels with most offer rows, ties by name, null last."""
    return ops.top_k(hotel_offer_counts(spark, data_dir), "hotel_name", k)


def top_checkin_dates(spark: SparkSession, data_dir: str, k: int = K_DATES) -> DataFrame:
    """The k check-in dates with most offer rows, ties by the earlier date."""
    return ops.top_k(checkin_date_counts(spark, data_dir), "checkin_date", k)


def _popular(offers: DataFrame, k_hotels: int | None, k_dates: int, weight: str | None = None) -> DataFrame:
    dates = _top_dates(offers, k_dates, weight)
    if k_hotels is None:
        return offers.where(F.col("hotel_name").isNotNull()).join(
            F.broadcast(dates.select("checkin_date")), "checkin_date", "left_semi"
        )
    hotels = ops.top_k(ops.key_counts(offers, "hotel_name", weight=weight), "hotel_name", k_hotels)
    return ops.popular_offers(offers, hotels, dates)


def _top_dates(offers: DataFrame, k: int, weight: str | None = None) -> DataFrame:
    return ops.top_k(ops.key_counts(offers, "checkin_date", count_nulls=True, weight=weight), "checkin_date", k)


def popular_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer rows of a top-150 hotel on a top-40 check-in date."""
    return _popular(read_offers(spark, data_dir), K_HOTELS, K_DATES)


def popular_min_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest discount price per popular hotel, top date and code."""
    return ops.min_prices(popular_offers(spark, data_dir))


def popular_min_prices_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """As popular_min_prices, but the lowest price by text comparison."""
    return ops.min_prices(popular_offers(spark, data_dir), as_text=True)


def date_code_grid(spark: SparkSession, data_dir: str, k_dates: int = K_DATES) -> DataFrame:
    """Every (top date, valid code present) pair with its key text."""
    offers = read_offers(spark, data_dir, ["checkin_date", "discount_code"])
    return ops.date_code_grid(_top_dates(offers, k_dates), offers)


def cells_for(
    offers: DataFrame, k_hotels: int | None = K_HOTELS, k_dates: int = K_DATES, as_text: bool = False, codes=VALID_CODES
) -> DataFrame:
    """Price cells (hotel, date_code, whole-number price) from raw offers.

    ``k_hotels=None`` keeps every hotel.  The offers are read once, for a table
    of counts and lowest prices per hotel, date and code.  The popular hotels
    and dates, the codes that occur and the cells all come from that table.
    """
    rollup = materialize(ops.price_rollup(offers, as_text), new_work_dir(offers.sparkSession, "price_rollup"))
    popular = _popular(rollup, k_hotels, k_dates, weight="n_offers")
    grid = ops.date_code_grid(_top_dates(rollup, k_dates, weight="n_offers"), rollup, codes)
    return ops.price_cells(popular, grid)


def price_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest whole-number price per popular hotel and (date, code) key."""
    return cells_for(read_offers(spark, data_dir))


def price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest cell price: the single scaling range."""
    return ops.price_range(price_cells(spark, data_dir))


def _scaled(cells: DataFrame) -> DataFrame:
    lo, hi = ops.price_range(cells).first()
    return ops.scale_cells(cells, lo, hi)


def scaled_price_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price cells scaled to 0..100 by one global range."""
    return _scaled(price_cells(spark, data_dir))


@dataclass
class PriceMatrix:
    """The scaled price matrix: its keys, wide layout and long layout."""

    keys: list
    wide: DataFrame
    long: DataFrame


def build_matrix(cells: DataFrame) -> PriceMatrix:
    """Scale cells and lay them out as a hotel x key matrix, -1 for gaps."""
    cells = materialize(cells, new_work_dir(cells.sparkSession, "price_cells"))
    keys = ops.profile_keys(cells)
    wide = ops.wide_matrix(_scaled(cells), keys)
    return PriceMatrix(keys, wide, ops.long_matrix(wide, keys))


def matrix_for(
    spark: SparkSession, data_dir: str, k_hotels: int | None = K_HOTELS, as_text: bool = False
) -> PriceMatrix:
    return build_matrix(cells_for(read_offers(spark, data_dir), k_hotels=k_hotels, as_text=as_text))


def write_wide_matrix(matrix: PriceMatrix, path: str) -> str:
    """One wide CSV file: hotel name first, keys in ascending text order, rows by hotel name.

    Replaces an earlier one at ``path``.  The matrix has a row per popular hotel, so it fits a task.
    """
    return publish(matrix.wide.sparkSession, partial(write_single_csv, matrix.wide, "hotel_name"), path)


def hotel_price_matrix(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the wide matrix CSV to ``path`` or a new folder and return the matrix in long form."""
    matrix = matrix_for(spark, data_dir)
    write_wide_matrix(matrix, path or new_work_dir(spark, "price_matrix"))
    return matrix.long


def exported_matrix_fields(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the wide matrix CSV and read the file back, one row per field.

    ``text`` holds the header's fields and the hotel names, ``number`` the scores.
    """
    path = write_wide_matrix(matrix_for(spark, data_dir), path or new_work_dir(spark, "price_matrix"))
    fields = read_records(spark, path).select("line_no", F.posexplode("fields").alias("pos", "field"))
    is_text = (F.col("line_no") == 1) | (F.col("pos") == 0)
    return fields.select(
        "line_no",
        (F.col("pos") + 1).alias("field_no"),
        F.when(is_text, F.coalesce("field", F.lit(""))).alias("text"),
        F.when(~is_text, F.col("field")).cast("double").alias("number"),
    )


def hotel_price_matrix_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matrix whose cell minimum compares prices as text, in long form."""
    return matrix_for(spark, data_dir, as_text=True).long


def price_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matrix in its wide layout: a row per hotel, a column per key."""
    return matrix_for(spark, data_dir).wide.orderBy("hotel_name")


def vectors_of(matrix: PriceMatrix) -> DataFrame:
    """Each hotel's profile as an ordered array with its leaf number by name."""
    vectors = ops.profile_vectors(matrix.wide, matrix.keys)
    return row_number_global(vectors, ["hotel_name"], "leaf_id").select("hotel_name", "leaf_id", "profile")


def hotel_price_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles as arrays with leaf numbers: the clustering input."""
    return vectors_of(matrix_for(spark, data_dir))
