"""Offer-level operators: enrichment, best offer per stay, data quality.

All of them are narrow projections or single grouped aggregations with a
map-side partial aggregate, so a hot hotel (one tenth of all rows) is
combined before the shuffle instead of landing in one reduce task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions.dates import epoch_seconds_ntz, lead_days, weekday_name
from offerlens.functions.prices import discount_amount, discount_percent
from offerlens.schema import BEST_OFFER_COLUMNS, BEST_OFFER_KEY, OFFER_COLUMNS, VALID_CODES


def enrich(offers: DataFrame) -> DataFrame:
    """Add lead time, check-in weekday, discount amount and percent to every offer.

    One output row per input row; the input columns are kept unchanged.
    """
    diff = discount_amount("original_price", "discount_price")
    return offers.withColumns(
        {
            "day_diff": lead_days("snapshot_date", "checkin_date"),
            "week_day": weekday_name("checkin_date"),
            "discount_diff": diff,
            "discount_perc": discount_percent(diff, "original_price"),
        }
    )


def _best_code_key(diff: Column, code: Column) -> Column:
    """Ordering key whose maximum is the largest discount, then the lowest code.

    A null code loses to any code; a null discount never wins.
    """
    code_rank = F.coalesce(-code.cast("long"), F.lit(-(2**62)))
    return F.when(diff.isNotNull(), F.struct(diff.alias("diff"), code_rank.alias("rank"), code.alias("code")))


def best_offers(enriched: DataFrame) -> DataFrame:
    """Per snapshot time, check-in date and hotel: the largest discount and its code.

    Ties go to the lowest code.  Lead time and weekday are functions of the
    key, so they are derived after the aggregation instead of carried
    through the shuffle.
    """
    best = (
        enriched.groupBy(*BEST_OFFER_KEY)
        .agg(F.max(_best_code_key(F.col("discount_diff"), F.col("discount_code"))).alias("best"))
    )
    return best.select(
        "snapshot_date",
        "checkin_date",
        F.col("best.code").alias("discount_code"),
        "hotel_name",
        lead_days("snapshot_date", "checkin_date").alias("day_diff"),
        weekday_name("checkin_date").alias("week_day"),
        F.col("best.diff").alias("discount_diff"),
    )


def best_offers_by_stay_length(enriched: DataFrame) -> DataFrame:
    """As :func:`best_offers`, but stays of a different number of nights are kept apart."""
    best = enriched.groupBy(*BEST_OFFER_KEY, "days").agg(
        F.max(_best_code_key(F.col("discount_diff"), F.col("discount_code"))).alias("best")
    )
    return best.select(
        *BEST_OFFER_KEY,
        "days",
        F.col("best.code").alias("discount_code"),
        lead_days("snapshot_date", "checkin_date").alias("day_diff"),
        weekday_name("checkin_date").alias("week_day"),
        F.col("best.diff").alias("discount_diff"),
    )


def price_changes(offers: DataFrame) -> DataFrame:
    """Every quote whose price differs from the one before it for the same stay and code.

    Rows of one snapshot count as one quote at their lowest price.  Rows
    without hotel, nights, code or price are left out.  The window runs over
    the quotes of one hotel, date, stay length and code, so a hot hotel is
    spread over tasks.
    """
    series = ["hotel_name", "checkin_date", "days", "discount_code"]
    quotes = (
        offers.dropna(subset=["hotel_name", "days", "discount_code", "discount_price"])
        .groupBy(*series, "snapshot_date")
        .agg(F.min("discount_price").alias("price"))
    )
    order = Window.partitionBy(*series).orderBy("snapshot_date")
    with_previous = quotes.select(
        *series,
        "snapshot_date",
        F.lag("snapshot_date").over(order).alias("previous_snapshot_date"),
        F.lag("price").over(order).alias("previous_price"),
        "price",
    )
    changed = with_previous.where(F.col("price") != F.col("previous_price"))
    return changed.withColumn("price_change", F.col("price") - F.col("previous_price"))


def merge_best_offers(current: DataFrame, batch_best: DataFrame) -> DataFrame:
    """Merge two best-offer tables by key: the larger discount wins, lowest code on ties.

    Merging is associative, commutative and idempotent, so a batch applied
    twice or out of order leaves the same table.
    """
    both = current.select(*BEST_OFFER_COLUMNS).unionByName(batch_best.select(*BEST_OFFER_COLUMNS))
    merged = both.groupBy(*BEST_OFFER_KEY).agg(
        F.max(_best_code_key(F.col("discount_diff"), F.col("discount_code"))).alias("best")
    )
    return merged.select(
        "snapshot_date",
        "checkin_date",
        F.col("best.code").alias("discount_code"),
        "hotel_name",
        lead_days("snapshot_date", "checkin_date").alias("day_diff"),
        weekday_name("checkin_date").alias("week_day"),
        F.col("best.diff").alias("discount_diff"),
    )


def distinct_offers(offers: DataFrame) -> DataFrame:
    """Exact repeats removed; all columns compared, nulls equal to nulls."""
    return offers.dropDuplicates()


def code_share(best: DataFrame, group_cols, code_col: str = "discount_code") -> DataFrame:
    """Rows per (group, code) with their share of the group's rows.

    The group totals are a window over the grouped counts, which hold at
    most one row per code for each group, never over the raw rows.
    """
    counts = best.groupBy(*group_cols, code_col).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(*group_cols))
    return counts.select(*group_cols, code_col, "n", (F.col("n") / total).cast("double").alias("share"))


def discount_by_lead_days(enriched: DataFrame) -> DataFrame:
    """Average discount amount and percent per lead time and code."""
    return enriched.groupBy("day_diff", "discount_code").agg(
        F.count(F.lit(1)).alias("offers"),
        F.avg("discount_diff").alias("avg_discount_diff"),
        F.avg("discount_perc").alias("avg_discount_perc"),
    )


def late_arrivals(offers: DataFrame, allowed_days: int = 2) -> DataFrame:
    """Rows that landed at or after midnight ``allowed_days + 1`` days after their snapshot day."""
    snapshot_day = F.to_date("snapshot_date")
    deadline = F.date_add(snapshot_day, allowed_days + 1).cast("timestamp_ntz")
    delay_hours = (epoch_seconds_ntz("loaded_at") - epoch_seconds_ntz("snapshot_date")) / F.lit(3600.0)
    return offers.where(F.col("loaded_at") >= deadline).select(
        "snapshot_id",
        "snapshot_date",
        snapshot_day.alias("snapshot_day"),
        "checkin_date",
        "hotel_name",
        "discount_code",
        "discount_price",
        "loaded_at",
        delay_hours.alias("delay_hours"),
    )


# Data rules the downstream jobs rely on, in report order.
QUALITY_RULES = [
    "null_hotel",
    "padded_hotel",
    "invalid_code",
    "bad_original_price",
    "null_discount_price",
    "fractional_price",
    "price_increase",
    "checkin_before_snapshot",
    "repeated_row",
]


def validate_offers(offers: DataFrame) -> DataFrame:
    """Rows breaking each data rule, with their share of all rows.

    Repeats are counted from per-row multiplicities (a row present k times
    counts k - 1), computed by one grouped aggregation over all columns with
    partial aggregation, never by comparing rows pairwise.
    """
    name = F.col("hotel_name")
    code = F.col("discount_code")
    orig = F.col("original_price")
    price = F.col("discount_price")
    flags = {
        "null_hotel": name.isNull(),
        "padded_hotel": name.isNotNull() & (name != F.regexp_replace(name, r"^\s+|\s+$", "")),
        "invalid_code": code.isNull() | ~code.isin(*VALID_CODES),
        "bad_original_price": orig.isNull() | (orig <= 0),
        "null_discount_price": price.isNull(),
        "fractional_price": price.isNotNull() & (price != F.floor(price)),
        "price_increase": price.isNotNull() & orig.isNotNull() & (price > orig),
        "checkin_before_snapshot": F.col("checkin_date") < F.to_date("snapshot_date"),
    }
    copies = offers.groupBy(*OFFER_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    sums = [F.sum(F.when(flag, F.col("_copies")).otherwise(0)).alias(rule) for rule, flag in flags.items()]
    sums.append(F.sum(F.col("_copies") - 1).alias("repeated_row"))
    sums.append(F.sum("_copies").alias("_total"))
    totals = copies.agg(*sums)
    stack = ", ".join(f"'{r}', `{r}`" for r in QUALITY_RULES)
    long = totals.selectExpr("_total", f"stack({len(QUALITY_RULES)}, {stack}) as (rule, rows)")
    return long.select(
        "rule",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.try_divide(F.col("rows"), F.col("_total")), F.lit(0.0)).cast("double").alias("share"),
    )
