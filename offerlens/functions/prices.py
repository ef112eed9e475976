"""Price expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def discount_amount(original, discounted) -> Column:
    """Original minus discounted price; negative when the price went up."""
    return (_col(original) - _col(discounted)).cast("double")


def discount_percent(amount, original) -> Column:
    """Discount over original price times 100, unrounded; null on a zero or null divisor."""
    return F.try_divide(_col(amount), _col(original).cast("double")) * F.lit(100.0)


def truncate_toward_zero(price) -> Column:
    """Whole part of a price, cut toward zero (950.5 gives 950, -2.5 gives -2)."""
    p = _col(price)
    return F.when(p >= 0, F.floor(p)).otherwise(F.ceil(p)).cast("double")


def price_text(price) -> Column:
    """A price written as text: whole numbers without a decimal point, others
    in their shortest plain decimal form ('950', '1000', '950.5')."""
    p = _col(price)
    whole = p == F.floor(p)
    plain = F.regexp_replace(p.cast("decimal(38,12)").cast("string"), r"\.?0+$", "")
    return F.when(p.isNull(), F.lit(None).cast("string")).when(
        whole & (F.abs(p) < F.lit(9.0e18)), p.cast("long").cast("string")
    ).otherwise(plain)


def min_scaled(value, lo, hi) -> Column:
    """(value - lo) / (hi - lo) * 100; null when the range is empty or value is null."""
    return F.try_divide(_col(value) - lo, hi - lo) * F.lit(100.0)
