"""Approximate summaries in one pass with bounded memory.

* Heavy hitters: Spark's mergeable frequent-items sketch.
* Distinct counts: HLL sketches per group, merged by partial aggregation.
* Quantiles: Spark's mergeable percentile sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, key: str, k: int, tracked: int = 10000) -> DataFrame:
    """Approximate top-k keys by count, with estimated counts in ``est_n``.

    Each task tracks at most ``tracked`` keys, so memory is bounded whatever
    the number of keys; more of them make the estimates closer.
    """
    top = F.call_function("approx_top_k", F.col(key), F.lit(k), F.lit(tracked))
    return df.agg(top.alias("top")).select(F.inline("top").alias(key, "est_n"))


def distinct_estimate(df: DataFrame, group: str, value: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct non-null ``value`` per ``group`` from HLL sketches."""
    return df.groupBy(group).agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_k))).cast("long").alias("est")
    )


def quantiles(df: DataFrame, group: str, value: str, probs, accuracy: int = 10000) -> DataFrame:
    """Exact row count and approximate quantiles of ``value`` per ``group``."""
    q = F.percentile_approx(F.col(value), list(probs), accuracy)
    return df.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
