"""Classifier features built from the best-offers table.

Model rows are best offers with a known hotel and code; the label is the
winning discount code.  Two encodings exist:

* hashed: epoch seconds of both dates, a 64-bit hash of the hotel name,
  lead days and the weekday number -- all per-row expressions, no shuffle;
* ordinal: every text column replaced by its rank among the sorted
  distinct texts of the column.  Ranks come from a distributed global rank
  over each column's vocabulary, joined back to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions.dates import epoch_seconds_date, epoch_seconds_ntz, weekday_number
from offerlens.functions.encodings import byte_literal_text, md5_prefix_double, name_hash
from offerlens.operators.ranking import row_number_global
from offerlens.schema import BEST_OFFER_KEY
from offerlens.session import materialize, new_work_dir

ROW_KEY = BEST_OFFER_KEY


def model_rows(best: DataFrame) -> DataFrame:
    """Best offers usable for training: known hotel and code; label is the code."""
    return best.where(F.col("hotel_name").isNotNull() & F.col("discount_code").isNotNull()).withColumn(
        "label", F.col("discount_code").cast("int")
    )


def hotel_hashes(names: DataFrame) -> DataFrame:
    """Per distinct non-null hotel name: its byte-literal text and the hash of it."""
    distinct = names.select("hotel_name").where(F.col("hotel_name").isNotNull()).distinct()
    text = byte_literal_text("hotel_name")
    return distinct.select("hotel_name", text.alias("hashed_text")).select(
        "hotel_name", "hashed_text", md5_prefix_double("hashed_text").alias("name_hash")
    )


def hashed_features(best: DataFrame, keep=()) -> DataFrame:
    """Label and the five hashed-classifier features per model row, and the columns in ``keep``."""
    rows = model_rows(best)
    return rows.select(
        *ROW_KEY,
        "label",
        epoch_seconds_ntz("snapshot_date").alias("snapshot_epoch"),
        epoch_seconds_date("checkin_date").alias("checkin_epoch"),
        name_hash("hotel_name").alias("hotel_hash"),
        F.col("day_diff").cast("double").alias("day_diff"),
        weekday_number("week_day").alias("weekday_num"),
        *keep,
    )


# Wall-clock text, which does not depend on the session's time zone, of each ordinally encoded column, and the feature it becomes.
_ORDINAL_TEXT = {
    "f_snapshot": lambda: F.substring(F.col("snapshot_date").cast("string"), 1, 19),
    "f_checkin": lambda: F.col("checkin_date").cast("string"),
    "f_hotel": lambda: F.col("hotel_name"),
    "f_weekday": lambda: F.col("week_day"),
}


def ordinal_features(best: DataFrame) -> DataFrame:
    """Label and five features per model row, text columns as ranks of their
    sorted distinct values (fitted on all model rows, before any split)."""
    rows = model_rows(best).select(
        *ROW_KEY, "label", "day_diff", *[fn().alias(f"_t_{name}") for name, fn in _ORDINAL_TEXT.items()]
    )
    # All four vocabularies are ranked in one distributed rank over
    # (column, text); each column's codes start at its first rank.
    entries = F.explode(
        F.array(*[F.struct(F.lit(name).alias("_col"), F.col(f"_t_{name}").alias("_text")) for name in _ORDINAL_TEXT])
    )
    vocab = rows.select(entries.alias("_e")).select("_e._col", "_e._text").where(F.col("_text").isNotNull()).distinct()
    ranked = row_number_global(vocab, ["_col", "_text"], "_r")
    starts = ranked.groupBy("_col").agg(F.min("_r").alias("_start"))
    codes = ranked.join(F.broadcast(starts), "_col").select("_col", "_text", (F.col("_r") - F.col("_start")).alias("_code"))
    codes = materialize(codes, new_work_dir(best.sparkSession, "ordinal_codes"))
    out = rows
    for name in _ORDINAL_TEXT:
        column = codes.where(F.col("_col") == name).select(
            F.col("_text").alias(f"_t_{name}"), F.col("_code").alias(name)
        )
        # The calendar bounds days and weekdays; hotels and snapshots grow, so Spark chooses by their size.
        bounded = name in ("f_checkin", "f_weekday")
        out = out.join(F.broadcast(column) if bounded else column, f"_t_{name}", "left")
    return out.select(
        *ROW_KEY,
        "label",
        F.col("f_snapshot").cast("double"),
        F.col("f_checkin").cast("double"),
        F.col("day_diff").cast("double").alias("f_day_diff"),
        F.col("f_hotel").cast("double"),
        F.col("f_weekday").cast("double"),
    )

