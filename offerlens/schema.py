"""Declared schemas and the constants the jobs share.

Schemas are declared once here; every reader uses them instead of inferring
types, so a date is a date and a price a double in every step.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Offer snapshots as the crawler lands them.
OFFER_COLUMNS = [
    "snapshot_id",
    "snapshot_date",
    "checkin_date",
    "days",
    "original_price",
    "discount_price",
    "discount_code",
    "available_rooms",
    "hotel_name",
    "hotel_stars",
    "loaded_at",
]

OFFER_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("snapshot_date", T.TimestampNTZType()),
        T.StructField("checkin_date", T.DateType()),
        T.StructField("days", T.IntegerType()),
        T.StructField("original_price", T.DoubleType()),
        T.StructField("discount_price", T.DoubleType()),
        T.StructField("discount_code", T.IntegerType()),
        T.StructField("available_rooms", T.IntegerType()),
        T.StructField("hotel_name", T.StringType()),
        T.StructField("hotel_stars", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

ENRICHED_COLUMNS = OFFER_COLUMNS + ["day_diff", "week_day", "discount_diff", "discount_perc"]

BEST_OFFER_COLUMNS = [
    "snapshot_date",
    "checkin_date",
    "discount_code",
    "hotel_name",
    "day_diff",
    "week_day",
    "discount_diff",
]

BEST_OFFER_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_date", T.TimestampNTZType()),
        T.StructField("checkin_date", T.DateType()),
        T.StructField("discount_code", T.IntegerType()),
        T.StructField("hotel_name", T.StringType()),
        T.StructField("day_diff", T.DoubleType()),
        T.StructField("week_day", T.StringType()),
        T.StructField("discount_diff", T.DoubleType()),
    ]
)

# A stay's best offer is identified by these three columns.
BEST_OFFER_KEY = ["snapshot_date", "checkin_date", "hotel_name"]

# The discount codes the crawler documents as valid.
VALID_CODES = (1, 2, 3, 4)

# Header line of the delivered offer CSV files, as the crawler writes it.
CSV_HEADER = (
    "Snapshot ID,Snapshot Date,Checkin Date,Days,Original Price,Discount Price,"
    "Discount Code,Available Rooms,Hotel Name,Hotel Stars"
)

# Date layouts the CSV feed uses: month/day/year with hours and minutes, and ISO.
CSV_DATE_FORMATS = ("M/d/yyyy H:mm", "yyyy-MM-dd HH:mm:ss")

# Columns of the typed rows that the CSV ingest produces.
INGESTED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
    ]
    + [f for f in OFFER_SCHEMA.fields if f.name != "loaded_at"]
)

# Ten text columns of a CSV line read under positional names.
CSV_TEXT_COLUMNS = OFFER_COLUMNS[:10]

# Features of the hashed classifier, in the order the model sees them.
HASHED_FEATURES = ["snapshot_epoch", "checkin_epoch", "hotel_hash", "day_diff", "weekday_num"]

# Features of the ordinal classifier, in the order the model sees them.
ORDINAL_FEATURES = ["f_snapshot", "f_checkin", "f_day_diff", "f_hotel", "f_weekday"]
