"""One entry per hotel, whatever white space surrounds its name in the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_OUTER_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def spelling_counts(offers: DataFrame) -> DataFrame:
    """Offers and first and last sighting per (hotel_name, hotel_stars), with the clean name.

    Null and blank names are left out.
    """
    counted = offers.groupBy("hotel_name", "hotel_stars").agg(
        F.count(F.lit(1)).alias("offers"), F.min("snapshot_date").alias("first_seen"), F.max("snapshot_date").alias("last_seen")
    )
    return counted.withColumn("clean_name", F.regexp_replace("hotel_name", _OUTER_SPACE, "")).where("clean_name != ''")


def hotel_directory(counts: DataFrame) -> DataFrame:
    """Spellings, offers, stars and sightings per clean name.

    The stars are those of most offers, the higher on ties, and null if no offer has any.
    """
    by_stars = counts.where("hotel_stars is not null").groupBy("clean_name", "hotel_stars").agg(F.sum("offers").alias("n"))
    stars = by_stars.groupBy("clean_name").agg(F.max(F.struct("n", "hotel_stars"))["hotel_stars"].alias("hotel_stars"))
    hotels = counts.groupBy("clean_name").agg(
        F.count_distinct("hotel_name").alias("spellings"), F.sum("offers").alias("offers"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
    )
    return hotels.join(stars, "clean_name", "left").select(
        "clean_name", "spellings", "offers", "hotel_stars", "first_seen", "last_seen"
    )
