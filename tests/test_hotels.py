from datetime import datetime

from pyspark.sql import functions as F

from offerlens.operators.hotels import hotel_directory, spelling_counts
from offerlens.plans import offer_jobs


def test_spellings_join_under_one_name(spark):
    day = [datetime(2025, 5, d) for d in range(1, 9)]
    rows = [
        ("Alpha Inn", 3, day[1]), (" Alpha Inn", 4, day[0]), ("Alpha Inn \n", None, day[5]), ("Alpha  Inn", None, day[2]),
        ("alpha inn", 2, day[3]), ("alpha inn", 2, day[3]), ("alpha inn", 5, day[4]), (" \t", 1, day[0]), ("", 1, day[0]), (None, 1, day[0]),
    ]
    offers = spark.createDataFrame(rows, "hotel_name string, hotel_stars int, snapshot_date timestamp_ntz")
    got = {tuple(r) for r in hotel_directory(spelling_counts(offers)).collect()}
    assert got == {
        ("Alpha Inn", 3, 3, 4, day[0], day[5]),
        ("Alpha  Inn", 1, 1, None, day[2], day[2]),
        ("alpha inn", 1, 3, 2, day[3], day[4]),
    }
    assert hotel_directory(spelling_counts(offers.limit(0))).count() == 0


def test_directory_counts_every_named_offer(spark, odd):
    named = offer_jobs.read_offers(spark, odd, ["hotel_name"]).where("trim(hotel_name) != ''").count()
    assert offer_jobs.hotel_directory(spark, odd).agg(F.sum("offers")).first()[0] == named
