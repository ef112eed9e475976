import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from offerlens.functions.dates import epoch_seconds_date, epoch_seconds_ntz, parse_timestamp_ntz, weekday_number


def test_weekday_and_epochs(spark):
    df = spark.createDataFrame(
        [("Wed", dt.date(2015, 8, 12), dt.datetime(2025, 5, 4, 17, 45, 4)), ("Xyz", dt.date(1970, 1, 1), dt.datetime(1970, 1, 1))],
        "w string, d date, t timestamp_ntz",
    )
    rows = df.select(weekday_number("w").alias("n"), epoch_seconds_date("d").alias("de"), epoch_seconds_ntz("t").alias("te")).collect()
    assert rows[0].n == 4.0 and rows[0].de == 1439337600.0 and rows[0].te == 1746380704.0
    assert rows[1].n is None and rows[1].de == 0.0 and rows[1].te == 0.0


def test_epoch_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 30, 2, 30),)], "t timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        value = df.select(epoch_seconds_ntz("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert value == dt.datetime(2025, 3, 30, 2, 30).replace(tzinfo=dt.timezone.utc).timestamp()


@pytest.mark.parametrize(
    "text, expected",
    [
        ("8/13/2025 1:51", dt.datetime(2025, 8, 13, 1, 51)),
        ("2025-08-13 01:51:07", dt.datetime(2025, 8, 13, 1, 51, 7)),
        ("2/30/2025 0:00", None),
        ("13/45/2025 0:00", None),
        ("N/A", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_timestamp(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_timestamp_ntz(F.col("s"))).first()[0] == expected
