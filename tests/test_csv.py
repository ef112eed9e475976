import datetime as dt

import pytest
from pyspark.sql import functions as F

from offerlens.plans import ingest_jobs
from offerlens.schema import CSV_HEADER, OFFER_SCHEMA
from offerlens.session import new_work_dir
from offerlens.sources import csv_lines
from offerlens.sources.files import read_csv, write_csv

# Lines made up for the test, covering the dirt a feed delivers.
LINES = [
    "﻿" + CSV_HEADER,
    '1,7/17/2015 10:05,8/12/2015 0:00,5,1200,1000,1,6,"Dune, The",4',
    '2,2015-07-18 09:00:00,2015-08-12 00:00:00,5,1000,,1,5,"""Quoted"" Inn",\r',
    '3,7/17/2015 10:05,8/12/2015 0:00,5,1200,1000,1,6,"Café  ",4',
    CSV_HEADER,
    "4,7/17/2015 10:05,8/12/2015 0:00,5",
    "5,N/A,8/12/2015 0:00,5,1200,1000,1,6,Alpha Inn,4",
    "6,2/30/2015 10:05,8/12/2015 0:00,5,1200,1000,1,6,Alpha Inn,4",
    "7,7/17/2015 10:05,8/12/2015 0:00,x,1200,1000,1,6,Alpha Inn,4",
    "8,7/17/2015 10:05,8/12/2015 0:00,5,12a,1000,1,6,Alpha Inn,4",
    "9,7/17/2015 10:05,8/12/2015 0:00,5,1200,1000,1,6,,4",
    "10,7/17/2015 10:05,8/12/2015 0:00,5,1,200,1000,1,6,Alpha Inn,4",
    '1,7/17/2015 10:05,8/12/2015 0:00,5,1200,1000,1,6,"Dune, The",4',
]


def test_text_after_a_closing_quote_is_kept(spark):
    lines = ['1,"Inn" North,x', '"a, b" c,2', '"x" y "z",""', 'say "hi",3', '"open,4', '"","q""q"']
    rows = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_no int, line string")
    got = [r._fields for r in csv_lines.tokenize(rows).orderBy("line_no").collect()]
    assert got == [["1", '"Inn" North', "x"], ['"a', ' b" c', "2"], ['"x" y "z"', ""], ['say "hi"', "3"], ['"open', "4"], ["", 'q"q']]


def _lines(spark):
    rows = [(i + 1, "feed/2015-07-17/offers_a.csv", i + 1, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")


def test_ingest_and_quarantine(spark):
    offers, rejects = ingest_jobs.ingest_lines(_lines(spark), new_work_dir(spark, "test_ingest"))
    got = {r.line_no: r for r in offers.collect()}
    assert sorted(got) == [2, 3, 4, 13]
    assert got[2].hotel_name == "Dune, The" and got[2].snapshot_date == dt.datetime(2015, 7, 17, 10, 5)
    assert got[2].checkin_date == dt.date(2015, 8, 12) and got[2].snapshot_id == 1
    assert got[3].hotel_name == '"Quoted" Inn' and got[3].discount_price is None and got[3].hotel_stars is None
    assert got[4].hotel_name == "Café  "
    reasons = {r.line_no: r.reason for r in rejects.collect()}
    assert reasons == {6: "field_count", 7: "bad_date", 8: "bad_date", 9: "bad_number", 10: "bad_number", 11: "missing_hotel", 12: "field_count"}
    original = {r.line_no: r.line for r in rejects.collect()}
    assert original[6] == LINES[5]


def test_parsed_lines_are_not_kept_in_memory(spark):
    read = spark.sparkContext.accumulator(0)

    def count(line):
        read.add(1)
        return line

    seen = F.udf(count, "string").asNondeterministic()  # so that Spark calls it once for each row it reads

    work = new_work_dir(spark, "test_parsed")
    ingest_jobs.ingest_lines(_lines(spark).withColumn("line", seen(F.col("line"))), work)
    parsed = {r.line_no: r.line for r in spark.read.parquet(f"{work}/parsed").collect()}
    # Each line is read once, and only the text of a rejected one is kept.
    assert read.value == len(LINES) and {n for n, line in parsed.items() if line} == set(range(6, 13))


def test_every_line_accounted_once(spark, sf001):
    from offerlens.sources.tables import read_csv_lines

    lines = read_csv_lines(spark, sf001)
    offers, rejects = ingest_jobs.ingest_lines(lines, new_work_dir(spark, "test_ingest_all"))
    headers = csv_lines.tokenize(lines).where("_is_header").count()
    assert offers.count() + rejects.count() + headers == lines.count()
    assert offers.join(rejects, ["file_name", "line_no"]).count() == 0


def test_named_text_columns_keep_headers(spark):
    named = {r.line_no: r for r in csv_lines.named_text_columns(_lines(spark)).collect()}
    assert named[1].snapshot_id == "Snapshot ID" and named[1].hotel_stars == "Hotel Stars"
    assert named[3].hotel_stars is None and named[3].discount_price is None
    assert named[6].original_price is None and named[6].days == "5"
    assert named[12].original_price == "1" and named[12].hotel_stars == "Alpha Inn"


def test_file_lines_keep_numbers(spark):
    files = spark.createDataFrame([("f.csv", "a\r\nb\r\n"), ("g.csv", "x\ny")], "file_name string, content string")
    got = sorted((r.file_name, r.line_no, r.line) for r in csv_lines.file_lines(files).collect())
    assert got == [("f.csv", 1, "a\r"), ("f.csv", 2, "b\r"), ("g.csv", 1, "x"), ("g.csv", 2, "y")]


def test_csv_round_trip_keeps_every_value(spark):
    # Names made up for the test: commas, quotes, apostrophes, dashes, outer spaces, empty text.
    names = ["Dune, The", '"Sage" Inn', "Bob's", "A – B", "  padded  ", "", None, "Ünïcode"]
    rows = [
        (i, dt.datetime(2025, 5, 1, 10, 0, 0, 123456), dt.date(2025, 6, 1), 2, 100.5, None, 1, -1, n, None, dt.datetime(2025, 5, 2))
        for i, n in enumerate(names)
    ]
    df = spark.createDataFrame(rows, OFFER_SCHEMA)
    path = new_work_dir(spark, "test_roundtrip")
    write_csv(df, path)
    write_csv(df, path, replace=True)
    back = read_csv(spark, path, OFFER_SCHEMA)
    assert back.count() == len(rows)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_csv_output_takes_little_storage(spark):
    path = new_work_dir(spark, "test_compressed")
    df = spark.range(20_000).selectExpr("concat('a made-up name ', id % 10) AS name").coalesce(1)
    write_csv(df, path)
    files = spark.read.format("binaryFile").load(path)
    assert files.agg({"length": "sum"}).first()[0] < 40_000
    assert read_csv(spark, path, df.schema).exceptAll(df).count() == 0


def test_existing_output_is_never_replaced_by_default(spark):
    path = new_work_dir(spark, "test_no_clobber")
    df = spark.createDataFrame([(1,)], "x int")
    write_csv(df, path)
    with pytest.raises(Exception):
        write_csv(df, path)


@pytest.mark.parametrize("bad", ["1,2", '"unterminated,x'])
def test_short_or_broken_lines_are_rejected(spark, bad):
    rows = [(1, "f.csv", 1, bad)]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")
    classified = csv_lines.classify_lines(lines)
    assert csv_lines.rejected_rows(classified).first().reason == "field_count"
