"""Unusual but possible input: all rows here are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from offerlens.session import new_work_dir
from offerlens.sources import csv_lines
from offerlens.sources.files import read_csv, write_csv


def parsed(spark, lines):
    rows = [("f.csv", i + 1, text) for i, text in enumerate(lines)]
    return csv_lines.classify_lines(spark.createDataFrame(rows, "file_name string, line_no int, line string"))


def test_empty_first_field_shifts_nothing(spark):
    lines = spark.createDataFrame([("f.csv", 1, ",5/1/2025 9:00,5/3/2025 0:00,1,100,80,1,3,Inn,4")], "file_name string, line_no int, line string")
    row = csv_lines.named_text_columns(lines).first()
    assert row[2] is None and row[3] == "5/1/2025 9:00" and row[11] == "4"


def test_long_quoted_field_and_huge_stars(spark):
    name = 'x""' * 50_000
    good = f'1,5/1/2025 9:00,5/3/2025 0:00,1,100,80,1,3,"{name}",4'
    stars = "1,5/1/2025 9:00,5/3/2025 0:00,1,100,80,1,3,Inn,99999999999"
    rows = parsed(spark, [good, stars]).orderBy("line_no").select("_reason", F.length("hotel_name")).collect()
    assert [tuple(r) for r in rows] == [(None, 100_000), ("bad_number", 3)]


def test_csv_keeps_line_breaks(spark):
    rows = [(1, "a\nb"), (2, "a\rb"), (3, "a\r\nb"), (4, ""), (5, None), (6, 'q",x')]
    schema = StructType([StructField("id", LongType()), StructField("name", StringType())])
    path = write_csv(spark.createDataFrame(rows, schema), new_work_dir(spark, "csv-breaks"))
    assert sorted(map(tuple, read_csv(spark, path, schema).collect())) == rows
