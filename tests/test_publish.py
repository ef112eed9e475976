"""Outputs at paths that the caller names: replaced as a whole, whatever stood there before."""

import csv
import glob

import pytest

from offerlens.plans import feed_jobs, offer_jobs, profile_jobs
from offerlens.session import new_work_dir
from offerlens.sources.tables import read_csv_lines


def test_matrix_file_holds_every_field(spark, sf001, tmp_path):
    path = str(tmp_path / "matrix")
    got = {(r.line_no, r.field_no): (r.text, r.number) for r in profile_jobs.exported_matrix_fields(spark, sf001, path).collect()}
    (file,) = glob.glob(f"{path}/*.csv")
    with open(file, encoding="utf-8", newline="") as lines:
        records = list(csv.reader(lines))
    want = {
        (i + 1, j + 1): (text, None) if i == 0 or j == 0 else (None, float(text))
        for i, record in enumerate(records) for j, text in enumerate(record)
    }
    assert got == want
    wide = profile_jobs.price_matrix_wide(spark, sf001)
    assert [r[0] for r in records[1:]] == sorted(r.hotel_name for r in wide.collect())
    assert records[0] == ["hotel_name", *sorted(wide.columns[1:])]


def test_feed_is_scored_by_a_saved_model(spark, sf001):
    work = new_work_dir(spark, "test_feed")
    model = feed_jobs.train_code_model(spark, sf001, f"{work}/model")
    lines = read_csv_lines(spark, sf001)
    all_stays = {tuple(r)[:3]: r for r in feed_jobs.score_lines(lines, model, f"{work}/all").collect()}
    some = feed_jobs.score_lines(lines.where("line_no % 3 > 0"), model, f"{work}/some").collect()
    landed = {r.hotel_name for r in offer_jobs.best_offer_table(spark, sf001).select("hotel_name").distinct().collect()}
    assert some and len(some) < len(all_stays)
    assert all(r.prediction == all_stays[tuple(r)[:3]].prediction for r in some)
    new = spark.createDataFrame([("f", 2, "1,7/17/2035 10:05,8/12/2035 0:00,5,1200,1000,1,6,A made-up Inn,4"), ("f", 3, "cut short")], "file_name string, line_no int, line string")
    (row,) = feed_jobs.score_lines(new, model, f"{work}/new").collect()
    assert row.hotel_name not in landed and row.prediction in range(1, 6) and (row.label, row.discount_diff) == (1, 200)
    assert [r.reason for r in spark.read.parquet(f"{work}/new/quarantine").collect()] == ["field_count"]
