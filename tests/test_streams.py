import datetime as dt

from offerlens.operators import offers as ops
from offerlens.schema import OFFER_SCHEMA
from offerlens.session import new_work_dir
from offerlens.streaming import offer_streams as streams
from offerlens.streaming import tables

# Offer rows made up for the test: two batches of arrivals, one late row,
# one repeated row and one re-observed offer with a bigger discount.
T = dt.datetime
D = dt.date
FIRST = [
    (1, T(2025, 6, 1, 8), D(2025, 6, 10), 2, 100.0, 90.0, 1, 3, "Alpha", 3, T(2025, 6, 1, 9)),
    (1, T(2025, 6, 1, 8), D(2025, 6, 10), 2, 100.0, 80.0, 2, 3, "Alpha", 3, T(2025, 6, 1, 9)),
    (1, T(2025, 6, 1, 8), D(2025, 6, 10), 2, 100.0, 80.0, 2, 3, "Alpha", 3, T(2025, 6, 1, 9)),
    (1, T(2025, 6, 1, 8), D(2025, 6, 12), 1, 50.0, 45.0, 3, 1, "Beta", 2, T(2025, 6, 1, 10)),
]
SECOND = [
    (1, T(2025, 6, 1, 8), D(2025, 6, 10), 2, 100.0, 70.0, 1, 3, "Alpha", 3, T(2025, 6, 2, 9)),
    (2, T(2025, 6, 3, 8), D(2025, 6, 12), 1, 60.0, 55.0, 4, 1, "Beta", 2, T(2025, 6, 3, 9)),
    (1, T(2025, 6, 1, 8), D(2025, 6, 12), 1, 50.0, 20.0, 3, 1, "Beta", 2, T(2025, 6, 9, 9)),
]


def _land(spark, rows, path):
    spark.createDataFrame(rows, OFFER_SCHEMA).coalesce(1).write.parquet(path)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_enrich_stream_restarts_without_loss_or_doubles(spark):
    work = new_work_dir(spark, "test_enrich_stream")
    _land(spark, FIRST, f"{work}/in/a")
    streams.enrich_stream(spark, f"{work}/in", f"{work}/out", f"{work}/ck")
    _land(spark, SECOND, f"{work}/in/b")
    out = streams.enrich_stream(spark, f"{work}/in", f"{work}/out", f"{work}/ck")
    again = streams.enrich_stream(spark, f"{work}/in", f"{work}/out", f"{work}/ck")
    want = ops.enrich(spark.createDataFrame(FIRST + SECOND, OFFER_SCHEMA))
    assert _same(out.select(*want.columns), want)
    assert again.count() == len(FIRST + SECOND)


def test_best_offers_stream_equals_batch(spark):
    work = new_work_dir(spark, "test_best_stream")
    _land(spark, FIRST, f"{work}/in/a")
    streams.best_offers_stream(spark, f"{work}/in", f"{work}/table", f"{work}/ck")
    _land(spark, SECOND, f"{work}/in/b")
    got = streams.best_offers_stream(spark, f"{work}/in", f"{work}/table", f"{work}/ck")
    want = ops.best_offers(ops.enrich(spark.createDataFrame(FIRST + SECOND, OFFER_SCHEMA)))
    assert _same(got.select(*want.columns), want)
    alpha = [r for r in got.collect() if r.hotel_name == "Alpha"][0]
    assert (alpha.discount_code, alpha.discount_diff) == (1, 30.0)


def test_hotel_counts_stream(spark):
    work = new_work_dir(spark, "test_count_stream")
    _land(spark, FIRST, f"{work}/in/a")
    streams.hotel_counts_stream(spark, f"{work}/in", f"{work}/table", f"{work}/ck")
    _land(spark, SECOND, f"{work}/in/b")
    counts, top = streams.hotel_counts_stream(spark, f"{work}/in", f"{work}/table", f"{work}/ck")
    assert {r.hotel_name: r.n for r in counts.collect()} == {"Alpha": 4, "Beta": 3}
    assert [(r.rank, r.hotel_name) for r in top.orderBy("rank").collect()] == [(1, "Alpha"), (2, "Beta")]


def test_daily_stream_sets_late_rows_aside(spark):
    work = new_work_dir(spark, "test_daily_stream")
    _land(spark, FIRST, f"{work}/in/a")
    streams.daily_lowest_price_stream(spark, f"{work}/in", f"{work}/table", f"{work}/ck")
    _land(spark, SECOND, f"{work}/in/b")
    daily, late = streams.daily_lowest_price_stream(spark, f"{work}/in", f"{work}/table", f"{work}/ck")
    got = {(r.hotel_name, r.snapshot_day): (r.offers, r.lowest_price, r.closed) for r in daily.collect()}
    assert got == {
        ("Alpha", D(2025, 6, 1)): (4, 70.0, True),
        ("Beta", D(2025, 6, 1)): (1, 45.0, True),
        ("Beta", D(2025, 6, 3)): (1, 55.0, True),
    }
    assert [(r.hotel_name, r.discount_price) for r in late.collect()] == [("Beta", 20.0)]


def test_small_deliveries_share_a_batch(spark):
    # Ten made-up files of one broken line each.
    work = new_work_dir(spark, "test_csv_stream")
    lines = spark.createDataFrame([(i, f"broken {i}") for i in range(10)], "file int, line string")
    lines.repartition(10).write.partitionBy("file").text(f"{work}/in")
    _, rejects = streams.csv_ingest_stream(spark, f"{work}/in", f"{work}/out", f"{work}/ck")
    assert sorted(r.line for r in rejects.collect()) == [f"broken {i}" for i in range(10)]
    assert len(tables._committed_attempts(spark, f"{work}/out/quarantine", "batch")) == 1


def test_small_offer_files_share_a_batch(spark):
    work = new_work_dir(spark, "test_small_files")
    spark.createDataFrame(FIRST * 5, OFFER_SCHEMA).repartition(20).write.parquet(f"{work}/in")
    counts, _ = streams.hotel_counts_stream(spark, f"{work}/in", f"{work}/table", f"{work}/ck")
    assert {r.hotel_name: r.n for r in counts.collect()} == {"Alpha": 15, "Beta": 5}
    assert tables.versions(spark, f"{work}/table/counts") == [0]


def test_a_day_is_written_by_few_tasks(spark):
    # Made-up rows: three days, each spread over eight partitions.
    root = new_work_dir(spark, "test_day_files")
    rows = spark.range(240).selectExpr("id", "date_add(DATE'2025-06-01', CAST(id % 3 AS INT)) AS _day").repartition(8)
    tables.write_days(rows, root, 0, "_day")
    back = tables.read_days(spark, root, "id long")
    assert back.count() == 240 and len(back.inputFiles()) == 3
