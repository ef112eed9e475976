import datetime as dt

import pytest
from pyspark.sql import functions as F

from offerlens.operators import offers as ops
from offerlens.plans import offer_jobs
from fixtures import small_offers


def test_enrich_small_offers(spark):
    rows = ops.enrich(small_offers(spark)).orderBy("snapshot_id", "hotel_name", "discount_code").collect()
    by = {(r.hotel_name, r.discount_code, r.snapshot_id): r for r in rows}
    alpha = by[("Alpha Inn", 1, 1)]
    assert alpha.day_diff == 26.0 and alpha.week_day == "Wed"
    assert alpha.discount_diff == 200.0 and alpha.discount_perc == pytest.approx(16.666667, abs=1e-6)
    cafe = by[("Café Nord", 4, 3)]
    assert cafe.day_diff == 2.0 and cafe.week_day == "Sun"
    dune_zero = by[("Dune, The", 5, 2)]
    assert dune_zero.discount_diff == 0.0 and dune_zero.discount_perc is None


def test_best_offers_small(spark):
    best = ops.best_offers(ops.enrich(small_offers(spark))).collect()
    got = {(r.hotel_name, r.snapshot_date.date()): (r.discount_code, r.discount_diff) for r in best}
    assert got == {
        ("Alpha Inn", dt.date(2015, 7, 17)): (2, 300.0),
        ("Alpha Inn", dt.date(2015, 7, 18)): (1, 50.0),
        ("Bob's Lodge", dt.date(2015, 7, 17)): (2, 100.0),
        ("Café Nord", dt.date(2015, 8, 18)): (4, 500.0),
        ("Dune, The", dt.date(2015, 7, 18)): (4, 125.0),
    }


def test_best_offer_null_code_and_null_discount(spark):
    schema = "snapshot_date timestamp_ntz, checkin_date date, hotel_name string, discount_code int, discount_diff double"
    t = dt.datetime(2025, 5, 1, 10, 0)
    d = dt.date(2025, 5, 3)
    rows = [
        (t, d, "A", None, 10.0),
        (t, d, "A", 3, 10.0),
        (t, d, "B", 2, None),
        (t, d, None, 1, 5.0),
        (t, d, None, 2, 7.0),
    ]
    best = {r.hotel_name: r for r in ops.best_offers(spark.createDataFrame(rows, schema)).collect()}
    assert (best["A"].discount_code, best["A"].discount_diff) == (3, 10.0)
    assert best["B"].discount_code is None and best["B"].discount_diff is None
    assert (best[None].discount_code, best[None].discount_diff) == (2, 7.0)


def test_merge_best_offers_is_idempotent(spark, sf001):
    best = offer_jobs.best_offer_table(spark, sf001)
    once = ops.merge_best_offers(best, best)
    assert once.exceptAll(best).count() == 0 and best.exceptAll(once).count() == 0


def test_enrich_ignores_session_time_zone(spark, sf001):
    before = offer_jobs.enriched_offers(spark, sf001).select("day_diff", "week_day").collect()
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        after = offer_jobs.enriched_offers(spark, sf001).select("day_diff", "week_day").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_validate_reports_every_rule(spark):
    rows = offer_jobs.ops.validate_offers(small_offers(spark)).collect()
    got = {r.rule: r.rows for r in rows}
    assert set(got) == set(ops.QUALITY_RULES)
    assert got["invalid_code"] == 1 and got["bad_original_price"] == 1 and got["checkin_before_snapshot"] == 1
    assert got["repeated_row"] == 0


def test_late_arrivals_boundary(spark):
    from offerlens.schema import OFFER_SCHEMA

    snap = dt.datetime(2025, 6, 1, 23, 0)
    rows = [
        (1, snap, dt.date(2025, 6, 5), 1, 10.0, 9.0, 1, 1, "H", 3, dt.datetime(2025, 6, 3, 23, 59, 59)),
        (1, snap, dt.date(2025, 6, 5), 1, 10.0, 9.0, 1, 1, "H", 3, dt.datetime(2025, 6, 4, 0, 0, 0)),
    ]
    late = ops.late_arrivals(spark.createDataFrame(rows, OFFER_SCHEMA)).collect()
    assert len(late) == 1 and late[0].delay_hours == pytest.approx(49.0)
    assert late[0].snapshot_day == dt.date(2025, 6, 1)


def test_no_python_in_offer_plans(spark, sf001):
    plan = offer_jobs.best_offer_table(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_columns(spark, sf001):
    from offerlens.plans import profile_jobs

    plan = profile_jobs.hotel_offer_counts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<hotel_name:string>" in plan


def test_filter_reaches_the_scan(spark, sf001):
    from offerlens.sources.tables import read_offers

    df = read_offers(spark, sf001, ["hotel_name", "discount_code"]).where(F.col("discount_code") == 3)
    assert "PushedFilters: [IsNotNull(discount_code), EqualTo(discount_code,3)]" in (
        df._jdf.queryExecution().executedPlan().toString()
    )


def test_best_offers_keep_stay_lengths_apart(spark):
    longer = small_offers(spark).where("hotel_name = 'Alpha Inn' and discount_code = 1").withColumn("days", F.lit(9))
    best = ops.best_offers_by_stay_length(ops.enrich(small_offers(spark).unionByName(longer)))
    got = {(r.snapshot_date.day, r.days): (r.discount_code, r.discount_diff) for r in best.where("hotel_name = 'Alpha Inn'").collect()}
    assert got == {(17, 5): (2, 300.0), (17, 9): (1, 200.0), (18, 5): (1, 50.0), (18, 9): (1, 50.0)}


def test_price_changes_compare_neighbouring_quotes(spark):
    offers = small_offers(spark)
    day = F.expr("interval 1 day")
    same_price_later = offers.where("snapshot_id = 2 and hotel_name = 'Alpha Inn'").withColumn("snapshot_date", F.col("snapshot_date") + day)
    no_price = offers.withColumn("discount_price", F.lit(None).cast("double"))
    rows = ops.price_changes(offers.unionByName(offers).unionByName(same_price_later).unionByName(no_price)).collect()
    assert [(r.hotel_name, r.discount_code, r.previous_price, r.price, r.price_change) for r in rows] == [("Alpha Inn", 1, 1000.0, 950.0, -50.0)]
    assert (rows[0].previous_snapshot_date.day, rows[0].snapshot_date.day) == (17, 18)
