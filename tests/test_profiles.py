import pytest
from pyspark.sql import functions as F

from offerlens.functions.prices import price_text
from offerlens.plans import profile_jobs
from fixtures import small_offers


def _matrix(spark, as_text=False):
    cells = profile_jobs.cells_for(small_offers(spark), as_text=as_text)
    return profile_jobs.build_matrix(cells)


def test_small_price_matrix(spark):
    m = _matrix(spark)
    assert m.keys == ["2015-08-12_1", "2015-08-12_2", "2015-08-12_3", "2015-08-16_4"]
    wide = {r["hotel_name"]: [r[k] for k in m.keys] for r in m.wide.collect()}
    assert wide == {
        "Alpha Inn": [45.0, 40.0, -1.0, -1.0],
        "Bob's Lodge": [-1.0, 20.0, 20.0, -1.0],
        "Café Nord": [-1.0, -1.0, -1.0, 100.0],
        "Dune, The": [-1.0, -1.0, -1.0, 0.0],
    }


def test_small_price_matrix_text_minimum(spark):
    m = _matrix(spark, as_text=True)
    alpha = [r for r in m.wide.collect() if r["hotel_name"] == "Alpha Inn"][0]
    assert alpha["2015-08-12_1"] == 50.0


def test_price_text(spark):
    df = spark.createDataFrame([(950.0,), (1000.0,), (950.5,), (None,), (-2.0,)], "p double")
    got = [r[0] for r in df.select(price_text("p")).collect()]
    assert got == ["950", "1000", "950.5", None, "-2"]


def test_all_equal_prices_scale_to_null_then_fill(spark):
    cells = spark.createDataFrame([("A", "2025-01-01_1", 10.0), ("B", "2025-01-01_2", 10.0)], "hotel_name string, date_code string, discount_price double")
    m = profile_jobs.build_matrix(cells)
    assert sorted(r.price_score for r in m.long.collect()) == [-1.0] * 4


def test_top_k_ties_and_null_last(spark):
    from offerlens.operators.profiles import top_k

    counts = spark.createDataFrame([("b", 5), ("a", 5), (None, 0), ("c", 1)], "hotel_name string, n long")
    got = [(r.rank, r.hotel_name) for r in top_k(counts, "hotel_name", 10).collect()]
    assert got == [(1, "a"), (2, "b"), (3, "c"), (4, None)]
    assert [r.hotel_name for r in top_k(counts, "hotel_name", 1).collect()] == ["a"]


def test_vectors_leaf_ids_follow_names(spark):
    vec = profile_jobs.vectors_of(_matrix(spark)).orderBy("leaf_id").collect()
    assert [r.hotel_name for r in vec] == ["Alpha Inn", "Bob's Lodge", "Café Nord", "Dune, The"]
    assert [r.leaf_id for r in vec] == [0, 1, 2, 3]
    assert all(len(r.profile) == 4 for r in vec)


def test_popular_offers_use_broadcast_semi_joins(spark, sf001):
    plan = profile_jobs.popular_offers(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_price_cells_read_the_offers_once(spark, sf001, monkeypatch):
    written = []
    real = profile_jobs.materialize
    monkeypatch.setattr(profile_jobs, "materialize", lambda df, path: written.append(df) or real(df, path))
    cells = profile_jobs.price_cells(spark, sf001)
    (rollup,) = written
    plan = rollup._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
    assert not any("offer_snapshots" in f for f in cells.inputFiles())


def test_wide_matrix_layout(spark, sf001):
    wide = profile_jobs.price_matrix_wide(spark, sf001)
    cols = wide.columns
    assert cols[0] == "hotel_name" and cols[1:] == sorted(cols[1:])
    names = [r[0] for r in wide.select("hotel_name").collect()]
    assert names == sorted(names)
    assert wide.where(F.col("hotel_name").isNull()).count() == 0
