import numpy as np
import pandas as pd

from offerlens.plans import approx_jobs


def _offers(path):
    return pd.read_parquet(path + "/offer_snapshots.parquet")


def test_approx_top_hotels_within_bounds(spark, odd):
    o = _offers(odd)
    true = o.hotel_name.value_counts()
    n_total = o.hotel_name.notna().sum()
    top = approx_jobs.approx_top_hotels(spark, odd).toPandas()
    assert len(top) <= 150 and top.hotel_name.is_unique
    assert all(abs(true[h] - e) <= 0.001 * n_total for h, e in zip(top.hotel_name, top.est_n))
    nk = true.sort_values(ascending=False).iloc[min(149, len(true) - 1)]
    must = set(true[true >= nk + 0.002 * n_total].index)
    assert must <= set(top.hotel_name)


def test_approx_distinct_hotels(spark, odd):
    o = _offers(odd)
    truth = o.dropna(subset=["hotel_name"]).groupby("checkin_date").hotel_name.nunique()
    est = approx_jobs.approx_hotels_per_checkin(spark, odd).toPandas().set_index("checkin_date").est_hotels
    for day, count in truth.items():
        if count <= 20:
            assert est[day] == count
        else:
            assert abs(est[day] - count) <= 0.05 * count


def test_approx_quantiles_rank_error(spark, odd):
    o = _offers(odd)
    diff = o.original_price - o.discount_price
    o["perc"] = np.where(o.original_price == 0, np.nan, diff / o.original_price * 100)
    for r in approx_jobs.approx_discount_quantiles(spark, odd).collect():
        v = o[(o.discount_code == r.discount_code) & o.perc.notna()].perc
        assert len(v) == r.n
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            below, at = (v < value).sum(), (v == value).sum()
            assert below - 0.01 * len(v) <= q * len(v) <= below + at + 0.01 * len(v)
