"""Helpers that compare a Spark result with reference SQL run in DuckDB."""

import math
import os

import duckdb
import pandas as pd

TABLES = ["offer_snapshots", "scored_offers", "offer_csv_lines"]


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6) + 0.0
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item())
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _rows(records):
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def spark_rows(df):
    return _rows([tuple(r) for r in df.collect()])


def sql_rows(data_dir: str, sql: str, columns):
    con = duck(data_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    frame = res.fetchall()
    idx = [names.index(c) for c in columns]
    return _rows([tuple(r[i] for i in idx) for r in frame])


def assert_same(df, data_dir: str, sql: str):
    got = spark_rows(df)
    want = sql_rows(data_dir, sql, df.columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"{a} != {b}"
