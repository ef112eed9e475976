import random

from offerlens.operators.ranking import dense_codes, previous_rows, row_number_global, running_totals


def test_row_number_global_matches_sorted_order(spark):
    rng = random.Random(3)
    values = rng.sample(range(100000), 500)
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(5)
    got = sorted((r.row_number, r.v) for r in row_number_global(df, ["v"], "row_number", num_partitions=7).collect())
    assert got == list(enumerate(sorted(values)))


def test_dense_codes_skip_nulls_and_repeats(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), (None,), ("c",)], "t string")
    assert sorted((r.t, r.code) for r in dense_codes(df, "t", "code").collect()) == [("a", 0), ("b", 1), ("c", 2)]


def test_running_totals_match_brute_force(spark):
    rng = random.Random(5)
    rows = [(g, float(s), rng.randint(0, 3), rng.randint(0, 2)) for g in ("x", "y") for s in rng.sample(range(10000), 300 if g == "x" else 7)]
    df = spark.createDataFrame(rows, "g string, s double, a long, b long").repartition(3)
    got = {(r.g, r.s): (r.cum_a, r.cum_b, r.total_a, r.total_b) for r in running_totals(df, ["g"], "s", ["a", "b"], num_partitions=6).collect()}
    for g in ("x", "y"):
        part = sorted((r for r in rows if r[0] == g), key=lambda r: -r[1])
        ta, tb = sum(r[2] for r in part), sum(r[3] for r in part)
        ca = cb = 0
        for r in part:
            ca += r[2]
            cb += r[3]
            assert got[(g, r[1])] == (ca, cb, ta, tb)


def test_previous_rows_cross_partitions(spark):
    rows = [("x", i, i * i) for i in range(100)] + [("y", 1, None), ("y", 2, 7), ("z", 5, 5)]
    got = {(r.g, r.s): r.prev_v for r in previous_rows(spark.createDataFrame(rows, "g string, s int, v int"), ["g"], ["s"], ["v"], 9).collect()}
    assert got == {(g, s): rows[i - 1][2] if i and rows[i - 1][0] == g else None for i, (g, s, _) in enumerate(rows)}
