"""Operators on small rows built here: dedup, end dates, surrogate keys, joins, NOT IN."""

import contextlib
import datetime as dt
import io

import pytest

from pyspark.sql import functions as F

from strata.operators import joins, quality
from strata.operators.dedup import latest_per_key
from strata.operators.history import previous_version_values, version_end_dates
from strata.operators.joins import lookup_join, not_in, unmatched_rows
from strata.operators.keys import with_surrogate_key


def test_latest_per_key(spark):
    rows = [
        (1, "a", dt.date(2025, 1, 1)),
        (1, "b", dt.date(2025, 2, 1)),
        (1, "c", None),
        (2, "d", None),
        (None, "e", dt.date(2030, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "id long, v string, d date")
    got = sorted(tuple(r) for r in latest_per_key(df, ["id"], "d").collect())
    assert got == [(1, "b", dt.date(2025, 2, 1)), (2, "d", None)]


def test_latest_per_key_hot_key_and_ties(spark):
    # One id holds most rows, with ties on the date: exactly one whole row survives.
    rows = [(7, f"n{i:04d}", dt.date(2024, 1, 1 + i % 3)) for i in range(3000)] + [(8, "x", None)]
    df = spark.createDataFrame(rows, "id long, v string, d date").repartition(8)
    got = {r["id"]: (r["v"], r["d"]) for r in latest_per_key(df, ["id"], "d").collect()}
    assert got[7][1] == dt.date(2024, 1, 3)
    assert got[7][0] in {f"n{i:04d}" for i in range(3000) if i % 3 == 2}
    assert got[8] == ("x", None)


def test_version_end_dates(spark):
    rows = [
        (1, "K", dt.date(2011, 7, 1)),
        (2, "K", dt.date(2012, 3, 1)),
        (3, "K", dt.date(2013, 7, 1)),
        (4, "L", None),
        (5, "L", dt.date(2020, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "id long, k string, s date")
    out = {r["id"]: r["e"] for r in version_end_dates(df, ["k"], "s", "e", ["id"]).collect()}
    assert out == {
        1: dt.date(2012, 2, 29),
        2: dt.date(2013, 6, 30),
        3: None,
        4: dt.date(2019, 12, 31),
        5: None,
    }


def test_version_end_dates_hot_key_path_matches_window(spark):
    # A hot key with most versions, tied and missing start dates, and a NULL key.
    rows = [(i, "HOT", dt.date(2020, 1, 1) + dt.timedelta(days=i // 3) if i % 17 else None) for i in range(600)]
    rows += [(1000 + i, f"K{i % 7}", dt.date(2021, 1, 1 + i % 20)) for i in range(60)]
    rows += [(2000, None, dt.date(2022, 1, 1)), (2001, None, dt.date(2022, 2, 1))]
    df = spark.createDataFrame(rows, "id long, k string, s date").repartition(4)
    window = version_end_dates(df, ["k"], "s", "e", ["id"])
    spread = version_end_dates(df, ["k"], "s", "e", ["id"], max_group_rows=10)
    assert sorted(tuple(r) for r in window.collect()) == sorted(tuple(r) for r in spread.collect())
    dated_current = [r for r in spread.collect() if r["k"] == "HOT" and r["e"] is None and r["s"] is not None]
    assert len(dated_current) == 1


def test_previous_version_values_hot_key_path_matches_window(spark):
    rows = [(i, "HOT", dt.date(2020, 1, 1) + dt.timedelta(days=i // 2) if i % 13 else None, i % 7)
            for i in range(400)]
    rows += [(1000 + i, f"K{i % 5}", dt.date(2021, 1, 1 + i % 20), i) for i in range(40)]
    rows += [(2000, None, dt.date(2022, 1, 1), 5), (2001, None, None, 6)]
    df = spark.createDataFrame(rows, "id long, k string, s date, v long").repartition(3)
    window = previous_version_values(df, ["k"], "s", "v", "p", ["id"])
    spread = previous_version_values(df, ["k"], "s", "v", "p", ["id"], max_group_rows=10)
    assert sorted(tuple(r) for r in window.collect()) == sorted(tuple(r) for r in spread.collect())


def _keys(df):
    return sorted(r["k"] for r in df.select("k").collect())


def test_surrogate_keys_are_1_to_n_in_order(spark):
    # A hot value (a third of the rows), exact copies and NULLs.
    rows = [(i % 50 if i % 3 else 7, f"v{i % 11}") for i in range(3000)] + [(None, "z")] * 5 + [(3, "v3")] * 4
    df = spark.createDataFrame(rows, "a long, b string").repartition(5)
    keyed = with_surrogate_key(df, [F.col("a").asc_nulls_first()], "k", num_partitions=7)
    got = keyed.collect()
    n = len(rows)
    assert sorted(r["k"] for r in got) == list(range(1, n + 1))
    by_key = sorted(got, key=lambda r: r["k"])
    order = [(-1 if r["a"] is None else r["a"]) for r in by_key]
    assert order == sorted(order)


def test_surrogate_keys_stable_across_partitionings(spark):
    rows = [(i % 97, f"x{i % 13}") for i in range(2000)]
    df = spark.createDataFrame(rows, "a long, b string")
    one = {(r["a"], r["b"], r["k"]) for r in
           with_surrogate_key(df.repartition(3), [F.col("a").asc()], "k", 4).collect()}
    two = {(r["a"], r["b"], r["k"]) for r in
           with_surrogate_key(df.repartition(11), [F.col("a").asc()], "k", 9).collect()}
    assert one == two


def test_surrogate_key_plan_has_no_single_partition_for_rows(spark):
    df = spark.range(1000).select((F.col("id") % 10).alias("a"), F.col("id").alias("b"))
    keyed = with_surrogate_key(df, [F.col("a").asc()], "k")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        keyed.explain(mode="formatted")
    plan = out.getvalue()
    # Numbering is one projection over the checkpointed ranges: no exchange at all.
    assert "Exchange" not in plan and "SinglePartition" not in plan
    assert sorted(r["k"] for r in keyed.collect()) == list(range(1, 1001))


def _lookup_rows(spark):
    big = spark.createDataFrame(
        [("a", 1), ("A ", 2), ("b", 3), (None, 4), ("c", 5)] + [("a", 100 + i) for i in range(200)],
        "key string, v long",
    )
    small = spark.createDataFrame([("A", "x"), ("a", "y"), ("B", "z")], "rk string, attr string")
    return big, small


def _fold(c):
    return F.upper(F.rtrim(F.col(c)))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("limits", [(2, 50), (1, 50), (0, 50), (2, 10_000), (3, 50)])
def test_lookup_join_paths_agree(spark, how, limits):
    # limits: (largest broadcast lookup, hot key bound); "a" is the hot key.
    big, small = _lookup_rows(spark)
    plain = lookup_join(big, small, [_fold("key")], [_fold("rk")], how)
    split = lookup_join(big, small, [_fold("key")], [_fold("rk")], how,
                        max_broadcast_rows=limits[0], hot_key_rows=limits[1])
    rows_b = sorted((tuple(r) for r in plain.collect()), key=str)
    rows_s = sorted((tuple(r) for r in split.collect()), key=str)
    assert rows_b == rows_s
    if how == "left":
        # 202 rows of "a"/"A " each match two lookup rows; b matches B; NULL and c keep one row.
        assert len(rows_b) == 202 * 2 + 1 + 1 + 1


def test_lookup_join_anti(spark):
    big, small = _lookup_rows(spark)
    for limit in (10, 0):
        out = lookup_join(big, small, [_fold("key")], [_fold("rk")], "left_anti", max_broadcast_rows=limit)
        assert sorted(r["v"] for r in out.collect()) == [4, 5]


def test_not_in_semantics(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    parent_plain = spark.createDataFrame([(1,)], "k long")
    parent_null = spark.createDataFrame([(1,), (None,)], "k long")
    parent_empty = spark.createDataFrame([], "k long")

    def run(parent):
        return sorted((r["k"] for r in not_in(child, F.col("k"), parent, F.col("k")).collect()),
                      key=lambda v: (v is None, v))

    assert run(parent_plain) == [2]
    assert run(parent_null) == []
    assert run(parent_empty) == [1, 2, None]


def test_unmatched_rows(spark):
    fact = spark.createDataFrame([(1, 10), (2, None), (None, 10), (3, 11)], "p long, c long")
    dim_p = spark.createDataFrame([(1,), (2,)], "p long")
    dim_c = spark.createDataFrame([(10,)], "c long")
    out = unmatched_rows(fact, [(dim_p, F.col("p"), "p"), (dim_c, F.col("c"), "c")])
    assert sorted((tuple(r) for r in out.collect()), key=str) == sorted([(2, None), (None, 10), (3, 11)], key=str)


def test_hot_copies_spread_over_salts(spark):
    # One row copied many times is the hot key; the join result is unchanged.
    copies = spark.createDataFrame([("K", 1)] * 3000 + [("L", 2)], "key string, v long").repartition(6)
    lookup = spark.createDataFrame([("K", "k1"), ("K", "k2"), ("L", "l1")], "rk string, attr string")
    out = lookup_join(copies, lookup, [F.col("key")], [F.col("rk")], "left",
                      max_broadcast_rows=1, hot_key_rows=500)
    counts = {r["attr"]: r["count"] for r in out.groupBy("attr").count().collect()}
    assert counts == {"k1": 3000, "k2": 3000, "l1": 1}


def test_reference_checks_do_not_broadcast_all_keys(spark):
    child = spark.createDataFrame([("a ",), ("B",), ("b",), ("x",), ("x",), (None,)], "cid string")
    parent = spark.createDataFrame([("A",), ("b",), ("b",), (None,)], "cst_key string")
    missing = quality.check_references(child, "cid", parent, "cst_key")
    assert [tuple(r) for r in missing.collect()] == [("x", 2)]
    assert "broadcast" not in missing._jdf.queryExecution().analyzed().toString()


def test_rows_meet_only_the_keys_that_were_not_found(spark, monkeypatch):
    met = []
    fits = joins.fits_broadcast
    monkeypatch.setattr(joins, "fits_broadcast", lambda df, *args: met.append(df.count()) or fits(df, *args))
    fact = spark.range(100).select(F.when(F.col("id") > 0, F.col("id")).alias("k"))
    out = unmatched_rows(fact, [(spark.range(98).toDF("k"), F.col("k"), "k")])
    assert {r.k for r in out.collect()} == {None, 98, 99}
    assert met == [2]


def test_hot_keys_are_exact_when_buckets_are_shared(spark, monkeypatch):
    monkeypatch.setattr(joins, "KEY_BUCKETS", 3)
    df = spark.range(1000).selectExpr("if(id < 400, null, if(id < 700, 7, id)) as a", "cast(id as string) as b")
    a, b = joins.hot_keys(df, [[F.col("a")], [F.col("b")]], 299)
    assert {tuple(r) for r in a.collect()} == {(None, 400), (7, 300)}
    assert b.collect() == []
