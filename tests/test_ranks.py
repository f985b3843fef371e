"""Exact order statistics and medians against NumPy, including ties, gaps and a hot value."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from acuity.operators.ranks import approx_medians, exact_medians, select_ranks


def test_exact_medians_match_numpy(spark):
    rng = random.Random(3)
    rows = []
    for i in range(5000):
        a = rng.gauss(100, 20)
        b = 7.0 if i % 3 == 0 else float(rng.randint(0, 50))   # a third of rows share one value
        c = None if i % 2 else rng.random()
        d = float("nan") if i % 5 == 0 else rng.uniform(-1, 1)
        rows.append((i, a, b, c, d, None))
    df = spark.createDataFrame(rows, "i int, a double, b double, c double, d double, e double")
    got = exact_medians(df, ["a", "b", "c", "d", "e"], accuracy=200)
    for col, idx in (("a", 1), ("b", 2), ("c", 3), ("d", 4)):
        vals = np.array([r[idx] for r in rows if r[idx] is not None and r[idx] == r[idx]])
        assert got[col] == np.median(vals), col
    assert got["e"] is None


def test_even_count_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    assert exact_medians(df, ["x"])["x"] == 2.5


def test_select_ranks_with_tiebreak_by_group(spark):
    rng = random.Random(11)
    rows = [(g, float(rng.randint(0, 20)), i) for i in range(3000) for g in (i % 3,)]
    df = spark.createDataFrame(rows, "g int, v double, k long")
    got = select_ranks(df, ["g"], "v", lambda n: F.array(F.lit(0).cast("long"),
                                                        (n / 2).cast("long"), n - 1),
                       tiebreak="k", accuracy=50)
    for g in range(3):
        ordered = sorted((v, k) for gg, v, k in rows if gg == g)
        n = len(ordered)
        for r in (x for x in got if x["g"] == g):
            assert (r["value"], r["tiebreak"]) == ordered[r["rank"]]
        assert {r["rank"] for r in got if r["g"] == g} == {0, n // 2, n - 1}


def test_approx_median_rank_within_bound(spark):
    vals = [float(i % 997) for i in range(20000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    row = approx_medians(df, ["x"]).collect()[0]
    s = sorted(vals)
    n = len(s)
    lo = np.searchsorted(s, row["approx_median"], "left") + 1
    hi = np.searchsorted(s, row["approx_median"], "right")
    assert row["n_values"] == n
    assert min(abs(lo - n / 2), abs(hi - n / 2)) <= 0.001 * n or lo <= n / 2 <= hi
