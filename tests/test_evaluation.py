"""ROC-AUC, subgroups, calibration and agreement against brute-force definitions."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from acuity.operators import evaluation as E


def _pairs_auc(labels, scores):
    pos = [s for l, s in zip(labels, scores) if l == 1]
    neg = [s for l, s in zip(labels, scores) if l == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_exact_auc_matches_pair_counting(spark):
    rng = random.Random(5)
    rows = []
    for g in range(4):
        for _ in range(300):
            label = 1 if rng.random() < 0.2 else 0
            score = round(rng.random(), 2) if g != 3 else 0.5          # group 3: all scores tied
            rows.append((g, label, score))
    rows += [(4, 0, 0.1), (4, 0, 0.2)]                               # one-class group
    df = spark.createDataFrame(rows, "g int, y int, p double")
    got = {r["g"]: r for r in E.roc_auc(df, "y", "p", ["g"]).collect()}
    for g in range(5):
        ys = [y for gg, y, _ in rows if gg == g]
        ps = [p for gg, _, p in rows if gg == g]
        want = _pairs_auc(ys, ps)
        assert got[g]["n"] == len(ys) and got[g]["n_positive"] == sum(ys)
        if want is None:
            assert got[g]["roc_auc"] is None
        else:
            assert math.isclose(got[g]["roc_auc"], want, abs_tol=1e-12)


def test_binned_auc_within_bound(spark):
    rng = random.Random(9)
    rows = [(1 if rng.random() < 0.3 else 0, rng.random() ** 3) for _ in range(2000)]
    df = spark.createDataFrame(rows, "y int, p double")
    exact = E.roc_auc(df, "y", "p").collect()[0]["roc_auc"]
    approx = E.binned_roc_auc(df, "y", "p").collect()[0]["approx_auc"]
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    same_bin = sum(1 for a in pos for b in neg if min(int(a * 1000), 999) == min(int(b * 1000), 999))
    assert abs(exact - approx) <= 0.5 * same_bin / (len(pos) * len(neg)) + 1e-12


def test_calibration_bins(spark):
    df = spark.createDataFrame([(0.0,), (0.1,), (0.3,), (0.5,), (1.0,)], "p double")
    assert [r[0] for r in df.select(E.calibration_bin(F.col("p"))).collect()] == [0, 0, 2, 4, 9]


def test_subgroups_and_minimums(spark):
    rows = []  # made-up stays for the test
    for i in range(20):
        rows.append((i, 49.9 if i < 10 else 50.0, "Male" if i % 2 else " Female", "Caucasian ",
                     1 if i < 3 else 0, i / 20))
    rows.append((99, 80.0, "Other", "unknown", 1, 0.9))
    df = spark.createDataFrame(rows, "k long, age double, gender string, ethnicity string, y int, p double")
    groups = {(r["k"], r["subgroup"]) for r in E.assign_subgroups(df, "k").collect()}
    assert (0, "Age <50") in groups and (10, "Age 50-64") in groups and (99, "Age 80+") in groups
    assert (0, "Gender: Female") in groups and (0, "Ethnicity: Caucasian") in groups
    assert not any(k == 99 and s.startswith(("Gender", "Ethnicity")) for k, s in groups)
    got = {r["subgroup"]: r for r in
           E.subgroup_auc(df.withColumn("model", F.lit("m")), label="y", score="p").collect()}
    assert "Ethnicity: Caucasian" in got and got["Ethnicity: Caucasian"]["n"] == 20
    assert "Age <50" not in got                       # 10 rows: below the minimum size


def test_pearson_edge_cases(spark):
    one = spark.createDataFrame([("a", 0.3, 0.2)], "m string, p double, b double")
    assert E.baseline_agreement(one, "b", "p", ["m"]).collect()[0]["correlation"] == 0.0
    const = spark.createDataFrame([("a", 0.3, 0.2), ("a", 0.5, 0.2)], "m string, p double, b double")
    assert E.baseline_agreement(const, "b", "p", ["m"]).collect()[0]["correlation"] is None
    pts = [("a", float(i), 2.0 * i + 1) for i in range(10)]
    lin = spark.createDataFrame(pts, "m string, p double, b double")
    assert math.isclose(E.baseline_agreement(lin, "b", "p", ["m"]).collect()[0]["correlation"], 1.0)


def test_subgroup_calibration_bins_and_minimums(spark):
    # 20 women with 3 deaths are assessed; 19 men are too few.
    rows = [("m", int(i < 3), 0.05 if i < 10 else 0.95, 50.0, "Female", None) for i in range(20)]
    rows += [("m", 1, 0.5, None, "Male", None) for _ in range(19)]
    scored = spark.createDataFrame(
        rows, "model string, target_mortality int, probability double, age double, gender string, ethnicity string")
    got = {r["bin"]: r for r in E.subgroup_calibration(scored).where("subgroup = 'Gender: Female'").collect()}
    assert {b: (r["n"], r["fraction_positive"]) for b, r in got.items()} == {0: (10, 0.3), 9: (10, 0.0)}
    assert abs(got[9]["mean_predicted"] - 0.95) < 1e-12
    assert E.subgroup_calibration(scored).where("subgroup = 'Gender: Male'").count() == 0
