"""Scoring, spread bands, tiers and explanations with small fixed models."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from acuity.operators import scoring as S
from acuity.operators import trees as TR

# A made-up three-tree forest for the tests.
NODES = [
    (0, 0, "apachescore", 80.0, 1, 2, 100.0, 0.2, 0), (0, 1, "age", 70.0, 3, 4, 70.0, 0.1, 1),
    (0, 2, "apachescore", 100.0, 5, 6, 30.0, 0.3, 1), (0, 3, None, None, None, None, 50.0, 0.02, 2),
    (0, 4, None, None, None, None, 20.0, 0.10, 2), (0, 5, None, None, None, None, 20.0, 0.25, 2),
    (0, 6, None, None, None, None, 10.0, 0.60, 2),
    (1, 0, "age", 65.0, 1, 2, 100.0, 0.2, 0), (1, 1, None, None, None, None, 60.0, 0.04, 1),
    (1, 2, "max_heart_rate", 130.0, 3, 4, 40.0, 0.2, 1), (1, 3, None, None, None, None, 15.0, 0.12, 2),
    (1, 4, "apachescore", 70.0, 5, 6, 25.0, 0.2, 2), (1, 5, None, None, None, None, 15.0, 0.08, 3),
    (1, 6, None, None, None, None, 10.0, 0.50, 3),
    (2, 0, "max_creatinine", 4.0, 1, 2, 100.0, 0.1, 0), (2, 1, None, None, None, None, 70.0, 0.06, 1),
    (2, 2, None, None, None, None, 30.0, 0.20, 1),
]
NAMES = ["gender_Male", "ethnicity_Other/Unknown", "ethnicity_Caucasian", "apachescore", "age",
         "max_heart_rate", "max_creatinine"]


@pytest.fixture(scope="module")
def forest(spark):
    from acuity.sources.tables import SCHEMAS
    return S.TreeEnsemble.from_table(spark.createDataFrame(NODES, SCHEMAS["forest_nodes"]))


def _stays(spark, rows):
    # Made-up stays for the tests.
    return spark.createDataFrame(rows, "patientunitstayid long, apachescore double, age double, "
                                       "max_heart_rate double, max_creatinine double, gender string, "
                                       "ethnicity string")


def test_forest_example(spark, forest):
    df = _stays(spark, [(1, 90.0, 72.0, 140.0, 2.0, "Male", "Caucasian")])
    r = TR.score_forest(df, forest).collect()[0]
    assert r["tree_probabilities"] == [0.25, 0.5, 0.06]
    assert math.isclose(r["probability"], 0.27)
    low, high = S.spread_interval(F.col("probability"), F.col("tree_probabilities"))
    band = TR.score_forest(df, forest).select(low, high).collect()[0]
    h = 0.353162776
    assert math.isclose(band[0], max(0, 0.27 - h) * 100, abs_tol=1e-6)
    assert math.isclose(band[1], (0.27 + h) * 100, abs_tol=1e-6)


def test_tree_shap_example_and_law(spark, forest):
    df = _stays(spark, [(1, 90.0, 72.0, 140.0, 2.0, "Male", "Caucasian"),
                        (2, None, 10.0, 0.0, 9.0, "Female", "Other"),
                        (3, 80.0, 70.0, 130.0, 4.0, "Male", "Other/Unknown")])
    wide = TR.forest_attributions(df, forest, NAMES, ["patientunitstayid"])
    rows = {r["patientunitstayid"]: r for r in wide.collect()}
    phi = dict(zip(NAMES, rows[1]["attributions"]))
    assert math.isclose(rows[1]["base_value"], 0.115333333, abs_tol=1e-9)
    for name, want in (("apachescore", 0.07935), ("age", 0.065516667), ("max_heart_rate", 0.0238),
                       ("max_creatinine", -0.014)):
        assert math.isclose(phi[name], want, abs_tol=1e-9)
    assert phi["gender_Male"] == 0.0
    probs = {r["patientunitstayid"]: r["probability"] for r in TR.score_forest(df, forest).collect()}
    for k, r in rows.items():
        assert math.isclose(r["base_value"] + sum(r["attributions"]), probs[k], abs_tol=1e-9)


def test_tree_shap_matches_subset_enumeration(spark, forest):
    x = {"apachescore": 95.0, "age": 60.0, "max_heart_rate": 150.0, "max_creatinine": 5.0}
    feats = list(x)

    def expect(tree, node, known):
        f, t, lc, rc, c, v = tree[node]
        if f is None:
            return v
        if f in known:
            return expect(tree, lc if x[f] <= t else rc, known)
        cl, cr = tree[lc][4], tree[rc][4]
        return (cl * expect(tree, lc, known) + cr * expect(tree, rc, known)) / (cl + cr)

    def value(known):
        return np.mean([expect(t, 0, known) for t in forest.trees])

    brute = {}
    for f in feats:
        others = [g for g in feats if g != f]
        total = 0.0
        for k in range(len(others) + 1):
            for subset in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(len(feats) - k - 1) / math.factorial(len(feats))
                total += w * (value(set(subset) | {f}) - value(set(subset)))
        brute[f] = total
    df = _stays(spark, [(1, x["apachescore"], x["age"], x["max_heart_rate"], x["max_creatinine"],
                         "Male", "Caucasian")])
    got = dict(zip(NAMES, TR.forest_attributions(df, forest, NAMES, ["patientunitstayid"])
                   .collect()[0]["attributions"]))
    for f in feats:
        assert math.isclose(got[f], brute[f], abs_tol=1e-12)


def test_logistic_and_tiers(spark):
    model = S.LinearModel(-9.0, (("age", 1, 0.04), ("apachescore", 2, 0.05), ("gender_Male", 3, 0.5)))
    df = spark.createDataFrame([(1, 70.0, 90.0, "Male"), (2, 20.0, 10.0, "Male ")],
                               "patientunitstayid long, age double, apachescore double, gender string")
    rows = {r["patientunitstayid"]: r for r in S.score_logistic(df, model).collect()}
    m1 = -9.0 + 0.04 * 70 + 0.05 * 90 + 0.5
    assert math.isclose(rows[1]["margin"], m1) and math.isclose(rows[1]["probability"], 1 / (1 + math.exp(-m1)))
    assert math.isclose(rows[2]["margin"], -9.0 + 0.8 + 0.5)       # trailing space: no one-hot match
    tiers = spark.createDataFrame([(4.999,), (5.0,), (19.99,), (20.0,)], "r double") \
        .select(S.risk_tier(F.col("r"))).collect()
    assert [t[0] for t in tiers] == ["Low", "Moderate", "Moderate", "High"]


def _grown(rng, tree, depth, features):
    """Node rows of a made-up tree with consistent covers."""
    rows, queue = [], [(0, 0, 1000.0)]
    numbers = itertools.count(1)
    while queue:
        node, level, cover = queue.pop()
        if level == depth or (level and rng.random() < 0.15):
            rows.append((tree, node, None, None, None, None, cover, float(rng.random()), level))
            continue
        left, right, share = next(numbers), next(numbers), float(rng.uniform(0.05, 0.95))
        rows.append((tree, node, str(rng.choice(features)), float(rng.normal()), left, right, cover, 0.5, level))
        queue += [(left, level + 1, cover * share), (right, level + 1, cover * (1 - share))]
    return rows


def test_blocks_of_trees_give_the_whole_forest(spark, scratch):
    from acuity.sources.tables import SCHEMAS

    rng = np.random.default_rng(5)
    features = [f"f{i}" for i in range(14)]
    nodes = [row for tree in (3, 4, 8, 9, 20) for row in _grown(rng, tree, 11 if tree == 8 else 5, features)]
    spark.createDataFrame(nodes + nodes[:7], SCHEMAS["forest_nodes"]).write.parquet(f"{scratch}/nodes")    # some rows twice
    table = TR.ForestTable.of(spark.read.parquet(f"{scratch}/nodes"), block_nodes=100)
    assert len(table.blocks) >= 3 and table.n_trees == 5
    whole = S.TreeEnsemble.from_table(spark.read.parquet(f"{scratch}/nodes"))
    # Made-up rows: gaps, and the same key twice.
    values = rng.normal(size=(1500, len(features)))
    values[rng.random(values.shape) < 0.05] = np.nan
    df = spark.createDataFrame([(i // 2, *map(float, v)) for i, v in enumerate(values)],
                               "k long, " + ", ".join(f"{f} double" for f in features))
    expected = TR.forest_scores(df, whole, ["k"]).withColumn(
        "tree_spread", S.array_std_pop(F.col("tree_probabilities"), F.col("probability"))).toPandas()
    got = TR.forest_risk(df, table, ["k"]).toPandas()
    assert list(got.k) == list(expected.k)
    assert np.allclose(got.probability, expected.probability, atol=1e-12)
    assert np.allclose(got.tree_spread, expected.tree_spread, atol=1e-12)
    one, many = (TR.forest_attributions(df, forest, features, ["k"]).toPandas() for forest in (whole, table))
    assert np.allclose(np.stack(one.attributions), np.stack(many.attributions), atol=1e-12)
    assert np.allclose(many.base_value + np.stack(many.attributions).sum(axis=1), expected.probability, atol=1e-9)


def test_changed_tables_give_new_scores_in_the_same_session(spark, small, scratch):
    from acuity.plans import cohort, features

    for name in ("vitalperiodic", "lab", "medication", "apachepatientresult", "forest_nodes", "logit_coefficients"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    patients = spark.read.parquet(f"{small}/patient.parquet")
    patients.write.parquet(f"{scratch}/patient.parquet")
    assert cohort.cohort_risk_scores(spark, scratch).count() == 2 * patients.count()
    half = patients.where("patientunitstayid % 2 = 0")
    half.write.mode("overwrite").parquet(f"{scratch}/patient.parquet")
    assert cohort.cohort_risk_scores(spark, scratch).count() == 2 * half.count()
    # The unfilled rows stand beside the feature table, not in this application's scratch area.
    assert features.feature_fill_values(spark, scratch).count() == 23
    stored = features._published(spark, scratch, "features")
    assert stored.meta["fills"]["_clean_path"].startswith(f"{stored.root}/unfilled/")
