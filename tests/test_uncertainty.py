"""Bootstrap intervals, recalibration, daily risks, external validation and the CSV hand-over."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from acuity.functions import presets as P
from acuity.operators import imputation
from acuity.operators import uncertainty as U
from acuity.operators.daily import first_day
from acuity.operators.imputation import impute_in_rounds
from acuity.plans import cohort, features, training
from acuity.sources.sinks import read_features_csv, write_features_csv


def _auc(y, s):
    pos, neg = s[y == 1], s[y == 0]
    return ((pos[:, None] > neg).sum() + (pos[:, None] == neg).sum() / 2) / (len(pos) * len(neg))


def test_bootstrap_interval_matches_resampling_rows_and_ignores_their_order(spark):
    rng = np.random.default_rng(3)
    y = (rng.random(400) < 0.2).astype(int)
    s = np.round(np.clip(rng.normal(0.4 + 0.15 * y, 0.2), 0, 1), 2)
    rows = [("a", int(l), float(p)) for l, p in zip(y, s)] + [("one class", 0, 0.5)]
    df = spark.createDataFrame(rows, "g string, y int, p double")
    got = {r["g"]: (r["low"], r["high"]) for r in U.bootstrap_auc(df, "y", "p", ["g"]).collect()}
    draws = [_auc(y[i], s[i]) for i in (rng.integers(0, 400, 400) for _ in range(4000))]
    low, high = np.percentile(draws, [2.5, 97.5])
    assert abs(got["a"][0] - low) < 0.2 * (high - low) and abs(got["a"][1] - high) < 0.2 * (high - low)
    assert got["one class"] == (None, None)
    random.Random(1).shuffle(rows)
    again = spark.createDataFrame(rows, "g string, y int, p double").repartition(5)
    assert {r["g"]: (r["low"], r["high"]) for r in U.bootstrap_auc(again, "y", "p", ["g"]).collect()} == got


def test_recalibration_pools_what_decreases(spark):
    df = spark.createDataFrame([(0.1, 0), (0.2, 1), (0.3, 0), (0.3, 0), (0.6, 1), (0.9, 1)], "p double, y int")
    got = sorted((r["p"], r["calibrated_probability"]) for r in U.recalibrate(df, "y", "p").collect())
    want = [0, 1 / 3, 1 / 3, 1 / 3, 1, 1]
    assert all(math.isclose(g, w, abs_tol=1e-12) for (_, g), w in zip(got, want))


def test_recalibrated_risks_keep_order_and_share(spark, small):
    rows = cohort.recalibrated_risk(spark, small).join(features.feature_table(spark, small).select(P.KEY, P.LABEL), P.KEY)
    for model in (P.FOREST, P.LOGISTIC):
        own = sorted((r["probability"], r["calibrated_probability"], r[P.LABEL]) for r in rows.where(
            F.col("model") == model).collect())
        assert own and all(a[1] <= b[1] for a, b in zip(own, own[1:]))
        assert math.isclose(sum(r[1] for r in own), sum(r[2] for r in own), abs_tol=1e-9)


def test_first_day_counts_events_before_its_end(spark):
    offsets = [-500, 0, 1439, 1440, 2880]
    df = spark.createDataFrame([(o,) for o in offsets], "o int").select(first_day(F.col("o")))
    assert [r[0] for r in df.collect()] == [1, 1, 1, 2, 3]


def test_last_day_without_later_events_has_the_whole_stay_risk(spark, small):
    daily = cohort.daily_risk_trajectory(spark, small).cache()
    patient = spark.read.parquet(f"{small}/patient.parquet")
    days = F.ceil(F.col("unitdischargeoffset") / 1440)
    assert daily.count() == patient.agg(F.sum(F.greatest(days, F.lit(0)))).first()[0]
    events = None
    for table, offset in (("vitalperiodic", "observationoffset"), ("lab", "labresultoffset"), ("medication", "drugorderoffset")):
        part = spark.read.parquet(f"{small}/{table}.parquet").select(P.KEY, F.col(offset).alias("at"))
        events = part if events is None else events.unionByName(part)
    done = (patient.select(P.KEY, days.alias("day")).join(events.groupBy(P.KEY).agg(F.max("at").alias("at")), P.KEY, "left")
            .where(F.col("at").isNull() | (F.col("at") < F.col("day") * 1440)))
    both = daily.join(done, [P.KEY, "day"]).join(
        cohort.score_forest(spark, small).select(P.KEY, F.col("probability").alias("whole")), P.KEY)
    rows = both.select("probability", "whole").collect()
    assert rows and all(math.isclose(a, b, abs_tol=1e-12) for a, b in rows)
    daily.unpersist()


def test_external_validation_counts_every_stay_once_per_side(spark, small):
    rows = {r["held_out"]: r for r in training.external_validation(spark, small).collect()}
    stays = features.feature_table(spark, small).count()
    assert all(r["n_train"] + r["n_test"] == stays and r["n_test"] > 0 for r in rows.values())
    assert sum(r["n_test"] for name, r in rows.items() if name.startswith("hospitals")) == stays
    assert "latest year" in rows


def test_csv_keeps_text_numbers_and_missing_values(spark, scratch):
    texts = ["Caucasian ", " a,b", 'say "x"', "back\\slash", "two\nlines", "cr\r\nlf", "µg – é", "nan", "NULL", "\\", '"', None]
    rows = [(i, t, x) for i, (t, x) in enumerate(zip(texts, [0.1 + 0.2, 1e-300, 1 / 3, -0.0, 5e300, None] * 2))]
    df = spark.createDataFrame(rows, "id long, t string, x double")
    write_features_csv(df, f"{scratch}/t")
    assert sorted(map(tuple, read_features_csv(spark, f"{scratch}/t", df.schema).collect())) == rows
    with pytest.raises(Exception, match="(?i)header"):
        read_features_csv(spark, f"{scratch}/t", df.withColumnRenamed("x", "y").schema).collect()


def test_feature_table_survives_the_csv_hand_over(spark, small):
    table = features.feature_table(spark, small)
    for _ in range(2):
        back = features.feature_table_csv(spark, small)
        assert back.dtypes == table.dtypes
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, table.collect()))


def test_imputation_in_rounds_matches_a_direct_solution(spark):
    rng = np.random.default_rng(8)
    full = rng.normal(size=(60, 3)) @ np.array([[1, .5, .2], [0, 1, .7], [0, 0, .4]]) + [5, 100, -3]
    gaps = rng.random((60, 3)) < [0.2, 0.3, 0]
    rows = [(i, *(None if g else float(x) for x, g in zip(*r)), None) for i, r in enumerate(zip(full, gaps))]
    df = spark.createDataFrame(rows, "id int, a double, b double, c double, missing double")
    now = np.where(gaps, [4.0, 90.0, 0.0], full)
    for _ in range(4):
        for j in (0, 1):
            seen, others = ~gaps[:, j], [k for k in range(3) if k != j]
            x, y = now[seen][:, others], now[seen, j]
            w = np.linalg.solve((x - x.mean(0)).T @ (x - x.mean(0)) + np.eye(2), (x - x.mean(0)).T @ (y - y.mean()))
            now[~seen, j] = np.clip((now[~seen][:, others] - x.mean(0)) @ w + y.mean(), y.min(), y.max())
    got = sorted(map(tuple, impute_in_rounds(df, ["a", "b", "c", "missing"], {"a": 4.0, "b": 90.0}, rounds=4).collect()))
    assert np.allclose(np.array([r[1:4] for r in got]), now, atol=1e-9) and all(r[4] is None for r in got)


def test_imputation_deals_its_numbers_over_tasks(spark, monkeypatch):
    stored, store = [], imputation.materialize

    def kept(df, name):
        stored.append(store(df, name))
        return stored[-1]

    monkeypatch.setattr(imputation, "TASK_ROWS", 100)
    monkeypatch.setattr(imputation, "materialize", kept)
    df = spark.range(1000).coalesce(1).selectExpr("'text' AS t", "CAST(id AS double) AS a", "IF(id % 5 = 0, NULL, 2.0 * id) AS b")
    got = imputation.impute_in_rounds(df, ["a", "b"], {"b": 7.0}, rounds=2).collect()
    assert len(got) == 1000 and all(math.isclose(r.b, min(2 * r.a, 1998), abs_tol=3) for r in got)
    assert len(stored[0].inputFiles()) == 10 and all("t" not in rows.columns for rows in stored)


def test_small_forest_search_summarises_folds_and_marks_the_best(spark, small):
    grid = [{"n_estimators": n, "max_depth": 3, "min_samples_split": 2, "min_samples_leaf": leaf, "max_features": "sqrt"}
            for n, leaf in ((3, 1), (6, 4))]
    got = sorted(training.random_search(spark, small, grid, folds=2, parallelism=2).collect())
    assert [(r["candidate"], r["n_estimators"], r["max_depth"]) for r in got] == [(0, 3, "3"), (1, 6, "3")]
    best = max(got, key=lambda r: (r["cv_auc_mean"], -r["candidate"]))
    assert [r["is_best"] for r in got] == [r is best for r in got]
    assert all(0 <= r["cv_auc_mean"] <= 1 and 0 <= r["cv_auc_std"] <= 0.5 for r in got)
