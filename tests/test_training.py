"""Exact stratified splits and folds, encoders, weights and the logistic objective."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from acuity.functions import presets as P
from acuity.plans import training


def _cohort(spark, n=997, pos_every=11):
    # Made-up stays for the tests.
    rows = [(k, 1 if k % pos_every == 0 else 0) for k in range(1000, 1000 + n)]
    return spark.createDataFrame(rows, "patientunitstayid long, target_mortality int")


def test_search_summarises_its_folds(spark, small):
    from acuity.plans.training import random_search

    grid = [{"n_estimators": n, "max_depth": 3, "min_samples_split": 2, "min_samples_leaf": 1, "max_features": "sqrt"}
            for n in (2, 4)]
    rows = random_search(spark, small, candidates=grid, folds=2).collect()
    assert [r.n_estimators for r in rows] == [2, 4] and sum(r.is_best for r in rows) == 1
    best = max(rows, key=lambda r: r.cv_auc_mean)
    assert best.is_best and all(0 <= r.cv_auc_mean <= 1 and r.cv_auc_std >= 0 for r in rows)


def _plain_votes(x, y, held, min_split, min_leaf):
    """One tree without any drawing, grown row by row; its share of positives for every held-out row."""
    weight = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))

    def grow(rows, asked):
        share, best = (weight * y)[rows].sum() / weight[rows].sum(), None
        if len(rows) >= min_split and 0 < y[rows].sum() < len(rows):
            for j in range(x.shape[1]):
                for cut in np.unique(x[rows, j])[:-1]:
                    sides = [rows[x[rows, j] <= cut], rows[x[rows, j] > cut]]
                    if min(map(len, sides)) >= min_leaf:
                        gini = sum(2 * w * (p / w) * (1 - p / w) for w, p in (
                            (weight[s].sum(), (weight * y)[s].sum()) for s in sides))
                        if best is None or gini < best[0] - 1e-9:
                            best = gini, j, cut, sides
        if best is None:
            return {i: share for i in asked}
        _, j, cut, sides = best
        return grow(sides[0], [i for i in asked if held[i, j] <= cut]) | grow(sides[1], [i for i in asked if held[i, j] > cut])

    found = grow(np.arange(len(y)), range(len(held)))
    return np.array([found[i] for i in range(len(held))])


def test_every_training_stay_takes_part_in_the_search(spark):
    n = 50_100
    stays = spark.range(n).select(
        F.col("id").alias(P.KEY), (F.col("id") % 7 == 0).cast("int").alias(P.LABEL), (F.col("id") % 2).cast("int").alias("fold"),
        *[F.lit("a").alias(c) for c in P.CATEGORICAL], *[(F.col("id") % (i + 2)).cast("double").alias(c)
                                                         for i, c in enumerate(P.NUMERIC_FEATURES)])
    setting = {"n_estimators": 2, "max_depth": 3, "min_samples_split": 2, "min_samples_leaf": 1, "max_features": "sqrt"}
    scored = training.held_out_scores(spark, training.search_folds(stays, 2), {0: setting})
    assert scored.agg(F.count_distinct("key"), F.count("*")).first()[:] == (n, n)


def test_folds_too_large_for_a_task_are_scored_too(spark, small, monkeypatch):
    grid = [{"n_estimators": 8, "max_depth": depth, "min_samples_split": 2, "min_samples_leaf": 4, "max_features": "sqrt"}
            for depth in (2, 5)]
    usual = training.search_scores(spark, small, grid, 2).toPandas()
    monkeypatch.setattr(training, "FOLD_ROWS", 10)
    large = training.search_scores(spark, small, grid, 2, together=2).toPandas()
    both = usual.merge(large, on=["candidate", "fold", "key", "label"])
    assert len(both) == len(usual) == len(large) and large.probability.between(0, 1).all()
    assert np.corrcoef(both.probability_x, both.probability_y)[0, 1] > 0.5


def test_a_stopped_search_goes_on_where_it_was(spark, small, monkeypatch):
    grid = [{"n_estimators": n, "max_depth": 3, "min_samples_split": 2, "min_samples_leaf": 1, "max_features": "log2"}
            for n in (3, 5, 7)]
    fitted, scores = [], training.held_out_scores

    def stops_once(session, folds, candidates):
        if 2 in candidates and 2 not in fitted:
            fitted.append(2)
            raise RuntimeError("stopped")
        fitted.extend(candidates)
        return scores(session, folds, candidates)

    monkeypatch.setattr(training, "SEARCH_TOGETHER", 1)
    monkeypatch.setattr(training, "held_out_scores", stops_once)
    with pytest.raises(RuntimeError):
        training.random_search(spark, small, candidates=grid, folds=2)
    found = training.random_search(spark, small, candidates=grid, folds=2).collect()
    assert fitted == [0, 1, 2, 2] and len(found) == 3
    rows = training.search_scores(spark, small, grid, 2).toPandas()
    for r in found:
        aucs = []
        for _, fold in rows[rows.candidate == r.candidate].groupby("fold"):
            p, q = (fold.probability[fold.label == y].round(12).to_numpy() for y in (1, 0))
            aucs.append(((p[:, None] > q).sum() + (p[:, None] == q).sum() / 2) / (len(p) * len(q)))
        assert len(aucs) == 2 and math.isclose(np.mean(aucs), r.cv_auc_mean, rel_tol=1e-9)
