"""Bootstrap intervals of the ROC-AUC, and risks recalibrated to observed outcomes."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acuity.functions import presets as P
from acuity.operators.evaluation import SCORE_DECIMALS, score_counts

RESAMPLES = 1000


def bootstrap_auc(df: DataFrame, label: str, score: str, by: Sequence[str], resamples: int = RESAMPLES,
                  seed: int = P.SEED, level: float = 0.95) -> DataFrame:
    """``by``, low, high: the central ``level`` of each group's ROC-AUC over resamples of its rows.

    Every row is drawn a Poisson(1) number of times, so rows of one score and
    label together are drawn a Poisson(count) number of times; the draws depend
    on seed, group and score alone.  Scores are range-partitioned: a task ranks
    its range for all resamples at once, and one row per task and group is left
    to put the ranges together.  Resamples without both classes are ignored;
    a group without both classes has NULL bounds.  ``by`` names text columns.
    """
    by = list(by)

    def draw(batches):
        task, width = TaskContext.get().partitionId(), len(by)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for group, members in groupby(rows, key=lambda r: r[:width]):
            positives, negatives, wins = np.zeros((3, resamples))
            for *_, n_pos, n_neg, own in members:
                rng = np.random.default_rng((seed, own & 0xFFFFFFFFFFFFFFFF))
                pos, neg = rng.poisson(n_pos, resamples), rng.poisson(n_neg, resamples)
                wins += pos * (negatives + neg / 2)
                positives += pos
                negatives += neg
            yield pa.RecordBatch.from_pydict(dict(zip(by, ([g] for g in group))) | {
                "task": pa.array([task], pa.int32()), "p": [positives.tolist()], "n": [negatives.tolist()],
                "u": [wins.tolist()]})

    ordered = (score_counts(df, label, score, by).repartitionByRange(*by, "_s").sortWithinPartitions(*by, "_s")
               .select(*by, "_pos", "_neg", F.xxhash64(*by, "_s").alias("own")))
    kinds = ", ".join(f"`{c}` string" for c in by)
    ranges = ordered.mapInArrow(draw, f"{kinds}, task int, p array<double>, n array<double>, u array<double>")
    lower = Window.partitionBy(*by, "resample").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    drawn = (ranges.select(*by, "task", F.posexplode(F.arrays_zip("p", "n", "u")).alias("resample", "x"))
             .select(*by, "task", "resample", "x.*")
             .withColumn("u", F.col("u") + F.col("p") * F.coalesce(F.sum("n").over(lower), F.lit(0.0)))
             .groupBy(*by, "resample").agg(*[F.sum(c).alias(c) for c in "pnu"]))
    auc = F.when((F.col("p") > 0) & (F.col("n") > 0), F.col("u") / (F.col("p") * F.col("n")))
    tail = (1 - level) / 2
    return drawn.groupBy(*by).agg(F.percentile(auc, F.lit(tail)).alias("low"),
                                  F.percentile(auc, F.lit(1 - tail)).alias("high"))


def recalibrate(df: DataFrame, label: str, score: str, out: str = "calibrated_probability") -> DataFrame:
    """``df`` plus ``out``: the non-decreasing function of the score that fits the labels best.

    Rows are counted per distinct score first.  The learner pools neighbours
    within partitions, so the driver sees only the pools that are left.
    """
    n = F.col("_pos") + F.col("_neg")
    counts = score_counts(df, label, score, []).select("_s", (F.col("_pos") / n).alias("_share"), n.alias("_n"))
    model = IsotonicRegression(featuresCol="_s", labelCol="_share", weightCol="_n", predictionCol=out).fit(counts)
    return model.transform(df.withColumn("_s", F.round(F.col(score), SCORE_DECIMALS))).drop("_s")
