"""Model evaluation: exact and binned ROC-AUC, fairness subgroups, calibration, agreement.

Exact ROC-AUC needs, for every positive, the number of negatives scored below
it — a ranking.  A window over a whole model (or subgroup) would sort every
score in one task, so the ranking is split by score range instead:

* scores (rounded to 12 decimals, so ties are engine-independent) are counted
  per distinct value — a partial aggregate, so a heavily repeated score is one
  row;
* distinct scores fall into ``floor(score * 1e6)`` buckets; negatives below
  each bucket come from a running sum over the bucket totals (at most a
  million rows per group), negatives below each score inside its bucket from
  a window over that bucket (at most a million distinct rounded scores);
* ``AUC = sum(pos_s * (neg_below_s + neg_s / 2)) / (P * N)``, in doubles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acuity.functions import presets as P

SCORE_DECIMALS = 12
RANK_BUCKETS = 1_000_000


def score_counts(df: DataFrame, label: str, score: str, by: Sequence[str]) -> DataFrame:
    s = F.round(F.col(score), SCORE_DECIMALS)
    return df.groupBy(*by, s.alias("_s")).agg(
        F.sum(F.col(label).cast("double")).alias("_pos"),
        F.sum((F.lit(1) - F.col(label)).cast("double")).alias("_neg"))


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact ROC-AUC per group with ties counted one half: ``by..., n, n_positive, roc_auc``."""
    by = list(by)
    counts = score_counts(df, label, score, by) \
        .withColumn("_b", F.floor(F.col("_s") * F.lit(RANK_BUCKETS)))
    buckets = counts.groupBy(*by, "_b").agg(F.sum("_neg").alias("_bneg"))
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(*by, "_b", F.coalesce(F.sum("_bneg").over(before), F.lit(0.0))
                             .alias("_neg_before"))
    inside = Window.partitionBy(*by, "_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.join(buckets, on=[*by, "_b"], how="inner").select(
        *by, "_pos", "_neg",
        (F.col("_neg_before") + F.coalesce(F.sum("_neg").over(inside), F.lit(0.0))).alias("_below"))
    totals = ranked.groupBy(*by).agg(
        F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"),
        F.sum(F.col("_pos") * (F.col("_below") + F.col("_neg") / 2)).alias("_U"))
    return totals.select(
        *by, (F.col("_P") + F.col("_N")).cast("long").alias("n"),
        F.col("_P").cast("long").alias("n_positive"),
        F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_U") / (F.col("_P") * F.col("_N")))
        .alias("roc_auc"))


def binned_roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = (),
                   bins: int = 1000) -> DataFrame:
    """ROC-AUC from equal-width score bins; pairs inside one bin count one half.

    The error against the exact value is at most half the share of pairs that
    share a bin; the work is one partial aggregate and a window over ``bins`` rows.
    """
    by = list(by)
    b = F.least(F.greatest(F.floor(F.col(score) * F.lit(bins)), F.lit(0)), F.lit(bins - 1))
    counts = df.groupBy(*by, b.alias("_b")).agg(
        F.sum(F.col(label).cast("double")).alias("_pos"),
        F.sum((F.lit(1) - F.col(label)).cast("double")).alias("_neg"))
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.select(*by, "_pos", "_neg",
                           F.coalesce(F.sum("_neg").over(before), F.lit(0.0)).alias("_below"))
    totals = ranked.groupBy(*by).agg(
        F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"),
        F.sum(F.col("_pos") * (F.col("_below") + F.col("_neg") / 2)).alias("_U"))
    return totals.select(
        *by, (F.col("_P") + F.col("_N")).cast("long").alias("n"),
        F.col("_P").cast("long").alias("n_positive"),
        F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_U") / (F.col("_P") * F.col("_N")))
        .alias("approx_auc"))


def subgroup_labels(age: Column, gender: Column, ethnicity: Column) -> Column:
    """``array<string>`` of the overlapping fairness groups one row belongs to."""
    groups = [F.when((age >= F.lit(lo)) & (age < F.lit(hi)), F.lit(name))
              for name, lo, hi in P.AGE_BANDS]
    g = F.trim(gender)
    groups += [F.when(g == F.lit(x), F.lit(f"Gender: {x}")) for x in P.GENDER_GROUPS]
    e = F.trim(ethnicity)
    groups.append(F.when(e.isNotNull() & ~e.isin(*P.ETHNICITY_SKIP),
                         F.concat(F.lit("Ethnicity: "), e)))
    return F.array_compact(F.array(*groups))


def assign_subgroups(df: DataFrame, key: str = P.KEY, carry: Sequence[str] = ()) -> DataFrame:
    return df.select(key, *carry, F.explode(subgroup_labels(F.col("age"), F.col("gender"),
                                                            F.col("ethnicity"))).alias("subgroup"))


def subgroup_auc(scored: DataFrame, label: str = P.LABEL, score: str = "probability",
                 by: Sequence[str] = ("model",), min_n: int = P.SUBGROUP_MIN_N,
                 min_pos: int = P.SUBGROUP_MIN_POS, decimals: int = 4) -> DataFrame:
    """ROC-AUC per model and subgroup, omitting groups below the size or positive minimum.

    ``scored`` carries age, gender and ethnicity; membership is exploded so one
    pass scores every overlapping group.
    """
    members = scored.select(*by, label, score, F.explode(subgroup_labels(
        F.col("age"), F.col("gender"), F.col("ethnicity"))).alias("subgroup"))
    auc = roc_auc(members, label, score, [*by, "subgroup"])
    return auc.where((F.col("n") >= min_n) & (F.col("n_positive") >= min_pos)
                     & (F.col("n") > F.col("n_positive"))) \
        .select(*by, "subgroup", "n", "n_positive", F.round("roc_auc", decimals).alias("roc_auc"))


def calibration_bin(p: Column, bins: int = P.CALIBRATION_BINS) -> Column:
    """Equal-width bins on [0, 1 + 1e-8]: 0.1 is in bin 0 and 1.0 in the last bin."""
    return F.floor(p * F.lit(float(bins)) / F.lit(1.0 + 1e-8)).cast("int")


def calibration_curve(scored: DataFrame, label: str = P.LABEL, score: str = "probability",
                      by: Sequence[str] = ("model",), bins: int = P.CALIBRATION_BINS,
                      decimals: int = 4) -> DataFrame:
    return scored.groupBy(*by, calibration_bin(F.col(score), bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.round(F.avg(score), decimals).alias("mean_predicted"),
        F.round(F.avg(F.col(label).cast("double")), decimals).alias("fraction_positive"))


def subgroup_calibration(scored: DataFrame, label: str = P.LABEL, score: str = "probability",
                         min_n: int = P.SUBGROUP_MIN_N, min_pos: int = P.SUBGROUP_MIN_POS,
                         bins: int = P.CALIBRATION_BINS) -> DataFrame:
    """Mean predicted risk and observed share per model, subgroup and non-empty bin, unrounded.

    Subgroups below the size or positive minimum are left out whole.  Stays are
    counted down to one row per bin before subgroup totals are taken.
    """
    members = scored.select("model", label, score, F.explode(subgroup_labels(
        F.col("age"), F.col("gender"), F.col("ethnicity"))).alias("subgroup"))
    binned = members.groupBy("model", "subgroup", calibration_bin(F.col(score), bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(score).alias("mean_predicted"),
        F.avg(F.col(label).cast("double")).alias("fraction_positive"), F.sum(label).alias("positives"))
    whole = Window.partitionBy("model", "subgroup")         # at most one row per bin
    return binned.withColumns({"of": F.sum("n").over(whole), "died": F.sum("positives").over(whole)}).where(
        (F.col("of") >= min_n) & (F.col("died") >= min_pos)).drop("of", "died", "positives")


def pearson(x: str, y: str) -> list[Column]:
    """n, and Pearson correlation: 0 for one row, NULL when either side is constant."""
    n = F.count(F.lit(1))
    sx, sy = F.stddev_pop(x), F.stddev_pop(y)
    corr = (F.when(n == 1, F.lit(0.0))
            .when((sx == 0) | (sy == 0), F.lit(None).cast("double"))
            .otherwise(F.covar_pop(x, y) / (sx * sy)))
    return [n.cast("long").alias("n"), corr.alias("correlation")]


def baseline_agreement(scored: DataFrame, baseline: str = "predictedicumortality",
                       score: str = "probability", by: Sequence[str] = ("model",)) -> DataFrame:
    return scored.groupBy(*by).agg(
        *pearson(score, baseline),
        (F.avg(score) * 100).alias("mean_model_percent"),
        (F.avg(baseline) * 100).alias("mean_baseline_percent"))


def valid_probability(c: Column) -> Column:
    """A usable probability: parses as a number and lies in [0, 1], ends included."""
    v = c.cast("string").try_cast("double")
    return v.isNotNull() & ~F.isnan(v) & (v >= 0) & (v <= 1)
