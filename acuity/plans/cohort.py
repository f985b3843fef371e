"""Cohort scoring and evaluation with the given table-form models.

Every query here starts from the materialised feature table, scores it with
the logistic model compiled to an expression and the forest through the
vectorised Arrow kernel (both map-only), and evaluates with partial
aggregates.  The scored cohort is written once per
application and shared by the evaluation queries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acuity.functions import presets as P
from acuity.operators import evaluation as E
from acuity.operators import features as FE
from acuity.operators import scoring as S
from acuity.operators import trees as TR
from acuity.operators.daily import daily_features
from acuity.operators.cleaning import apply_fills, clean_raw
from acuity.operators.uncertainty import bootstrap_auc, recalibrate
from acuity.plans.features import feature_fills, feature_table
from acuity.plans.materialize import cached_output, has_output
from acuity.sources.sinks import read_json_document, write_json_document, write_table
from acuity.sources.tables import read_table, read_tables

CARRY = (P.LABEL, "age", "gender", "ethnicity", "predictedicumortality")


def given_models(spark: SparkSession, location: str) -> tuple[S.TreeEnsemble, S.LinearModel]:
    forest = S.TreeEnsemble.from_table(read_table(spark, location, "forest_nodes"))
    logistic = S.LinearModel.from_table(read_table(spark, location, "logit_coefficients"))
    return forest, logistic


def scored_cohort(spark: SparkSession, location: str) -> DataFrame:
    """Both models' scores for every stay (two rows per stay), written once and read back."""
    path = cached_output(spark, location, "cohort-scores")
    if not has_output(spark, path):
        forest, logistic = given_models(spark, location)
        write_table(TR.both_models(feature_table(spark, location), forest, logistic, CARRY), path)
    return spark.read.parquet(path)


# ---- scoring queries ------------------------------------------------------------------------


def score_logistic(spark: SparkSession, location: str) -> DataFrame:
    """Margin and probability of the given logistic model for every stay."""
    _, logistic = given_models(spark, location)
    return S.score_logistic(feature_table(spark, location), logistic)


def score_forest(spark: SparkSession, location: str) -> DataFrame:
    """Forest probability and each tree's probability (ascending tree id) for every stay."""
    forest, _ = given_models(spark, location)
    return TR.score_forest(feature_table(spark, location), forest)


def forest_spread_interval(spark: SparkSession, location: str) -> DataFrame:
    """Risk and between-tree spread band, in percent, for every stay."""
    forest, _ = given_models(spark, location)
    scored = TR.score_forest(feature_table(spark, location), forest)
    low, high = S.spread_interval(F.col("probability"), F.col("tree_probabilities"))
    return scored.select(P.KEY, (F.col("probability") * 100).alias("risk_percent"),
                         low.alias("low_percent"), high.alias("high_percent"))


def cohort_risk_scores(spark: SparkSession, location: str) -> DataFrame:
    """Both models' probability, risk percent, tier and (forest) spread band for every stay."""
    return scored_cohort(spark, location).select(
        P.KEY, "model", "probability", "risk_percent", "tier", "low_percent", "high_percent")


def tier_counts(spark: SparkSession, location: str) -> DataFrame:
    """Stays and observed mortality per model and risk tier."""
    return scored_cohort(spark, location).groupBy("model", "tier").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(P.LABEL).cast("long").alias("n_positive"),
        F.avg(F.col(P.LABEL).cast("double")).alias("observed_rate"),
        F.avg("risk_percent").alias("mean_risk_percent"))


def valid_baseline_rows(spark: SparkSession, location: str) -> DataFrame:
    """Stays whose severity-score ICU mortality prediction is a probability in [0, 1]."""
    f = feature_table(spark, location)
    return f.where(E.valid_probability(F.col("predictedicumortality"))) \
        .select(P.KEY, P.LABEL, "predictedicumortality")


def daily_risk_trajectory(spark: SparkSession, location: str) -> DataFrame:
    """The forest's risk of every stay at the end of each of its days, from the events up to then."""
    forest, _ = given_models(spark, location)
    features = apply_fills(clean_raw(daily_features(read_tables(spark, location))), feature_fills(spark, location))
    return TR.forest_scores(features, forest, [P.KEY, "day"]).select(
        P.KEY, "day", "probability", S.risk_tier(F.col("probability") * 100).alias("tier"))


# ---- evaluation queries ---------------------------------------------------------------------


def roc_auc_by_model(spark: SparkSession, location: str) -> DataFrame:
    """Exact ROC-AUC of each model over the cohort."""
    return E.roc_auc(scored_cohort(spark, location), P.LABEL, "probability", ["model"])


def binned_roc_auc(spark: SparkSession, location: str) -> DataFrame:
    """ROC-AUC of each model from 1,000 score bins, without a full ranking."""
    return E.binned_roc_auc(scored_cohort(spark, location), P.LABEL, "probability", ["model"])


def assign_subgroups(spark: SparkSession, location: str) -> DataFrame:
    """The overlapping fairness subgroups of every stay."""
    return E.assign_subgroups(feature_table(spark, location))


def subgroup_auc(spark: SparkSession, location: str) -> DataFrame:
    """ROC-AUC per model and fairness subgroup, for groups large enough to assess."""
    return E.subgroup_auc(scored_cohort(spark, location))


def calibration_curve(spark: SparkSession, location: str) -> DataFrame:
    """Mean predicted risk and observed mortality per model in ten equal-width bins."""
    return E.calibration_curve(scored_cohort(spark, location))


def subgroup_calibration(spark: SparkSession, location: str) -> DataFrame:
    """Predicted risk against observed mortality per model, fairness subgroup and risk bin."""
    return E.subgroup_calibration(scored_cohort(spark, location))


def bootstrap_auc_interval(spark: SparkSession, location: str) -> DataFrame:
    """ROC-AUC of each model with its 95% bootstrap interval, over all stays and per fairness subgroup."""
    groups = F.concat(F.array(F.lit("All")), E.subgroup_labels(F.col("age"), F.col("gender"), F.col("ethnicity")))
    members = scored_cohort(spark, location).select("model", P.LABEL, "probability", F.explode(groups).alias("subgroup"))
    by = ["model", "subgroup"]
    large = ((F.col("n") >= P.SUBGROUP_MIN_N) & (F.col("n_positive") >= P.SUBGROUP_MIN_POS)
             & (F.col("n") > F.col("n_positive")))
    auc = E.roc_auc(members, P.LABEL, "probability", by).where((F.col("subgroup") == "All") | large)
    return auc.join(bootstrap_auc(members, P.LABEL, "probability", by), by)


def recalibrated_risk(spark: SparkSession, location: str) -> DataFrame:
    """Every stay's risk under each model, and that risk corrected to the mortality observed at its level."""
    scored = scored_cohort(spark, location).select(P.KEY, "model", "probability", P.LABEL)
    forest, logistic = (recalibrate(scored.where(F.col("model") == m), P.LABEL, "probability")
                        for m in (P.FOREST, P.LOGISTIC))
    return forest.unionByName(logistic).drop(P.LABEL)


def hospital_benchmark(spark: SparkSession, location: str) -> DataFrame:
    """Deaths per model and hospital against those that the recalibrated risks of its patients explain.

    ``z`` measures the difference in standard deviations.  Sums below 1e-9 count as 0, and 0 divides nothing.
    """
    hospitals = read_table(spark, location, "patient").select(
        P.KEY, "hospitalid", FE.label_column(F.col("hospitaldischargestatus")).alias("died"))
    p = F.col("calibrated_probability")
    sums = recalibrated_risk(spark, location).join(hospitals, P.KEY).groupBy("model", "hospitalid").agg(
        F.count(F.lit(1)).alias("n"), F.sum("died").cast("long").alias("observed"),
        F.sum(p).alias("expected"), F.sum(p * (1 - p)).alias("variance"))

    def settled(c: Column) -> Column:
        return F.when(F.abs(c) < 1e-9, F.lit(0.0)).otherwise(c)

    expected, variance = settled(F.col("expected")), settled(F.col("variance"))
    return sums.select("model", "hospitalid", "n", "observed", expected.alias("expected"),
                       (F.col("observed") / F.nullif(expected, F.lit(0.0))).alias("ratio"),
                       (settled(F.col("observed") - F.col("expected")) / F.sqrt(F.nullif(variance, F.lit(0.0)))).alias("z"))


def compare_models(spark: SparkSession, location: str) -> DataFrame:
    """Forest and logistic AUC side by side, their gap and the better model."""
    auc = E.roc_auc(scored_cohort(spark, location), P.LABEL, "probability", ["model"])
    wide = auc.agg(F.max(F.when(F.col("model") == P.FOREST, F.col("roc_auc"))).alias("forest_auc"),
                   F.max(F.when(F.col("model") == P.LOGISTIC, F.col("roc_auc"))).alias("logistic_auc"))
    gap = F.col("forest_auc") - F.col("logistic_auc")
    return wide.select("forest_auc", "logistic_auc", gap.alias("auc_gap"),
                       F.when(gap > 0, F.lit(P.FOREST)).when(gap < 0, F.lit(P.LOGISTIC))
                       .when(gap == 0, F.lit("tie")).alias("better_model"))


def baseline_agreement(spark: SparkSession, location: str) -> DataFrame:
    """Pearson agreement of each model's risk with the severity score's predicted ICU mortality."""
    scored = scored_cohort(spark, location)
    valid = scored.where(E.valid_probability(F.col("predictedicumortality")))
    return E.baseline_agreement(valid)


def sample_rows(spark: SparkSession, location: str, n: int = 500, seed: int = P.SEED) -> DataFrame:
    """A seeded sample of ``min(n, stays)`` stays without replacement.

    Stays are ordered by an md5 hash of the seed and key and the first ``n`` are
    kept: a distributed top-k, independent of partitioning.
    """
    f = feature_table(spark, location)
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(P.KEY).cast("string")))
    return f.orderBy(h, P.KEY).limit(n).select(
        P.KEY, P.LABEL, "age", "apachescore", "predictedicumortality")


FAIRNESS = T.ArrayType(T.StructType([
    T.StructField("subgroup", T.StringType()), T.StructField("n", T.LongType()),
    T.StructField("n_positive", T.LongType()), T.StructField("roc_auc", T.DoubleType())]))
CALIBRATION = T.StructType([
    T.StructField("mean_predicted", T.ArrayType(T.DoubleType())),
    T.StructField("fraction_positive", T.ArrayType(T.DoubleType()))])
METRICS_SCHEMA = T.StructType([
    T.StructField("roc_auc", T.DoubleType()), T.StructField("logistic_roc_auc", T.DoubleType()),
    T.StructField("n_rows", T.LongType()), T.StructField("n_positive", T.LongType()),
    T.StructField("n_features", T.IntegerType()), T.StructField("n_trees", T.IntegerType()),
    T.StructField("fairness", FAIRNESS), T.StructField("logistic_fairness", FAIRNESS),
    T.StructField("calibration", CALIBRATION), T.StructField("logistic_calibration", CALIBRATION)])


def fairness_rows(rows, model: str) -> list[tuple]:
    return [(r["subgroup"], int(r["n"]), int(r["n_positive"]), float(r["roc_auc"]))
            for r in sorted((r for r in rows if r["model"] == model), key=lambda r: r["subgroup"])]


def calibration_arrays(rows, model: str) -> tuple[list[float], list[float]]:
    picked = sorted((r for r in rows if r["model"] == model), key=lambda r: r["bin"])
    return ([float(r["mean_predicted"]) for r in picked],
            [float(r["fraction_positive"]) for r in picked])


def metrics_summary(spark: SparkSession, location: str) -> DataFrame:
    """One metrics document: AUCs, counts, fairness and calibration of both models.

    The small per-model result tables are collected (tens of rows) and
    assembled into one typed row, written as JSON and read back with the
    declared schema.
    """
    scored = scored_cohort(spark, location)
    auc = {r["model"]: r for r in
           E.roc_auc(scored, P.LABEL, "probability", ["model"]).collect()}
    fair = E.subgroup_auc(scored).collect()
    cal = E.calibration_curve(scored).collect()
    forest, _ = given_models(spark, location)
    f_auc, l_auc = auc.get(P.FOREST), auc.get(P.LOGISTIC)
    row = (f_auc["roc_auc"] if f_auc else None, l_auc["roc_auc"] if l_auc else None,
           int(f_auc["n"]) if f_auc else 0, int(f_auc["n_positive"]) if f_auc else 0,
           len(P.FEATURES), len(forest.tree_ids),
           fairness_rows(fair, P.FOREST), fairness_rows(fair, P.LOGISTIC),
           calibration_arrays(cal, P.FOREST), calibration_arrays(cal, P.LOGISTIC))
    doc = spark.createDataFrame([row], METRICS_SCHEMA)
    path = cached_output(spark, location, "metrics-summary.json")
    write_json_document(doc, path)
    return read_json_document(spark, path, METRICS_SCHEMA)
