"""The training job and its steps: split, encode, fit, tune, evaluate, persist, reload.

The logistic regression is fitted by MLlib (L-BFGS), forests by tasks that
grow whole branches (``acuity.operators.forest``).  The random search fits many
forests on the same rows, so its tasks grow whole trees that settings share
(``acuity.operators.forest_search``).  Only models, category lists, medians and
metric rows reach the driver.
"""

from __future__ import annotations

import hashlib
import json
import logging
import random
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acuity.functions import presets as P
from acuity.operators import evaluation as E
from acuity.operators import training as TM
from acuity.operators.explain import impurity_importance
from acuity.operators.forest import ForestModel, binned_rows, fit_forest, large_fold_scores
from acuity.operators.forest_search import FOLD_ROWS, held_out_scores, shares_trees
from acuity.operators.scoring import risk_tier
from acuity.operators.ranks import exact_medians
from acuity.plans.cohort import CALIBRATION, FAIRNESS, calibration_arrays, fairness_rows
from acuity.plans.features import feature_table
from acuity.plans.materialize import lasting_output, made_from, made_once, materialize
from acuity.sources.sinks import (BatchLog, read_json_document, read_text, write_json_document, write_table,
                                  write_text)
from acuity.sources.tables import read_table

ENCODING = "encoding.json"  # what a saved model learned of its inputs, beside it
SEARCH_TOGETHER = 6         # settings that enter the ledger of the search at once, at most
SCORE_SCHEMA = T.StructType([
    T.StructField("candidate", T.IntegerType()), T.StructField("fold", T.IntegerType()), T.StructField("key", T.LongType()),
    T.StructField("label", T.IntegerType()), T.StructField("probability", T.DoubleType())])
LOG = logging.getLogger(__name__)


def split_table(spark: SparkSession, location: str) -> DataFrame:
    """Every stay of the feature table with its seeded, exact stratified split."""
    return spark.read.parquet(made_once(spark, location, "split", lambda path: write_table(
        TM.stratified_split(feature_table(spark, location)), path, mode="errorifexists")))


def fold_table(spark: SparkSession, location: str) -> DataFrame:
    """The training stays with their cross-validation fold."""
    return spark.read.parquet(made_once(spark, location, "folds", lambda path: write_table(
        TM.stratified_folds(split_table(spark, location).where(F.col("split") == "train")), path,
        mode="errorifexists")))


# ---- preparation queries -------------------------------------------------------------------


def stratified_split(spark: SparkSession, location: str) -> DataFrame:
    """Stays split 80/20 into training and test rows with exact class quotas (seed 42)."""
    return split_table(spark, location).select(P.KEY, P.LABEL, "split")


def split_class_balance(spark: SparkSession, location: str) -> DataFrame:
    """Stays per split and label."""
    return split_table(spark, location).groupBy("split", P.LABEL).agg(
        F.count(F.lit(1)).cast("long").alias("n"))


def stratified_folds(spark: SparkSession, location: str) -> DataFrame:
    """Training stays in five class-balanced cross-validation folds (seed 42)."""
    return fold_table(spark, location).select(P.KEY, P.LABEL, "fold")


def one_hot_vocabulary(spark: SparkSession, location: str) -> DataFrame:
    """Categories of gender and ethnicity learned from the feature table, with positions."""
    return TM.vocabulary_rows(feature_table(spark, location))


def training_medians(spark: SparkSession, location: str) -> DataFrame:
    """Exact interpolated median of each numeric feature column over the feature table."""
    meds = exact_medians(feature_table(spark, location), list(P.NUMERIC_FEATURES))
    rows = [(c, float(v)) for c, v in meds.items() if v is not None]
    return spark.createDataFrame(rows, "feature string, median double")


def design_matrix(spark: SparkSession, location: str) -> DataFrame:
    """Each stay as the ordered numeric vector the models take, with the feature names."""
    f = feature_table(spark, location)
    enc = TM.fit_encoding(f)
    names = F.array(*[F.lit(n) for n in enc.names])
    return enc.design(f, [P.KEY, P.LABEL]).withColumn("feature_names", names)


def balanced_weights(spark: SparkSession, location: str) -> DataFrame:
    """Class weights n / (2 n_class) for every stay."""
    return TM.with_balanced_weights(feature_table(spark, location)).select(P.KEY, P.LABEL, "weight")


# ---- fitting -------------------------------------------------------------------------------


def _trained(spark: SparkSession, location: str, name: str, learn: Callable[[DataFrame, TM.Encoding], PipelineModel],
             settings: object = None) -> tuple[PipelineModel, TM.Encoding]:
    """A model of the training split and its encoding, fitted and saved once; later calls only load both."""
    def fit(path: str) -> None:
        train = split_table(spark, location).where(F.col("split") == "train").cache()
        try:
            enc = TM.fit_encoding(train)
            learn(train, enc).save(path)
            write_text(spark, f"{path}/{ENCODING}", enc.to_json())
        finally:
            train.unpersist()

    path = made_once(spark, location, f"models/{name}", fit, settings)
    return PipelineModel.load(path), TM.Encoding.from_json(read_text(spark, f"{path}/{ENCODING}"))


def _coefficients_frame(spark: SparkSession, model: PipelineModel, enc: TM.Encoding) -> DataFrame:
    return spark.createDataFrame(TM.coefficient_rows(model, enc),
                                 "term string, position int, coefficient double")


def trained_logistic(spark: SparkSession, location: str) -> tuple[PipelineModel, TM.Encoding]:
    """The logistic model fitted on the training split, saved once and reloaded after, also by other applications."""
    return _trained(spark, location, "logistic", lambda train, enc: TM.fit_pipeline(
        train, enc, TM.logistic_estimator(float(train.count()), tol=1e-9)))


def test_auc(spark: SparkSession, location: str, model: PipelineModel) -> float | None:
    """ROC-AUC of a fitted pipeline on the test split."""
    test = split_table(spark, location).where(F.col("split") == "test")
    scored = TM.positive_probability(model, test, [P.LABEL])
    return E.roc_auc(scored, P.LABEL, "probability").collect()[0]["roc_auc"]


def train_logistic(spark: SparkSession, location: str) -> DataFrame:
    """Coefficients of the balanced L2 logistic model fitted on the training split.

    The model is saved for scoring jobs; its test ROC-AUC is logged and written
    beside it as ``test_auc.json``.
    """
    model, enc = trained_logistic(spark, location)

    def report(path: str) -> None:
        auc = test_auc(spark, location, model)
        LOG.info("logistic model test ROC-AUC %s", auc)
        write_text(spark, f"{path}/test_auc.json", json.dumps({"roc_auc": auc}))

    made_once(spark, location, "models/logistic-report", report)
    return _coefficients_frame(spark, model, enc)


def _outside_auc(rows: DataFrame, held: str) -> tuple[int, int, int, float | None]:
    """Stays on either side of a hold-out, deaths held out, and the ROC-AUC there of a model of the other side."""
    sizes = {(r["held"], r[P.LABEL]): r["count"] for r in rows.groupBy(F.col(held).alias("held"), P.LABEL).count().collect()}
    (survived, died), (held_survived, held_died) = ([sizes.get((side, y), 0) for y in (0, 1)] for side in (False, True))
    auc = None
    if survived and died and held_survived and held_died:
        train = rows.where(~F.col(held))
        model = TM.fit_pipeline(train, TM.fit_encoding(train), TM.logistic_estimator(
            float(survived + died), max_iter=10000, tol=1e-14))
        scored = TM.positive_probability(model, rows.where(F.col(held)), [P.LABEL])
        auc = E.roc_auc(scored, P.LABEL, "probability").collect()[0]["roc_auc"]
    return survived + died, held_survived + held_died, held_died, auc


def external_validation(spark: SparkSession, location: str) -> DataFrame:
    """ROC-AUC of the logistic model on hospitals, and on the latest year, that it was not fitted on."""
    year = F.year(F.date_from_unix_date(F.floor(F.unix_seconds("unitadmittime") / 86400).cast("int")))     # in UTC
    where = read_table(spark, location, "patient").select(P.KEY, F.pmod("hospitalid", F.lit(5)).alias("_part"),
                                                          year.alias("_year"))
    latest = where.agg(F.max("_year")).first()[0]
    held = {f"hospitals {i}": F.col("_part") == i for i in range(5)} | {"latest year": F.col("_year") == latest}
    rows = materialize(feature_table(spark, location).join(where, P.KEY).withColumns(
        {name: F.coalesce(rule, F.lit(False)) for name, rule in held.items()}), "hold-outs")
    with ThreadPoolExecutor(max_workers=len(held)) as pool:
        found = list(pool.map(lambda name: (name, *_outside_auc(rows, name)), held))
    return spark.createDataFrame([r for r in found if r[2]], "held_out string, n_train bigint, n_test bigint, "
                                                            "n_positive bigint, roc_auc double")


def fit_logistic_full_cohort(spark: SparkSession, location: str) -> DataFrame:
    """Coefficients of the balanced L2 logistic objective solved on every stay."""
    rows = feature_table(spark, location).cache()
    try:
        enc = TM.fit_encoding(rows)
        n = rows.count()
        model = TM.fit_pipeline(rows, enc, TM.logistic_estimator(float(n), max_iter=10000, tol=1e-14))
        return _coefficients_frame(spark, model, enc)
    finally:
        rows.unpersist()


def export_forest(spark: SparkSession, forest: ForestModel, names: list[str], path: str | None = None) -> DataFrame:
    """A forest as node rows that name the encoded features: ``x <= threshold`` goes left, value = positive share.

    Cover is the node's weighted row count.  With ``path``, the model is saved there too.
    """
    if path:
        forest.save(path)
    named = F.element_at(F.array(*[F.lit(x) for x in names]), F.substring("feature", 3, 10).cast("int") + 1)
    return forest.nodes.withColumn("feature", named)


def trained_forest(spark: SparkSession, location: str, params: dict | None = None,
                   name: str = "forest") -> tuple[PipelineModel, TM.Encoding]:
    """A forest fitted on the training split with ``params`` (the published best by default), saved like the logistic model."""
    params = params or P.BEST_FOREST

    def learn(train: DataFrame, enc: TM.Encoding) -> PipelineModel:
        encode = SQLTransformer(statement=enc.sql())
        inputs = [f"_f{i}" for i in range(len(enc.names))]
        return PipelineModel([encode, ForestModel(fit_forest(
            encode.transform(train), inputs, params, lambda rows: materialize(rows, "binned-stays")))])

    return _trained(spark, location, name, learn, params)


def train_forest(spark: SparkSession, location: str) -> DataFrame:
    """The balanced forest with the published best settings, exported as node rows."""
    model, enc = trained_forest(spark, location)
    return export_forest(spark, model.stages[-1], enc.names)


# ---- random search -------------------------------------------------------------------------


def search_candidates(n_draws: int = P.SEARCH_DRAWS, seed: int = P.SEED) -> list[dict]:
    """``n_draws`` distinct settings of the forest grid, drawn with ``seed``."""
    keys = list(P.FOREST_GRID)
    grid = [{}]
    for k in keys:
        grid = [dict(g, **{k: v}) for g in grid for v in P.FOREST_GRID[k]]
    picks = random.Random(seed).sample(range(len(grid)), n_draws)
    return [grid[i] for i in picks]


def search_folds(train: DataFrame, folds: int) -> DataFrame:
    """Every training stay once for each fold, ``held`` out or not, with the encoding and bins of the fold's fitting rows."""
    encodings = TM.fit_encodings_by_group(train, "fold", list(range(folds)))

    def fold_rows(f: int) -> DataFrame:
        inputs = {f"_f{i}": value for i, value in enumerate(encodings[f].values())}
        rows = train.select(P.KEY, P.LABEL, (F.col("fold") == f).alias("held"), *[v.alias(c) for c, v in inputs.items()])
        return materialize(binned_rows(rows, list(inputs), P.LABEL, P.KEY, "held")[0].withColumn("fold", F.lit(f)), "fold")

    with ThreadPoolExecutor(max_workers=folds) as pool:
        return reduce(DataFrame.unionByName, pool.map(fold_rows, range(folds)))


def search_batches(candidates: list[dict], together: int) -> list[list[int]]:
    """The numbers of all settings in batches of at most ``together`` that share their trees."""
    sharing: dict[tuple, list[int]] = {}
    for c, p in enumerate(candidates):
        sharing.setdefault(shares_trees(p), []).append(c)
    return [own[i:i + together] for own in sharing.values() for i in range(0, len(own), together)]


def search_scores(spark: SparkSession, location: str, candidates: list[dict], folds: int,
                  together: int | None = None) -> DataFrame:
    """The held-out risks of every setting, from a ledger that a stopped search goes on with.

    At most ``together`` settings are fitted at once and enter the ledger as one batch.
    """
    together = together or SEARCH_TOGETHER
    settings = json.dumps([made_from(spark, location), candidates, folds, together], sort_keys=True)
    ledger = BatchLog(spark, lasting_output(
        spark, location, f"forest-search-ledger/{hashlib.sha256(settings.encode()).hexdigest()}"), SCORE_SCHEMA)
    prepared = None
    for batch in search_batches(candidates, together):
        if not ledger.has(batch[0]):
            if prepared is None:
                train = fold_table(spark, location)
                prepared, large = search_folds(train, folds), train.count() > FOLD_ROWS
            some = {c: candidates[c] for c in batch}
            ledger.write(large_fold_scores(prepared, some, lambda rows: materialize(rows, "large-fold")) if large
                         else held_out_scores(spark, prepared, some), batch[0])
    return ledger.read()


def random_search(spark: SparkSession, location: str, candidates: list[dict] | None = None,
                  folds: int = P.N_FOLDS, parallelism: int | None = None) -> DataFrame:
    """Fold AUC of every (candidate, fold) pair, summarised per candidate; at most ``parallelism`` settings are fitted at once.

    Every setting is fitted on each fold's other folds, and its risks for the
    fold enter the ledger; one grouped pass over the ledger gives all AUCs.
    """
    candidates = candidates or search_candidates()
    fold_df = E.roc_auc(search_scores(spark, location, candidates, folds, parallelism), "label", "probability",
                        ["candidate", "fold"]).withColumnRenamed("roc_auc", "auc")
    summary = fold_df.groupBy("candidate").agg(F.avg("auc").alias("cv_auc_mean"),
                                               F.stddev_pop("auc").alias("cv_auc_std"))
    rows = {r["candidate"]: r for r in summary.collect()}
    best = max(range(len(candidates)), key=lambda c: (rows[c]["cv_auc_mean"], -c))
    out = [(c, int(p["n_estimators"]), "None" if p["max_depth"] is None else str(p["max_depth"]),
            int(p["min_samples_split"]), int(p["min_samples_leaf"]), p["max_features"],
            float(rows[c]["cv_auc_mean"]), float(rows[c]["cv_auc_std"]), c == best)
           for c, p in enumerate(candidates)]
    return spark.createDataFrame(out, "candidate int, n_estimators int, max_depth string, "
                                      "min_samples_split int, min_samples_leaf int, max_features string, "
                                      "cv_auc_mean double, cv_auc_std double, is_best boolean")


def search_results(spark: SparkSession, location: str) -> DataFrame:
    """The scored settings of the random search, kept for later applications."""
    return spark.read.parquet(made_once(spark, location, "forest-search", lambda path: write_table(
        random_search(spark, location), path, mode="errorifexists")))


def _params_of(row) -> dict:
    return {"n_estimators": row["n_estimators"],
            "max_depth": None if row["max_depth"] == "None" else int(row["max_depth"]),
            "min_samples_split": row["min_samples_split"],
            "min_samples_leaf": row["min_samples_leaf"], "max_features": row["max_features"]}


def forest_random_search(spark: SparkSession, location: str) -> DataFrame:
    """24 drawn forest settings scored by five-fold CV AUC; the best is refitted and saved."""
    tuned_forest(spark, location)
    return search_results(spark, location)


def tuned_forest(spark: SparkSession, location: str) -> tuple[PipelineModel, TM.Encoding]:
    """The forest fitted with the best setting of the random search; searched and fitted only when not stored."""
    best = search_results(spark, location).where(F.col("is_best")).collect()[0]
    return trained_forest(spark, location, _params_of(best), name="tuned-forest")


def tuned_forest_nodes(spark: SparkSession, location: str) -> tuple[DataFrame, list[str]]:
    """The tuned forest's stored node table, trees in order, and its encoded feature names."""
    forest, enc = tuned_forest(spark, location)

    def export(path: str) -> None:
        nodes = export_forest(spark, forest.stages[-1], enc.names)
        write_table(nodes.repartitionByRange("tree_id").sortWithinPartitions("tree_id"), path, mode="errorifexists")

    return spark.read.parquet(made_once(spark, location, "models/tuned-forest-nodes", export)), enc.names


# ---- the whole training job ----------------------------------------------------------------

METRICS_SCHEMA = T.StructType([
    T.StructField("roc_auc", T.DoubleType()), T.StructField("cv_roc_auc_mean", T.DoubleType()),
    T.StructField("cv_roc_auc_std", T.DoubleType()), T.StructField("logistic_roc_auc", T.DoubleType()),
    T.StructField("n_train", T.LongType()), T.StructField("n_test", T.LongType()),
    T.StructField("n_features", T.IntegerType()),
    T.StructField("class_balance", T.StructType([
        T.StructField("train_pos", T.LongType()), T.StructField("train_neg", T.LongType()),
        T.StructField("test_pos", T.LongType()), T.StructField("test_neg", T.LongType())])),
    T.StructField("model_type", T.StringType()), T.StructField("n_estimators", T.IntegerType()),
    T.StructField("best_params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("fairness", FAIRNESS), T.StructField("logistic_fairness", FAIRNESS),
    T.StructField("calibration", CALIBRATION), T.StructField("logistic_calibration", CALIBRATION)])


def test_scores(spark: SparkSession, location: str, forest: PipelineModel,
                logistic: PipelineModel) -> DataFrame:
    """Both trained models' probabilities on the test split, two rows per stay."""
    test = split_table(spark, location).where(F.col("split") == "test")
    keep = [P.KEY, P.LABEL, "age", "gender", "ethnicity"]
    f = TM.positive_probability(forest, test, keep).withColumn("model", F.lit(P.FOREST))
    lg = TM.positive_probability(logistic, test, keep).withColumn("model", F.lit(P.LOGISTIC))
    return f.unionByName(lg)


def train_and_evaluate(spark: SparkSession, location: str) -> DataFrame:
    """Split, fit both models, tune the forest, evaluate on the test rows, write the metrics.

    Also writes the tuned forest's impurity importance (top 10 marked).
    """
    forest, enc = tuned_forest(spark, location)
    best = search_results(spark, location).where(F.col("is_best")).collect()[0]
    params = _params_of(best)
    logistic, _ = trained_logistic(spark, location)
    scored = test_scores(spark, location, forest, logistic).cache()
    try:
        auc = {r["model"]: r for r in E.roc_auc(scored, P.LABEL, "probability", ["model"]).collect()}
        fair = E.subgroup_auc(scored).collect()
        cal = E.calibration_curve(scored).collect()
    finally:
        scored.unpersist()
    counts = {(r["split"], int(r[P.LABEL])): int(r["n"])
              for r in split_class_balance(spark, location).collect()}
    n_train = sum(v for (s, _), v in counts.items() if s == "train")
    n_test = sum(v for (s, _), v in counts.items() if s == "test")
    best_params = {k: "None" if v is None else str(v) for k, v in params.items()}
    row = (auc[P.FOREST]["roc_auc"], float(best["cv_auc_mean"]), float(best["cv_auc_std"]),
           auc[P.LOGISTIC]["roc_auc"], n_train, n_test, len(P.FEATURES),
           (counts.get(("train", 1), 0), counts.get(("train", 0), 0),
            counts.get(("test", 1), 0), counts.get(("test", 0), 0)),
           "RandomForest", int(params["n_estimators"]), best_params,
           fairness_rows(fair, P.FOREST), fairness_rows(fair, P.LOGISTIC),
           calibration_arrays(cal, P.FOREST), calibration_arrays(cal, P.LOGISTIC))
    doc = spark.createDataFrame([row], METRICS_SCHEMA)
    path = lasting_output(spark, location, "model-metrics.json")
    write_json_document(doc, path)
    names = spark.createDataFrame(list(zip(enc.names, range(len(enc.names)))), "feature string, position int")
    imp = impurity_importance(export_forest(spark, forest.stages[-1], enc.names), names).select("feature", "importance")
    ranked = imp.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("importance"), "feature")))
    write_table(ranked.withColumn("top10", F.col("rank") <= 10),
                lasting_output(spark, location, "forest-importance"))
    return read_json_document(spark, path, METRICS_SCHEMA)


def score_with_trained_models(spark: SparkSession, location: str) -> DataFrame:
    """Every stay scored by the two saved models (trained first when absent), with tiers."""
    forest, logistic = tuned_forest(spark, location)[0], trained_logistic(spark, location)[0]
    f = feature_table(spark, location)
    a = TM.positive_probability(forest, f, [P.KEY]).withColumn("model", F.lit(P.FOREST))
    b = TM.positive_probability(logistic, f, [P.KEY]).withColumn("model", F.lit(P.LOGISTIC))
    scored = a.unionByName(b)
    out = lasting_output(spark, location, "trained-model-scores")
    write_table(scored.select(P.KEY, "model", "probability",
                              risk_tier(F.col("probability") * 100).alias("tier")), out)
    return spark.read.parquet(out)
