"""The feature job and its building blocks as queries over a table location.

``build_mortality_features`` rolls the five clinical tables up to one cleaned,
gap-filled row per ICU stay.  The physical plan is: one partial+final
aggregate per event table (shuffling on the event id for de-duplication and
on the stay key for the rollup), left joins of one-row-per-stay blocks onto
the patient spine, one materialisation of the cleaned table, two small
statistics passes for exact medians and a mode, and a final projection that
fills gaps with those literals.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acuity.functions import presets as P
from acuity.operators import cleaning as C
from acuity.operators import features as FE
from acuity.operators.imputation import impute_in_rounds
from acuity.operators.ranks import approx_medians, exact_medians
from acuity.plans.materialize import lasting_output, made_from, run_dir
from acuity.sources.sinks import VersionedTable, read_features_csv, write_features_csv, write_manifest, write_table
from acuity.sources.tables import read_table, read_tables

LOG = logging.getLogger(__name__)

FEATURE_SCHEMA = T.StructType(
    [T.StructField(P.KEY, T.LongType(), False), T.StructField("age", T.DoubleType()),
     T.StructField("gender", T.StringType()), T.StructField("ethnicity", T.StringType()),
     T.StructField(P.LABEL, T.IntegerType(), False)]
    + [T.StructField(c, T.DoubleType()) for c in P.VITAL_COLUMNS + P.LAB_COLUMNS]
    + [T.StructField("num_unique_meds", T.LongType())]
    + [T.StructField(c, T.IntegerType()) for c, _ in P.DRUG_FLAGS]
    + [T.StructField(c, T.DoubleType()) for c in P.SCORE_COLUMNS])


def feature_frame(tables: dict[str, DataFrame], with_labs: bool = True, path: str | None = None) -> tuple[DataFrame, dict]:
    """Cleaned and filled feature rows for the given source frames, and the fill values used.

    The cleaned, unfilled rows are written once to the new folder ``path`` (by
    default in this run's scratch area) and every statistics pass reads that
    copy; ``fills["_clean_path"]`` names it.
    """
    raw = FE.assemble_raw(tables, with_labs=with_labs)
    path = path or run_dir(raw.sparkSession, "scratch", f"clean-features-{uuid.uuid4().hex}")
    write_table(C.clean_raw(raw), path, mode="errorifexists")
    clean = raw.sparkSession.read.parquet(path)
    fills = C.fill_values(clean)
    return C.apply_fills(clean, fills), dict(fills, _clean_path=path)


def run_feature_job(spark: SparkSession, location: str, output: str, with_labs: bool = True) -> dict:
    """Read the sources and publish the feature table as the next version under ``output``.

    Readers of ``output`` see the new table once it is complete; earlier
    versions are left in place, so a stopped run changes nothing and a rerun
    publishes the same table again.  Returns the fill values and rows per label.
    """
    names = ("patient", "vitalperiodic", "lab", "medication", "apachepatientresult")
    if not with_labs:
        names = tuple(n for n in names if n != "lab")
    tables = read_tables(spark, location, names)
    state = made_from(spark, location)
    features, fills = feature_frame(tables, with_labs, f"{output}/unfilled/{uuid.uuid4().hex}")
    table = VersionedTable(spark, output)
    table.commit(features, meta={"fills": fills, "inputs": state})
    counts = {int(r[P.LABEL]): int(r["count"]) for r in table.read().groupBy(P.LABEL).count().collect()}
    LOG.info("feature table %s: rows per %s %s", output, P.LABEL, counts)
    return {"fills": fills, "class_counts": counts}


def _published(spark: SparkSession, location: str, name: str, with_labs: bool = True) -> VersionedTable:
    table = VersionedTable(spark, lasting_output(spark, location, name))
    if table.meta.get("inputs") != made_from(spark, location):
        run_feature_job(spark, location, table.root, with_labs=with_labs)
    return table


def feature_table(spark: SparkSession, location: str) -> DataFrame:
    """The feature table for ``location``, rebuilt only when the source tables or the library's code have changed."""
    return _published(spark, location, "features").read(FEATURE_SCHEMA)


def feature_fills(spark: SparkSession, location: str) -> dict:
    """The fill values the feature table of ``location`` was built with."""
    fills = _published(spark, location, "features").meta["fills"]
    return {k: v for k, v in fills.items() if not k.startswith("_")}


# ---- queries -------------------------------------------------------------------------------


def build_mortality_features(spark: SparkSession, location: str) -> DataFrame:
    """One cleaned, gap-filled feature row per ICU stay with its mortality label."""
    return feature_table(spark, location)


def build_features_no_labs(spark: SparkSession, location: str) -> DataFrame:
    """The feature job without the nine lab columns; the lab table is not read."""
    return _published(spark, location, "features-no-labs", with_labs=False).read()


def iterative_imputation(spark: SparkSession, location: str) -> DataFrame:
    """The feature table with the gaps of its median-filled columns predicted from each stay's other features."""
    fills = _published(spark, location, "features").meta["fills"]
    clean = C.apply_fills(spark.read.parquet(fills["_clean_path"]), {"gender": fills["gender"]})
    starts = {c: fills[c] for c in P.MEDIAN_FILLED if fills[c] is not None}
    return impute_in_rounds(clean, [c for c in clean.columns if c in P.NUMERIC_FEATURES], starts)


def feature_table_csv(spark: SparkSession, location: str) -> DataFrame:
    """The feature table handed on as CSV: written anew by every run, and read back from there."""
    root = lasting_output(spark, location, "features-csv")
    folder = f"csv-{uuid.uuid4().hex}"
    write_features_csv(feature_table(spark, location), f"{root}/{folder}")
    write_manifest(spark, root, {"folder": folder})
    return read_features_csv(spark, f"{root}/{folder}", FEATURE_SCHEMA)


def mortality_label(spark: SparkSession, location: str) -> DataFrame:
    """Binary hospital-mortality label for every stay."""
    return FE.mortality_label(read_table(spark, location, "patient"))


def stay_outcome_vitals(spark: SparkSession, location: str) -> DataFrame:
    """Per stay: label, stored demographics and the worst vitals, with no gap filling."""
    patient = read_table(spark, location, "patient")
    vitals = FE.rollup_vitals(read_table(spark, location, "vitalperiodic"), with_count=False)
    spine = patient.select(P.KEY, "age", "gender", "ethnicity",
                           FE.label_column(F.col("hospitaldischargestatus")).alias(P.LABEL))
    return spine.join(vitals, P.KEY, "left").select(
        P.KEY, "age", "gender", "ethnicity", P.LABEL, *P.VITAL_COLUMNS)


def vitals_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Per stay with readings: peak heart rate, lowest systolic, mean diastolic, reading count."""
    return FE.rollup_vitals(read_table(spark, location, "vitalperiodic"))


def lab_pivot(spark: SparkSession, location: str) -> DataFrame:
    """Latest version of each lab result, pivoted to max/min/mean of WBC, creatinine and sodium."""
    return FE.pivot_labs(read_table(spark, location, "lab"))


def medication_summary(spark: SparkSession, location: str) -> DataFrame:
    """Distinct drug names and vasopressor flags per stay."""
    return FE.medication_summary(read_table(spark, location, "medication"))


def apache_first_score(spark: SparkSession, location: str) -> DataFrame:
    """The first severity-score row of every stay, values unchanged."""
    return FE.first_score(read_table(spark, location, "apachepatientresult"))


def clean_age(spark: SparkSession, location: str) -> DataFrame:
    """Stored age text, the parsed age filled with the cohort median, and whether it was filled."""
    patient = read_table(spark, location, "patient")
    parsed = patient.select(P.KEY, F.col("age").alias("age_raw"),
                            C.parse_age(C.blank_to_null("age")).alias("_age"))
    median = exact_medians(parsed, ["_age"])["_age"]
    fill = F.lit(median).cast("double")
    return parsed.select(P.KEY, "age_raw", F.coalesce("_age", fill).alias("age"),
                         (F.col("_age").isNull() & fill.isNotNull()).alias("age_imputed"))


def assemble_raw_features(spark: SparkSession, location: str) -> DataFrame:
    """Every stay with its label, vitals, labs, drugs and first score, before cleaning."""
    return FE.assemble_raw(read_tables(spark, location))


def feature_fill_values(spark: SparkSession, location: str) -> DataFrame:
    """Fill method, value and number of gaps filled for each of the 23 feature columns.

    Reads the cleaned, unfilled rows and the fill values the feature job wrote.
    """
    all_fills = _published(spark, location, "features").meta["fills"]
    clean = spark.read.parquet(all_fills["_clean_path"])
    fills = {k: v for k, v in all_fills.items() if not k.startswith("_")}
    return C.fill_report(clean, fills, P.FEATURES)


def approx_feature_medians(spark: SparkSession, location: str) -> DataFrame:
    """Approximate medians (rank error at most 1/10000 of the count) of the 17 median-filled columns."""
    clean = C.clean_raw(FE.assemble_raw(read_tables(spark, location)))
    approx = approx_medians(clean, P.MEDIAN_FILLED)
    names = spark.createDataFrame([(c,) for c in P.MEDIAN_FILLED], "feature string")
    return names.join(approx, "feature", "left").select(
        "feature", F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"),
        F.col("approx_median").cast("double").alias("approx_median"))


def null_profile(spark: SparkSession, location: str) -> DataFrame:
    """Missing values per column of the assembled, uncleaned table, most missing first."""
    raw = FE.assemble_raw(read_tables(spark, location))
    cols = raw.columns
    counts = raw.agg(F.count(F.lit(1)).alias("_n"),
                     *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"),
                               F.col(f"_m{i}").alias("n_missing")) for i, c in enumerate(cols)])
    long = counts.select(F.col("_n").alias("n_rows"), F.inline(cells))
    w = Window.orderBy(F.desc("n_missing"), "position")
    return long.select(
        "column_name", F.col("n_missing").cast("long"), F.col("n_rows").cast("long"),
        (F.col("n_missing") / F.col("n_rows")).alias("missing_share"),
        F.row_number().over(w).cast("int").alias("rank"))


def class_balance(spark: SparkSession, location: str) -> DataFrame:
    """Stays per mortality label and their share of all stays."""
    labels = FE.mortality_label(read_table(spark, location, "patient"))
    counts = labels.groupBy(P.LABEL).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(P.LABEL, F.col("n").cast("long"), (F.col("n") / total).alias("share"))
