"""Event rollups: vitals, labs, drugs and severity scores reduced to one row per stay.

Each block aggregates its event table by the stay key *before* any join, so
the joins that assemble the feature row are one-row-per-key on both sides.
Every aggregate is decomposable (max, min, sum, count, min_by/max_by), so
Spark runs it as a partial aggregate on the map side and a stay holding a
large share of all readings (a shared monitor feed) never lands whole in one
task.  De-duplication shuffles on the event id, which is not skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acuity.functions import presets as P

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def not_nan(c) -> Column:
    """NaN becomes NULL, so every aggregate treats it as missing."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def label_column(status: Column, positive: str = P.POSITIVE_STATUS) -> Column:
    """1 when the discharge status equals the positive text exactly, else 0 (NULL too)."""
    return F.when(status == F.lit(positive), F.lit(1)).otherwise(F.lit(0)).cast("int")


def mortality_label(patient: DataFrame, key: str = P.KEY,
                    status: str = "hospitaldischargestatus") -> DataFrame:
    return patient.select(key, label_column(F.col(status)).alias(P.LABEL))


def dedupe_by_id(df: DataFrame, id_col: str) -> DataFrame:
    """One row per id; rows sharing an id are re-deliveries of the same record."""
    return df.dropDuplicates([id_col])


def rollup_vitals(vitals: DataFrame, key: str = P.KEY, id_col: str = "vitalperiodicid",
                  specs: Sequence[tuple[str, str, str]] = P.VITAL_ROLLUPS,
                  with_count: bool = True) -> DataFrame:
    """Per stay with readings: each (output, aggregate, source) spec over non-missing values."""
    readings = dedupe_by_id(vitals.select(id_col, key, *{s for _, _, s in specs}), id_col)
    aggs = [getattr(F, agg)(not_nan(src)).alias(out) for out, agg, src in specs]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n_readings"))
    return readings.groupBy(key).agg(*aggs)


def latest_versions(df: DataFrame, id_col: str = "labid", version: str = "recorded_at",
                    columns: Sequence[str] | None = None,
                    with_count: bool = True) -> DataFrame:
    """Latest version of every record id (greatest ``version``), optionally with its version count.

    Versions with equal id and version are identical copies, so which copy wins
    a tie does not matter.
    """
    cols = list(columns) if columns is not None else [c for c in df.columns if c != id_col]
    if version not in cols:
        cols.append(version)
    aggs = [F.max_by(F.struct(*cols), version).alias("_latest")]
    if with_count:
        aggs.append(F.count_distinct(version).cast("int").alias("n_versions"))
    out = df.groupBy(id_col).agg(*aggs)
    return out.select(id_col, *[F.col(f"_latest.{c}").alias(c) for c in cols],
                      *(["n_versions"] if with_count else []))


def pivot_labs(lab: DataFrame, key: str = P.KEY, id_col: str = "labid",
               names: Sequence[tuple[str, str]] = P.LAB_PIVOT,
               stats: Sequence[str] = P.LAB_STATS) -> DataFrame:
    """Long lab results to one wide row per stay, from the latest version of each result.

    A row counts for a lab only when its name equals the lab's text exactly;
    stays with none of the named labs keep a row of NULLs.
    """
    latest = latest_versions(lab, id_col, "recorded_at", [key, "labname", "labresult"],
                             with_count=False)
    value = not_nan("labresult")
    aggs = [getattr(F, stat)(F.when(F.col("labname") == F.lit(name), value)).alias(f"{stat}_{stem}")
            for name, stem in names for stat in stats]
    return latest.groupBy(key).agg(*aggs)


def ascii_lower(c: Column) -> Column:
    """Lower-case ASCII letters only; every other character is kept as it is."""
    return F.translate(c, ASCII_UPPER, ASCII_LOWER)


def medication_summary(med: DataFrame, key: str = P.KEY, name: str = "drugname",
                       flags: Sequence[tuple[str, str]] = P.DRUG_FLAGS) -> DataFrame:
    """Distinct drug names per stay (exact text) and one 0/1 flag per searched word.

    Repeated order rows change neither the distinct count nor a flag, so no
    de-duplication shuffle is needed.
    """
    folded = ascii_lower(F.col(name))
    aggs = [F.count_distinct(name).cast("long").alias("num_unique_meds")]
    aggs += [F.max(F.when(folded.contains(F.lit(word.lower())), F.lit(1)).otherwise(F.lit(0)))
             .cast("int").alias(out) for out, word in flags]
    return med.select(key, name).groupBy(key).agg(*aggs)


def first_score(apache: DataFrame, key: str = P.KEY, order_col: str = "apachepatientresultsid",
                columns: Sequence[str] | None = None) -> DataFrame:
    """The whole score row with the smallest order id per stay."""
    cols = list(columns) if columns is not None else [c for c in apache.columns if c != key]
    if order_col not in cols:
        cols.insert(0, order_col)
    out = apache.groupBy(key).agg(F.min_by(F.struct(*cols), order_col).alias("_first"))
    return out.select(key, *[F.col(f"_first.{c}").alias(c) for c in cols])


def assemble_raw(tables: dict[str, DataFrame], key: str = P.KEY, with_labs: bool = True) -> DataFrame:
    """Label, vitals, labs, drugs and first score left-joined onto every stay, uncleaned.

    One row per patient row: every block is one row per key before it is joined.
    """
    patient = tables["patient"]
    spine = patient.select(key, "age", "gender", "ethnicity",
                           label_column(F.col("hospitaldischargestatus")).alias(P.LABEL))
    vitals = rollup_vitals(tables["vitalperiodic"], key, with_count=False)
    meds = medication_summary(tables["medication"], key)
    scores = first_score(tables["apachepatientresult"], key, columns=list(P.SCORE_COLUMNS)) \
        .select(key, *[_score_value(c) for c in P.SCORE_COLUMNS])
    out = spine.join(vitals, key, "left")
    if with_labs:
        out = out.join(pivot_labs(tables["lab"], key), key, "left")
    out = out.join(meds, key, "left").join(scores, key, "left")
    order = [key, "age", "gender", "ethnicity", P.LABEL, *P.VITAL_COLUMNS,
             *(P.LAB_COLUMNS if with_labs else ()), *P.DRUG_COLUMNS, *P.SCORE_COLUMNS]
    return out.select(*order)


def _score_value(c: str) -> Column:
    if c in ("acutephysiologyscore", "apachescore"):
        return F.col(c)
    return not_nan(c).alias(c)
