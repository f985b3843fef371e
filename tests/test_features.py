"""The feature job on hand-built tables with odd rows, against a brute-force pandas version."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from acuity.functions import presets as P
from acuity.operators import cleaning as C
from acuity.operators import features as FE
from acuity.plans.features import feature_frame
from acuity.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 1, 1)
NAN = float("nan")


def _frames(spark):
    # Invented clinical rows for the test: gaps, copies, orphans and case variants on purpose.
    patient = [
        (1, "p1", 1, "ICU", "> 89", "Male", "Caucasian", "Expired", T0, 10, 80.0),
        (2, "p2", 1, "ICU", "", "Female", "Caucasian ", "Alive", T0, 10, None),
        (3, "p3", 2, "ICU", "abc", None, None, None, T0, 10, 0.0),
        (4, "p3", 2, "ICU", "NaN", "", "", "", T0, 10, 999.9),
        (5, "p4", 3, "ICU", " 45 ", "Female", "Hispanic", "expired", T0, 10, 70.0),
        (6, "p5", 3, "ICU", "30", "Male", "Other/Unknown", "Expired ", T0, 10, 70.0),
    ]
    vitals = [
        (10, 1, 5, T0, 80.0, 120.0, 60.0, 95.0, 12.0),
        (10, 1, 5, T0, 80.0, 120.0, 60.0, 95.0, 12.0),      # re-delivered copy
        (11, 1, 10, T0, NAN, None, 70.0, None, None),
        (12, 1, 15, T0, 300.0, 90.0, None, None, None),
        (13, 2, 5, T0, 0.0, None, None, None, None),
        (14, 99, 5, T0, 100.0, 100.0, 100.0, None, None),  # orphan stay
        (15, 5, 5, T0, None, None, 80.0, None, None),
    ]
    lab = [
        (20, 1, 5, "WBC", 10.0, "K/uL", T0),
        (20, 1, 5, "WBC", 12.0, "K/uL", T0 + dt.timedelta(hours=5)),   # corrected later
        (21, 1, 6, "sodium", 140.0, None, T0),                          # wrong case: no match
        (22, 1, 7, "Sodium", 1400.0, None, T0),
        (23, 1, 8, "Creatinine ", 1.0, None, T0),                       # trailing space: no match
        (24, 2, 5, "Creatinine", NAN, None, T0),
        (25, 2, 6, "Creatinine", 2.0, None, T0),
        (25, 2, 6, "Creatinine", 2.0, None, T0),                        # exact copy
        (26, 3, 5, "BUN", 10.0, None, T0),
        (27, 98, 5, "WBC", 5.0, None, T0),
    ]
    med = [
        (30, 1, 1, 1, "VASOPRESSIN 20 UNITS", None, None, "No"),
        (31, 1, 1, 1, "vasopressin 20 units", None, None, "Yes"),
        (32, 1, 1, 1, "", None, None, "No"),
        (33, 1, 1, 1, None, None, None, "No"),
        (34, 2, 1, 1, "DOBUTamine", None, None, "No"),
        (35, 2, 1, 1, "DOPamine 400 mg", None, None, "No"),
        (36, 3, 1, 1, None, None, None, "No"),
        (37, 5, 1, 1, "Norepinephrine µg–", None, None, "No"),
    ]
    apache = [
        (41, 1, "IV", 50, 70, 0.2, 0.3),
        (40, 1, "IVa", 40, 60, -1.0, -1.0),     # smaller id wins
        (42, 2, "IV", None, None, None, NAN),
        (43, 5, "IV", 30, 40, 0.1, 0.15),
    ]
    return {
        "patient": spark.createDataFrame(patient, SCHEMAS["patient"]),
        "vitalperiodic": spark.createDataFrame(vitals, SCHEMAS["vitalperiodic"]),
        "lab": spark.createDataFrame(lab, SCHEMAS["lab"]),
        "medication": spark.createDataFrame(med, SCHEMAS["medication"]),
        "apachepatientresult": spark.createDataFrame(apache, SCHEMAS["apachepatientresult"]),
    }


def _brute(tables: dict[str, pd.DataFrame]) -> pd.DataFrame:
    """Straightforward pandas version of the feature rules, row by row."""
    def clean(x):
        return None if x is None or (isinstance(x, float) and math.isnan(x)) else x

    rows = []
    v = tables["vitalperiodic"].drop_duplicates("vitalperiodicid")
    lab = tables["lab"].sort_values("recorded_at").groupby("labid").tail(1)
    for p in tables["patient"].itertuples():
        k = p.patientunitstayid
        r = {"patientunitstayid": k, "gender": p.gender, "ethnicity": p.ethnicity,
             "target_mortality": int(p.hospitaldischargestatus == "Expired")}
        age = p.age
        if age == "> 89":
            r["age"] = 90.0
        else:
            try:
                a = float(age.strip()) if age not in (None, "") else None
                r["age"] = None if a is None or math.isnan(a) else a
            except ValueError:
                r["age"] = None
        vs = v[v.patientunitstayid == k]
        hr = [clean(x) for x in vs.heartrate if clean(x) is not None]
        sy = [clean(x) for x in vs.systemicsystolic if clean(x) is not None]
        di = [clean(x) for x in vs.systemicdiastolic if clean(x) is not None]
        r["max_heart_rate"] = max(hr) if hr else None
        r["min_systolic_bp"] = min(sy) if sy else None
        r["avg_diastolic_bp"] = sum(di) / len(di) if di else None
        ls = lab[lab.patientunitstayid == k]
        for name, stem in P.LAB_PIVOT:
            xs = [clean(x) for x in ls[ls.labname == name].labresult if clean(x) is not None]
            r[f"max_{stem}"] = max(xs) if xs else None
            r[f"min_{stem}"] = min(xs) if xs else None
            r[f"avg_{stem}"] = sum(xs) / len(xs) if xs else None
        ms = tables["medication"][tables["medication"].patientunitstayid == k]
        names = [x for x in ms.drugname if x is not None]
        if len(ms):
            r["num_unique_meds"] = len(set(names))
            for col, word in P.DRUG_FLAGS:
                r[col] = int(any(word in x.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                                                    "abcdefghijklmnopqrstuvwxyz"))
                                 for x in names))
        else:
            r.update({c: None for c in P.DRUG_COLUMNS})
        ap = tables["apachepatientresult"]
        ap = ap[ap.patientunitstayid == k].sort_values("apachepatientresultsid")
        for c in P.SCORE_COLUMNS:
            r[c] = clean(float(ap.iloc[0][c])) if len(ap) and clean(ap.iloc[0][c]) is not None else None
        rows.append(r)
    out = pd.DataFrame(rows)
    for c in ("gender", "ethnicity"):
        out[c] = out[c].map(lambda x: None if x == "" else x)
    for c in P.MEDIAN_FILLED:
        vals = [x for x in out[c] if x is not None and not (isinstance(x, float) and math.isnan(x))]
        med = float(np.median(vals)) if vals else None
        out[c] = [med if (x is None or (isinstance(x, float) and math.isnan(x))) else x for x in out[c]]
    for c in P.DRUG_COLUMNS:
        out[c] = out[c].map(lambda x: 0 if x is None or (isinstance(x, float) and math.isnan(x)) else x)
    counts = out.gender.dropna().value_counts()
    mode = sorted(counts[counts == counts.max()].index)[0]
    out["gender"] = out.gender.map(lambda x: mode if x is None else x)
    out["ethnicity"] = out.ethnicity.map(lambda x: "Unknown" if x is None else x)
    return out


def test_feature_job_matches_brute_force(spark):
    frames = _frames(spark)
    got, fills = feature_frame(frames)
    got = got.toPandas().sort_values("patientunitstayid").reset_index(drop=True)
    want = _brute({k: v.toPandas() for k, v in frames.items()})
    want = want.sort_values("patientunitstayid").reset_index(drop=True)[got.columns]
    pd.testing.assert_frame_equal(got, want, check_dtype=False)
    assert len(got) == 6 and fills["gender"] in ("Female", "Male")


def test_rules_on_odd_rows(spark):
    frames = _frames(spark)
    got, _ = feature_frame(frames)
    rows = {r["patientunitstayid"]: r for r in got.collect()}
    assert rows[1]["age"] == 90.0 and rows[5]["age"] == 45.0
    assert rows[1]["max_heart_rate"] == 300.0          # implausible values are kept
    assert rows[1]["max_wbc"] == 12.0                  # the corrected version counts
    assert rows[1]["max_sodium"] == 1400.0             # 'sodium' (lower case) does not match
    assert rows[1]["num_unique_meds"] == 3             # case variants and '' are names
    assert rows[2]["dopamine"] == 1 and rows[2]["vasopressin"] == 0
    assert rows[5]["norepinephrine"] == 1
    assert rows[1]["predictedicumortality"] == -1.0    # first score row, sentinel kept
    assert rows[2]["ethnicity"] == "Caucasian "        # spaces are kept
    assert rows[4]["ethnicity"] == "Unknown"
    assert rows[6]["target_mortality"] == 0            # 'Expired ' is not 'Expired'


def test_assembled_rows_keep_gaps(spark):
    raw = FE.assemble_raw(_frames(spark))
    rows = {r["patientunitstayid"]: r for r in raw.collect()}
    assert raw.count() == 6
    assert rows[4]["max_heart_rate"] is None and rows[4]["num_unique_meds"] is None
    assert rows[3]["max_wbc"] is None and rows[3]["num_unique_meds"] == 0


def test_missing_table_fails_clearly(spark, scratch):
    from acuity.sources.tables import MissingSourceTable, read_table

    with pytest.raises(MissingSourceTable):
        read_table(spark, scratch, "patient")


def test_schema_mismatch_fails(spark, scratch):
    from acuity.sources.tables import SchemaMismatch, read_table

    spark.createDataFrame([(1, "x")], "patientunitstayid string, uniquepid string") \
        .write.parquet(f"{scratch}/patient.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "patient")


def test_age_parsing(spark):
    df = spark.createDataFrame([("> 89",), ("",), ("abc",), ("NaN",), (" 45 ",), ("1d",), ("7.5",),
                                (None,), ("1e2",)], "age string")
    got = [r[0] for r in df.select(C.parse_age(C.blank_to_null("age"))).collect()]
    assert got == [90.0, None, None, None, 45.0, None, 7.5, None, 100.0]


def test_sqlite_source_feeds_the_same_features(spark, small, scratch):
    import sqlite3

    from acuity.sources.sqlite import read_sqlite_tables
    from acuity.sources.tables import CLINICAL_TABLES, read_tables

    db = f"{scratch}/icu.db"
    with sqlite3.connect(db) as con:
        for name in CLINICAL_TABLES:
            pdf = pd.read_parquet(f"{small}/{name}.parquet")
            for c in pdf.columns:
                if str(pdf[c].dtype).startswith("datetime64"):
                    pdf[c] = pdf[c].dt.tz_localize(None).astype(str)
            pdf.to_sql(name, con, index=False)
    from_db = read_sqlite_tables(spark, db, CLINICAL_TABLES, partitions=3)
    assert from_db["vitalperiodic"].rdd.getNumPartitions() == 3
    got, _ = feature_frame(from_db)
    want, _ = feature_frame(read_tables(spark, small, CLINICAL_TABLES))
    g = got.toPandas().sort_values("patientunitstayid").reset_index(drop=True)
    w = want.toPandas().sort_values("patientunitstayid").reset_index(drop=True)
    pd.testing.assert_frame_equal(g, w, check_dtype=False)


def test_sql_over_tables_and_csv_round_trip(spark, small, scratch):
    from acuity.plans.features import FEATURE_SCHEMA
    from acuity.sources.sinks import read_features_csv, write_features_csv
    from acuity.sources.tables import CLINICAL_TABLES, query_tables, read_tables

    tables = read_tables(spark, small, CLINICAL_TABLES)
    expired = query_tables(spark, tables, "SELECT count(*) AS n FROM patient "
                                          "WHERE hospitaldischargestatus = 'Expired'").collect()[0]["n"]
    features, _ = feature_frame(tables)
    assert features.where("target_mortality = 1").count() == expired
    write_features_csv(features, f"{scratch}/features.csv")
    back = read_features_csv(spark, f"{scratch}/features.csv", FEATURE_SCHEMA)
    g = back.toPandas().sort_values("patientunitstayid").reset_index(drop=True)
    w = features.toPandas().sort_values("patientunitstayid").reset_index(drop=True)
    pd.testing.assert_frame_equal(g, w, check_dtype=False)
    with pytest.raises(Exception):
        write_features_csv(features, f"{scratch}/features.csv")      # never overwrites a given path
