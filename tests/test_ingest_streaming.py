"""Lab-correction merges, orphan quarantine, quality counts and the streaming jobs."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from acuity.operators import features as FE
from acuity.operators import ingest as IG
from acuity.plans import features, materialize
from acuity.plans.ingest import LAB_COLUMNS, latest_lab_view, merge_lab_batch
from acuity.plans.materialize import made_once
from acuity.sources.sinks import VersionedTable, write_text
from acuity.sources.tables import SCHEMAS
from acuity.streaming import pipelines as SP

T0 = dt.datetime(2024, 1, 1)


def _lab(spark):
    # Made-up lab results for the tests: a corrected result, a copy, NULL and NaN values.
    rows = [(1, 10, 5, "WBC", 10.0, "K/uL", T0), (1, 10, 5, "WBC", 11.0, "K/uL", T0 + dt.timedelta(hours=1)),
            (1, 10, 5, "WBC", 11.0, "K/uL", T0 + dt.timedelta(hours=1)), (2, 10, 6, "Sodium", None, None, T0),
            (3, 11, 7, "sodium", float("nan"), None, T0), (1, 10, 5, "WBC", 9.0, "K/uL", T0 - dt.timedelta(hours=3))]
    return spark.createDataFrame(rows, SCHEMAS["lab"])


def _latest(df):
    return {r["labid"]: (r["labresult"], r["n_versions"]) for r in latest_lab_view(df).collect()}


def test_merge_is_order_free_and_idempotent(spark, scratch):
    lab = _lab(spark)
    whole = _latest(IG.merge_latest(None, lab, LAB_COLUMNS))
    assert whole[1] == (11.0, 3) and whole[2][1] == 1
    parts = [lab.where(F.col("recorded_at") > T0), lab.where(F.col("recorded_at") <= T0)]
    root = f"{scratch}/labs"
    merge_lab_batch(spark, root, parts[0], "b0")
    merge_lab_batch(spark, root, parts[1], "b1")
    assert merge_lab_batch(spark, root, parts[1], "b1") is None          # rerun of a batch: no change
    staged = _latest(VersionedTable(spark, root).read())
    assert {k: v[1] for k, v in staged.items()} == {k: v[1] for k, v in whole.items()}
    assert staged[1][0] == 11.0


def test_cut_manifest_loses_no_batch(spark, scratch):
    root, lab = f"{scratch}/labs", _lab(spark)
    merge_lab_batch(spark, root, lab.where("labid = 1"), "b0")
    write_text(spark, f"{root}/_manifest-000000002-cut.json", '{"version": 1, "batches": ["b0", "b')
    table = VersionedTable(spark, root)
    assert table.batches == ["b0"] and table.read().count() == 1
    merge_lab_batch(spark, root, lab.where("labid > 1"), "b1")
    assert table.batches == ["b0", "b1"] and table.read().count() == 3


def test_lasting_output_is_made_again_only_for_changed_inputs(spark, scratch):
    source, made = f"{scratch}/tables", []
    spark.range(3).write.parquet(f"{source}/a.parquet")

    def write(path):
        made.append(path)
        spark.range(1).write.parquet(path)

    first = made_once(spark, source, "thing", write)
    assert made_once(spark, source, "thing", write) == first and made == [first]
    assert made_once(spark, source, "thing", write, settings={"depth": 3}) != first
    spark.range(5).write.parquet(f"{source}/b.parquet")
    assert made_once(spark, source, "thing", write, settings={"depth": 3}) == made[2]


def test_lasting_outputs_are_made_again_for_changed_code(spark, small, scratch, monkeypatch):
    spark.range(3).write.parquet(f"{scratch}/tables/a.parquet")
    made = [made_once(spark, f"{scratch}/tables", "thing", spark.range(1).write.parquet) for _ in range(2)]
    versions = [features._published(spark, small, "features-of-changed-code").version for _ in range(2)]
    monkeypatch.setattr(materialize, "library_state", lambda: "changed")
    made.append(made_once(spark, f"{scratch}/tables", "thing", spark.range(1).write.parquet))
    versions.append(features._published(spark, small, "features-of-changed-code").version)
    assert made[0] == made[1] != made[2] and versions == [0, 0, 1]


def test_orphans_and_quality(spark):
    patient = spark.createDataFrame([(10,), (12,)], "patientunitstayid long")
    lab = _lab(spark)
    counts = {(r["source_table"], r["patientunitstayid"]): r["n_rows"]
              for r in IG.orphan_counts(patient, {"lab": lab}).collect()}
    assert counts == {("lab", 11): 1}
    q = {r["column_name"]: r for r in IG.column_quality(lab, "lab", "labid", 1).collect()}
    assert q["labid"]["n_rows"] == 6 and q["labid"]["n_exact_repeats"] == 1
    assert q["labid"]["n_repeated_ids"] == 3 and q["labresult"]["n_nan"] == 1
    assert q["labresult"]["n_null"] == 1 and q["labmeasurenamesystem"]["n_null"] == 2


def _split_files(spark, df, column, root, pieces, ascending=True):
    """Write a table as several Parquet files in ``column`` order, one per micro-batch."""
    pdf = df.toPandas().sort_values(column, ascending=ascending)
    size = max(1, len(pdf) // pieces + 1)
    os.makedirs(root, exist_ok=True)
    for i in range(pieces):
        part = pdf.iloc[i * size:(i + 1) * size]
        if len(part):
            spark.createDataFrame(part, df.schema).coalesce(1).write.parquet(f"{root}/part{i:03d}")
    return root


@pytest.mark.parametrize("oldest_first", [True, False])
def test_vitals_stream_equals_batch_and_resumes(spark, small, scratch, oldest_first):
    vitals = spark.read.schema(SCHEMAS["vitalperiodic"]).parquet(f"{small}/vitalperiodic.parquet")
    src = _split_files(spark, vitals, "recorded_at", f"{scratch}/src", 3, ascending=oldest_first)
    stream = SP.table_stream(spark, "", "vitalperiodic", files_per_trigger=1, path=f"{src}/*")
    got = SP.run_vitals_rollup(spark, stream, f"{scratch}/out")
    again = SP.run_vitals_rollup(spark, SP.table_stream(spark, "", "vitalperiodic", files_per_trigger=1,
                                                        path=f"{src}/*"), f"{scratch}/out")
    want = FE.rollup_vitals(vitals).toPandas().sort_values("patientunitstayid").reset_index(drop=True)
    for frame in (got, again):
        pdf = frame.toPandas().sort_values("patientunitstayid").reset_index(drop=True)[want.columns]
        pd.testing.assert_frame_equal(pdf, want, check_dtype=False)


def test_a_backlog_of_small_files_is_one_batch(spark, small, scratch):
    from acuity.plans import streams
    from acuity.plans.materialize import lasting_output

    vitals = spark.read.schema(SCHEMAS["vitalperiodic"]).parquet(f"{small}/vitalperiodic.parquet")
    vitals.repartition(6).write.parquet(f"{scratch}/vitalperiodic.parquet")
    got = streams.streaming_vitals_rollup(spark, scratch)
    root = lasting_output(spark, scratch, "stream-vitals")
    assert SP.BucketedTable(spark, f"{root}/current", "patientunitstayid").batches == ["0"]
    assert got.agg({"n_readings": "sum"}).first()[0] == vitals.select("vitalperiodicid").distinct().count()


@pytest.mark.parametrize("query", ["streaming_lab_latest", "streaming_request_scoring", "streaming_stay_risk"])
def test_many_small_files_arrive_together(spark, small, scratch, query):
    from acuity.plans import streams
    from acuity.plans.materialize import lasting_output

    for name, schema in SCHEMAS.items():
        rows = spark.read.schema(schema).parquet(f"{small}/{name}.parquet")
        rows.repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    assert getattr(streams, query)(spark, scratch).count() > 0
    logs = glob.glob(f"{lasting_output(spark, scratch, '')}/**/offsets", recursive=True)
    assert logs and all(sum(f.isdigit() for f in os.listdir(log)) == 1 for log in logs)


def test_lab_stream_in_any_order(spark, small, scratch):
    lab = spark.read.schema(SCHEMAS["lab"]).parquet(f"{small}/lab.parquet")
    src = _split_files(spark, lab, "labid", f"{scratch}/src", 3)
    stream = SP.table_stream(spark, "", "lab", files_per_trigger=1, path=f"{src}/*")
    got = SP.run_lab_latest(spark, stream, f"{scratch}/out").toPandas()
    want = latest_lab_view(IG.merge_latest(None, lab, LAB_COLUMNS)).toPandas()
    got = got.sort_values("labid").reset_index(drop=True)[want.columns]
    want = want.sort_values("labid").reset_index(drop=True)
    pd.testing.assert_frame_equal(got, want, check_dtype=False)


def test_incremental_refresh_equals_full_job(spark, small, scratch):
    from acuity.plans.features import feature_frame
    from acuity.plans.incremental import FeatureState, split_batches
    from acuity.sources.tables import CLINICAL_TABLES, read_tables

    tables = read_tables(spark, small, CLINICAL_TABLES)
    state = FeatureState(spark, f"{scratch}/state")
    batches = list(split_batches(tables, 3))
    for batch_id, batch in batches:
        assert state.merge_batch(batch_id, batch)
    assert not state.merge_batch(*batches[1])                 # a replayed batch changes nothing
    got = state.features().toPandas().sort_values("patientunitstayid").reset_index(drop=True)
    want, _ = feature_frame(tables)
    want = want.toPandas().sort_values("patientunitstayid").reset_index(drop=True)
    pd.testing.assert_frame_equal(got[want.columns], want, check_dtype=False, rtol=1e-9)
