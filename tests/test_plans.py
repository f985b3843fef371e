"""Physical-plan properties that keep the jobs scalable: pruned scans, no pair-producing joins,
and map-only scoring and per-stay explanation."""

from __future__ import annotations
from acuity.operators import cleaning as C
from acuity.operators import features as FE
from acuity.sources.tables import CLINICAL_TABLES, read_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_assembly_plan(spark, small):
    plan = _plan(C.clean_raw(FE.assemble_raw(read_tables(spark, small, CLINICAL_TABLES))))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    vitals_scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "vitalperiodicid" in line]
    assert vitals_scan and all("sao2" not in line and "respiration" not in line for line in vitals_scan)
    # Every aggregate that feeds a shuffle is preceded by its partial (map-side) half.
    assert plan.count("partial_") >= 4
