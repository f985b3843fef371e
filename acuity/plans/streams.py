"""Streaming queries over a table location, run until the available input is consumed.

Each query keeps its checkpoint and output in the shared work folder, where
later applications find them: running it again resumes from the checkpoint and
adds only what has arrived since.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from acuity.functions import presets as P
from acuity.operators.cleaning import apply_fills, clean_raw
from acuity.operators.trees import both_models
from acuity.plans.cohort import given_models
from acuity.plans.features import feature_fills
from acuity.plans.incremental import BUCKETS, StayState
from acuity.plans.materialize import lasting_output
from acuity.plans.requests import OUTPUT_COLUMNS, checked_requests, score_checked
from acuity.sources.sinks import BucketedTable, input_files
from acuity.sources.tables import read_tables
from acuity.streaming import pipelines as SP

SCORED = ("request_id long, model_choice string, is_valid boolean, messages array<string>, probability double, "
          "risk_percent double, tier string, low_percent double, high_percent double")


def streaming_vitals_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Per-stay vitals maintained from the monitor-reading stream."""
    source = SP.table_stream(spark, location, "vitalperiodic")
    return SP.run_vitals_rollup(spark, source, lasting_output(spark, location, "stream-vitals"))


def streaming_lab_latest(spark: SparkSession, location: str) -> DataFrame:
    """Latest version of each lab result maintained from the lab stream."""
    source = SP.table_stream(spark, location, "lab")
    return SP.run_lab_latest(spark, source, lasting_output(spark, location, "stream-labs"))


def streaming_request_scoring(spark: SparkSession, location: str) -> DataFrame:
    """Requests scored as they arrive; invalid ones go to a quarantine sink."""
    forest, logistic = given_models(spark, location)
    fills = feature_fills(spark, location)

    def score_batch(batch: DataFrame) -> DataFrame:
        checked = checked_requests(spark, location, requests=batch)
        return score_checked(checked, fills, forest, logistic).select(*OUTPUT_COLUMNS)

    source = SP.table_stream(spark, location, "risk_requests")
    out = SP.run_request_scoring(spark, source, lasting_output(spark, location, "stream-requests"),
                                 score_batch, T.StructType.fromDDL(SCORED))
    return out.select(*OUTPUT_COLUMNS)


RISKS = T.StructType([T.StructField(name, kind()) for name, kind in (
    (P.KEY, T.LongType), ("model", T.StringType), ("probability", T.DoubleType), ("risk_percent", T.DoubleType),
    ("tier", T.StringType), ("low_percent", T.DoubleType), ("high_percent", T.DoubleType))])


def run_stay_risk(state: StayState, static: dict[str, DataFrame], streams: dict[str, DataFrame],
                  score: Callable[[DataFrame], DataFrame], risks: BucketedTable) -> DataFrame:
    """Rows of ``RISKS`` for every stay, kept current in ``risks`` while events arrive on several streams.

    Events may be late, repeated or corrected.  ``score`` turns raw feature rows
    into risks; a new ``risks`` table starts with all stays known to ``state``,
    so a changed model needs no event twice.
    """
    def rescore(stays: DataFrame, batch: str) -> None:
        scored = score(state.raw(stays)).select(*RISKS.names)
        risks.merge(stays, lambda current: scored if current is None else current.select(*RISKS.names).join(
            stays, P.KEY, "left_anti").unionByName(scored), batch)

    if "static" not in state.absorbed():
        state.absorb("static", static)
        state.finish("static")
    if "start" not in risks.batches:
        rescore(static["patient"].select(P.KEY), "start")
    for name, stream in streams.items():
        def on_batch(events: DataFrame, number: int, name: str = name) -> None:
            batch = f"{name}-{number}"
            if batch not in state.absorbed():
                rescore(state.absorb(batch, {name: events}), batch)
                state.finish(batch)

        SP.run_available(stream, f"{state.root}/{name}-checkpoint", on_batch)
    found = risks.read(schema=RISKS)
    return state.spark.createDataFrame([], RISKS) if found is None else found


def streaming_stay_risk(spark: SparkSession, location: str) -> DataFrame:
    """Every stay's risk under both models, kept current while readings, lab results and drug orders stream in."""
    def digest(content: object) -> str:
        return hashlib.sha256(json.dumps(content, sort_keys=True).encode()).hexdigest()[:16]

    def files_of(*tables: str) -> list:
        return [f for f in input_files(spark, location) if f[0].split(".")[0] in tables]

    forest, logistic = given_models(spark, location)
    fills = feature_fills(spark, location)
    static = ("patient", "apachepatientresult")
    root = lasting_output(spark, location, f"stream-stay-risk/{digest(files_of(*static))}")
    models = digest([fills, files_of("forest_nodes", "logit_coefficients")])
    return run_stay_risk(
        StayState(spark, root), read_tables(spark, location, static),
        {name: SP.table_stream(spark, location, name)
         for name in ("vitalperiodic", "lab", "medication")},
        lambda raw: both_models(apply_fills(clean_raw(raw), fills), forest, logistic),
        BucketedTable(spark, f"{root}/risks-{models}", P.KEY, BUCKETS))
