"""Invariants on the odd tables: NULLs, repeated rows and keys, and a forest with broken nodes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from acuity.functions import presets as P
from acuity.plans import features


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_feature_rows_match_patient_rows(spark, odd):
    feats = features.build_mortality_features(spark, odd)
    patients = spark.read.parquet(os.path.join(odd, "patient.parquet"))
    assert feats.count() == patients.count()
    filled = [c for c in P.MEDIAN_FILLED + P.DRUG_COLUMNS + ("gender", "ethnicity")]
    nulls = feats.select(*[F.count_if(F.col(c).isNull()).alias(c) for c in filled]).collect()[0]
    assert all(v == 0 for v in nulls.asDict().values())
