"""The corpus pipeline: from raw documents to a cleaned, deduplicated and mixed training corpus.

Every stage takes (spark, documents, table location) and returns documents with
the columns it was given.  Stages are joined by Parquet tables, so a lost
executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from acuity.llm.common import read_corpus
from acuity.llm.decontamination import drop_contaminated
from acuity.llm.line_dedup import drop_frequent_lines
from acuity.llm.mixing import take_mix
from acuity.llm.quality import keep_good_documents
from acuity.llm.simhash import keep_one_per_group
from acuity.plans.materialize import materialize


def filter_quality(spark: SparkSession, documents: DataFrame, location: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return keep_good_documents(documents)


def cut_frequent_lines(spark: SparkSession, documents: DataFrame, location: str) -> DataFrame:
    """Documents without the lines that recur across documents."""
    return drop_frequent_lines(documents)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, location: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return keep_one_per_group(documents)


def decontaminate(spark: SparkSession, documents: DataFrame, location: str) -> DataFrame:
    """Documents that hold no benchmark passages to speak of."""
    return drop_contaminated(documents, read_corpus(spark, location, "benchmark"))


def mix(spark: SparkSession, documents: DataFrame, location: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return take_mix(documents)


STAGES = [
    ("quality_rules", filter_quality),
    ("frequent_lines", cut_frequent_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All stages over the documents of a table location; the training corpus."""
    documents = read_corpus(spark, location)
    for name, stage in STAGES:
        documents = materialize(stage(spark, documents, location), name)
    return documents
