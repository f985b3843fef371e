"""Analysts' questions in SQL over the source tables, with values as named parameters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acuity.sources.tables import CLINICAL_TABLES, query_tables, read_tables

# How did stays end that were given a certain drug?  All texts are searched in one pass over the orders.
DRUG_OUTCOMES = """
WITH asked AS (SELECT DISTINCT explode(:search_texts) AS search_text),
orders AS (
  SELECT patientunitstayid, drugorderoffset, explode(filter(:search_texts, t -> contains(
           translate(drugname, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           translate(t, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')))) AS search_text
  FROM medication
),
given AS (
  SELECT search_text, patientunitstayid, min(drugorderoffset) AS first_offset
  FROM orders GROUP BY search_text, patientunitstayid
),
outcomes AS (
  SELECT search_text, first_offset, hospitaldischargestatus <=> 'Expired' AS died
  FROM given JOIN patient USING (patientunitstayid)
)
SELECT search_text, count(first_offset) AS n_stays, count_if(died) AS n_positive,
       median(first_offset) AS median_first_offset
FROM asked LEFT JOIN outcomes USING (search_text)
GROUP BY search_text
"""

SEARCH_TEXTS = ("vasopressin", "norepinephrine", "dopamine", "0.9%", "_", "' OR '1'='1")


def ask(spark: SparkSession, location: str, sql: str, values: dict[str, object] | None = None,
        tables: Sequence[str] = CLINICAL_TABLES) -> DataFrame:
    """The answer to any SQL text over the source tables; ``values`` fill its ``:name`` parameters."""
    return query_tables(spark, read_tables(spark, location, tables), sql, values)


def sql_drug_outcomes(spark: SparkSession, location: str, search_texts: Sequence[str] = SEARCH_TEXTS) -> DataFrame:
    """Stays, deaths and median time of the first order per searched drug text, ASCII case ignored."""
    texts = F.array(*[F.lit(t) for t in search_texts])
    return ask(spark, location, DRUG_OUTCOMES, {"search_texts": texts}, ("patient", "medication"))
