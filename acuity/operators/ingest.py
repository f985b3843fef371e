"""Ingest hygiene: re-delivered rows, corrected versions, orphan events, arrival quality.

Every check here is an aggregate keyed by an id or a stay (partial
aggregation first, so a hot key never lands whole in one task), and orphan
detection anti-joins *aggregated* stays against the patient keys, which
shrinks the join input by the events-per-stay factor before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acuity.functions import presets as P


def lab_versions(lab: DataFrame, id_col: str = "labid", version: str = "recorded_at") -> DataFrame:
    """One row per ``(id, version)``: identical re-deliveries collapse map-side."""
    cols = [c for c in lab.columns if c not in (id_col, version)]
    return lab.groupBy(id_col, version).agg(F.first(F.struct(*cols)).alias("_r")) \
        .select(id_col, version, *[F.col(f"_r.{c}").alias(c) for c in cols])


def merge_latest(current: DataFrame | None, batch: DataFrame, columns: Sequence[str],
                 id_col: str = "labid", version: str = "recorded_at") -> DataFrame:
    """Merge a batch of versioned rows into the stored latest-version table.

    The stored table keeps, per id, the latest row and the set of versions
    seen (``versions``), so merging batches in any order or any number of
    times gives the same table, and an older version never replaces a newer one.
    """
    incoming = lab_versions(batch.select(*columns), id_col, version) \
        .withColumn("versions", F.array(F.col(version)))
    merged = incoming if current is None else current.select(*incoming.columns).unionByName(incoming)
    return merge_versions(merged, columns, id_col, version)


def merge_versions(merged: DataFrame, columns: Sequence[str], id_col: str = "labid",
                   version: str = "recorded_at") -> DataFrame:
    """The latest row and all versions per id, from rows that each know some versions."""
    others = [c for c in columns if c != id_col]
    out = merged.groupBy(id_col).agg(
        F.max_by(F.struct(*others), version).alias("_r"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("versions")))).alias("versions"))
    return out.select(id_col, *[F.col(f"_r.{c}").alias(c) for c in others], "versions")


def orphan_counts(patient: DataFrame, events: dict[str, DataFrame], key: str = P.KEY) -> DataFrame:
    """``(source_table, key, n_rows)`` for stays named by an event table but absent from patient."""
    known = patient.select(key).distinct()
    parts = []
    for name, df in events.items():
        per_stay = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
        parts.append(per_stay.join(known, key, "left_anti")
                     .select(F.lit(name).alias("source_table"), key, F.col("n_rows").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_rows(patient: DataFrame, events: DataFrame, key: str = P.KEY) -> DataFrame:
    """The event rows themselves whose stay is not in patient (for quarantine)."""
    return events.join(patient.select(key).distinct(), key, "left_anti")


def column_quality(df: DataFrame, table: str, id_col: str, orphans: int) -> DataFrame:
    """One row per column: table-level counts plus NULL, NaN and blank counts of the column.

    One grouping by all columns collapses identical rows (NaN equals NaN and
    NULL equals NULL as grouping keys); every count is then a weighted sum over
    the distinct rows, so the table is scanned and shuffled once.
    """
    schema = df.schema
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    w = F.col("_c")
    stats = [F.sum(w).alias("_rows"), F.count(F.lit(1)).alias("_drows"),
             F.count_distinct(F.col(id_col)).alias("_dids"),
             F.max(F.when(F.col(id_col).isNull(), F.lit(1)).otherwise(F.lit(0))).alias("_null_id")]
    for i, f in enumerate(schema.fields):
        c = F.col(f.name)
        stats.append(F.sum(F.when(c.isNull(), w).otherwise(F.lit(0))).alias(f"_null{i}"))
        stats.append((F.sum(F.when(F.isnan(c), w).otherwise(F.lit(0)))
                      if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.lit(0)).alias(f"_nan{i}"))
        stats.append((F.sum(F.when(c == F.lit(""), w).otherwise(F.lit(0)))
                      if isinstance(f.dataType, T.StringType) else F.lit(0)).alias(f"_blank{i}"))
    one = distinct_rows.agg(*stats)
    cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"_null{i}").alias("n_null"),
                               F.col(f"_nan{i}").alias("n_nan"), F.col(f"_blank{i}").alias("n_blank"))
                      for i, f in enumerate(schema.fields)])
    n_ids = F.col("_dids") + F.col("_null_id")
    return one.select(
        F.lit(table).alias("table_name"), F.col("_rows").cast("long").alias("n_rows"),
        (F.col("_rows") - F.col("_drows")).cast("long").alias("n_exact_repeats"),
        (F.col("_rows") - n_ids).cast("long").alias("n_repeated_ids"),
        F.lit(orphans).cast("long").alias("n_orphans"), F.inline(cells)
    ).select("table_name", "column_name", "n_rows", "n_exact_repeats", "n_repeated_ids", "n_orphans",
             F.col("n_null").cast("long"), F.col("n_nan").cast("long"), F.col("n_blank").cast("long"))
