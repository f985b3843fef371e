"""Ingest jobs: de-duplicated readings, merged lab corrections, orphan quarantine, quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acuity.functions import presets as P
from acuity.operators import features as FE
from acuity.operators import ingest as IG
from acuity.plans.materialize import cached_output, input_state, lasting_output
from acuity.sources.sinks import VersionedTable, write_table
from acuity.sources.tables import EVENT_TABLES, ID_COLUMNS, SCHEMAS, read_table, read_tables

LAB_COLUMNS = [f.name for f in SCHEMAS["lab"].fields]


def dedupe_vital_readings(spark: SparkSession, location: str) -> DataFrame:
    """One row per monitor reading id, written as a table."""
    out = cached_output(spark, location, "vitalperiodic-deduplicated")
    write_table(FE.dedupe_by_id(read_table(spark, location, "vitalperiodic"), "vitalperiodicid"), out)
    return spark.read.parquet(out)


def merge_lab_batch(spark: SparkSession, table_root: str, batch: DataFrame, batch_id: str) -> int | None:
    """Merge one batch of lab rows into the versioned latest-result table at ``table_root``.

    A batch id already absorbed is skipped, so rerunning a batch changes nothing.
    Returns the new version, or None when skipped.
    """
    table = VersionedTable(spark, table_root)
    if batch_id in table.batches:
        return None
    merged = IG.merge_latest(table.read(), batch, LAB_COLUMNS)
    return table.commit(merged, batch=batch_id)


def latest_lab_view(df: DataFrame) -> DataFrame:
    return df.select(*LAB_COLUMNS, F.size("versions").cast("int").alias("n_versions"))


def latest_lab_results(spark: SparkSession, location: str) -> DataFrame:
    """Latest version of every lab result, merged into the stored table by labid.

    The stored table outlives the application; the lab table is merged again
    whenever it has changed.
    """
    root = lasting_output(spark, location, "lab-latest")
    merge_lab_batch(spark, root, read_table(spark, location, "lab"), input_state(spark, location))
    return latest_lab_view(VersionedTable(spark, root).read())


def orphan_events(spark: SparkSession, location: str) -> DataFrame:
    """Event rows naming unknown stays: counted per table and stay, quarantined per table."""
    tables = read_tables(spark, location)
    patient = tables["patient"]
    events = {n: tables[n] for n in EVENT_TABLES}
    for name, df in events.items():
        write_table(IG.orphan_rows(patient, df), cached_output(spark, location, f"quarantine/{name}"))
    return IG.orphan_counts(patient, events)


def ingest_quality_report(spark: SparkSession, location: str) -> DataFrame:
    """Per table and column: rows, repeats, repeated ids, orphans, NULLs, NaNs and blanks.

    Tables are read with their declared schemas; a stored layout that differs
    fails the read.
    """
    names = ("patient", *EVENT_TABLES, "risk_requests")
    tables = read_tables(spark, location, names)
    patient = tables["patient"]
    known = patient.select(P.KEY).distinct()
    parts = []
    for name in names:
        df = tables[name]
        if name == "patient":
            orphans = 0
        else:
            per_stay = df.where(F.col(P.KEY).isNotNull()).groupBy(P.KEY).agg(F.count(F.lit(1)).alias("n"))
            orphans = per_stay.join(known, P.KEY, "left_anti").agg(F.sum("n")).collect()[0][0] or 0
        parts.append(IG.column_quality(df, name, ID_COLUMNS[name], int(orphans)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
