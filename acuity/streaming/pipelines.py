"""Structured Streaming jobs: vitals rollup, lab corrections and request scoring.

Each micro-batch is reduced to what it adds: partial aggregates per stay, merged
into a table of current values; or the latest version per lab result and scored
requests, stored as one batch of a log that is merged when read.  Every one of
these merges ignores order, so rows may arrive as late as they like.  The query
checkpoint knows which files were read, and table and log skip a batch that they
already hold, which together count every row once.

Copies of a reading or request share its event time.  The ids seen so far are
stored by the day of that time, and a batch looks up only the days it touches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from acuity.functions import presets as P
from acuity.operators.features import not_nan
from acuity.operators.ingest import merge_latest, merge_versions
from acuity.sources.sinks import BatchLog, BucketedTable
from acuity.sources.tables import SCHEMAS


BATCH_BYTES = 1 << 30       # a micro-batch has a fixed cost, so a backlog is cut by size, however many files it has


def table_stream(spark: SparkSession, location: str, name: str, files_per_trigger: int | None = None,
                 path: str | None = None) -> DataFrame:
    """A stream over the Parquet files of one table (a folder, or the single file ``<name>.parquet``).

    A micro-batch takes up to ``BATCH_BYTES`` of files, or ``files_per_trigger`` files when given.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if path is not None:
        return reader.parquet(path)
    base = location.rstrip("/")
    # A glob over the table's file with the folder as base path: the file source needs a directory.
    return reader.option("basePath", base).parquet(f"{base}/{name}.parque[t]")


_NO_DAY = dt.date(1970, 1, 1)      # holds ids without an event time


class SeenIds:
    """Ids that earlier batches had, stored by the month and, within files, by the day of their event time."""

    def __init__(self, spark: SparkSession, root: str, key: str, time: str, kind: T.DataType):
        self.key, self.time = key, time
        self.log = BatchLog(spark, root, T.StructType([
            T.StructField(key, kind), T.StructField("day", T.DateType()), T.StructField("month", T.DateType())]))

    def unseen(self, batch: DataFrame) -> DataFrame:
        """The batch's rows, one per id, without those of earlier batches; column ``day`` is added."""
        rows = batch.withColumn("day", F.coalesce(F.to_date(self.time), F.lit(_NO_DAY)))
        days = [r.day for r in rows.select("day").distinct().collect()]
        rows = rows.dropDuplicates([self.key])
        months = sorted({day.replace(day=1) for day in days})
        seen = self.log.read().where(F.col("month").isin(months) & F.col("day").isin(days)).select(
            F.col(self.key).alias("seen_id"), F.col("day").alias("seen_day"))
        return rows.join(seen, F.col(self.key).eqNullSafe(F.col("seen_id")) & (F.col("day") == F.col("seen_day")),
                         "left_anti")

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Remember the ids of ``unseen`` rows; call it after everything else of the batch is stored."""
        ids = rows.select(self.key, "day", F.trunc("day", "month").alias("month")).hint("rebalance", "month")
        self.log.write(ids.sortWithinPartitions("month", "day"), batch_id, partition_by=["month"])


@contextmanager
def kept(rows: DataFrame) -> Iterator[DataFrame]:
    """``rows``, computed once for all that a batch does with them."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_available(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None]) -> StreamingQuery:
    """Process everything available now in micro-batches, then stop."""
    q = (stream.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(on_batch).trigger(availableNow=True).start())
    q.awaitTermination()
    return q


# ---- vitals ------------------------------------------------------------------------------

# What the rollup needs of a reading; the other columns are not carried through its shuffles.
READING = ("vitalperiodicid", P.KEY, "recorded_at", "heartrate", "systemicsystolic", "systemicdiastolic")


def vitals_partials(readings: DataFrame) -> DataFrame:
    """Per stay: peak heart rate, lowest systolic, diastolic sum and count, reading count."""
    dia = not_nan("systemicdiastolic")
    return readings.groupBy(P.KEY).agg(
        F.max(not_nan("heartrate").cast("double")).alias("max_heart_rate"),
        F.min(not_nan("systemicsystolic").cast("double")).alias("min_systolic_bp"),
        F.sum(dia).cast("double").alias("diastolic_sum"), F.count(dia).alias("diastolic_n"),
        F.count(F.lit(1)).alias("n_readings"))


def merge_vitals(current: DataFrame | None, readings: DataFrame) -> DataFrame:
    """Current vitals per stay after new readings; sums and counts are kept so that means can go on."""
    fresh = vitals_partials(readings)
    rows = fresh if current is None else current.select(*fresh.columns).unionByName(fresh)
    sums = ("diastolic_sum", "diastolic_n", "n_readings")
    return rows.groupBy(P.KEY).agg(
        F.max("max_heart_rate").alias("max_heart_rate"), F.min("min_systolic_bp").alias("min_systolic_bp"),
        *[F.sum(c).alias(c) for c in sums]
    ).withColumn("avg_diastolic_bp", F.expr("diastolic_sum / nullif(diastolic_n, 0)"))


VITALS = f"{P.KEY} long, max_heart_rate double, min_systolic_bp double, avg_diastolic_bp double, n_readings long"


def run_vitals_rollup(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Per-stay vitals over all readings received so far, each reading id counted once.

    Every batch upserts the stays it touches into the table ``<root>/current``.
    """
    current = BucketedTable(spark, f"{root}/current", P.KEY, buckets=8)
    ids = SeenIds(spark, f"{root}/ids", "vitalperiodicid", "recorded_at",
                  SCHEMAS["vitalperiodic"]["vitalperiodicid"].dataType)

    def on_batch(df: DataFrame, batch_id: int) -> None:
        with kept(ids.unseen(df.select(*READING))) as fresh:
            current.merge(fresh, lambda stored: merge_vitals(stored, fresh), str(batch_id))
            ids.add(fresh, batch_id)

    run_available(source, f"{root}/checkpoint", on_batch)
    schema = T.StructType.fromDDL(VITALS)
    return current.read(schema=schema) or spark.createDataFrame([], schema)


# ---- labs --------------------------------------------------------------------------------

LAB_COLUMNS = [f.name for f in SCHEMAS["lab"].fields]
LAB_VERSIONS = T.StructType([f for f in SCHEMAS["lab"].fields] + [
    T.StructField("versions", T.ArrayType(T.TimestampType()))])


def run_lab_latest(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """The latest version of every lab result received so far, and how many versions it had."""
    log = BatchLog(spark, f"{root}/versions", LAB_VERSIONS)
    run_available(source, f"{root}/checkpoint",
                  lambda df, batch_id: log.write(merge_latest(None, df, LAB_COLUMNS), batch_id))
    return merge_versions(log.read(), LAB_COLUMNS).select(
        *LAB_COLUMNS, F.size("versions").cast("int").alias("n_versions"))


# ---- requests ----------------------------------------------------------------------------


def run_request_scoring(spark: SparkSession, source: DataFrame, root: str,
                        score_batch: Callable[[DataFrame], DataFrame], schema: T.StructType) -> DataFrame:
    """Score each micro-batch's new requests into rows of ``schema``; invalid ones also go to a quarantine log."""
    scored = BatchLog(spark, f"{root}/scored", schema)
    quarantine = BatchLog(spark, f"{root}/quarantine", T.StructType(
        [schema[c] for c in ("request_id", "model_choice", "messages")]))
    ids = SeenIds(spark, f"{root}/ids", "request_id", "submitted_at", source.schema["request_id"].dataType)

    def on_batch(df: DataFrame, batch_id: int) -> None:
        with kept(ids.unseen(df)) as fresh:
            scored.write(score_batch(fresh.drop("day")), batch_id)
            own = scored.read().where((F.col("batch") == batch_id) & ~F.col("is_valid"))
            quarantine.write(own.select("request_id", "model_choice", "messages"), batch_id)
            ids.add(fresh, batch_id)

    run_available(source, f"{root}/checkpoint", on_batch)
    return scored.read().drop("batch")
