"""Per-stay state that takes in arriving rows, and the feature table kept current from it.

``StayState`` holds what each source table has told so far, in tables split by a
hash of their key, so that a merge reads and rewrites only the parts it touches:

* ``patients``: the patient row of every stay;
* ``vitals``: extremes, sums and counts of the readings, each reading id once;
* ``lab_versions``: the latest version of every lab result, and the stays it was ever booked on;
* ``lab_values``: the same by stay, marking results that a correction moved elsewhere;
* ``drug_names``: the distinct drug names of every stay;
* ``first_score``: the severity-score row with the smallest id.

Every merge ignores order and repeated rows, and each table remembers the
batches it has absorbed.  A run that stopped half-way through a batch is
repeated and ends in the same state.

``FeatureState`` adds the feature table.  Medians move with every batch, so the
rows are stored with their gaps, and the fill values beside them.  A log of
value counts gives exact medians without reading the rows again.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acuity.functions import presets as P
from acuity.operators import cleaning as C
from acuity.operators import features as FE
from acuity.plans.materialize import input_state, lasting_output, materialize
from acuity.sources.sinks import BatchLog, BucketedTable, VersionedTable
from acuity.sources.tables import CLINICAL_TABLES, SCHEMAS, read_tables
from acuity.streaming.pipelines import READING, SeenIds, kept, merge_vitals

KEY = P.KEY
# A batch that names many stays touches every bucket; more buckets only pay where batches name few.
BUCKETS = 8


def _fields(table: str, names: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(n, SCHEMAS[table][n].dataType) for n in names])


LAB = _fields("lab", [KEY, "labname", "labresult", "recorded_at"])
SCORE = _fields("apachepatientresult", ["apachepatientresultsid", KEY, *P.SCORE_COLUMNS])
PATIENT = _fields("patient", [KEY, "age", "gender", "ethnicity", "hospitaldischargestatus"])
DRUG = _fields("medication", [KEY, "drugname"])
_STATE = {
    "patients": (KEY, PATIENT),
    "vitals": (KEY, T.StructType(
        [T.StructField(c, T.LongType()) for c in (KEY, "diastolic_n", "n_readings")]
        + [T.StructField(c, T.DoubleType()) for c in ("diastolic_sum", *P.VITAL_COLUMNS)])),
    "lab_versions": ("labid", T.StructType([
        T.StructField("labid", SCHEMAS["lab"]["labid"].dataType), T.StructField("latest", LAB),
        T.StructField("stays", T.ArrayType(T.LongType()))])),
    "lab_values": (KEY, T.StructType([
        *LAB.fields, T.StructField("labid", SCHEMAS["lab"]["labid"].dataType), T.StructField("here", T.BooleanType())])),
    "drug_names": (KEY, DRUG),
    "first_score": (KEY, SCORE),
}


class StayState:
    """What the source tables have told about every stay so far, kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark, self.root = spark, root
        self.tables = {name: BucketedTable(spark, f"{root}/{name}", key, buckets) for name, (key, _) in _STATE.items()}
        self.reading_ids = SeenIds(spark, f"{root}/reading_ids", "vitalperiodicid", "recorded_at",
                                   SCHEMAS["vitalperiodic"]["vitalperiodicid"].dataType)
        self.done = VersionedTable(spark, f"{root}/batches")

    def absorbed(self) -> list[str]:
        return self.done.batches

    def absorb(self, batch_id: str, batch: dict[str, DataFrame]) -> DataFrame:
        """Merge rows of any of the five tables; returns the stays whose features they may change.

        Call ``finish`` once everything that depends on the batch is stored.
        """
        takes = {"patient": self._patients, "vitalperiodic": self._readings, "lab": self._labs,
                 "medication": self._drugs, "apachepatientresult": self._scores}
        changed = None
        for name, rows in batch.items():
            stays = takes[name](rows, batch_id).select(KEY)
            changed = stays if changed is None else changed.unionByName(stays)
        return materialize(changed.where(F.col(KEY).isNotNull()).distinct(), "changed-stays")

    def finish(self, batch_id: str) -> None:
        self.done.commit(self.spark.createDataFrame([(batch_id,)], "batch string"), batch=batch_id)

    def raw(self, changed: DataFrame) -> DataFrame:
        """The assembled, uncleaned feature rows of the given stays, as far as their patient rows are known."""
        buckets = buckets_of(self.tables["patients"], changed, KEY)
        part = {name: rows_of(self.tables[name], changed, key, schema, buckets)
                for name, (key, schema) in _STATE.items() if key == KEY}
        spine = part["patients"].select(KEY, "age", "gender", "ethnicity",
                                        FE.label_column(F.col("hospitaldischargestatus")).alias(P.LABEL))
        scores = part["first_score"].select(KEY, *[
            FE.not_nan(c).alias(c) if isinstance(SCORE[c].dataType, T.DoubleType) else c for c in P.SCORE_COLUMNS])
        out = spine
        for block in (part["vitals"].select(KEY, *P.VITAL_COLUMNS), FE.pivot_labs(part["lab_values"].where("here")),
                      FE.medication_summary(part["drug_names"]), scores):
            out = out.join(block, KEY, "left")
        return out.select(KEY, "age", "gender", "ethnicity", P.LABEL, *P.VITAL_COLUMNS, *P.LAB_COLUMNS,
                          *P.DRUG_COLUMNS, *P.SCORE_COLUMNS)

    def _merge(self, name: str, rows: DataFrame, batch_id: str, combine) -> DataFrame:
        self.tables[name].merge(rows, lambda cur: combine(
            rows if cur is None else cur.select(*rows.columns).unionByName(rows)), batch_id)
        return rows

    def _patients(self, rows: DataFrame, batch_id: str) -> DataFrame:
        return self._merge("patients", rows.select(*PATIENT.names), batch_id, lambda all_: all_.dropDuplicates([KEY]))

    def _readings(self, rows: DataFrame, batch_id: str) -> DataFrame:
        with kept(self.reading_ids.unseen(rows.select(*READING))) as fresh:
            self.tables["vitals"].merge(fresh, lambda cur: merge_vitals(cur, fresh), batch_id)
            self.reading_ids.add(fresh, len(self.absorbed()))
        return rows     # not only fresh ones: a repeated batch finds its own ids among those seen

    def _labs(self, rows: DataFrame, batch_id: str) -> DataFrame:
        incoming = materialize(rows.groupBy("labid").agg(
            F.max_by(F.struct(*LAB.names), "recorded_at").alias("latest"), F.collect_set(KEY).alias("stays")), "new-labs")
        self._merge("lab_versions", incoming, batch_id, lambda all_: all_.groupBy("labid").agg(
            F.max_by("latest", F.col("latest.recorded_at")).alias("latest"),
            F.array_distinct(F.flatten(F.collect_list("stays"))).alias("stays")))
        known = rows_of(self.tables["lab_versions"], incoming.select("labid"), *_STATE["lab_versions"])
        values = known.select("labid", "latest", F.explode("stays").alias("stay")).select(
            F.col("stay").alias(KEY), *[F.col(f"latest.{c}") for c in LAB.names if c != KEY], "labid",
            F.col("stay").eqNullSafe(F.col(f"latest.{KEY}")).alias("here"))
        values = materialize(values, "changed-labs")
        value = F.struct(*[c for c in values.columns if c not in (KEY, "labid")])
        return self._merge("lab_values", values, batch_id, lambda all_: all_.groupBy(KEY, "labid").agg(
            F.max_by(value, "recorded_at").alias("v")).select(KEY, "labid", "v.*"))

    def _drugs(self, rows: DataFrame, batch_id: str) -> DataFrame:
        names = materialize(rows.select(*DRUG.names).distinct(), "new-drugs")
        return self._merge("drug_names", names, batch_id, lambda all_: all_.distinct())

    def _scores(self, rows: DataFrame, batch_id: str) -> DataFrame:
        return self._merge("first_score", rows.select(*SCORE.names), batch_id, FE.first_score)


def buckets_of(table: BucketedTable, keys: DataFrame, key: str) -> list[int]:
    """The buckets that can hold the given keys."""
    return [r[0] for r in keys.select(table.bucket_of(F.col(key))).distinct().collect()]


def rows_of(table: BucketedTable, keys: DataFrame, key: str, schema: T.StructType,
            buckets: list[int] | None = None) -> DataFrame:
    """The rows of ``table`` with one of the given keys; only buckets that can hold them are read."""
    found = table.read(buckets_of(table, keys, key) if buckets is None else buckets, schema)
    return table.spark.createDataFrame([], schema) if found is None else found.join(keys, key, "left_semi")


BINS_PER_UNIT = 256     # a power of two, so that scaling a value is exact and bins keep the order of values


class ValueCounts:
    """How often each value occurs in each column, as a log of changes that gives exact medians and modes.

    ``bins`` counts ranges of values and is small; ``values`` is read only in the
    ranges that hold a median.
    """

    def __init__(self, spark: SparkSession, root: str, numbers: Sequence[str], texts: Sequence[str]):
        self.numbers, self.texts = numbers, texts
        self.bins = BatchLog(spark, f"{root}/bins", T.StructType.fromDDL("feature string, bin long, n long"))
        self.values = BatchLog(spark, f"{root}/values", T.StructType.fromDDL(
            "feature string, bin long, number double, text string, n long"))

    def change(self, removed: DataFrame, added: DataFrame, number: int) -> None:
        """Record that rows were replaced; a change that was recorded before is skipped."""
        def cell(column: str, number: Column, text: Column) -> Column:
            return F.struct(F.lit(column).alias("feature"), number.cast("double").alias("number"),
                            text.cast("string").alias("text"))

        none = F.lit(None)
        cells = F.array(*[cell(c, F.col(c), none) for c in self.numbers], *[cell(c, none, F.col(c)) for c in self.texts])
        both = removed.select(F.lit(-1).alias("n"), F.inline(cells)).unionByName(
            added.select(F.lit(1).alias("n"), F.inline(cells)))
        diff = (both.where("number IS NOT NULL OR text IS NOT NULL")
                .withColumn("bin", F.floor(F.col("number") * BINS_PER_UNIT))
                .groupBy("feature", "bin", "number", "text").agg(F.sum("n").alias("n")).where("n <> 0"))
        diff = materialize(diff, "value-changes")
        # Sorted files let a reader skip all but the ranges it needs.
        self.values.write(diff.repartitionByRange("feature", "bin").sortWithinPartitions("feature", "bin"), number)
        self.bins.write(diff.where("number IS NOT NULL").groupBy("feature", "bin").agg(F.sum("n").alias("n")), number)

    def medians(self) -> dict[str, float | None]:
        """The exact interpolated median of every numeric column, None without values."""
        bins = self.bins.read().groupBy("feature", "bin").agg(F.sum("n").alias("n")).where("n > 0")
        up_to = Window.partitionBy("feature").orderBy("bin")
        ranked = bins.select("feature", "bin", "n", (F.sum("n").over(up_to) - F.col("n")).alias("before"),
                             F.sum("n").over(Window.partitionBy("feature")).alias("total"))
        low, high = F.floor((F.col("total") - 1) / 2), F.floor(F.col("total") / 2)     # ranks from 0
        middle = ranked.where((F.col("before") <= high) & (F.col("before") + F.col("n") > low)).drop("n").collect()
        if not middle:
            return dict.fromkeys(self.numbers)
        wanted = F.lit(False)
        for r in middle:
            wanted = wanted | ((F.col("feature") == r["feature"]) & (F.col("bin") == r["bin"]))
        starts = self.bins.spark.createDataFrame(middle, "feature string, bin long, before long, total long")
        counts = (self.values.read().where(wanted).groupBy("feature", "bin", "number").agg(F.sum("n").alias("n"))
                  .where("n > 0").join(F.broadcast(starts), ["feature", "bin"]))
        first = F.col("before") + F.sum("n").over(Window.partitionBy("feature", "bin").orderBy("number")) - F.col("n")
        placed = counts.withColumn("first", first).withColumn("last", F.col("first") + F.col("n") - 1)
        found = placed.groupBy("feature").agg(
            F.max(F.when((F.col("first") <= low) & (F.col("last") >= low), F.col("number"))).alias("low"),
            F.max(F.when((F.col("first") <= high) & (F.col("last") >= high), F.col("number"))).alias("high"))
        return dict.fromkeys(self.numbers) | {r["feature"]: (r["low"] + r["high"]) / 2 for r in found.collect()}

    def mode(self, column: str) -> str | None:
        """The most frequent text of a column; equally frequent ones go by text."""
        counts = self.values.read().where((F.col("feature") == column) & F.col("text").isNotNull()) \
            .groupBy("text").agg(F.sum("n").alias("n")).where("n > 0")
        top = counts.orderBy(F.desc("n"), "text").first()
        return top["text"] if top else None


class FeatureState(StayState):
    """The feature table, kept equal to the full feature job over all rows received so far."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        super().__init__(spark, root, buckets)
        self.unfilled = BucketedTable(spark, f"{root}/unfilled", KEY, buckets)
        self.counts = ValueCounts(spark, f"{root}/value_counts", P.MEDIAN_FILLED, ("gender",))

    def merge_batch(self, batch_id: str, batch: dict[str, DataFrame]) -> bool:
        """Merge one batch of source rows into the table; returns False when it was merged before."""
        if batch_id in self.absorbed():
            return False
        changed = self.absorb(batch_id, batch)
        rows = materialize(C.clean_raw(self.raw(changed)), "changed-features")
        if batch_id not in self.unfilled.batches:
            self.counts.change(rows_of(self.unfilled, changed, KEY, rows.schema), rows, len(self.absorbed()))
        self.unfilled.merge(changed, lambda cur: rows if cur is None else cur.select(*rows.columns).join(
            changed, KEY, "left_anti").unionByName(rows), batch_id)
        self.finish(batch_id)
        return True

    def fills(self) -> dict:
        """The values that gaps take now."""
        return self.counts.medians() | {"gender": self.counts.mode("gender")}

    def features(self) -> DataFrame:
        return C.apply_fills(self.unfilled.read(), self.fills())


def split_batches(tables: dict[str, DataFrame], n: int) -> Iterable[tuple[str, dict[str, DataFrame]]]:
    """Split each table into ``n`` arrival batches by a hash of its id column."""
    ids = {"patient": KEY, "vitalperiodic": "vitalperiodicid", "lab": "labid",
           "medication": "medicationid", "apachepatientresult": "apachepatientresultsid"}
    for b in range(n):
        yield f"batch-{b}", {name: df.where(F.pmod(F.xxhash64(F.col(ids[name]), F.col(KEY)), F.lit(n)) == b)
                             for name, df in tables.items()}


def incremental_feature_refresh(spark: SparkSession, location: str, n_batches: int = 2) -> DataFrame:
    """The feature table maintained over arriving batches of the five tables.

    The tables at ``location`` arrive in ``n_batches`` hash-split batches
    (events of a stay may arrive before its patient row); each batch is merged
    into the stored table, which then equals the full feature job.  A later
    application resumes after the last merged batch; changed source tables
    start a new state.
    """
    state = FeatureState(spark, lasting_output(
        spark, location, f"incremental-features/{input_state(spark, location)[:16]}"))
    tables = read_tables(spark, location, CLINICAL_TABLES)
    for batch_id, batch in split_batches(tables, n_batches):
        state.merge_batch(batch_id, batch)
    return state.features()
