"""Declared schemas and readers for the clinical source tables.

Tables are read with their declared schema so a changed upstream layout fails
loudly at the read, not deep inside a join.  Parquet is the default format;
CSV and JSON folders with a header work the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


L, I, S, D, TS = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(), T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "patient": _schema(
        ("patientunitstayid", L, False), ("uniquepid", S, False), ("hospitalid", I, False),
        ("unittype", S, False), ("age", S, True), ("gender", S, True), ("ethnicity", S, True),
        ("hospitaldischargestatus", S, True), ("unitadmittime", TS, False),
        ("unitdischargeoffset", I, False), ("admissionweight", D, True)),
    "vitalperiodic": _schema(
        ("vitalperiodicid", L, False), ("patientunitstayid", L, False),
        ("observationoffset", I, False), ("recorded_at", TS, False), ("heartrate", D, True),
        ("systemicsystolic", D, True), ("systemicdiastolic", D, True), ("sao2", D, True),
        ("respiration", D, True)),
    "lab": _schema(
        ("labid", L, False), ("patientunitstayid", L, False), ("labresultoffset", I, False),
        ("labname", S, False), ("labresult", D, True), ("labmeasurenamesystem", S, True),
        ("recorded_at", TS, False)),
    "medication": _schema(
        ("medicationid", L, False), ("patientunitstayid", L, False),
        ("drugorderoffset", I, False), ("drugstartoffset", I, False), ("drugname", S, True),
        ("dosage", S, True), ("routeadmin", S, True), ("drugordercancelled", S, False)),
    "apachepatientresult": _schema(
        ("apachepatientresultsid", L, False), ("patientunitstayid", L, False),
        ("apacheversion", S, False), ("acutephysiologyscore", I, True), ("apachescore", I, True),
        ("predictedicumortality", D, True), ("predictedhospitalmortality", D, True)),
    "risk_requests": _schema(
        ("request_id", L, False), ("submitted_at", TS, False), ("patientunitstayid", L, True),
        ("model_choice", S, False), ("gender", S, False), ("ethnicity", S, False),
        ("age", D, True), ("max_heart_rate", D, True), ("min_systolic_bp", D, True),
        ("avg_diastolic_bp", D, True), ("max_wbc", D, True), ("min_wbc", D, True),
        ("avg_wbc", D, True), ("max_creatinine", D, True), ("min_creatinine", D, True),
        ("avg_creatinine", D, True), ("max_sodium", D, True), ("min_sodium", D, True)),
    "forest_nodes": _schema(
        ("tree_id", I, False), ("node_id", I, False), ("feature", S, True),
        ("threshold", D, True), ("left_child", I, True), ("right_child", I, True),
        ("cover", D, False), ("value", D, False), ("depth", I, False)),
    "logit_coefficients": _schema(
        ("term", S, False), ("coefficient", D, False), ("position", I, False)),
}

CLINICAL_TABLES = ("patient", "vitalperiodic", "lab", "medication", "apachepatientresult")

# Event tables that name a stay, and the id column of every table.
EVENT_TABLES = ("vitalperiodic", "lab", "medication", "apachepatientresult")
ID_COLUMNS = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}


class MissingSourceTable(FileNotFoundError):
    """A source table the job needs is not at the given location."""


class SchemaMismatch(ValueError):
    """A source table's stored columns or types differ from the declared schema."""


def table_path(location: str, name: str, fmt: str = "parquet") -> str:
    return f"{location.rstrip('/')}/{name}.{fmt}"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.TimestampType):
        return isinstance(stored, (T.TimestampType, T.TimestampNTZType))
    return type(stored) is type(declared)


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatch unless every declared column is stored with its type."""
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif not _same_type(have[f.name], f.dataType):
            problems.append(f"{f.name} is {have[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet",
               schema: T.StructType | None = None) -> DataFrame:
    """Read one table with its declared schema, failing clearly when absent or changed.

    Only the file footer is consulted for the check; the data itself is read
    lazily with the declared schema so Catalyst can prune columns and push
    filters into the scan.
    """
    declared = schema or SCHEMAS[name]
    path = table_path(location, name, fmt)
    if not _exists(spark, path):
        raise MissingSourceTable(f"source table {name!r} not found at {path}")
    options = {"header": "true"} if fmt == "csv" else {}
    if fmt == "parquet":
        check_schema(name, spark.read.parquet(path).schema, declared)
    return (spark.read.format(fmt).options(**options).schema(declared).load(path)
            .select(*[f.name for f in declared.fields]))


def read_tables(spark: SparkSession, location: str, names=CLINICAL_TABLES,
                fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read several tables from one location into a name -> DataFrame dict."""
    return {n: read_table(spark, location, n, fmt) for n in names}


def register_views(tables: dict[str, DataFrame]) -> None:
    """Expose tables to spark.sql under their own names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def query_tables(spark: SparkSession, tables: dict[str, DataFrame], sql: str,
                 values: dict[str, object] | None = None) -> DataFrame:
    """Run SQL over the given tables, registered as views under their names.

    ``values`` fill the text's ``:name`` parameters.  They reach Spark as
    literals, never as SQL, whatever characters they hold.
    """
    register_views(tables)
    return spark.sql(sql, args=values or {})
