"""Sinks: tables in folders a job owns, versioned tables for published results, JSON documents.

Without a transactional table format on the classpath, merges are written as
a new version folder that is published only once complete (a ``_SUCCESS``
marker written by Spark plus a version manifest), so a reader never sees a
half-written merge and a stopped job can simply be rerun.  Manifests are
numbered and never overwritten: the newest complete one counts.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MANIFEST = "_manifest-"
# CSV options under which text keeps its outer spaces, quotes, backslashes and line breaks.
_EXACT_TEXT = {"header": "true", "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of its file system, Spark's default one when it names none."""
    fs, hpath = _fs(spark, path)
    return str(fs.makeQualified(hpath).toString())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath) if s.isDirectory())


def input_files(spark: SparkSession, path: str) -> list[tuple[str, int, int, int]]:
    """Name, change time, bytes and file count of every entry in a folder."""
    fs, hpath = _fs(spark, path)
    found = []
    for status in fs.listStatus(hpath):
        inside = fs.getContentSummary(status.getPath())
        found.append((str(status.getPath().getName()), int(status.getModificationTime()),
                      int(inside.getLength()), int(inside.getFileCount())))
    return sorted(found)


def read_manifest(spark: SparkSession, root: str) -> dict | None:
    """The newest manifest under ``root``; one that a stopped job left cut short is passed over."""
    for name in sorted(_manifests(spark, root), reverse=True):
        try:
            return json.loads(read_text(spark, f"{root}/{name}"))
        except json.JSONDecodeError:
            continue
    return None


def write_manifest(spark: SparkSession, root: str, content: dict) -> None:
    """Publish ``content`` under the next number."""
    number = max((int(n[len(_MANIFEST):].split("-")[0]) for n in _manifests(spark, root)), default=0) + 1
    write_text(spark, f"{root}/{_MANIFEST}{number:09d}-{uuid.uuid4().hex}.json", json.dumps(content))


def _manifests(spark: SparkSession, root: str) -> list[str]:
    fs, hpath = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    names = (str(s.getPath().getName()) for s in fs.listStatus(hpath))
    return [n for n in names if n.startswith(_MANIFEST)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    try:
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        reader.close()


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` at ``path``; jobs use the default overwrite only on folders they own."""
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_features_csv(df: DataFrame, path: str) -> None:
    """The feature table as CSV with a header at a new path (an existing path is an error).

    Quoted text may hold line breaks, so a file is read by one task; files are kept to a few million rows.
    """
    df.write.options(**_EXACT_TEXT, quoteAll="true", maxRecordsPerFile=2_000_000).csv(path, mode="errorifexists")


def read_features_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table as it was written; a header that does not name the schema's columns in order is an error."""
    return spark.read.schema(schema).options(**_EXACT_TEXT, enforceSchema="false", multiLine="true",
                                             mode="FAILFAST").csv(path)


class VersionedTable:
    """A table replaced by whole versions: ``<root>/v=<n>/`` plus numbered manifests.

    ``commit`` writes the next version and then a manifest that names it, so a
    job that stops mid-write leaves the previous version current.  The manifest
    also records which input batches the version has absorbed, which is what
    lets a resumed job skip batches it already merged.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _manifest(self) -> dict:
        return read_manifest(self.spark, self.root) or {"version": None, "batches": [], "meta": {}}

    @property
    def version(self) -> int | None:
        return self._manifest()["version"]

    @property
    def batches(self) -> list[str]:
        return list(self._manifest()["batches"])

    @property
    def meta(self) -> dict:
        """Metadata published with the current version."""
        return dict(self._manifest().get("meta", {}))

    def read(self, schema: T.StructType | None = None) -> DataFrame | None:
        v = self.version
        if v is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(f"{self.root}/v={v}")

    def commit(self, df: DataFrame, batch: str | None = None, meta: dict | None = None) -> int:
        """Write the next version into a folder that never existed, then publish it.

        A folder left by an attempt that stopped before publishing is skipped,
        not removed, so nothing is ever deleted.
        """
        m = self._manifest()
        taken = [int(d[2:]) for d in list_dirs(self.spark, self.root) if d.startswith("v=") and d[2:].isdigit()]
        nxt = max(taken + [-1 if m["version"] is None else m["version"]]) + 1
        write_table(df, f"{self.root}/v={nxt}", mode="errorifexists")
        batches = m["batches"] + ([batch] if batch is not None else [])
        write_manifest(self.spark, self.root, {"version": nxt, "batches": batches, "meta": meta or {}})
        return nxt


class BatchLog:
    """Rows added batch by batch, each batch in a folder that counts once the manifest names it.

    A batch replayed after a restart is skipped when it was complete, and
    written to a new folder when it was not.  Rows read back carry the batch
    number in column ``batch``.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root = spark, root.rstrip("/")
        self.schema = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])

    def has(self, batch_id: int) -> bool:
        return str(batch_id) in (read_manifest(self.spark, self.root) or {})

    def write(self, df: DataFrame, batch_id: int, partition_by: list[str] | None = None) -> None:
        folders = read_manifest(self.spark, self.root) or {}
        if str(batch_id) in folders:
            return
        folder = f"attempt={uuid.uuid4().hex}/batch={batch_id}"
        write_table(df, f"{self.root}/{folder}", partition_by=partition_by, mode="errorifexists")
        write_manifest(self.spark, self.root, folders | {str(batch_id): folder})

    def read(self) -> DataFrame:
        folders = read_manifest(self.spark, self.root)
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.root)
        return reader.parquet(*[f"{self.root}/{folder}" for folder in folders.values()]).select(*self.schema.names)


class BucketedTable:
    """A table split into hash buckets of a key, where a merge rewrites only the buckets it touches.

    Layout: ``<root>/c=<commit>/bucket=<b>/`` Parquet folders plus numbered
    manifests mapping every bucket to the commit holding its current rows and
    listing the batches absorbed.  A commit writes only touched buckets into a
    new folder and then publishes the manifest, so a stopped merge leaves the
    previous state current and nothing is ever deleted.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = 64):
        self.spark, self.root, self.key, self.buckets = spark, root.rstrip("/"), key, buckets

    def _manifest(self) -> dict:
        return read_manifest(self.spark, self.root) or {"commit": -1, "bucket_commit": {}, "batches": []}

    @property
    def batches(self) -> list[str]:
        return list(self._manifest()["batches"])

    def bucket_of(self, col):
        from pyspark.sql import functions as F
        return F.pmod(F.xxhash64(col), F.lit(self.buckets))

    def read(self, buckets=None, schema: T.StructType | None = None) -> DataFrame | None:
        """Current rows of the given buckets (all when None); None when nothing is stored."""
        m = self._manifest()
        wanted = m["bucket_commit"] if buckets is None else {
            str(b): m["bucket_commit"][str(b)] for b in buckets if str(b) in m["bucket_commit"]}
        paths = [f"{self.root}/c={c}/bucket={b}" for b, c in sorted(wanted.items())]
        if not paths:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*paths)

    def merge(self, touched_keys: DataFrame, build, batch: str) -> bool:
        """Rewrite the buckets of ``touched_keys`` with ``build(current rows of those buckets)``.

        ``build`` must return rows of the touched buckets only (their current
        rows merged with the batch).  Returns False when ``batch`` was merged before.
        """
        from pyspark.sql import functions as F

        m = self._manifest()
        if batch in m["batches"]:
            return False
        touched = sorted(int(r[0]) for r in touched_keys.select(self.bucket_of(F.col(self.key)))
                         .distinct().collect())
        taken = [int(d[2:]) for d in list_dirs(self.spark, self.root) if d.startswith("c=") and d[2:].isdigit()]
        commit = max(taken + [m["commit"]]) + 1
        if touched:
            rows = build(self.read(touched)).withColumn("bucket", self.bucket_of(F.col(self.key)))
            # Small buckets share a task and a large one is split over several, so files keep their size as data grows.
            write_table(rows.hint("rebalance", "bucket"), f"{self.root}/c={commit}",
                        partition_by=["bucket"], mode="errorifexists")
            written = {d.removeprefix("bucket=") for d in list_dirs(self.spark, f"{self.root}/c={commit}")}
            for b in touched:
                if str(b) in written:
                    m["bucket_commit"][str(b)] = commit
                else:
                    m["bucket_commit"].pop(str(b), None)
        m["commit"] = commit
        m["batches"] = m["batches"] + [batch]
        write_manifest(self.spark, self.root, m)
        return True


def write_json_document(df: DataFrame, path: str) -> None:
    """Write a (one-row) document as JSON, replacing the old one."""
    df.coalesce(1).write.mode("overwrite").json(path)


def read_json_document(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)
