"""Exact deduplication as a stateful stream, in DataFrame functions only.

New rows of a table are read as a stream and reduced to a digest and a locator:
the file and row where the text stands.  Keyed state on disk, which never
expires, holds for every digest the row that stays, its locator and the number
of rows.  A later run of the same stream reads new files only and goes on from
that state, so late copies meet texts of any age.

An equal digest is a hit, not yet a copy: the texts of all hits are fetched by
their locators and compared byte by byte.  Copies are reduced where they are
read, so a text that fills a third of a table never meets in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acuity.plans.materialize import materialize
from acuity.sources.sinks import BatchLog

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case; NULL counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _located(table: DataFrame) -> DataFrame:
    """The table's ids and texts with the file and row where they stand."""
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return table.select("doc_id", "text", place.alias("place"))


def _read_new(source: DataFrame, digest: Callable[[Column], Column], folder: str) -> DataFrame:
    """Add the digests of rows that arrived since the last run to the stored ones; returns all of them."""
    rows = _located(source).select("doc_id", "place", digest(normalised(F.col("text"))).alias("digest"))
    (rows.writeStream.format("parquet").option("path", f"{folder}/digests")
     .option("checkpointLocation", f"{folder}/digests-read").trigger(availableNow=True).start().awaitTermination())
    return source.sparkSession.read.schema(rows.schema).parquet(f"{folder}/digests")


def _groups(digests: DataFrame, folder: str, files_per_batch: int | None) -> DataFrame:
    """Bring the keyed state up to date; (digest, size, keeper) of every digest seen so far."""
    spark = digests.sparkSession
    reader = spark.readStream.schema(digests.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    state = reader.parquet(f"{folder}/digests").groupBy("digest").agg(
        F.count("*").alias("size"), F.max(F.struct("doc_id", "place")).alias("keeper"))
    changes = BatchLog(spark, f"{folder}/changes", T.StructType(state.schema.fields))
    with _settings(spark, _STATE_ON_DISK):
        (state.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/state")
         .foreachBatch(changes.write).trigger(availableNow=True).start().awaitTermination())
    # A group only grows, so its largest size is its latest.
    latest = F.max(F.struct("size", "keeper"))
    return changes.read().groupBy("digest").agg(latest.alias("now")).select("digest", "now.size", "now.keeper")


def find_copies(spark: SparkSession, path: str, folder: str, digest: Callable[[Column], Column] = sha256,
                files_per_batch: int | None = None) -> DataFrame:
    """Every row of the Parquet table at ``path``: doc_id, place, digest, keep_id, group_size and kept.

    ``folder`` keeps the stream's progress and state; call again with the same
    folder after files were added.  Texts are equal when they are the same bytes
    after lower-casing A-Z.  Of equal texts the row with the largest doc_id
    stays, and of equal ids the one that stands last, so one row of each group
    is kept.  A NULL id is smaller than any other; a NULL text is empty; other
    columns are ignored; an empty table gives no rows.
    """
    head, name = path.rstrip("/").rsplit("/", 1)
    table = spark.read.parquet(path)
    # The file source needs a folder, so a glob stands for a table that is a single file.
    source = spark.readStream.schema(table.schema).option("basePath", head).parquet(f"{head}/{name[:-1]}[{name[-1]}]")
    rows = _read_new(source, digest, folder)
    groups = materialize(_groups(rows, folder, files_per_batch), "text_groups")
    found = materialize(rows.join(groups, "digest"), "text_copies")

    # Rows have their own places, so however many copies a text has, this join has no large group.
    hits = found.where("size > 1").select("place", "digest")
    texts = _located(table).select("place", "text").join(hits, "place").select(
        "place", "digest", normalised(F.col("text")).alias("text"))
    differ = materialize(texts.groupBy("digest").agg(F.min("text").alias("least"), F.max("text").alias("most"))
                         .where("least != most").select("digest"), "equal_digests")
    if not differ.isEmpty():
        unlike = texts.join(differ, "digest")
        regrouped = unlike.join(found.select("place", "doc_id"), "place").groupBy("text").agg(
            F.count("*").alias("own_size"), F.max(F.struct("doc_id", "place")).alias("own_keeper"))
        own = unlike.join(regrouped, "text").select("place", "own_size", "own_keeper")
        found = found.join(own, "place", "left").withColumns({
            "size": F.coalesce("own_size", "size"), "keeper": F.coalesce("own_keeper", "keeper")})
    return found.select("doc_id", "place", "digest", F.col("keeper.doc_id").alias("keep_id"),
                        F.col("size").alias("group_size"), (F.col("place") == F.col("keeper.place")).alias("kept"))
