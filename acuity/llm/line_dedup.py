"""Dropping lines that recur across documents, decided on hashes alone.

Line hashes are range-partitioned and sorted by (line, document, position), so
each task streams whole runs of equal lines and sees first occurrences first.
Ranges may cut within a line but never within a document, so a line that a
third of all documents share is spread over many tasks; the at most two cut
runs of a task are settled by a small table of their totals.  What comes back
per document is a compressed keep bitmap, not text.
"""

from __future__ import annotations

import zlib
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acuity.llm.common import fresh, text_hash
from acuity.plans.materialize import materialize

MIN_DOCUMENTS = 10
MIN_CHARACTERS = 1
_BLANKS = b" \t\n\x0b\x0c\r"


def _line_rows(batches, min_characters: int):
    """One row per line long enough to be judged: its key's hash, document, position and the document's line count."""
    for batch in batches:
        lines, rows, places, counts = [], [], [], []
        for row, text in enumerate(batch.column(2).to_pylist()):
            split = (text or b"").split(b"\n")
            for place, line in enumerate(split):
                key = line.strip(_BLANKS).lower()
                if len(key) >= min_characters and len(key.decode("utf-8", "replace")) >= min_characters:
                    lines.append(xxhash.xxh3_128_digest(key))
                    rows.append(row)
                    places.append(place)
                    counts.append(len(split))
        taken = pa.array(rows, pa.int64())
        yield pa.record_batch(
            [pa.array(lines, pa.binary()), batch.column(0).take(taken), batch.column(1).take(taken),
             pa.array(places, pa.int32()), pa.array(counts, pa.int32())],
            names=["line", "doc_id", "text_hash", "place", "n_lines"])


def _stream_runs(batches, min_documents: int, keep_first: bool, kind: pa.DataType):
    """Streams sorted lines and yields the occurrences to drop.

    Runs inside the task are settled here.  The task's first and last run may go
    on in a neighbour, so their rows are yielded open, with the line, the task
    and how many documents the run adds at its first row in each.
    """
    task = TaskContext.get().partitionId()
    names = ["line", "doc_id", "text_hash", "place", "n_lines", "task", "first", "documents"]

    def rows():
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def packed(part):
        columns = list(zip(*part))
        types = [pa.binary(), kind, pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.bool_(), pa.int64()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    out, held, runs = [], None, 0           # held: the newest run while it is small, as it may be the last
    for line, run in groupby(rows(), key=lambda r: r[0]):
        if held:
            if held[1] >= min_documents:
                out += [(None, *r[1:], task, first, 0) for r, first, _ in held[0] if not (keep_first and first)]
            held = None
        edge, seen, before, kept = runs == 0, 0, None, []
        for r in run:
            new = (r[1], r[2]) != before
            before, seen = (r[1], r[2]), seen + new
            if edge:
                out.append((*r, task, new and seen == 1, int(new)))
            else:
                kept.append((r, new and seen == 1, int(new)))
            if len(out) >= 20_000:
                yield packed(out)
                out = []
        held, runs = None if edge else (kept, seen), runs + 1
    if held:
        out += [(*r, task, first, new) for r, first, new in held[0]]
    if out:
        yield packed(out)


def _bitmaps(batches):
    for batch in batches:
        maps = []
        for n, places in zip(batch.column(2).to_pylist(), batch.column(3)):
            keep = np.ones(n, bool)
            keep[places.values.to_numpy(zero_copy_only=False)] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(maps, pa.binary())],
                              names=["doc_id", "text_hash", "keep"])


def keep_bitmaps(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, min_characters: int = MIN_CHARACTERS,
                 keep_first: bool = False) -> DataFrame:
    """(doc_id, text_hash, keep) of every document that loses a line; the others keep all.

    A line's key is the line without outer white space and with A-Z in lower
    case.  Keys of at least ``min_characters`` found in at least
    ``min_documents`` documents lose all their lines, or all but the first with
    ``keep_first``.  Rows equal in doc_id and text are one document here, so a
    table delivered twice drops nothing more.  ``keep`` is a zlib-compressed bit
    per line, first line in the highest bit.
    """
    kind = documents.schema["doc_id"].dataType
    lines = materialize(
        documents.select("doc_id", text_hash(F.col("text")).alias("text_hash"),
                         F.col("text").cast("binary").alias("text"))
        .mapInArrow(lambda batches: _line_rows(batches, min_characters),
                    f"line binary, doc_id {kind.simpleString()}, text_hash long, place int, n_lines int"),
        "line_hashes")
    in_order = lines.repartitionByRange("line", "doc_id", "text_hash").sortWithinPartitions(
        "line", "doc_id", "text_hash", "place")
    arrow_kind = pa.int64() if kind.simpleString() == "bigint" else None
    if arrow_kind is None:
        from pyspark.sql.pandas.types import to_arrow_type
        arrow_kind = to_arrow_type(kind)
    found = materialize(
        in_order.mapInArrow(lambda batches: _stream_runs(batches, min_documents, keep_first, arrow_kind),
                            f"line binary, doc_id {kind.simpleString()}, text_hash long, place int, n_lines int, "
                            "task int, first boolean, documents long"), "frequent_lines")

    cut = found.where("line IS NOT NULL")
    totals = (cut.groupBy("line").agg(F.sum("documents").alias("total"), F.min("task").alias("starts"))
              .where(F.col("total") >= min_documents))       # at most two lines per task
    leading = F.col("first") & (F.col("task") == F.col("starts"))
    settled = cut.join(F.broadcast(totals), "line").where(~leading if keep_first else F.lit(True))
    columns = ["doc_id", "text_hash", "place", "n_lines"]
    dropped = found.where("line IS NULL").select(*columns).unionAll(settled.select(*columns))
    per_document = dropped.groupBy("doc_id", "text_hash").agg(
        F.max("n_lines").alias("n_lines"), F.collect_list("place").alias("places"))
    return per_document.select("doc_id", "text_hash", "n_lines", "places").mapInArrow(
        _bitmaps, f"doc_id {kind.simpleString()}, text_hash long, keep binary")


def kept_lines(text: bytes | None, bitmap: bytes | None) -> tuple[list[bytes], int]:
    """The lines that a bitmap keeps, and how many there were."""
    lines = (text or b"").split(b"\n")
    if bitmap is None:
        return lines, len(lines)
    keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), count=len(lines)).astype(bool)
    return [line for line, kept in zip(lines, keep) if kept], len(lines)


def attach_bitmaps(documents: DataFrame, **options) -> tuple[DataFrame, str]:
    """The documents with their keep bitmap (NULL keeps all) in a column of the returned name."""
    names = [fresh(documents, n) for n in ("keep_id", "keep_hash", "keep")]
    maps = materialize(keep_bitmaps(documents, **options), "keep_bitmaps").toDF(*names)
    same = documents["doc_id"].eqNullSafe(maps[names[0]]) & (text_hash(documents["text"]) == maps[names[1]])
    return documents.join(maps.hint("merge"), same, "left").drop(*names[:2]), names[2]


def drop_frequent_lines(documents: DataFrame, **options) -> DataFrame:
    """The documents with frequent lines cut from ``text``, all other columns and rows as they were.

    A document that loses nothing keeps its text, NULL included; one that loses
    every line has the empty text.  ``n_chars``, where given, follows the text.
    """
    marked, keep = attach_bitmaps(documents, **options)

    @F.pandas_udf("string")
    def cut(text, bitmap):
        return text.combine(bitmap, lambda t, b: t if b is None else b"\n".join(
            kept_lines(t.encode(), b)[0]).decode())

    changed = marked.withColumn("text", F.when(F.col(keep).isNull(), F.col("text")).otherwise(
        cut(F.col("text"), F.col(keep)))).drop(keep)
    if "n_chars" in documents.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(documents.schema["n_chars"].dataType))
    return changed.select(*documents.columns)
