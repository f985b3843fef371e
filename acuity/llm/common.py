"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acuity.sources.tables import table_path

# A word is a run of anything but these six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, location: str, name: str = "documents") -> DataFrame:
    """One corpus table as stored, with whatever extra columns it carries."""
    return spark.read.parquet(table_path(location, name))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def spaced(text: Column) -> Column:
    """The text with its five other white-space characters turned into spaces."""
    for blank in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return text


def words_of(text: Column) -> Column:
    """The text's words in order; a plain split does it faster than matching ``WORD``."""
    return F.array_remove(F.split(spaced(text), " "), "")


def text_hash(text: Column) -> Column:
    """Tells documents of one id apart; NULL counts as the empty text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def fresh(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (column names ignore case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def held_out(doc_id: Column, folds: int) -> Column:
    """True for the documents kept out of training: crc32 of the id's text leaves 1 modulo ``folds``.

    A missing id hashes as the empty text, so such a row is always for training
    or always held out, the same in every run.
    """
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == 1


def text_blocks(batch: pa.RecordBatch, column: int, size: int) -> Iterator[pa.RecordBatch]:
    """Slices of the batch that hold about ``size`` bytes of the text in ``column``; a row is never cut."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start, held = 0, 0
    while start < len(ends):
        stop = max(int(np.searchsorted(ends, held + size, "right")), start + 1)
        yield batch.slice(start, stop - start)
        start, held = stop, ends[stop - 1]
