"""Read tables from an SQLite database file as a partitioned Spark source.

A Python data source (``spark.read.format("sqlite")``) that splits a table
into ``rowid`` ranges, one input partition each, read in parallel by the
executors with the standard-library driver.  The file must be on storage
every executor can read (a shared mount).  Columns are read under the
declared schema; SQLite's loose typing is coerced per value (text in a
numeric column becomes NULL, as a failed cast would).
"""

from __future__ import annotations

import datetime as dt
import sqlite3
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from acuity.sources.tables import SCHEMAS


class RowidRange(InputPartition):
    def __init__(self, lo: int, hi: int):
        super().__init__((lo, hi))
        self.lo, self.hi = lo, hi


def _coerce(value, dtype: T.DataType):
    if value is None:
        return None
    try:
        if isinstance(dtype, (T.LongType, T.IntegerType)):
            return int(value)
        if isinstance(dtype, T.DoubleType):
            return float(value)
        if isinstance(dtype, T.StringType):
            return value if isinstance(value, str) else str(value)
        if isinstance(dtype, T.TimestampType):
            return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))
    except (TypeError, ValueError):
        return None
    return value


class _Reader(DataSourceReader):
    def __init__(self, path: str, table: str, schema: T.StructType, n_partitions: int):
        self.path, self.table, self.schema, self.n_partitions = path, table, schema, n_partitions

    def partitions(self) -> list[RowidRange]:
        with sqlite3.connect(f"file:{self.path}?mode=ro", uri=True) as con:
            lo, hi = con.execute(f'SELECT min(rowid), max(rowid) FROM "{self.table}"').fetchone()
        if lo is None:
            return [RowidRange(0, -1)]
        step = max(1, -(-(hi - lo + 1) // self.n_partitions))
        return [RowidRange(a, min(a + step - 1, hi)) for a in range(lo, hi + 1, step)]

    def read(self, partition: RowidRange) -> Iterator[tuple]:
        cols = ", ".join(f'"{f.name}"' for f in self.schema.fields)
        types = [f.dataType for f in self.schema.fields]
        with sqlite3.connect(f"file:{self.path}?mode=ro", uri=True) as con:
            cursor = con.execute(f'SELECT {cols} FROM "{self.table}" WHERE rowid BETWEEN ? AND ?',
                                 (partition.lo, partition.hi))
            for row in cursor:
                yield tuple(_coerce(v, t) for v, t in zip(row, types))


class SQLiteSource(DataSource):
    """Options: ``path`` (database file), ``table``, ``partitions`` (default 8)."""

    @classmethod
    def name(cls) -> str:
        return "sqlite"

    def schema(self) -> T.StructType:
        return SCHEMAS[self.options["table"]]

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return _Reader(self.options["path"], self.options["table"], schema,
                       int(self.options.get("partitions", 8)))


def read_sqlite_table(spark: SparkSession, path: str, table: str, partitions: int = 8,
                      schema: T.StructType | None = None) -> DataFrame:
    """One table of an SQLite file, split into ``partitions`` rowid ranges."""
    spark.dataSource.register(SQLiteSource)
    reader = spark.read.format("sqlite").option("path", path).option("table", table) \
        .option("partitions", str(partitions))
    return reader.schema(schema or SCHEMAS[table]).load()


def read_sqlite_tables(spark: SparkSession, path: str, names, partitions: int = 8) -> dict[str, DataFrame]:
    return {n: read_sqlite_table(spark, path, n, partitions) for n in names}
