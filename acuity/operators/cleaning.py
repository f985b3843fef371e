"""Cleaning and gap filling of the assembled feature table.

Fill values are whole-table statistics (exact medians, a mode), computed in
one distributed pass each and brought to the driver as a handful of numbers;
the fill itself is then a plain projection with literals, so the cleaned
table never needs a join back to its own statistics.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acuity.functions import presets as P
from acuity.operators.ranks import exact_medians

# A decimal number with optional sign, fraction and exponent; surrounding spaces allowed.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def blank_to_null(c) -> Column:
    """Exactly '' becomes NULL; whitespace-only text is kept."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nullif(col, F.lit(""))


def parse_age(c, top_code: str = P.AGE_TOP_CODE, top_value: float = P.AGE_TOP_VALUE) -> Column:
    """Age text to years: the top-code token maps to its value, other text must be a decimal number."""
    col = F.col(c) if isinstance(c, str) else c
    return (F.when(col == F.lit(top_code), F.lit(top_value))
            .when(col.rlike(DECIMAL_TEXT), F.trim(col).try_cast("double")))


def clean_raw(raw: DataFrame) -> DataFrame:
    """Blank text to NULL, age parsed, scores as doubles; gaps are left for the fill step."""
    cols = []
    for c in raw.columns:
        if c == "age":
            cols.append(parse_age(blank_to_null("age")).alias("age"))
        elif c in P.CATEGORICAL:
            cols.append(blank_to_null(c).alias(c))
        elif c in P.SCORE_COLUMNS:
            cols.append(F.col(c).cast("double").alias(c))
        else:
            cols.append(F.col(c))
    return raw.select(*cols)


def mode_value(df: DataFrame, column: str) -> str | None:
    """Commonest non-NULL value; ties go to the smallest by code point."""
    row = (df.where(F.col(column).isNotNull()).groupBy(column).count()
           .orderBy(F.desc("count"), F.asc(column)).limit(1).collect())
    return row[0][column] if row else None


def fill_values(clean: DataFrame, median_cols: Sequence[str] = P.MEDIAN_FILLED,
                mode_cols: Sequence[str] = ("gender",)) -> dict:
    """Whole-table fill statistics: exact interpolated medians and modes."""
    fills = exact_medians(clean, [c for c in median_cols if c in clean.columns])
    for c in mode_cols:
        fills[c] = mode_value(clean, c)
    return fills


CONSTANT_FILLS = {"num_unique_meds": 0, "vasopressin": 0, "norepinephrine": 0, "dopamine": 0,
                  "ethnicity": "Unknown"}


def fill_methods(columns: Sequence[str]) -> dict[str, str]:
    out = {}
    for c in columns:
        if c in P.MEDIAN_FILLED:
            out[c] = "median"
        elif c in CONSTANT_FILLS:
            out[c] = "constant"
        elif c == "gender":
            out[c] = "mode"
    return out


def apply_fills(clean: DataFrame, fills: Mapping[str, object],
                constants: Mapping[str, object] = CONSTANT_FILLS) -> DataFrame:
    """Replace NULLs with the given statistics and constants, keeping column types."""
    types = dict(clean.dtypes)
    cols = []
    for c in clean.columns:
        value = constants.get(c, fills.get(c)) if c in constants or c in fills else None
        if value is None:
            cols.append(F.col(c))
        else:
            cols.append(F.coalesce(F.col(c), F.lit(value).cast(types[c])).alias(c))
    return clean.select(*cols)


def number_text(x: float) -> str:
    """A number as plain decimal text without trailing zeros: ``2.5``, ``90``, ``0.0001``."""
    text = format(Decimal(repr(float(x))), "f")
    if "." in text:
        text = text.rstrip("0").rstrip(".")
    return "0" if text == "-0" else text


def fill_report(clean: DataFrame, fills: Mapping[str, object], features: Sequence[str],
                constants: Mapping[str, object] = CONSTANT_FILLS) -> DataFrame:
    """One row per feature: fill method, fill value as text, and the number of gaps it fills.

    The gap counts come from one aggregate over the table; the fill values are
    already driver-side statistics, so the report itself is a tiny frame.
    """
    methods = fill_methods(features)
    counts = clean.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in features]).collect()[0]
    rows = []
    for c in features:
        value = constants.get(c) if c in constants else fills.get(c)
        text = None if value is None else value if isinstance(value, str) else number_text(value)
        rows.append((c, methods[c], text, int(counts[c])))
    return clean.sparkSession.createDataFrame(
        rows, "feature string, method string, fill_value string, n_missing bigint")
