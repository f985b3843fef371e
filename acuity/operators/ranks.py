"""Exact order statistics per group without sorting a whole group in one task.

``percentile(x, 0.5)`` or a window ``row_number()`` over a group buffers the
group's values in a single task, which does not survive a cohort of billions
of stays.  Here a target rank ``k`` is found in two distributed passes:

1. one aggregate per group computes the row count and a grid of approximate
   quantiles (``percentile_approx``, partial aggregation, rank error at most
   ``n / accuracy``);
2. the grid brackets each target rank between two values; a second aggregate
   counts the rows below the bracket and the distinct ``(value, tiebreak)``
   keys inside it, and a window over that small bracket (about
   ``n / grid + 4 n / accuracy`` keys) finds the exact row.

If a bracket misses its rank (the sketch bound did not hold), the bracket is
widened and the pass repeated, so the answer is always exact.  Only the final
order statistics (one row per group and target) reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_ACCURACY = 20000
DEFAULT_GRID = 1000
BROADCAST_TARGET_LIMIT = 200_000


def select_ranks(df: DataFrame, by: Sequence[str], value: str,
                 ranks: Callable[[Column], Column], tiebreak: str | None = None,
                 accuracy: int = DEFAULT_ACCURACY, grid: int = DEFAULT_GRID) -> list[dict]:
    """Return the rows at the requested 0-based ranks of ``value`` within each group.

    ``ranks`` maps the group's row count ``n`` (a Column) to an ``array<bigint>``
    of target ranks; ranks outside ``[0, n)`` are skipped.  Rows are ordered by
    ``value`` then ``tiebreak``; NULL values must be filtered out by the caller.
    Each returned dict holds the group columns, ``target`` (index into the rank
    array), ``rank``, ``value`` and, when given, ``tiebreak``.
    """
    by = list(by)
    order_cols = [value] + ([tiebreak] if tiebreak else [])
    data = df.select(*by, *order_cols)
    probes = [i / grid for i in range(grid + 1)]
    stats = data.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_rk_n"),
        F.percentile_approx(value, probes, accuracy).alias("_rk_q"))
    target_rows = (stats.select(*by, "_rk_n", "_rk_q",
                                F.posexplode(ranks(F.col("_rk_n"))).alias("_rk_t", "_rk_k"))
                   .where((F.col("_rk_k") >= 0) & (F.col("_rk_k") < F.col("_rk_n"))).collect())
    if not target_rows:
        return []
    # One row per group and target rank with its sketch: tiny, so it is planned as a local relation.
    schema = stats.select(*by, "_rk_n", "_rk_q").schema \
        .add("_rk_t", T.IntegerType()).add("_rk_k", T.LongType())
    targets = df.sparkSession.createDataFrame([tuple(r) for r in target_rows], schema)
    n_targets = len(target_rows)
    found: list[dict] = []
    pending = targets
    slack_factor = 2.0
    for attempt in range(6):
        unbounded = attempt == 5
        found.extend(_bracket_pass(data, pending, by, value, tiebreak, accuracy, grid,
                                   slack_factor, unbounded, n_targets))
        if len(found) >= n_targets:
            break
        done = {tuple(r[c] for c in by) + (r["target"],) for r in found}
        missing = [tuple(r) for r in target_rows if tuple(r[c] for c in by) + (r["_rk_t"],) not in done]
        pending = df.sparkSession.createDataFrame(missing, schema)
        slack_factor *= 8.0
    return found


def _bracket_pass(data: DataFrame, targets: DataFrame, by: list[str], value: str,
                  tiebreak: str | None, accuracy: int, grid: int, slack_factor: float,
                  unbounded: bool, n_targets: int) -> list[dict]:
    n, k = F.col("_rk_n"), F.col("_rk_k")
    slack = F.ceil(n * F.lit(slack_factor / accuracy)) + F.lit(1)
    lo_idx = F.greatest(F.lit(0), F.floor((k - slack) * F.lit(grid) / n)).cast("int")
    hi_idx = F.least(F.lit(grid), F.ceil((k + 1 + slack) * F.lit(grid) / n)).cast("int")
    if unbounded:
        lo, hi = F.lit(None).cast("double"), F.lit(None).cast("double")
    else:
        lo = F.when(lo_idx > 0, F.element_at("_rk_q", lo_idx + 1))
        hi = F.when(hi_idx < grid, F.element_at("_rk_q", hi_idx + 1))
    bounds = targets.select(*by, "_rk_t", "_rk_k", lo.alias("_lo"), hi.alias("_hi"))
    if n_targets <= BROADCAST_TARGET_LIMIT:
        bounds = F.broadcast(bounds)
    v = F.col(value)
    below = F.col("_lo").isNotNull() & (v < F.col("_lo"))
    above = F.col("_hi").isNotNull() & (v > F.col("_hi"))
    if not by:
        data, bounds, by = data.withColumn("_all", F.lit(0)), bounds.withColumn("_all", F.lit(0)), ["_all"]
    joined = data.join(bounds, on=by, how="inner")
    keyed = joined.where(~above).select(
        *by, "_rk_t", "_rk_k",
        F.when(below, F.lit(-1)).otherwise(F.lit(0)).alias("_pos"),
        F.when(~below, v).alias("_v"),
        *([F.when(~below, F.col(tiebreak)).alias("_t")] if tiebreak else []))
    key_cols = ["_pos", "_v"] + (["_t"] if tiebreak else [])
    counted = keyed.groupBy(*by, "_rk_t", "_rk_k", *key_cols).agg(F.count(F.lit(1)).alias("_c"))
    w = (Window.partitionBy(*by, "_rk_t").orderBy(*key_cols)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    hits = (counted.withColumn("_cum", F.sum("_c").over(w))
            .where((F.col("_pos") == 0) & (F.col("_cum") - F.col("_c") <= F.col("_rk_k"))
                   & (F.col("_rk_k") < F.col("_cum"))))
    out = hits.select(*by, F.col("_rk_t").alias("target"), F.col("_rk_k").alias("rank"),
                      F.col("_v").alias("value"),
                      *([F.col("_t").alias("tiebreak")] if tiebreak else []))
    return [r.asDict() for r in out.collect()]


def exact_medians(df: DataFrame, columns: Sequence[str], by: Sequence[str] = (),
                  accuracy: int = DEFAULT_ACCURACY) -> dict:
    """Interpolated median of each column over its non-NULL, non-NaN values.

    Returns ``{column: median}`` (or ``{(group..., column): median}`` with
    ``by``); a column without values maps to None.  Even counts take the mean
    of the two middle values.
    """
    by = list(by)
    long = long_values(df, columns, by)
    rows = select_ranks(long, by + ["feature"], "value",
                        lambda n: F.array(F.floor((n - 1) / 2).cast("long"),
                                          F.ceil((n - 1) / 2).cast("long")),
                        accuracy=accuracy)
    picked: dict = {}
    for r in rows:
        key = tuple(r[c] for c in by) + (r["feature"],)
        picked.setdefault(key, {})[r["target"]] = r["value"]
    out: dict = {}
    for key, vals in picked.items():
        out[key if by else key[-1]] = (vals[0] + vals[1]) / 2.0
    if not by:
        for c in columns:
            out.setdefault(c, None)
    return out


def long_values(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Unpivot numeric columns to ``(by..., feature, value)``, dropping NULL and NaN."""
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                      for c in columns])
    return (df.select(*by, F.inline(cells))
            .where(F.col("value").isNotNull() & ~F.isnan("value")))


def approx_medians(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Approximate median per column with exact value counts, in one aggregate.

    The returned value is present in the column and its rank is within
    ``n / accuracy`` of ``n / 2``.
    """
    long = long_values(df, columns)
    return long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("value", 0.5, accuracy).alias("approx_median"))
