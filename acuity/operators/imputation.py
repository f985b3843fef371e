"""Gaps predicted from a row's other columns, column by column, in rounds.

Each turn fits one ridge regression from the summed products of the columns,
which every task adds up over its own rows; only these few hundred sums of each
task reach the driver.  The numbers are stored apart from the other columns, dealt
evenly over tasks in blocks of rows, because every pass reads all of them.  They
are written anew once per round, so a turn replays at most the models of its own
round.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acuity.plans.materialize import materialize

TASK_ROWS = 25_000      # rows that a file of current values holds
BLOCK = "now binary, gaps binary"


class Turn(NamedTuple):
    """A column's fitted regression: position, weights (0 for itself), intercept and observed range."""

    column: int
    weights: np.ndarray
    intercept: float
    low: float
    high: float


def _matrix(batch: pa.RecordBatch, prefix: str, n: int) -> np.ndarray:
    return np.column_stack([batch.column(f"{prefix}{i}").to_numpy(zero_copy_only=False) for i in range(n)])


def _filled(now: np.ndarray, gaps: np.ndarray, turns: Sequence[Turn]) -> np.ndarray:
    now = now.copy()
    for t in turns:
        at = gaps[:, t.column]
        now[at, t.column] = np.clip(now[at] @ t.weights + t.intercept, t.low, t.high)
    return now


def _block(now: np.ndarray, gaps: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"now": [now.tobytes()], "gaps": [gaps.tobytes()]})


def _blocks(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Current values and gaps of each block's rows in ``n`` columns."""
    for batch in batches:
        for now, gaps in zip(batch.column("now"), batch.column("gaps")):
            yield (np.frombuffer(now.as_buffer()).reshape(-1, n), np.frombuffer(gaps.as_buffer(), bool).reshape(-1, n))


def _fit(blocks: DataFrame, column: int, turns: Sequence[Turn], center: np.ndarray, low: float, high: float) -> Turn:
    """Ridge regression of one column on the others over the rows that observe it, intercept unpenalised."""
    def products(batches):
        total = np.zeros((len(center) + 1,) * 2)
        for now, gaps in _blocks(batches, len(center)):
            seen = _filled(now, gaps, turns)[~gaps[:, column]] - center
            seen = np.column_stack([np.ones(len(seen)), seen])
            total += seen.T @ seen
        yield pa.RecordBatch.from_pydict({"total": [total.ravel().tolist()]})

    parts = blocks.mapInArrow(products, "total array<double>").collect()
    total = np.sum([r["total"] for r in parts], axis=0).reshape(len(center) + 1, -1)
    mean = total[0, 1:] / total[0, 0]
    spread = total[1:, 1:] - total[0, 0] * np.outer(mean, mean)
    others = np.arange(len(center)) != column
    weights = np.zeros(len(center))
    weights[others] = np.linalg.solve(spread[others][:, others] + np.eye(others.sum()), spread[others, column])
    mean = mean + center
    return Turn(column, weights, float(mean[column] - mean @ weights), low, high)


def impute_in_rounds(df: DataFrame, columns: Sequence[str], starts: dict[str, float], rounds: int = 10) -> DataFrame:
    """``df`` with the NULLs of ``columns`` predicted, starting from ``starts``; observed values stay.

    Predictions keep to the observed range.  A column without any value stays
    NULL and predicts nothing; ``starts`` needs no entry for it.
    """
    seen = df.agg(*[f(F.col(c).cast("double")).alias(f"{name}_{c}") for c in columns
                    for name, f in (("low", F.min), ("high", F.max))], *[
        F.count_if(F.col(c).isNull()).alias(f"gaps_{c}") for c in columns], F.count(F.lit(1)).alias("rows")).first()
    used = [c for c in columns if seen[f"low_{c}"] is not None]
    if not used:
        return df
    center = np.array([starts.get(c, seen[f"low_{c}"]) for c in used], float)
    n = len(used)
    rows = df.withColumns({
        **{f"_now{i}": F.coalesce(F.col(c).cast("double"), F.lit(float(center[i]))) for i, c in enumerate(used)},
        **{f"_gap{i}": F.col(c).isNull() for i, c in enumerate(used)}})

    def gather(batches):
        for batch in batches:
            yield _block(_matrix(batch, "_now", n), _matrix(batch, "_gap", n))

    numbers = rows.select(*[f"{prefix}{i}" for prefix in ("_now", "_gap") for i in range(n)])
    blocks = materialize(numbers.repartition(math.ceil(seen["rows"] / TASK_ROWS)).mapInArrow(gather, BLOCK), "imputation-start")

    done: list[Turn] = []
    for left in reversed(range(rounds)):
        turns: list[Turn] = []
        for i, c in enumerate(used):
            if seen[f"gaps_{c}"]:
                turns.append(_fit(blocks, i, turns, center, seen[f"low_{c}"], seen[f"high_{c}"]))
        done += turns
        if left:
            def advance(batches, turns=turns):
                for now, gaps in _blocks(batches, n):
                    yield _block(_filled(now, gaps, turns), gaps)

            blocks = materialize(blocks.mapInArrow(advance, BLOCK), "imputation-round")

    def finish(batches):
        for batch in batches:
            filled = _filled(_matrix(batch, "_now", n), _matrix(batch, "_gap", n), done)
            new = {f"_now{i}": pa.array(filled[:, i]) for i in range(n)}
            yield pa.RecordBatch.from_arrays([new.get(c, batch.column(c)) for c in batch.schema.names],
                                             names=batch.schema.names)

    # A row's predictions need nothing but its own values and the models, so the whole rows take all turns at once.
    rows = rows.mapInArrow(finish, rows.schema)
    return rows.select(*[F.coalesce(F.col(c), F.col(f"_now{used.index(c)}").cast(df.schema[c].dataType)).alias(c)
                         if c in used else F.col(c) for c in df.columns])
