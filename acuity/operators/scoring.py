"""Scoring with table-form models: a coefficient table and a tree-node table.

Both models are small, bounded objects (their size is checked before they are
collected).  The logistic model compiles into one weighted-sum Column, so its
scoring is a narrow projection inside whole-stage codegen; forests are
flattened into arrays for the vectorised kernel in ``acuity.operators.trees``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acuity.functions import presets as P

INTERCEPT = "(intercept)"
MAX_TERMS = 100_000


def encoded_value(name: str, categorical: Sequence[str] = P.CATEGORICAL) -> Column:
    """Value of an encoded feature: 1.0/0.0 for ``<column>_<category>``, else the column as double.

    A one-hot compares the stored text exactly, so ``'Caucasian '`` does not
    match ``ethnicity_Caucasian``; NULL compares as no match.
    """
    for c in categorical:
        prefix = f"{c}_"
        if name.startswith(prefix):
            category = name[len(prefix):]
            return F.when(F.col(c) == F.lit(category), F.lit(1.0)).otherwise(F.lit(0.0))
    return F.col(name).cast("double")


@dataclass(frozen=True)
class LinearModel:
    """A logistic model as an intercept and ``(term, position, coefficient)`` rows."""

    intercept: float
    terms: tuple[tuple[str, int, float], ...]

    @classmethod
    def from_table(cls, df: DataFrame) -> "LinearModel":
        n = df.count()
        if n > MAX_TERMS:
            raise ValueError(f"coefficient table has {n} rows, more than {MAX_TERMS}")
        rows = sorted(df.select("term", "position", "coefficient").collect(),
                      key=lambda r: r["position"])
        intercept = sum(float(r["coefficient"]) for r in rows if r["term"] == INTERCEPT)
        terms = tuple((r["term"], int(r["position"]), float(r["coefficient"]))
                      for r in rows if r["term"] != INTERCEPT)
        return cls(intercept, terms)

    @property
    def names(self) -> list[str]:
        return [t for t, _, _ in self.terms]

    def margin(self, value=encoded_value) -> Column:
        total = F.lit(self.intercept)
        for name, _, coef in self.terms:
            total = total + F.lit(coef) * value(name)
        return total

    def probability(self, value=encoded_value) -> Column:
        return sigmoid(self.margin(value))

    def contributions(self, value=encoded_value) -> Column:
        """``array<struct<feature, position, value, contribution>>`` in term order."""
        return F.array(*[
            F.struct(F.lit(name).alias("feature"), F.lit(pos).alias("position"),
                     value(name).alias("value"), (F.lit(coef) * value(name)).alias("contribution"))
            for name, pos, coef in self.terms])


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


@dataclass(frozen=True)
class TreeEnsemble:
    """A forest as node rows: ``x <= threshold`` goes left; a leaf's ``value`` is its probability."""

    trees: tuple[dict, ...]  # tree_id -> {node_id: (feature, threshold, left, right, cover, value)}
    tree_ids: tuple[int, ...]

    @classmethod
    def from_table(cls, df: DataFrame, max_nodes: int = 2_000_000) -> "TreeEnsemble":
        n = df.count()
        if n > max_nodes:
            raise ValueError(f"forest has {n} nodes, more than {max_nodes}")
        cols = ["tree_id", "node_id", "feature", "threshold", "left_child", "right_child",
                "cover", "value"]
        trees: dict[int, dict] = {}
        for r in df.select(*cols).collect():
            trees.setdefault(int(r["tree_id"]), {})[int(r["node_id"])] = (
                r["feature"], r["threshold"], r["left_child"], r["right_child"],
                float(r["cover"]), float(r["value"]))
        ids = tuple(sorted(trees))
        return cls(tuple(trees[i] for i in ids), ids)

    @property
    def n_nodes(self) -> int:
        return sum(len(t) for t in self.trees)

    def split_features(self) -> set[str]:
        return {n[0] for t in self.trees for n in t.values() if n[0] is not None}


def array_mean(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x) / F.size(arr)


def array_std_pop(arr: Column, mean: Column) -> Column:
    """Population standard deviation of a numeric array (divides by its length)."""
    sq = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    return F.sqrt(sq / F.size(arr))


def spread_interval(p: Column, tree_probs: Column, z: float = P.SPREAD_Z) -> tuple[Column, Column]:
    """Between-tree spread band around ``p`` in percent: clip(p -/+ min(1, z * sd), 0, 1) * 100."""
    return spread_band(p, array_std_pop(tree_probs, p), z)


def spread_band(p: Column, deviation: Column, z: float = P.SPREAD_Z) -> tuple[Column, Column]:
    """The same from the trees' population standard deviation."""
    h = F.least(F.lit(1.0), F.lit(z) * deviation)
    low = F.greatest(F.lit(0.0), p - h) * F.lit(100.0)
    high = F.least(F.lit(1.0), p + h) * F.lit(100.0)
    return low, high


def risk_tier(risk_percent: Column, cuts: Sequence[float] = P.TIER_CUTS,
              names: Sequence[str] = P.TIER_NAMES) -> Column:
    """Low below the first cut, Moderate below the second, else High."""
    expr = F.when(risk_percent < F.lit(cuts[0]), F.lit(names[0]))
    for cut, name in zip(cuts[1:], names[1:-1]):
        expr = expr.when(risk_percent < F.lit(cut), F.lit(name))
    return expr.otherwise(F.lit(names[-1]))


def score_logistic(features: DataFrame, model: LinearModel, key: str = P.KEY) -> DataFrame:
    return features.select(key, model.margin().alias("margin")) \
        .select(key, "margin", sigmoid(F.col("margin")).alias("probability"))
