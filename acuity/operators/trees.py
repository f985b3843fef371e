"""Scoring and explaining rows with forests, by vectorised kernels inside ``mapInArrow``.

A forest of dozens of trees compiled to nested ``CASE WHEN`` exceeds the JVM's
64 KB method limit and falls back to slow interpretation, so tree traversal
runs on Arrow batches in Python instead: the model is flattened into a few
NumPy arrays (size-checked, shipped once to each task), every tree of every
row in a batch descends one level per step, and nothing is shuffled.  Spark
still partitions the rows and feeds the batches; the encoded inputs are
computed JVM-side before the hand-off.

A forest that is too large for a task stays in its node table (``ForestTable``).
Blocks of whole trees then pass over the rows one after another, each adding to
running results that the rows carry along.  A task holds one block at a time,
and the rows are never shuffled or repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acuity.functions import presets as P
from acuity.operators.scoring import (LinearModel, TreeEnsemble, encoded_value, risk_tier,
                                      spread_interval)
from acuity.operators.tree_shap import ROW_CHUNK, LeafTable
from acuity.session import ensure_checkpoint_dir

BLOCK_NODES = 200_000     # nodes of a forest that a task holds at a time


@dataclass
class ForestArrays:
    """All trees of a forest flattened into parallel arrays indexed by a global node number."""

    features: list[str]          # encoded feature names, in the order of the value matrix
    feat: np.ndarray             # feature index per node, -1 at leaves
    thr: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    roots: np.ndarray            # global index of each tree's root
    depth: int

    @classmethod
    def from_ensemble(cls, forest: TreeEnsemble, features: Sequence[str]) -> "ForestArrays":
        index = {f: i for i, f in enumerate(features)}
        feat, thr, left, right, value, cover, roots = [], [], [], [], [], [], []
        depth = 0
        for tid, tree in zip(forest.tree_ids, forest.trees):
            if 0 not in tree:
                raise ValueError(f"tree {tid} has no root node (node_id 0)")
            base = len(feat)
            order = sorted(tree)
            pos = {nid: base + i for i, nid in enumerate(order)}
            roots.append(pos[0])
            for nid in order:
                f, t, lc, rc, cv, v = tree[nid]
                leaf = _is_leaf(tree, nid)
                feat.append(-1 if leaf else index[f])
                # A missing threshold never compares true, so such a node always goes right.
                thr.append(float("nan") if leaf or t is None else float(t))
                left.append(pos[nid] if leaf else pos[int(lc)])
                right.append(pos[nid] if leaf else pos[int(rc)])
                value.append(v)
                cover.append(cv)
            depth = max(depth, _tree_depth(tree))
        return cls(list(features), np.array(feat, np.int64), np.array(thr), np.array(left, np.int64),
                   np.array(right, np.int64), np.array(value), np.array(cover),
                   np.array(roots, np.int64), depth)

    @classmethod
    def from_nodes(cls, nodes: pa.Table, features: Sequence[str]) -> "ForestArrays":
        """From node rows, by the rules of ``from_ensemble``; repeated rows count once."""
        tree, number = nodes["tree_id"].to_numpy().astype(np.int64), nodes["node_id"].to_numpy().astype(np.int64)
        ids, tree = np.unique(tree, return_inverse=True)
        width = number.max() + 1
        place, first = np.unique(tree * width + number, return_index=True)
        nodes = nodes.take(pa.array(first))
        start = place // width * width

        def child(column: str) -> tuple[np.ndarray, np.ndarray]:
            wanted = pc.fill_null(nodes[column].cast(pa.int64()), -1).to_numpy()
            at = np.minimum(np.searchsorted(place, start + wanted), place.size - 1)
            return at, (wanted >= 0) & (wanted < width) & (place[at] == start + wanted)

        (left, has_left), (right, has_right) = child("left_child"), child("right_child")
        split = pc.fill_null(pc.index_in(nodes["feature"].cast(pa.string()), pa.array(features, pa.string())), -1).to_numpy()
        inner = (split >= 0) & has_left & has_right
        roots = np.flatnonzero(place == start)
        if roots.size < ids.size:
            raise ValueError("a tree has no root node (node_id 0)")
        depth, level = 0, roots[inner[roots]]
        while level.size:
            depth += 1
            level = np.concatenate([left[level], right[level]])
            level = level[inner[level]]
        itself = np.arange(place.size)
        threshold, value, cover = (pc.fill_null(nodes[c].cast(pa.float64()), np.nan).to_numpy()
                                   for c in ("threshold", "value", "cover"))
        return cls(list(features), np.where(inner, split, -1).astype(np.int64), np.where(inner, threshold, np.nan),
                   np.where(inner, left, itself), np.where(inner, right, itself), value, cover, roots, depth)

    def predict_trees(self, x: np.ndarray) -> np.ndarray:
        """Leaf value of every tree for every row: shape (rows, trees).  NaN inputs go right."""
        rows = np.arange(x.shape[0])[:, None]
        node = np.broadcast_to(self.roots, (x.shape[0], self.roots.size)).copy()
        for _ in range(self.depth):
            f = self.feat[node]
            inner = f >= 0
            xv = x[rows, np.where(inner, f, 0)]
            go_left = xv <= self.thr[node]
            node = np.where(inner, np.where(go_left, self.left[node], self.right[node]), node)
        return self.value[node]


@dataclass(frozen=True)
class ForestTable:
    """A forest of any size, left in its node table and read in blocks of whole trees.

    The table should be stored: every block is one filtered read of it.
    """

    nodes: DataFrame
    blocks: tuple[tuple[int, int], ...]     # first and last tree id
    n_trees: int
    features: frozenset[str]

    @classmethod
    def of(cls, nodes: DataFrame, block_nodes: int = BLOCK_NODES) -> "ForestTable":
        """Blocks of at most ``block_nodes`` nodes; a larger tree is a block of its own."""
        sizes = nodes.groupBy("tree_id").agg(F.count(F.lit(1)).alias("n")).orderBy("tree_id").collect()
        if not sizes:
            raise ValueError("the node table holds no tree")
        blocks, room = [], 0
        for tree, n in sizes:
            if not blocks or n > room:
                blocks.append((tree, tree))
                room = block_nodes
            blocks[-1] = (blocks[-1][0], tree)
            room -= n
        names = nodes.where(F.col("feature").isNotNull()).select("feature").distinct().collect()
        return cls(nodes, tuple(blocks), len(sizes), frozenset(r[0] for r in names))

    def split_features(self) -> set[str]:
        return set(self.features)

    def arrays(self, block: int, features: Sequence[str]) -> ForestArrays:
        rows = self.nodes.where(F.col("tree_id").between(*self.blocks[block]))
        return ForestArrays.from_nodes(rows.select("tree_id", "node_id", "feature", "threshold", "left_child",
                                                   "right_child", "cover", "value").toArrow(), features)


def _is_leaf(tree: dict, nid: int) -> bool:
    """A node is inner only with a split feature and two children present in the tree."""
    f, _, lc, rc, _, _ = tree[nid]
    return f is None or lc is None or rc is None or int(lc) not in tree or int(rc) not in tree


def _tree_depth(tree: dict) -> int:
    if 0 not in tree:
        return 0
    best, stack = 0, [(0, 0)]
    while stack:
        nid, d = stack.pop()
        if _is_leaf(tree, nid):
            best = max(best, d)
        else:
            _, _, lc, rc, _, _ = tree[nid]
            stack += [(int(lc), d + 1), (int(rc), d + 1)]
    return best


def _value_matrix(batch: pa.RecordBatch, names: Sequence[str]) -> np.ndarray:
    cols = [batch.column(n).to_numpy(zero_copy_only=False).astype(np.float64) for n in names]
    return np.column_stack(cols) if cols else np.zeros((batch.num_rows, 0))


def _list_array(mat: np.ndarray) -> pa.ListArray:
    n, k = mat.shape
    offsets = pa.array(np.arange(0, (n + 1) * k, k, dtype=np.int32)) if k else \
        pa.array(np.zeros(n + 1, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(mat.reshape(-1), pa.float64()))


def encoded_inputs(df: DataFrame, features: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus one double column ``_x<i>`` per encoded feature, computed JVM-side."""
    return df.select(*keep, *[encoded_value(f).alias(f"_x{i}") for i, f in enumerate(features)])


def forest_scores(df: DataFrame, forest: TreeEnsemble, keep: Sequence[str], by_tree: bool = True) -> DataFrame:
    """``keep`` columns plus ``probability`` (mean over trees) and, if ``by_tree``, ``tree_probabilities``."""
    features = sorted(forest.split_features())
    shipped = df.sparkSession.sparkContext.broadcast(ForestArrays.from_ensemble(forest, features))
    inputs = encoded_inputs(df, features, keep)
    names = [f"_x{i}" for i in range(len(features))]
    kept = [inputs.schema[c] for c in keep]
    schema = T.StructType(kept + [T.StructField("probability", T.DoubleType())] + [
        T.StructField("tree_probabilities", T.ArrayType(T.DoubleType()))] * by_tree)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = shipped.value
        for batch in batches:
            x = _value_matrix(batch, names)
            trees = arrays.predict_trees(x)
            cols = [batch.column(c) for c in keep]
            yield pa.RecordBatch.from_arrays(
                cols + [pa.array(trees.mean(axis=1))] + ([_list_array(trees)] if by_tree else []), names=schema.names)

    return inputs.mapInArrow(score, schema)


def score_forest(features: DataFrame, forest: TreeEnsemble, key: str = P.KEY) -> DataFrame:
    """Forest probability and per-tree probabilities (ascending tree id) for every row."""
    return forest_scores(features, forest, [key])


def both_models(features: DataFrame, forest: TreeEnsemble, logistic: LinearModel,
                carry: Sequence[str] = (), key: str = P.KEY) -> DataFrame:
    """Two rows per stay, one per model, from a single pass over the features.

    Columns: key, carried columns, model, probability, risk_percent, tier,
    low_percent, high_percent (NULL for the logistic model).
    """
    with_logit = features.withColumn("_lp", logistic.probability())
    scored = forest_scores(with_logit, forest, [key, *carry, "_lp"])
    fp = F.col("probability")
    low, high = spread_interval(fp, F.col("tree_probabilities"))
    rows = F.array(
        F.struct(F.lit(P.FOREST).alias("model"), fp.alias("probability"),
                 low.alias("low_percent"), high.alias("high_percent")),
        F.struct(F.lit(P.LOGISTIC).alias("model"), F.col("_lp").alias("probability"),
                 F.lit(None).cast("double").alias("low_percent"),
                 F.lit(None).cast("double").alias("high_percent")))
    long = scored.select(key, *carry, F.inline(rows))
    risk = F.col("probability") * F.lit(100.0)
    return long.select(key, *carry, "model", "probability", risk.alias("risk_percent"),
                       risk_tier(risk).alias("tier"), "low_percent", "high_percent")


# ---- blocks of trees ------------------------------------------------------------------------


def _add_blocks(df: DataFrame, models: Sequence[Callable[[], object]], features: Sequence[str], keep: Sequence[str],
                results: Sequence[T.StructField], add: Callable) -> DataFrame:
    """``keep`` and ``results`` columns; ``add(model, x, results so far or None)`` gives the next results.

    ``models`` load one block of trees each.  Between two blocks the rows are
    checkpointed, so the earlier block is finished with and can be dropped.
    """
    names = [f"_x{i}" for i in range(len(features))]
    rows, shipped = encoded_inputs(df, features, keep), None
    inputs = [rows.schema[c] for c in names]
    kept = [rows.schema[c] for c in keep]
    if len(models) > 1:
        ensure_checkpoint_dir(df.sparkSession)
    for i, load in enumerate(models):
        if shipped is not None:
            rows = rows.checkpoint()
            shipped.destroy()
        shipped = df.sparkSession.sparkContext.broadcast(load())
        schema = T.StructType([*kept, *(inputs if i + 1 < len(models) else ()), *results])
        rows = rows.mapInArrow(partial(_add_block, shipped, names, schema.names, [r.name for r in results], add), schema)
    return rows


def _add_block(shipped, names: list[str], out: list[str], results: list[str], add: Callable,
               batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROW_CHUNK):
            rows = batch.slice(start, ROW_CHUNK)
            so_far = [rows.column(c) for c in results] if results[0] in batch.schema.names else None
            added = dict(zip(results, add(shipped.value, _value_matrix(rows, names), so_far)))
            yield pa.RecordBatch.from_arrays([added[c] if c in added else rows.column(c) for c in out], names=out)


def forest_risk(df: DataFrame, forest: ForestTable, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus ``probability`` (mean over trees) and ``tree_spread``, the trees' standard deviation.

    Each block adds its trees' mean and squared deviations to those of the blocks before.
    """
    features = sorted(forest.split_features())
    models = [partial(forest.arrays, i, features) for i in range(len(forest.blocks))]
    results = [T.StructField(c, T.DoubleType()) for c in ("probability", "_squares", "_trees")]
    summed = _add_blocks(df, models, features, keep, results, _add_votes)
    return summed.select(*keep, "probability", F.sqrt(F.col("_squares") / F.col("_trees")).alias("tree_spread"))


def _add_votes(trees: ForestArrays, x: np.ndarray, so_far: list[pa.Array] | None) -> list[pa.Array]:
    votes = trees.predict_trees(x)
    n, mean = votes.shape[1], votes.mean(axis=1)
    squares = ((votes - mean[:, None]) ** 2).sum(axis=1)
    if so_far is not None:
        before, before_squares, before_n = (c.to_numpy() for c in so_far)
        apart, total = mean - before, before_n + n
        mean = before + apart * n / total
        squares = before_squares + squares + apart ** 2 * before_n * n / total
        n = total
    return [pa.array(mean), pa.array(squares), pa.array(np.broadcast_to(np.float64(n), mean.shape))]


def forest_attributions(df: DataFrame, forest: TreeEnsemble | ForestTable, features: Sequence[str],
                        keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus ``attributions array<double>`` aligned with ``features`` and ``base_value``.

    TreeSHAP values of the mean over trees (``acuity.operators.tree_shap``).
    ``features`` lists every encoded name to report (features the forest never
    splits on get 0).
    """
    features = list(features)
    missing = forest.split_features() - set(features)
    if missing:
        raise ValueError(f"forest splits on features not listed: {sorted(missing)}")
    if isinstance(forest, ForestTable):
        n_trees, loads = forest.n_trees, [partial(forest.arrays, i, features) for i in range(len(forest.blocks))]
    else:
        n_trees, loads = len(forest.trees), [partial(ForestArrays.from_ensemble, forest, features)]
    results = [T.StructField("attributions", T.ArrayType(T.DoubleType())), T.StructField("base_value", T.DoubleType())]
    return _add_blocks(df, [partial(_leaves, load) for load in loads], features, keep, results,
                       partial(_add_attributions, max(n_trees, 1)))


def _leaves(load: Callable[[], ForestArrays]) -> LeafTable:
    return LeafTable.from_arrays(load())


def _add_attributions(n_trees: int, leaves: LeafTable, x: np.ndarray, so_far: list[pa.Array] | None) -> list[pa.Array]:
    parts, base = leaves.attributions(x) / n_trees, np.full(x.shape[0], leaves.base / n_trees)
    if so_far is not None:
        parts += so_far[0].flatten().to_numpy().reshape(parts.shape)
        base += so_far[1].to_numpy()
    return [_list_array(parts), pa.array(base)]
