"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acuity.plans.materialize import materialize


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Point neighbours at the smallest node around: larger neighbours, or the node itself and smaller ones."""
    if large:
        around = edges.unionAll(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        around = around.toDF("node", "near")
    else:
        around = edges.toDF("node", "near")
    least = around.groupBy("node").agg(F.min("near").alias("least"))
    if large:
        least = least.select("node", F.least("node", "least").alias("least"))
        moved = around.join(least, "node").where(F.col("near") > F.col("node")).select("near", "least")
    else:
        moved = around.join(least, "node").select("near", "least").unionAll(least)
    return moved.toDF("high", "low").where("high > low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node; component is the smallest node reachable.

    ``links`` holds two comparable columns, in any order and repeated or not;
    rows with a NULL end link nothing.  Each step is written to the shared work
    folder, which bounds the plan and lets a lost executor's part be redone.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = materialize(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                        .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "links")

    def mark(df: DataFrame):
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())

    before, now = None, mark(edges)
    while now != before:
        edges = materialize(_star(_star(edges, large=True), large=False), "links")
        before, now = now, mark(edges)
    roots = edges.select("low").distinct()
    return edges.unionAll(roots.select("low", F.col("low"))).toDF("node", "component")
