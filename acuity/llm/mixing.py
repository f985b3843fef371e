"""Mixing sources to target weights by systematic sampling.

Within a source every document is expected the same number of times, the
source's target over its size.  Laying these expectations end to end and
emitting a document once for every integer boundary (moved by one random
offset per source) that falls inside its stretch gives whole copies whose
count never differs from the expectation by one or more.

Documents are laid out by size class, so each class gets its share and the
words taken come near the target.  The running position needs no global sort:
a source is cut into about the square root of its row count of blocks; only
ranks inside a block and totals of blocks are ever windowed, so one source
may hold any share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acuity.llm.common import fresh, text_hash, words_of
from acuity.plans.materialize import materialize

WEIGHTS = (5, 2, 1)
VOLUME = 1.5     # words of the mix per word of the input
REPEATS = 2      # most expected copies of a document

# Columns made on the way; input columns of these names are left out or set aside.
_OWN = ("size", "source_size", "target", "copies", "block", "rank", "offset", "tie", "n", "of", "at", "in_block")


def text_size(text: Column) -> Column:
    """Words of a text; 0 for NULL."""
    return F.size(words_of(F.coalesce(text, F.lit("")))).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, volume: float = VOLUME,
                   repeats: float = REPEATS) -> DataFrame:
    """One row per source: source, source_size and target words.

    ``sizes`` has source, n and source_size.  Weights go to sources by code
    point, NULL last, starting over when they run out.  No target exceeds
    ``repeats`` times its source; what that leaves over goes to the others by
    weight.  The result is the level at which all targets add up: sources are
    taken in order of the level that fills them, and the first one that the
    rest of the volume does not fill sets it.  These windows see one row per
    source, never documents.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
                          % len(weights) + 1)
    weighted = sizes.withColumn("weight", weight).withColumn("cap", repeats * F.col("source_size"))
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = by_level.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    after = by_level.rowsBetween(0, Window.unboundedFollowing)
    level = ((volume * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    levelled = weighted.withColumn("level", level).withColumn(
        "open", F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level")))
    # Past the first source that stays below its cap, later candidates assume it capped and come out lower.
    shared = F.max("open").over(everything)
    return levelled.select("source", "n", "source_size", F.least(
        F.col("cap").cast("double"), F.coalesce(shared * F.col("weight"), F.col("cap"))).alias("target"))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, volume: float = VOLUME,
                repeats: float = REPEATS, seed: int = 17) -> DataFrame:
    """The documents with columns size, source_size, target and copies (how often the mix takes each).

    A NULL text has size 0; it is laid out like any other and takes no words.
    NULL is a source of its own.  Repeated rows are separate documents.  Input
    columns named as the operator's own are left out.  Equal input gives equal
    copies, in whatever order it arrives: ties between equal ids are broken by
    the text, and rows equal in both are interchangeable.  An empty table gives
    none.
    """
    documents = documents.drop(*_OWN)
    sized = materialize(documents.withColumns({"size": text_size(F.col("text")), "tie": text_hash(F.col("text"))}),
                        "sized_documents")
    return _with_copies(sized, weights, volume, repeats, seed).select(
        *documents.columns, "size", "source_size", "target", "copies")


def plan_mix(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, volume: float = VOLUME,
             repeats: float = REPEATS, seed: int = 17) -> DataFrame:
    """The same decisions as ``mix_sources`` without the texts: doc_id, source and the four added columns."""
    sized = materialize(documents.select("doc_id", "source", text_size(F.col("text")).alias("size"),
                                         text_hash(F.col("text")).alias("tie")), "document_sizes")
    return _with_copies(sized, weights, volume, repeats, seed).select(
        "doc_id", "source", "size", "source_size", "target", "copies")


def _with_copies(sized: DataFrame, weights: tuple[float, ...], volume: float, repeats: float, seed: int) -> DataFrame:
    per_source = sized.groupBy("source").agg(F.count("*").alias("n"), F.sum("size").alias("source_size"))
    targets = source_targets(per_source, weights, volume, repeats)

    # Blocks: size class first, then a hash that spreads each class, and copies of one text, over about sqrt(n) blocks.
    size_class = F.floor(4 * F.log2(F.col("size") + 1)).cast("long")
    spread = F.pmod(F.xxhash64("doc_id", "tie", F.lit(seed)), F.ceil(F.sqrt("n")).cast("long"))
    keyed = (sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("block", F.struct(size_class.alias("c"), spread.alias("s"))).drop("n"))
    totals = keyed.groupBy("source", "block").agg(F.count("*").alias("in_block"))
    ahead = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col("source").alias("of"), F.col("block").alias("at"),
                            F.coalesce(F.sum("in_block").over(ahead), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("source", "block").orderBy("size", "doc_id", "tie")
    ranked = (keyed.withColumn("rank", F.row_number().over(inside))
              .join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at"))))

    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    start = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    position = F.col("offset") + F.col("rank")
    crossed = F.floor(position * expected + start) - F.floor((position - 1) * expected + start)
    return ranked.withColumn("copies", F.least(crossed, F.ceil(expected)).cast("int"))


def take_mix(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the input's columns."""
    aside = {c: fresh(documents, f"{c}_given") for c in documents.columns if c.lower() in _OWN}
    mixed = mix_sources(documents.withColumnsRenamed(aside), **options).where(F.col("copies") > 0)
    nth = fresh(mixed, "nth")
    return mixed.withColumn(nth, F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        *[F.col(aside.get(c, c)).alias(c) for c in documents.columns])
