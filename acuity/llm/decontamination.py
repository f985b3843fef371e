"""Benchmark decontamination by winnowing, in DataFrame functions only.

Both sides are cut into words and hashed in short word grams; of every run of
neighbouring grams only the smallest hash is kept as a fingerprint.  A shared
span as long as the window contains a whole run, whose smallest hash both
sides keep, so joining fingerprints misses no such span.  Each match is then
extended word by word along its alignment, and a word counts as hit only
inside an occurrence of a whole benchmark window.  Fingerprints are counted
down to one row per document before anything is shuffled, and texts are read
joined once, to the matches, which may be as many as the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acuity.llm.common import fresh, let, text_hash
from acuity.plans.materialize import materialize

WINDOW = 13      # words that a document and a benchmark item must share in a row
GRAM = 6         # words of a fingerprint; WINDOW - GRAM + 1 neighbours compete for the smallest hash
_PLACE_BITS = 28  # lower bits of a fingerprint hold its word position

_SPACED = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def benchmark_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case; none for NULL."""
    spaced = F.translate(F.coalesce(text, F.lit("")), _UPPER + _SPACED, _UPPER.lower() + " " * len(_SPACED))
    return F.array_remove(F.split(spaced, " "), "")


def _marked_grams(hashes: Column, length: int) -> Column:
    """Every run of ``length`` word hashes as one long: its hash above its position."""
    return F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - (length - 1), F.lit(0))),
        lambda h, i: F.shiftleft(F.xxhash64(h, *[F.get(hashes, i + j) for j in range(1, length)]), _PLACE_BITS)
        .bitwiseOR(i.cast("long")))


def _winnowed(marked: Column, run: int) -> Column:
    """The smallest of every ``run`` neighbours, each once; none when there are fewer."""
    width = 1
    while width < run:              # least of 2, 4, ... neighbours, until exactly ``run``
        hop = min(width, run - width)
        marked = let(marked, lambda m, hop=hop: F.transform(
            F.slice(m, 1, F.greatest(F.size(m) - hop, F.lit(0))), lambda x, i: F.least(x, F.get(m, i + hop))))
        width += hop
    # A gram stays smallest over neighbouring runs, so repeats are adjacent.
    return let(marked, lambda m: F.filter(m, lambda x, i: (i == 0) | (x != F.get(m, i - 1))))


def _fingerprints(words: Column, window: int, gram: int, short: list[int]) -> Column:
    """Winnowed fingerprints, and every gram of the lengths that items shorter than the window have."""
    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.concat(
        _winnowed(_marked_grams(h, gram), window - gram + 1), *[_marked_grams(h, n) for n in short]))


def _split(fingerprint: Column) -> tuple[Column, Column]:
    """The hash part, and the word position."""
    return F.shiftright(fingerprint, _PLACE_BITS), fingerprint.bitwiseAND((1 << _PLACE_BITS) - 1).cast("int")


def _runs(words: Column, item: Column, window: int) -> Column:
    """Document positions in runs of equal words that hold a whole window of the item, under one alignment."""
    length, shift = F.size(item["words"]), item["shift"]
    gaps = F.concat(
        F.array(F.lit(-1)),
        F.filter(F.sequence(F.lit(0), length - 1),
                 lambda j: ~F.coalesce(F.get(words, shift + j) == F.get(item["words"], j), F.lit(False))),
        F.array(length))
    spans = let(gaps, lambda g: F.transform(g, lambda gap, i: F.when(
        F.get(g, i + 1) - gap > F.least(F.lit(window), length),
        F.sequence(shift + gap + 1, shift + F.get(g, i + 1) - 1))))
    return F.flatten(F.array_compact(spans))


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                       gram: int = GRAM) -> DataFrame:
    """Per distinct document (doc_id and text): n_words, n_hit, items (ids found) and contaminated.

    ``text_hash`` tells documents of one id apart; rows equal in both share one
    result row.  A NULL or wordless text has no words and is clean; benchmark
    items without words match nothing; an item shorter than the window must
    occur whole.  Contaminated: some word is hit, and at least every twentieth.
    """
    of_text = text_hash(F.col("text")).alias("text_hash")
    items = materialize(benchmark.select("item_id", benchmark_words(F.col("text")).alias("words"))
                        .where(F.size("words") > 0), "benchmark_words")
    lengths = items.where(F.size("words") < window).select(F.size("words").alias("n")).distinct()
    short = sorted(r.n for r in lengths.collect())          # at most window - 1 numbers

    whole = F.transform(F.array(*[F.when(F.size("words") == n, F.get(_marked_grams(F.transform(
        F.col("words"), lambda w: F.xxhash64(w)), n), F.lit(0))) for n in short]), lambda x: x)
    own = F.when(F.size("words") >= window, _fingerprints(F.col("words"), window, gram, []))
    own = own.otherwise(F.array_compact(whole)) if short else own
    item_hash, item_place = _split(F.col("print"))
    prints = materialize(items.select("item_id", "words", F.explode(own).alias("print")).select(
        item_hash.alias("hash"), "item_id", F.xxhash64("words").alias("words_hash"), item_place.alias("item_place")),
        "benchmark_prints")

    doc_hash, doc_place = _split(F.col("print"))
    placed = (documents.select("doc_id", of_text, benchmark_words(F.col("text")).alias("w"))
              .select("doc_id", "text_hash", F.inline(F.array(F.struct(
                  F.size("w").alias("n_words"), _fingerprints(F.col("w"), window, gram, short).alias("prints")))))
              .select("doc_id", "text_hash", "n_words", F.explode_outer("prints").alias("print"))
              .select("doc_id", "text_hash", "n_words", doc_hash.alias("hash"), doc_place.alias("place")))
    matched = placed.join(prints, "hash", "left").groupBy("doc_id", "text_hash").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.collect_set(F.when(F.col("item_place").isNotNull(), F.struct(
            "item_id", "words_hash", (F.col("place") - F.col("item_place")).alias("shift")))).alias("found"))
    matched = materialize(matched, "benchmark_matches")

    aligned = (matched.where(F.size("found") > 0).select("doc_id", "text_hash", F.inline("found"))
               .join(items.withColumn("words_hash", F.xxhash64("words")).dropDuplicates(["item_id", "words_hash"])
                     .withColumnRenamed("item_id", "of"),
                     ["words_hash"]).where(F.col("item_id").eqNullSafe(F.col("of")))
               .groupBy("doc_id", "text_hash")
               .agg(F.collect_list(F.struct("item_id", "shift", "words")).alias("found")))
    aligned = materialize(aligned, "benchmark_alignments").withColumnsRenamed({"doc_id": "id", "text_hash": "hash"})
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    extended = (documents.select("doc_id", of_text, "text").join(aligned.hint("merge"), same)
                .select("id", "hash", "found", benchmark_words(F.col("text")).alias("w"))
                .select("id", "hash", F.transform("found", lambda a: F.struct(
                    a["item_id"].alias("item_id"), _runs(F.col("w"), a, window).alias("places"))).alias("hits"))
                .select("id", "hash", F.filter("hits", lambda h: F.size(h["places"]) > 0).alias("hits"))
                .select("id", "hash",
                        F.size(F.array_distinct(F.flatten(F.col("hits.places")))).cast("long").alias("n_hit"),
                        F.array_distinct(F.col("hits.item_id")).alias("items"))
                .dropDuplicates(["id", "hash"]))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return matched.join(extended, same, "left").select(
        "doc_id", "text_hash", "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast(extended.schema["items"].dataType)).alias("items"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that are not contaminated, with all their columns and repeated rows.

    NULL and wordless texts are clean and stay; without benchmark items all documents do.
    """
    bad = find_contamination(documents, benchmark, **options).where("contaminated")
    bad_id, bad_hash = fresh(documents, "bad_id"), fresh(documents, "bad_hash")
    bad = materialize(bad.select(F.col("doc_id").alias(bad_id), F.col("text_hash").alias(bad_hash)), "contaminated")
    return documents.join(bad.hint("merge"), documents["doc_id"].eqNullSafe(bad[bad_id]) & (
        text_hash(documents["text"]) == bad[bad_hash]), "left_anti")
