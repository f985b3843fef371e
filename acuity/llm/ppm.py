"""Language-model scoring by prediction by partial matching over bytes.

A context trie is counted over the training texts: how often each byte follows
each context of up to ``ORDER`` bytes.  A byte seen after its longest context
gets that context's share; an unseen one pays the context's escape, estimated
by how many different bytes followed it, and is looked up after the next
shorter context, whose other bytes share what the excluded ones, those the
longer context would have coded, leave free.  The trie keeps every context and
grows with the training texts, so it is a table.  The trained trie does not
change while scoring: a byte's cost depends on the byte and its context alone.
Costs of the most frequent byte grams go to every task as a hash table that is
read for whole blocks of text at once; other grams are looked up by join.

Beside it stands a plain word-frequency score.  Frequent words are few and go
to every task; counts of rare words, which cannot be skewed, are joined.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acuity.llm.common import text_blocks
from acuity.plans.materialize import materialize

ORDER = 5                  # bytes of the longest context; at most 7
SHARED_GRAMS = 500_000     # at most so many byte grams, the most frequent, go to every task
WORD_SHARE = 1e-6          # a word is frequent when it makes at least this share of all tokens
END = 10                   # the byte that ends a text; normalised texts hold no other line feed
_BLOCK = 512 << 10         # bytes of text handled at once
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class LogTable:
    """An open-addressing hash table from 64-bit keys to floats, read for whole arrays."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        bits = max(4, int(2 * len(keys)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), np.uint64((1 << bits) - 1)
        self.keys = np.full(1 << bits, np.iinfo(np.uint64).max, np.uint64)
        self.values = np.zeros(1 << bits, np.float32)
        free = np.ones(1 << bits, bool)
        waiting, at = np.arange(len(keys)), (keys * _MULTIPLIER) >> self.shift
        while len(waiting):
            slots, first = np.unique(at, return_index=True)
            won = first[free[slots]]
            self.keys[at[won]], self.values[at[won]] = keys[waiting[won]], values[waiting[won]]
            free[at[won]] = False
            left = np.ones(len(waiting), bool)
            left[won] = False
            waiting, at = waiting[left], (at[left] + np.uint64(1)) & self.mask
        self.free = free

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The values, NaN for unknown keys."""
        found = np.full(len(keys), np.nan, np.float32)
        at, waiting = (keys * _MULTIPLIER) >> self.shift, np.arange(len(keys))
        while len(waiting):
            hit = (self.keys[at] == keys[waiting]) & ~self.free[at]
            found[waiting[hit]] = self.values[at[hit]]
            on = ~hit & ~self.free[at]
            waiting, at = waiting[on], (at[on] + np.uint64(1)) & self.mask
        return found


def _tail(gram: Column, length: int | Column) -> Column:
    """The last ``length`` bytes (7 at most) of a gram."""
    return gram.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.lit(8) * length) - 1)


def _before(gram: Column) -> Column:
    """A gram without its last byte."""
    return F.call_function("shiftrightunsigned", gram, F.lit(8))


def build_trie(grams: DataFrame, order: int = ORDER) -> DataFrame:
    """(k, escape, item, n, log) of every context of up to ``order`` bytes, from all (item, n) of the longest grams.

    Rows without ``escape`` are grams, a context of k bytes and the byte after
    it, with their count and log10 share of the context.  Rows with it are the
    contexts, with the log10 cost of an escape.
    """
    tails = [F.struct(F.lit(k).alias("k"), (_tail(F.col("item"), k + 1) if k < order else F.col("item")).alias("item"))
             for k in range(order + 1)]
    context = Window.partitionBy("k", "context")        # at most 256 rows each
    nodes = materialize(
        grams.select("n", F.inline(F.array(*tails))).groupBy("k", "item").agg(F.sum("n").alias("n"))
        .withColumn("context", _before(F.col("item")))
        .withColumns({"kinds": F.count("*").over(context), "total": F.sum("n").over(context)})
        .withColumn("share", F.col("n") / (F.col("total") + F.col("kinds"))), "trie_nodes")
    shorter = nodes.select((F.col("k") + 1).alias("k"), F.col("item").alias("tail"), F.col("share").alias("excluded"))
    free = F.greatest(1 - F.sum(F.coalesce("excluded", F.lit(1 / 256))), F.lit(1e-12))
    escapes = (nodes.withColumn("tail", _tail(F.col("item"), F.col("k"))).join(shorter, ["k", "tail"], "left")
               .groupBy("k", F.col("context").alias("item"))
               .agg(F.log10(F.first(F.col("kinds") / (F.col("total") + F.col("kinds"))) / free).alias("log")))
    return materialize(
        nodes.select("k", F.lit(False).alias("escape"), "item", "n", F.log10("share").alias("log")).unionByName(
            escapes.select("k", F.lit(True).alias("escape"), "item", F.lit(None).cast("long").alias("n"), "log")), "trie")


def gram_costs(asked: DataFrame, trie: DataFrame, order: int = ORDER) -> DataFrame:
    """(gram, cost): log10 probability of each distinct ``gram``'s last byte after the bytes before it."""
    gram = F.col("gram")
    whole = trie.where((F.col("k") == order) & ~F.col("escape")).select(
        F.col("item").alias("gram"), F.col("log").alias("cost"))
    steps = [F.struct(F.lit(k).alias("k"), F.lit(escape).alias("escape"), item.alias("item"))
             for k in range(order + 1)
             for escape, item in ((False, _tail(gram, k + 1)), (True, _tail(_before(gram), k)))
             if escape or k < order]
    steps = asked.join(whole, "gram", "left_anti").select("gram", F.inline(F.array(*steps)))
    # Very short strings are in many grams, but there are few; longer ones cannot be skewed.
    short, key = F.col("item").between(0, 0xFFFF), ["k", "escape", "item"]
    logs = trie.select(*key, "log")
    found = steps.where(short).join(F.broadcast(logs.where(short)), key, "left").unionByName(
        steps.where(~short).join(logs.where(~short), key, "left"))
    cost = F.lit(-float(np.log10(256)))
    for k in range(order + 1):
        seen, escape = (F.max(F.when((F.col("k") == k) & (F.col("escape") == e), F.col("log"))) for e in (False, True))
        cost = F.coalesce(seen, F.coalesce(escape, F.lit(0.0)) + cost)
    return asked.join(whole, "gram").select("gram", "cost").unionByName(found.groupBy("gram").agg(cost.alias("cost")))


def frequent_grams(trie: DataFrame, order: int, most: int) -> LogTable:
    """Costs of the most frequent of the longest grams, ``most`` at most."""
    grams = trie.where((F.col("k") == order) & ~F.col("escape"))
    sizes = grams.groupBy(F.floor(8 * F.log2("n")).alias("size")).agg(F.min("n").alias("n"), F.count("*").alias("grams"))
    least, taken = None, 0
    for row in sorted(sizes.collect(), key=lambda r: -r.n):
        taken += row.grams
        if taken > most:
            break
        least = row.n
    kept = grams.where(F.col("n") >= F.lit(least).cast("long")).select("item", F.col("log").cast("float")).toArrow()
    return LogTable(kept["item"].to_numpy().view(np.uint64), kept["log"].to_numpy())


def normalised(text: bytes | None) -> list[bytes]:
    """Lower-case (A-Z) words of a UTF-8 text."""
    return (text or b"").lower().split()


def _grams(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every byte with its context, which of them belong to a text, and where each text starts."""
    data = np.frombuffer(bytes([END]) * order + bytes([END]).join(t + bytes([END]) * order for t in texts), np.uint8)
    # Each text is followed by order + 1 end bytes (the last text by order); the first of them is its own.
    lengths = np.array([len(t) for t in texts])
    starts = np.concatenate([[0], np.cumsum(lengths + order + 1)[:-1]])
    grams = np.zeros(len(data) - order, np.uint64)
    for i in range(order + 1):
        grams = (grams << np.uint64(8)) | data[i:len(data) - order + i]
    own = np.zeros(len(grams) + 1, np.int8)
    own[starts] += 1
    np.add.at(own, starts + lengths + 1, -1)
    return grams, np.cumsum(own[:-1]).astype(bool), starts


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(side) for side in zip(*parts))
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


def count_training(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """(kind, item, n) over all texts: byte grams (kind 0) and word hashes (kind 1), with their counts."""
    def count(batches):
        parts: list[list] = [[], []]

        def rows(kind):
            items, n = _merged(parts[kind])
            parts[kind] = []
            for at in range(0, len(items), 100_000):
                part = items[at:at + 100_000]
                yield pa.record_batch([pa.array(np.full(len(part), kind, np.int8)), pa.array(part.view(np.int64)),
                                       pa.array(n[at:at + 100_000])], names=["kind", "item", "n"])

        for batch in batches:
            for block in text_blocks(batch, 0, _BLOCK):
                words = [normalised(t) for t in block.column(0).to_pylist()]
                grams, own, _ = _grams([b" ".join(w) for w in words], order)
                parts[0].append(np.unique(grams[own], return_counts=True))
                counted = Counter(w for text in words for w in text)
                counted[b""] = len(words)
                parts[1].append((_hashes(counted), np.fromiter(counted.values(), np.int64)))
                for kind in (0, 1):
                    if sum(len(keys) for keys, _ in parts[kind]) > 1_000_000:
                        parts[kind] = [_merged(parts[kind])]
                        if len(parts[kind][0][0]) > 500_000:
                            yield from rows(kind)
        for kind in (0, 1):
            if parts[kind]:
                yield from rows(kind)

    return (texts.select(F.col("text").cast("binary").alias("text"))
            .mapInArrow(count, "kind byte, item long, n long").groupBy("kind", "item").agg(F.sum("n").alias("n")))


def _hashes(words) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _rare_grams(grams: np.ndarray, text: np.ndarray, n_texts: int) -> pa.Array:
    """For each text, its distinct grams with their counts; ``text`` numbers the text of every gram, in order."""
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    first = np.flatnonzero(np.concatenate([[True], (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])])[:len(grams)])
    counts = np.diff(np.append(first, len(grams)))
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(text[first], np.arange(n_texts + 1)), pa.int32()),
        pa.StructArray.from_arrays([pa.array(grams[first].view(np.int64)), pa.array(counts, pa.int64())], ["gram", "n"]))


def score_texts(documents: DataFrame, training: DataFrame, order: int = ORDER, shared_grams: int = SHARED_GRAMS,
                word_share: float = WORD_SHARE) -> DataFrame:
    """Every document's n_tokens, n_known, train_tokens, base_score and score.

    Tokens are the lower-case (A-Z) words and one end per text.  ``base_score``
    adds up log10((c + 0.5) / (N + 0.5 (V + 1))) with a token's training count
    c.  ``score`` is the byte model's log10 probability of the words, joined by
    single spaces, and the end.  A NULL text is empty: only its end is scored.
    Repeated rows are scored one by one.  Without training texts every byte
    costs log10(256) and no token is known.
    """
    spark = documents.sparkSession
    counts = materialize(count_training(training, order), "training_counts")
    grams, words = (counts.where(F.col("kind") == kind).drop("kind") for kind in (0, 1))
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    trie = build_trie(grams, order)
    frequent = words.where(F.col("n") >= max(word_share * tokens, 1)).toPandas()    # at most 1 / word_share words
    by_hash = np.argsort(frequent["item"].to_numpy(np.int64).view(np.uint64))
    shared = spark.sparkContext.broadcast((
        frequent_grams(trie, order, shared_grams), frequent["item"].to_numpy(np.int64).view(np.uint64)[by_hash],
        np.log10(frequent["n"].to_numpy(np.float64)[by_hash] + 0.5)))

    def score(batches):
        known_grams, known_hashes, known_logs = shared.value
        for batch in batches:
            for block in text_blocks(batch, 1, _BLOCK):
                texts = [normalised(t) for t in block.column(1).to_pylist()]
                grams, own, starts = _grams([b" ".join(w) for w in texts], order)
                costs = np.zeros(len(grams))
                costs[own] = known_grams.get(grams[own])
                rare_at = np.flatnonzero(np.isnan(costs))
                costs[rare_at] = 0
                bags = [Counter(w) for w in texts]
                for bag in bags:
                    bag[b""] = 1
                vocabulary = list(set().union(*bags))
                hashes = _hashes(vocabulary)
                place = np.minimum(np.searchsorted(known_hashes, hashes), max(len(known_hashes) - 1, 0))
                hit = known_hashes[place] == hashes if len(known_hashes) else np.zeros(len(hashes), bool)
                logs = dict(zip(vocabulary, np.where(hit, known_logs[place] if len(known_logs) else 0, np.nan).tolist()))
                number = dict(zip(vocabulary, hashes.view(np.int64).tolist()))
                rows = []
                for bag in bags:
                    base, known, rare = 0.0, 0, []
                    for word, n in bag.items():
                        log = logs[word]
                        if log == log:
                            base += n * log
                            known += n
                        else:
                            rare.append({"word": number[word], "n": n})
                    rows.append((sum(bag.values()), known, base, rare))
                columns = list(zip(*rows))
                yield pa.record_batch([
                    block.column(0), pa.array(columns[0], pa.int64()),
                    pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64()),
                    pa.array(np.add.reduceat(costs, starts)),
                    pa.array(columns[3], pa.list_(pa.struct([("word", pa.int64()), ("n", pa.int64())]))),
                    _rare_grams(grams[rare_at], np.searchsorted(starts, rare_at, "right") - 1, len(texts))],
                    names=["doc_id", "n_tokens", "known", "logs", "score", "rare", "rare_grams"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = materialize(documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        score, f"doc_id {kind}, n_tokens long, known long, logs double, score double, "
               "rare array<struct<word: long, n: long>>, rare_grams array<struct<gram: long, n: long>>").withColumn("row", F.monotonically_increasing_id()),
        "scored_texts")
    rare = (scored.select("row", F.inline("rare")).join(words.toDF("word", "c"), "word", "left")
            .groupBy("row").agg(F.sum(F.col("n") * F.log10(F.coalesce("c", F.lit(0)) + 0.5)).alias("rare_logs"),
                                F.sum(F.when(F.col("c") > 0, F.col("n")).otherwise(0)).alias("rare_known")))
    grams = scored.select("row", F.inline("rare_grams"))
    costs = (grams.join(gram_costs(grams.select("gram").distinct(), trie, order), "gram")
             .groupBy("row").agg(F.sum(F.col("n") * F.col("cost")).alias("rare_costs")))
    return scored.drop("rare", "rare_grams").join(rare, "row", "left").join(costs, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
         - F.col("n_tokens") * float(np.log10(tokens + 0.5 * (kinds + 1)))).alias("base_score"),
        (F.col("score") + F.coalesce("rare_costs", F.lit(0.0))).alias("score"))
