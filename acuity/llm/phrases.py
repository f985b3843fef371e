"""Phrase collocation mining by Toivonen's sampling method.

A sample of the documents proposes the phrases that are probably frequent.  One
pass over all documents then counts exactly every word, and every longer phrase
whose two parts, the phrase without its last and without its first word, are
proposed: the proposed phrases and their negative border.  A phrase that turns
out frequent without having been proposed is a border failure, as longer phrases
around it went uncounted.  Failures join the proposals, and another pass counts
only what they add, until none is left; a phrase is counted in one pass only.

Proposals go to every task as a bit table of bounded size.  A wrongly set bit
makes a pass count more than it must, and changes no count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acuity.llm.common import text_blocks
from acuity.plans.materialize import materialize

SUPPORT = 10            # occurrences that make a phrase frequent
LONGEST = 3             # words of the longest phrases
CONFIDENCE = 50         # a phrase goes when a longer one around it has this percentage of its occurrences
SAMPLE_PERCENT = 10     # documents that propose phrases
SAMPLE_SUPPORT = 2      # occurrences in the sample that propose a phrase
TABLE_BITS = 28         # the bit table takes at most 2 ** 28 bits, 32 MB

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_NORMAL = bytes(10 if c in _BREAKS else 32 if c == 9 else c for c in range(256))
_BLOCK = 1 << 20        # bytes of text handled at once
_STEP, _SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


class Proposals:
    """A set of phrases, known by one bit each."""

    def __init__(self, bits: int, table: np.ndarray):
        self.shift, self.table = np.uint64(64 - bits), table

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at = (hashes * _SPREAD) >> self.shift
        return (self.table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def __or__(self, other: Proposals) -> Proposals:
        return Proposals(64 - int(self.shift), self.table | other.table)


def _word_hashes(words: list[bytes], lang: bytes) -> np.ndarray:
    seed = xxhash.xxh3_64_intdigest(lang)
    return np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in words), np.uint64, len(words))


def _longer(head: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of phrases from those of the phrases without their last words, and of these words."""
    return head * _STEP + word


def _spaced(texts: list[bytes]) -> bytes:
    """The texts in lower case (A-Z), a space after every word, and a line feed as a word of its own between pieces."""
    return b"\n".join(texts).lower().translate(_NORMAL).replace(b"\n", b" \n ") + b" "


def _numbered(data: bytes) -> tuple[np.ndarray, pa.Array]:
    """The number of every word in order, -1 between pieces, and the words by number."""
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 32) + 1
    kind, width = (pa.binary(), np.int32) if len(data) < 1 << 31 else (pa.large_binary(), np.int64)
    tokens = pa.Array.from_buffers(kind, len(ends), [
        None, pa.py_buffer(np.concatenate([[0], ends]).astype(width)), pa.py_buffer(data)]).dictionary_encode()
    words, ids = tokens.dictionary, tokens.indices.to_numpy().astype(np.int64)      # a word ends with its space
    blank, cut = (pc.index(words, pa.scalar(w, kind)).as_py() for w in (b" ", b"\n "))
    ids = ids[ids != blank]
    ids[ids == cut] = -1
    return ids, pc.binary_slice(words, 0, -1)


def phrase_counts(texts: DataFrame, longest: int = LONGEST, proposed: Proposals | None = None,
                  before: Proposals | None = None) -> DataFrame:
    """(lang, k, phrase, n): occurrences of the phrases of k words whose parts are ``proposed`` (None: all are).

    Phrases whose parts were already proposed ``before`` are left out, and with
    ``before`` words too.  The row with k = 0 has the number of words of a language.
    """
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast((proposed, before))

    def counted(lang: bytes, data: bytes):
        now, old = shared.value
        ids, words = _numbered(data)
        real = ids >= 0
        if not real.any():
            return

        def joined(heads: pa.Array, kinds: np.ndarray) -> pa.Array:
            return pc.binary_join_element_wise(heads.take(pa.array(kinds >> 32)), words.take(pa.array(kinds & 0xFFFFFFFF)),
                                               pa.scalar(b" ", words.type))

        hashes = _word_hashes(words.to_pylist(), lang) if now else np.zeros(len(words), np.uint64)
        at_word = hashes[ids]
        if old is None:
            yield pa.array([b""], words.type), np.array([real.sum()])
            numbers, n = np.unique(ids[real], return_counts=True)
            yield words.take(pa.array(numbers)), n
        # The phrases of one length: where they start, their numbers, hashes and texts, and which an earlier pass had.
        starts, kinds, found, names = np.flatnonzero(real), ids[real], at_word[real], words
        had = np.full(len(starts), old is not None)
        for k in range(2, longest + 1):
            if old:
                had &= old.has(found)
            if now:
                ready = now.has(found)
                starts, kinds, found, had = starts[ready], kinds[ready], found[ready], had[ready]
            if k > 2:
                unique, kinds = np.unique(kinds, return_inverse=True)
                names = joined(names, unique)
            both = np.flatnonzero(starts[1:] == starts[:-1] + 1)
            starts, had = starts[both], had[both] & had[both + 1]
            ends = ids[starts + k - 1]
            kinds, found = kinds[both] << 32 | ends, _longer(found[both], hashes[ends])
            unique, n = np.unique(kinds[~had], return_counts=True)
            yield joined(names, unique), n

    def count(batches):
        for block in (b for batch in batches for b in text_blocks(batch, 1, _BLOCK)):
            langs = block.column(0).dictionary_encode()
            for number, lang in enumerate(langs.dictionary.to_pylist()):
                texts = block.column(1).filter(pc.equal(langs.indices, number)).to_pylist()
                for phrases, n in counted(lang.encode(), _spaced(texts)):
                    for at in range(0, len(n), 50_000):
                        part = phrases.slice(at, 50_000).cast(pa.binary()).cast(pa.string())
                        yield pa.record_batch([pc.binary_join_element_wise(part, lang, "\n"),
                                               pa.array(n[at:at + 50_000].astype(np.int64))], names=["key", "n"])

    # One short key, the phrase and its language, makes grouping cheaper; no phrase holds a line feed.
    phrase = F.substring_index("key", "\n", 1)
    return (texts.select("lang", F.col("text").cast("binary")).mapInArrow(count, "key string, n long")
            .groupBy("key").agg(F.sum("n").alias("n"))
            .select(F.expr("substring(key, instr(key, '\n') + 1)").alias("lang"),
                    F.when(phrase == "", 0).otherwise(F.size(F.split(phrase, " "))).alias("k"), phrase.alias("phrase"), "n"))


def _table(phrases: DataFrame, bits: int, known: Proposals | None = None) -> Proposals | None:
    """The bit table of the phrases that are not ``known``, None without any.

    Only its 2 ** ``bits`` bits reach the driver, whatever the number of phrases.
    """
    shared = phrases.sparkSession.sparkContext.broadcast(known)

    def places(batches):
        for batch in batches:
            hashes = np.zeros(batch.num_rows, np.uint64)
            with np.errstate(over="ignore"):
                for i, (lang, text) in enumerate(zip(*(batch.column(c).to_pylist() for c in (0, 1)))):
                    whole, *rest = _word_hashes(text.encode().split(b" "), lang.encode())
                    for word in rest:
                        whole = _longer(whole, word)
                    hashes[i] = whole
            if shared.value is not None:
                hashes = hashes[~shared.value.has(hashes)]
            at = (hashes * _SPREAD) >> np.uint64(64 - bits)
            yield pa.record_batch([pa.array(at.astype(np.int64) + 1)], names=["place"])     # bitmaps count from 1

    pieces = (phrases.select("lang", "phrase").mapInArrow(places, "place long")
              .groupBy(F.bitmap_bucket_number("place").alias("piece"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect())
    table = np.zeros((1 << bits) // 8, np.uint8)
    for piece in pieces:
        table[(piece["piece"] - 1) * 4096:piece["piece"] * 4096] = np.frombuffer(piece["bits"], np.uint8)
    return Proposals(bits, table) if pieces else None


def frequent_phrases(documents: DataFrame, support: int = SUPPORT, longest: int = LONGEST,
                     sample_percent: int = SAMPLE_PERCENT, sample_support: int = SAMPLE_SUPPORT) -> DataFrame:
    """(lang, k, phrase, n) of every word and phrase of up to ``longest`` words with ``support`` occurrences or more.

    Documents need columns lang and text.  A row with k = 0 has the number of all
    words of its language.  The result does not depend on the sample.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(100)) < sample_percent)
    proposals = materialize(phrase_counts(sample, longest - 1).where((F.col("k") > 0) & (F.col("n") >= sample_support)),
                            "proposed_phrases")
    bits = min(TABLE_BITS, max(15, (16 * proposals.count()).bit_length()))
    proposed, before, parts = _table(proposals, bits) or Proposals(bits, np.zeros((1 << bits) // 8, np.uint8)), None, []
    while True:
        part = materialize(phrase_counts(texts, longest, proposed, before)
                           .where((F.col("k") == 0) | (F.col("n") >= support)), "counted_phrases")
        parts.append(part)
        failures = _table(part.where(F.col("k").between(1, longest - 1)), bits, proposed)
        if failures is None:
            break
        proposed, before = proposed | failures, proposed
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


def mine_phrases(documents: DataFrame, most: int = 2000, support: int = SUPPORT, longest: int = LONGEST,
                 confidence: int = CONFIDENCE, **sampling) -> DataFrame:
    """The ``most`` best collocations of every language: lang, rank, phrase, a, l, r, n, score.

    a counts the phrase, n all words of its language.  Cutting the phrase in two
    gives the counts l and r of its halves and floor(1000000 a a / (l r)); the cut
    with the lowest value counts, the earliest of equal ones.  A phrase inside a
    longer one that has ``confidence`` percent of its occurrences is left out.
    Equal scores rank by a, then by the phrase's bytes.

    A NULL lang is ``und``; NULL, empty and wordless texts have no words; repeated
    rows count each time; other columns are ignored; an empty table has no phrases.
    """
    found = materialize(frequent_phrases(documents, support, longest, **sampling), "frequent_phrases")
    totals = found.where("k = 0").select("lang", F.col("n").alias("total"))
    counts = found.where("k > 0").select("lang", "phrase", "n")
    phrases = found.where("k > 1").withColumnRenamed("n", "a")

    cuts = F.filter(F.transform(F.sequence(F.lit(1), F.lit(longest - 1)), lambda c: F.struct(
        c.alias("cut"), F.call_function("substring_index", F.col("phrase"), F.lit(" "), c).alias("head"),
        F.call_function("substring_index", F.col("phrase"), F.lit(" "), (c - F.col("k")).cast("int")).alias("tail"))),
        lambda c: c["cut"] < F.col("k"))
    halves = phrases.select("lang", "phrase", "k", "a", F.inline(cuts))
    for half, n in (("head", "l"), ("tail", "r")):
        halves = halves.join(counts.toDF("lang", half, n), ["lang", half])
    wide = [F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r")]        # products need more than 64 bits
    halves = halves.withColumns({"top": wide[0] * wide[0] * 1_000_000, "bottom": wide[1] * wide[2]})
    scored = halves.groupBy("lang", "phrase", "k", "a").agg(
        F.min(F.struct(F.expr("top div bottom").alias("score"), "cut", "l", "r")).alias("worst"))

    words, k = F.split("phrase", " "), F.col("k")
    inner = [F.when((k > size) & (k >= start + size - 1), F.array_join(F.slice(words, start, size), " "))
             for size in range(2, longest) for start in range(1, longest - size + 2)]
    around = (phrases.select("lang", "a", F.explode(F.array_compact(F.array(*inner))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = scored.join(around, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < confidence * F.col("a"), F.lit(True)))
    rows = kept.select("lang", "phrase", "a", "worst.l", "worst.r", "worst.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each share of a language first, so that no task ranks a whole language.
    share = F.pmod(F.xxhash64("phrase"), F.lit(256))
    best = rows.withColumn("place", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order)))
    ranked = best.where(F.col("place") <= most).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
