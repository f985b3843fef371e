"""Language identification with one bit-sliced Bloom filter over character n-grams.

Every language has a Bloom filter of its frequent n-grams, and the filters are
stored side by side: a table row holds one bit per language.  Looking an n-gram
up reads a few rows and ANDs them, which returns all languages that contain it
at once.  A text's votes are the per-language popcounts over its n-grams, freed
of the share that false positives add; the best-covered language wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTHS = (2, 3, 4)
UNDETERMINED = "und"
_PIECE = 1 << 20      # characters handled at once, so very long texts need no more memory
_MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _ngrams(text: str) -> Iterator[np.ndarray]:
    """Hashes of the text's n-grams, piece by piece; runs of non-letters count as one word boundary."""
    for start in range(0, len(text), _PIECE):
        piece = text[max(0, start - max(LENGTHS) + 1):start + _PIECE]
        codes = np.frombuffer(piece.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.concatenate([[0], np.where(_letters()[codes], codes, 0), [0]]).astype(np.uint64)
        codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
        if len(codes) < 3:
            continue
        grams, hashed = [], codes
        for n in range(2, max(LENGTHS) + 1):
            if len(codes) < n:
                break
            hashed = hashed[:-1] * np.uint64(0x100000001B3) + codes[n - 1:] + np.uint64(n)
            if n in LENGTHS:
                grams.append(hashed)
        mixed = np.concatenate(grams)
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(_MIX[0])
        yield mixed ^ (mixed >> np.uint64(29))


@dataclass
class LanguageFilter:
    """The learned filter: one column of 64-bit words per 64 languages."""

    languages: list[str]
    slices: np.ndarray          # rows x words; bit l of a row belongs to language l
    false_rate: np.ndarray      # share of unknown n-grams that a language's filter lets through
    coverage: np.ndarray        # share of a language's own n-grams that are in its filter

    def _rows(self, grams: np.ndarray) -> list[np.ndarray]:
        shift = np.uint64(64 - int(len(self.slices)).bit_length() + 1)
        return [(grams * np.uint64(m)) >> shift for m in _MIX]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a score from 0 to 1: the winner's share of the two best covers."""
        votes, total = np.zeros(64 * self.slices.shape[1]), 0
        for grams in _ngrams(text or ""):
            masks = np.bitwise_and.reduce([self.slices[r] for r in self._rows(grams)])
            octets = np.ascontiguousarray(masks).view(np.uint8).reshape(len(grams), -1)
            for i in range((len(self.languages) + 7) // 8):
                votes[8 * i:8 * i + 8] += np.bincount(octets[:, i], minlength=256) @ _OCTET_BITS
            total += len(grams)
        if not total or not self.languages:
            return UNDETERMINED, 0.0
        share = votes[:len(self.languages)] / total
        cover = np.maximum(0, (share - self.false_rate) / (1 - self.false_rate)) / self.coverage
        best = int(np.argmax(cover))
        second = np.max(np.delete(cover, best), initial=0)
        return self.languages[best], float(cover[best] / (cover[best] + second)) if cover[best] > 0 else 0.0


_OCTET_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(float)


def build_filter(counts: dict[str, tuple[np.ndarray, np.ndarray, int]]) -> LanguageFilter:
    """A filter from each language's frequent n-grams: hashes, counts, and the count of all its n-grams."""
    languages = sorted(counts)
    largest = max((len(grams) for grams, _, _ in counts.values()), default=1)
    rows = 1 << max(10, int(16 * largest).bit_length())
    built = LanguageFilter(languages, np.zeros((rows, max(1, -(-len(languages) // 64))), np.uint64),
                           np.zeros(len(languages)), np.ones(len(languages)))
    for i, language in enumerate(languages):
        grams, n, total = counts[language]
        bit, word = np.uint64(1 << (i % 64)), i // 64
        for r in built._rows(grams):
            built.slices[r, word] |= bit
        built.false_rate[i] = ((built.slices[:, word] & bit) != 0).mean() ** len(_MIX)
        built.coverage[i] = max(n.sum() / max(total, 1), 1e-9)
    return built


def learn_languages(labelled: DataFrame, sample: int = 4000, frequent: float = 5e-5) -> LanguageFilter:
    """Fit the filter on the text and lang columns.

    About ``sample`` documents of each language are read, chosen by a hash of
    their text (all, where a language has fewer); their n-grams are counted in
    Spark.  A language keeps the n-grams that make at least ``frequent`` of all
    its n-grams, so at most 1 / frequent of them reach the driver per language.
    Rows without text or lang teach nothing.
    """
    known = labelled.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return build_filter({})
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * share[F.col("lang")]

    def count(batches):
        for batch in batches:
            texts: dict[str, list[str]] = {}
            for lang, text in zip(*(batch.column(i).to_pylist() for i in (0, 1))):
                texts.setdefault(lang, []).append(text)
            for lang, own in texts.items():
                grams = [g for text in own for g in _ngrams(text)]
                if grams:
                    gram, n = np.unique(np.concatenate(grams), return_counts=True)
                    yield pa.record_batch([pa.array([lang] * len(gram)), pa.array(gram.view(np.int64)), pa.array(n)],
                                          names=["lang", "gram", "n"])

    counted = (known.where(drawn).mapInArrow(count, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).persist())
    totals = {r.lang: r.n for r in counted.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    if not totals:
        counted.unpersist()
        return build_filter({})
    floor = F.create_map(*[F.lit(x) for lang, n in totals.items() for x in (lang, frequent * n)])
    kept = counted.where(F.col("n") >= floor[F.col("lang")]).toPandas()
    counted.unpersist()
    return build_filter({lang: (g["gram"].to_numpy(np.int64).view(np.uint64), g["n"].to_numpy(), totals[lang])
                         for lang, g in kept.groupby("lang")})


def identify_languages(documents: DataFrame, model: LanguageFilter) -> DataFrame:
    """doc_id, lang_pred and score of every document; the other columns are not read.

    A text that is NULL or has no letter is ``und`` with score 0, as is every
    text when the model has learned no language.  A text with letters but
    without a known n-gram gets the first language, with score 0.  Repeated rows
    get equal predictions.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)    # at most 1 / frequent n-grams per language

    def predict(batches):
        for batch in batches:
            found = [shared.value.predict(text) for text in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array([f[0] for f in found], pa.string()),
                                   pa.array([f[1] for f in found], pa.float64())],
                                  names=["doc_id", "lang_pred", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
