"""Quality rules: a threshold table compiled into one projection of text ratios.

Every measure is a built-in Spark expression over a document's text, so the
verdict is computed inside the scan stage: no shuffle, no user functions, and
no state beyond one row.  Repeated three-word windows are compared by 64-bit
hashes within their own document.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acuity.llm.common import WORD, fresh, let, words_of

# Frequent function words of these languages.
STOP_WORD_LANGUAGES = ("en", "fr", "de", "es")
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "on", "was", "with", "as", "be", "this", "by",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "est", "que", "pour", "dans", "en", "par", "sur",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "ein", "eine", "nicht", "auf", "für", "im",
    "el", "los", "las", "y", "se", "del", "por", "con", "para", "una", "al", "lo", "no",
)

SYMBOLS = "#*$%&|<>"


class Threshold(NamedTuple):
    """A document passes when ``low <= measure <= high``; None leaves that side open.

    A rule with ``languages`` judges documents in these languages only.
    """

    rule: str
    measure: str
    low: float | None
    high: float | None
    languages: tuple[str, ...] | None = None


# The production table.  A stricter corpus changes these rows, not the code.
THRESHOLDS = (
    Threshold("length", "n_words", 50, None),
    Threshold("word_length", "mean_word_chars", 2, 20),
    Threshold("symbols", "symbols_per_word", None, 0.1),
    Threshold("shouting", "exclamations_per_word", None, 0.3),
    Threshold("stop_words", "stop_word_share", 0.02, None, STOP_WORD_LANGUAGES),
    Threshold("repeated_lines", "dup_line_share", None, 0.5),
    Threshold("repeated_words", "repeat_word_share", None, 0.5),
)


def _occurrences(text: Column, characters: str) -> Column:
    """How often the given ASCII characters occur in the text."""
    return sum((F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c), F.lit("")))
                for c in characters), F.lit(0))


def _covered_by_repeats(words: Column, n_words: Column) -> Column:
    """How many words lie in a three-word window that the text has at least twice.

    Each window becomes one long: its hash's upper bits above its position.  In
    sorted order, equal windows are neighbours, and the lower bits say where they are.
    """
    hashes = F.transform(F.slice(words, 1, F.greatest(n_words - 2, F.lit(0))),
                         lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    bits = F.length(F.bin(n_words))

    def repeated(ordered: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            return F.call_function("shiftrightunsigned", a.bitwiseXOR(b), bits) == 0
        return F.filter(ordered, lambda s, j: same(s, F.get(ordered, j + 1)) | same(s, F.get(ordered, j - 1)))

    def count(h: Column) -> Column:
        keys = F.transform(h, lambda x, i: F.call_function("shiftleft", x, bits).bitwiseOR(i.cast("long")))
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        covered = F.flatten(F.transform(let(F.sort_array(keys), repeated), lambda s: let(
            s.bitwiseAND(mask), lambda i: F.array(i, i + 1, i + 2))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
            F.size(F.array_distinct(covered)))

    return let(hashes, count)


def text_measures(text: Column) -> Column:
    """A struct of the counts and ratios that thresholds can name, from one text (NULL counts as empty)."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def counts(words: Column) -> Column:
        n_words = F.size(words)
        return F.struct(
            n_words.cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _occurrences(text, SYMBOLS).cast("long").alias("n_symbols"),
            _occurrences(text, "!").cast("long").alias("n_exclamations"),
            F.size(F.filter(words, lambda w: w.isin(*STOP_WORDS, *map(str.capitalize, STOP_WORDS))))
            .cast("long").alias("n_stop_words"),
            let(lines, lambda x: F.struct(
                F.size(x).cast("long").alias("n"),
                (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup"))).alias("lines"),
            _covered_by_repeats(words, n_words).cast("long").alias("n_repeat_words"))

    def ratios(c: Column) -> Column:
        words, n_lines = F.greatest(c["n_words"], F.lit(1)), F.greatest(c["lines"]["n"], F.lit(1))
        return F.struct(
            *[c[name].alias(name) for name in ("n_words", "word_chars", "n_symbols")],
            c["lines"]["dup"].alias("n_dup_lines"), c["n_repeat_words"].alias("n_repeat_words"),
            (c["word_chars"] / words).alias("mean_word_chars"),
            (c["n_symbols"] / words).alias("symbols_per_word"),
            (c["n_exclamations"] / words).alias("exclamations_per_word"),
            (c["n_stop_words"] / words).alias("stop_word_share"),
            (c["lines"]["dup"] / n_lines).alias("dup_line_share"),
            (c["n_repeat_words"] / words).alias("repeat_word_share"))

    return let(let(words_of(text), counts), ratios)


def language_of(documents: DataFrame) -> Column:
    """The documents' column ``lang``, NULL for all where there is none."""
    return F.col("lang") if "lang" in documents.columns else F.lit(None).cast("string")


def failed_rules(measures: Column | DataFrame, lang: Column, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> Column:
    """Names of the rules that the measures (a struct, or columns) break, in table order."""
    checks = []
    for t in thresholds:
        value, broken = measures[t.measure], F.lit(False)
        if t.low is not None:
            broken = broken | (value < t.low)
        if t.high is not None:
            broken = broken | (value > t.high)
        if t.languages is not None:
            broken = broken & F.coalesce(lang.isin(*t.languages), F.lit(False))
        checks.append(F.when(broken, F.lit(t.rule)))
    return F.array_compact(F.array(*checks))


def assess_quality(documents: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """Each document's measures, base verdict, broken rules and final verdict.

    Columns: doc_id, the measures, ``base_failed`` (under 50 words, or over half
    of them in repeated three-word windows), ``failed_rules`` and ``kept``.
    A NULL or blank text has zero words and fails; repeated rows are judged one
    by one; an empty table gives no rows.  Without a language (column ``lang`` is
    NULL or missing) the rules for certain languages are left out; other input
    columns are ignored.
    """
    lang, measures = fresh(documents, "doc_lang"), F.inline(F.array(text_measures(F.col("text"))))
    measured = documents.select("doc_id", language_of(documents).alias(lang), measures)
    judged = measured.withColumns({
        "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        "failed_rules": failed_rules(measured, F.col(lang), thresholds)}).drop(lang)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def keep_good_documents(documents: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """The documents that break no rule, with all their columns and repeated rows.

    NULL and empty texts break the rule of length; an empty table stays empty.
    """
    broken = fresh(documents, "broken_rules")
    verdict = let(text_measures(F.col("text")), lambda m: F.size(failed_rules(m, language_of(documents), thresholds)))
    return documents.withColumn(broken, verdict).where(F.col(broken) == 0).drop(broken)
