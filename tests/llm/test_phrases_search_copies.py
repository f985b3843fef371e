"""Phrase mining, ranked search and exact deduplication against plain Python versions of what they promise."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from acuity.llm import exact_dedup, phrases, queries, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def invented(draw: random.Random, vocabulary: list[str], n: int) -> str:
    """Made-up text in which the first words of the vocabulary are the most frequent."""
    return " ".join(vocabulary[int(draw.random() ** 3 * len(vocabulary))] for _ in range(n))


# ---- phrases -----------------------------------------------------------------------------

PHRASE_SCHEMA = "lang string, text string, phrase string, n string"


@pytest.fixture(scope="module")
def phrase_rows():
    draw = random.Random(1)
    vocabulary = [f"w{i}" for i in range(30)] + ["É", "x.", "B", "b,", "A\tA", "\x0bq", "a  a"]
    rows = [(draw.choice(["en", "fr", None, "", "e\nn"]), invented(draw, vocabulary, draw.randint(0, 60)), "mine", "7")
            for _ in range(300)]
    return [*rows, ("en", None, None, None), ("en", "", "", ""), ("de", " \t.,;\n", "", ""),
            ("long", "again and " * 30_000, "", ""), *[("fr", "to be. or not", "", "")] * 12]


def best_phrases(rows, most, support, confidence=50):
    counts, total = defaultdict(Counter), Counter()
    for lang, text, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, c in counts.items():
        frequent, ranked = {p: a for p, a in c.items() if len(p) > 1 and a >= support}, []
        for p, a in frequent.items():
            score, _, left, right = min((1_000_000 * a * a // (c[p[:k]] * c[p[k:]]), k, c[p[:k]], c[p[k:]])
                                        for k in range(1, len(p)))
            if not any(len(q) > len(p) and 100 * b >= confidence * a and p in (q[:-1], q[1:]) for q, b in frequent.items()):
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize(("support", "sample"), [(10, 10), (3, 10), (3, 100), (2, 0)])
def test_phrases_match_a_full_count_whatever_the_sample(spark, phrase_rows, support, sample):
    documents = spark.createDataFrame(phrase_rows, PHRASE_SCHEMA).repartition(4)
    found = phrases.mine_phrases(documents, most=50, support=support, sample_percent=sample)
    assert sorted(map(tuple, found.collect())) == best_phrases(phrase_rows, 50, support)


def test_a_missed_phrase_is_counted_in_one_later_pass(spark, phrase_rows):
    documents = spark.createDataFrame(phrase_rows, PHRASE_SCHEMA)
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    everything = {r[:3]: r.n for r in phrases.phrase_counts(texts).collect()}
    halves = [phrases._table(spark.createDataFrame(
        [k for i, k in enumerate(everything) if k[1] in (1, 2) and i % 2 == side], "lang string, k int, phrase string"), 20)
        for side in (0, 1)]
    first = phrases.phrase_counts(texts, proposed=halves[0]).collect()
    second = phrases.phrase_counts(texts, proposed=halves[0] | halves[1], before=halves[0]).collect()
    assert len(first) > 100 and len(second) > 100
    assert Counter((r[:3], r.n) for r in first + second) == Counter(everything.items())


def test_phrases_of_an_empty_table(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], PHRASE_SCHEMA)).count() == 0


# ---- search ------------------------------------------------------------------------------

def best_matches(documents, items, top=10):
    texts = [(i, Counter(TERM.findall(lower(text)))) for i, text, *_ in documents]
    texts = [(i, c, c.total()) for i, c in texts if c]
    n, words, df = len(texts), sum(t[2] for t in texts), Counter(w for _, c, _ in texts for w in c)
    asked, out = defaultdict(set), []
    for item, text, *_ in items:
        asked[item] |= set(TERM.findall(lower(text)))
    for item, terms in asked.items():
        scores = [(-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1)))
                        * (10**9 * c[w] // (1000 * c[w] + 8 * (10 + 90 * length * n // words))) for w in terms if w in c),
                   i is None, i or 0, i) for i, c, length in texts]
        best = sorted((s for s in scores if s[0] < 0), key=lambda s: s[:3])[:top]
        out += [(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(best, 1)]
    return Counter(out)


@pytest.mark.parametrize(("query_terms", "postings"), [(1_000_000, 4_000_000), (60, 900)])
def test_search_matches_scoring_every_document(spark, monkeypatch, query_terms, postings):
    monkeypatch.setattr(search, "_POSTINGS", postings)
    draw, vocabulary = random.Random(3), [f"w{i}" for i in range(200)] + ["É", "Zz"]
    documents = [(i, None if i % 50 == 7 else invented(draw, vocabulary, draw.randint(0, 80)), "s", 1) for i in range(2000)]
    documents += [(5, "w3 w3", "", 0), (None, "w3-w9_w9", "", 0), (9000, "w150 " * 30_000, "", 0), (9001, "...", "", 0)]
    documents += [(9100 + i, "W3 w9 w9", "", 0) for i in range(15)]       # equal scores
    items = [(i, invented(draw, vocabulary, 12), 0) for i in range(20)]
    items += [(None, "w9 zz W9", 0), (77, None, 0), (78, "?!", 0), (79, "unknown", 0), (5, "w199", 0), (5, "w199", 0)]
    found = search.ranked_search(spark.createDataFrame(documents, "doc_id long, text string, item_id string, n long").repartition(5),
                                 spark.createDataFrame(items, "item_id long, text string, doc_id long"), query_terms=query_terms)
    assert Counter(map(tuple, found.collect())) == best_matches(documents, items)


def test_bounded_lists_bring_the_same_best_documents():
    draw = np.random.default_rng(4)
    for _ in range(50):
        lists = [(np.sort(draw.choice(5000, size, replace=False)), draw.integers(1, high, size))
                 for size, high in zip(draw.integers(1, 5000, 8), draw.integers(2, 1000, 8))]
        total = np.zeros(5000, np.int64)
        for numbers, scores in lists:
            total[numbers] += scores
        expected = np.argsort(-total, kind="stable")[:10]
        expected = expected[total[expected] > 0]
        for short in (0, 500, 5000):
            best, scores = search.best_documents(lists, 5000, 10, short=short)
            assert best.tolist() == expected.tolist() and scores.tolist() == total[expected].tolist()


def test_search_without_documents_or_queries(spark):
    none = spark.createDataFrame([], "doc_id long, text string, item_id long")
    some = spark.createDataFrame([(1, "a word", 2)], "doc_id long, text string, item_id long")
    assert search.ranked_search(none, some).count() == 0
    assert search.ranked_search(some, none).count() == 0


# ---- copies ------------------------------------------------------------------------------

def copies(rows):
    groups, out = defaultdict(list), Counter()
    for i, text, *_ in rows:
        groups[lower(text)].append(i)
    for ids in groups.values():
        keep = max(ids, key=lambda i: (i is not None, i or 0))
        out.update((i, keep, len(ids)) for i in ids)
    return out, len(groups)


@pytest.fixture(scope="module")
def copied_rows():
    draw = random.Random(5)
    texts = [None, "", "a", "A", "É", "é", "b ", "b", "long " * 50_000, *(invented(draw, ["x", "Y", "z"], 3) for _ in range(9))]
    return [(draw.randint(0, 300) if i % 40 else None, draw.choice(texts), "x", i) for i in range(500)]


COPY_SCHEMA = "doc_id long, text string, place string, size long"


def test_copies_are_found_across_runs_of_the_stream(spark, copied_rows, scratch):
    path = f"{scratch}/texts.parquet"
    for end, (start, parts) in {300: (0, 3), 500: (300, 2)}.items():
        spark.createDataFrame(copied_rows[start:end], COPY_SCHEMA).repartition(parts).write.mode("append").parquet(path)
        found = exact_dedup.find_copies(spark, path, f"{scratch}/state", files_per_batch=1)
        expected, groups = copies(copied_rows[:end])
        assert Counter((r.doc_id, r.keep_id, r.group_size) for r in found.collect()) == expected
        assert found.where("kept").count() == groups


def test_equal_digests_of_different_texts_are_told_apart(spark, copied_rows, scratch):
    path = f"{scratch}/texts.parquet"
    spark.createDataFrame(copied_rows, COPY_SCHEMA).repartition(3).write.parquet(path)
    found = exact_dedup.find_copies(spark, path, f"{scratch}/state", lambda t: F.substring(t, 1, 1).cast("binary"))
    expected, groups = copies(copied_rows)
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in found.collect()) == expected
    assert found.where("kept").count() == groups


def test_copies_in_an_empty_table_and_without_python_workers(spark, scratch):
    spark.createDataFrame([], COPY_SCHEMA).write.parquet(f"{scratch}/texts.parquet")
    found = exact_dedup.find_copies(spark, f"{scratch}/texts.parquet", f"{scratch}/state")
    assert found.count() == 0
    assert not re.search("Python|Arrow", found._jdf.queryExecution().toString())


# ---- the jobs over a table location ------------------------------------------------------

def test_jobs_report_every_document(spark, small):
    documents = spark.read.parquet(f"{small}/documents.parquet").collect()
    expected, _ = copies([(r.doc_id, r.text) for r in documents])
    found = queries.exact_copies(spark, small)
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in found.collect()) == expected
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    items = spark.read.parquet(f"{small}/benchmark.parquet").select("item_id", "text").collect()
    assert Counter(map(tuple, queries.benchmark_search(spark, small).collect())) == best_matches(
        [(r.doc_id, r.text) for r in documents], [tuple(r) for r in items])
    assert sorted(map(tuple, queries.collocations(spark, small).collect())) == best_phrases(
        [(r.lang, r.text) for r in documents], 2000, 10)
