"""Corpus operators on small invented rows, each against a plain Python version of what it promises."""

from __future__ import annotations

import hashlib
import io
import math
import os
import re
import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from acuity.llm import (components, decontamination, language_id, line_dedup, mixing, ppm, quality, simhash,
                        suffix_dedup, token_counts, warc)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, rank int, keep string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(seed: int, n: int) -> str:
    """Invented words; the same seed gives the same text."""
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(list("abcdefgh"), 4)) for _ in range(n))


LONG = words(1, 300)
PASSAGE = words(2, 40)
# Invented rows: NULLs, empty, blank and long texts, repeated rows, one id with two texts, clashing column names.
TEXTS = [
    (1, LONG), (2, LONG), (3, LONG.replace("a", "b", 1)), (4, None), (5, ""), (6, " \t\n "), (7, f"Head {PASSAGE} tail"),
    (8, f"{words(3, 60)}\n{PASSAGE}\nFooter line\n"), (8, f"{words(3, 60)}\n{PASSAGE}\nFooter line\n"), (9, "one"), (9, "two"),
    (None, f"footer LINE \nÉtude {words(4, 80)}"), (11, "x" * 500), (12, words(5, 20000)), (13, "The cat. THE cat, Ünï!!"),
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en" if k % 2 else None, None if k % 5 == 0 else f"s{k % 3}", len(t or ""), "given", k, "mine")
            for k, (i, t) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_counts_match_plain_python(documents, empty):
    found = Counter((r.doc_id, r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words, r.base_failed)
                    for r in quality.assess_quality(documents).collect())
    expected = Counter()
    for i, text in TEXTS:
        w = WORD.findall(text or "")
        runs = list(zip(w, w[1:], w[2:]))
        twice, lines = Counter(runs), [x for x in (text or "").split("\n") if WORD.search(x)]
        covered = {j + k for j, run in enumerate(runs) if twice[run] > 1 for k in range(3)}
        expected[(i, len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered),
                  len(w) < 50 or 100 * len(covered) > 50 * len(w))] += 1
    assert found == expected
    assert quality.assess_quality(empty).count() == 0
    assert quality.keep_good_documents(documents).columns == documents.columns


def test_clean_texts_in_any_language_are_kept(spark):
    draw = np.random.default_rng(7)
    texts = {lang: " ".join(draw.choice(w.split(), 120)) + "." for lang, w in {     # made-up texts of real words
        "ru": "и в не на человек время дело жизнь день рука работа слово место вопрос сторона страна мир случай дом",
        "el": "και το να η άνθρωπος χρόνος ζωή ημέρα χέρι δουλειά λέξη μέρος ερώτηση χώρα κόσμος σπίτι νερό φως",
        "en": "the of and to people time life day hand work word place question side country world house water",
        "none": "zug blen torv mipp drast folk wenn grup hast lomp trin vask plod"}.items()}
    rows = [(1, texts["ru"], "ru"), (2, texts["el"], "el"), (3, texts["en"], "en"), (4, texts["none"], "en"), (5, texts["ru"], None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id: r.kept for r in quality.assess_quality(documents).collect()} == {1: True, 2: True, 3: True, 4: False, 5: True}
    assert {r.doc_id for r in quality.keep_good_documents(documents).collect()} == {1, 2, 3, 5}
    assert quality.keep_good_documents(documents.drop("lang")).count() == 5


def test_mix_meets_targets_and_repeats_itself(spark, documents, empty):
    rows = [(i, words(i, 5 + i % 40), "big" if i % 3 else f"s{i % 4}") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = [r.asDict() for r in mixing.plan_mix(docs).collect()]
    again = mixing.plan_mix(docs.repartition(7)).collect()
    assert {r["doc_id"]: r["copies"] for r in plan} == {r.doc_id: r.copies for r in again}
    total = sum(r["size"] for r in plan)
    targets = {r["source"]: r["target"] for r in plan}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        own = [r for r in plan if r["source"] == source]
        assert abs(sum(r["copies"] * r["size"] for r in own) - target) <= 60
        assert max(r["copies"] for r in own) <= 2 and target <= 2 * own[0]["source_size"] + 1e-6
    assert mixing.take_mix(docs).count() == sum(r["copies"] for r in plan)
    assert mixing.take_mix(documents).columns == documents.columns
    assert mixing.plan_mix(documents).count() == len(TEXTS) and mixing.plan_mix(empty).count() == 0


def test_contamination_finds_every_shared_window(spark, documents, empty):
    items = [(100, PASSAGE), (101, "one"), (102, None), (103, "the CAT"), (104, words(9, 30)), (100, PASSAGE)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    token = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def cut(text):
        return token.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))

    windows = {}
    for item, text in items:
        w = cut(text)
        n = min(13, len(w))
        for k in range(len(w) - n + 1 if w else 0):
            windows.setdefault(tuple(w[k:k + n]), set()).add(item)
    expected = set()
    for i, text in TEXTS:
        w, hit, found = cut(text), set(), set()
        for window, owners in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= owners
        expected.add((i, len(w), len(hit), tuple(sorted(found)), bool(hit) and 20 * len(hit) >= len(w)))
    got = {(r.doc_id, r.n_words, r.n_hit, tuple(sorted(r["items"])), r.contaminated)
           for r in decontamination.find_contamination(documents, benchmark).collect()}
    assert got == expected
    clean = decontamination.drop_contaminated(documents, benchmark)
    assert clean.columns == documents.columns and clean.where("doc_id IN (7, 8, 13)").count() == 0
    assert clean.where("doc_id IN (1, 2, 3, 4)").count() == 4
    assert decontamination.find_contamination(empty, benchmark).count() == 0
    assert decontamination.find_contamination(documents, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_language_filter_tells_invented_languages_apart(spark, documents, empty):
    def speak(lang, seed):
        draw = np.random.default_rng(seed)
        parts = {"aa": ["ka", "ro", "mi"], "bb": ["shu", "lef", "ong"]}[lang]
        return " ".join("".join(draw.choice(parts, 3)) for _ in range(30))

    rows = [(speak(lang, 10 * k), lang) for k in range(40) for lang in ("aa", "bb")] + [(None, "aa"), ("kamiro", None)]
    model = language_id.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ["aa", "bb"]
    assert all(model.predict(speak(lang, 7 + 10 * k))[0] == lang for k in range(20) for lang in ("aa", "bb"))
    found = language_id.identify_languages(documents, model).collect()
    assert len(found) == len(TEXTS) and all(0 <= r.score <= 1 for r in found)
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {4, 5, 6}
    untaught = language_id.learn_languages(empty)
    assert untaught.predict("some words") == ("und", 0.0)
    assert language_id.identify_languages(empty, model).count() == 0


def test_token_counts_equal_the_library_and_fill_the_cache_once(spark, documents, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    cache = tempfile.mkdtemp(prefix="acuity-tokens-") + "/cache"
    special = spark.createDataFrame([(20, "a<|endoftext|>b <|ENDOFTEXT|> don't. Éá ΑΣ. naïve, 12")],
                                    "doc_id long, text string")
    given = documents.select("doc_id", "text").unionAll(special)
    tokenizer = Tokenizer.from_file(path)
    expected = Counter((r.doc_id, len((r.text or "").encode()),
                        len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)) for r in given.collect())
    for _ in range(2):
        found = token_counts.count_tokens(given, path, cache)
        assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in found.collect()) == expected
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("digest").distinct().count()
    assert token_counts.count_tokens(empty, path, cache).count() == 0


def test_near_duplicates_match_all_pairs(spark, documents, empty):
    base = words(6, 200).split()
    near = [(100 + k, " ".join(base[:k] + ["zz"] + base[k + 1:])) for k in range(0, 60, 2)]
    given = documents.select("doc_id", "text").unionAll(spark.createDataFrame(near, "doc_id long, text string"))
    rows = [(r.doc_id, simhash.fingerprint((r.text or "").encode())) for r in given.collect()]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if (rows[i][1] ^ rows[j][1]).bit_count() <= 3)
                 for i in range(len(rows))]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None)
             for g in set(group)}
    expected = Counter((rows[i][0], least[group[i]]) for i in range(len(rows)))
    found = simhash.near_duplicates(given).collect()
    assert Counter((r.doc_id, r.component_id) for r in found) == expected
    assert simhash.keep_one_per_group(given).count() == len(set(group))
    assert simhash.keep_one_per_group(documents).columns == documents.columns
    assert simhash.near_duplicates(empty).count() == 0


def test_large_group_links_connect_what_all_pairs_would():
    draw = np.random.default_rng(3)
    nodes = np.unique(np.uint64(0xABCDEF) ^ (np.uint64(1) << draw.integers(0, 40, 9000).astype(np.uint64))
                      ^ (np.uint64(1) << draw.integers(0, 60, 9000).astype(np.uint64)))
    links = simhash._close(nodes, 3)
    seen, todo = {int(nodes[0])}, [int(nodes[0])]
    near = {}
    for a, b in links:
        for x, y in zip(a.tolist(), b.tolist()):
            assert (x ^ y).bit_count() <= 3
            near.setdefault(x, []).append(y)
            near.setdefault(y, []).append(x)
    while todo:
        for other in near.get(todo.pop(), []):
            if other not in seen:
                seen.add(other)
                todo.append(other)
    assert len(seen) == len(nodes)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, k) for k in range(101, 120)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in components.connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, **{k: 100 for k in range(100, 120)}}


@pytest.mark.parametrize("keep_first", [False, True])
def test_frequent_lines_go_everywhere(spark, documents, empty, keep_first):
    rows = [(k, f"body {k}\n  Share THIS \n{'rare' if k < 3 else 'x'}") for k in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    cut = {r.doc_id: r.text for r in line_dedup.drop_frequent_lines(
        docs, min_documents=5, keep_first=keep_first).collect()}
    for k, text in rows:
        lines = [x for x in text.split("\n") if x.startswith("body") or x == "rare"
                 or keep_first and (k == 0 and "Share" in x or k == 3 and x == "x")]
        assert cut[k] == "\n".join(lines)
    unchanged = line_dedup.drop_frequent_lines(documents, min_documents=3)
    assert unchanged.columns == documents.columns and unchanged.count() == len(TEXTS)
    assert "ooter" not in "".join(r.text or "" for r in line_dedup.drop_frequent_lines(
        documents, min_documents=2).where("doc_id = 8").collect())
    assert line_dedup.drop_frequent_lines(empty).count() == 0


def test_repeated_passages_go_byte_for_byte(spark, documents, empty):
    shared = documents.select("doc_id", "text").where("doc_id != 9 OR doc_id IS NULL")
    seen, expected = {}, set()
    for i, text in sorted({(i, t) for i, t in TEXTS if i != 9}, key=lambda r: (r[0] is None, r[0] or 0)):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if seen.setdefault(data[at:at + 100], (i, at)) != (i, at):
                gone[at:at + 100] = True
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        expected.add((i, len(data), int(gone.sum()), hashlib.sha256(kept).hexdigest()))
    found = {(r.doc_id, r.n_bytes, r.n_removed, hashlib.sha256(r.kept).hexdigest())
             for r in suffix_dedup.remove_repeats(shared).collect()}
    assert found == expected
    assert suffix_dedup.remove_repeats(empty).count() == 0


def test_suffix_order_and_leaves():
    draw = np.random.default_rng(5)
    data = bytes(draw.integers(97, 99, 1500).astype(np.uint8))
    data += data[50:700] + b"y" * 300 + data[20:500]
    starts = np.arange(len(data) - 99)
    order, leaf = suffix_dedup.equal_strings(data, starts, 100)
    strings = [data[i:i + 100] for i in starts[order]]
    assert strings == sorted(strings)
    assert all((a == b) == (x == y) for a, b, x, y in zip(strings, strings[1:], leaf, leaf[1:]))


def test_word_scores_and_byte_probabilities(spark, documents, empty):
    training = documents.where("doc_id < 9")
    tokens = Counter(w for r in training.collect() for w in [*(r.text or "").encode().lower().split(), b""])
    total, kinds = sum(tokens.values()), len(tokens)
    expected = Counter()
    for i, text in TEXTS:
        own = [*(text or "").encode().lower().split(), b""]
        base = sum(math.log10((tokens[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in own)
        expected[(i, len(own), sum(tokens[w] > 0 for w in own), total, round(base, 6))] += 1
    found = ppm.score_texts(documents, training).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    assert all(r.score < 0 for r in found)
    assert ppm.score_texts(documents, empty).where("n_known > 0").count() == 0
    assert ppm.score_texts(empty, training).count() == 0


def test_byte_model_is_a_distribution(spark):
    text = b"the cat sat on the mat and the hat\n" * 20
    grams = Counter(int.from_bytes(text[i:i + 4], "big") for i in range(len(text) - 3))
    trie = ppm.build_trie(spark.createDataFrame(list(grams.items()), "item long, n long"), 3)
    contexts = (b"the", b"zzz", b"cat", b"zat")
    ahead = [(int.from_bytes(context + bytes([b]), "big"),) for context in contexts for b in range(256)]
    total = Counter()
    for r in ppm.gram_costs(spark.createDataFrame(ahead, "gram long"), trie, 3).collect():
        total[(r.gram >> 8).to_bytes(3, "big")] += 10 ** r.cost
    assert total == {context: pytest.approx(1, abs=1e-6) for context in contexts}


def test_byte_model_keeps_rare_contexts_of_large_corpora(spark):
    training = ["ab " * 1_000_000, PASSAGE, PASSAGE[:90]]
    asked = {1: PASSAGE, 2: PASSAGE[30:79] + " abba zebra", 3: "ab ab"}
    follow: dict[bytes, Counter] = {}
    for text in training:
        data = b"\n" * 5 + b" ".join(text.encode().split()) + b"\n"
        for gram, n in Counter(data[i:i + 6] for i in range(len(data) - 5)).items():
            for k in range(6):
                follow.setdefault(gram[5 - k:5], Counter())[gram[5]] += n

    def chance(context: bytes, byte: int) -> float:
        """The byte's share of its context, or of what shorter contexts leave free."""
        after = follow.get(context, Counter())
        whole = after.total() + len(after)
        if byte in after:
            return after[byte] / whole
        shorter = (lambda b: chance(context[1:], b)) if context else (lambda b: 1 / 256)
        return shorter(byte) * (len(after) / whole / (1 - sum(map(shorter, after))) if after else 1)

    expected = {}
    for i, text in asked.items():
        data = b"\n" * 5 + text.encode() + b"\n"
        expected[i] = pytest.approx(sum(math.log10(chance(data[j - 5:j], data[j])) for j in range(5, len(data))), rel=1e-5)
    texts = spark.createDataFrame(list(asked.items()), "doc_id long, text string")
    corpus = spark.createDataFrame([(t,) for t in training], "text string")
    assert {r.doc_id: r.score for r in ppm.score_texts(texts, corpus).collect()} == expected
    assert {r.doc_id: r.score for r in ppm.score_texts(texts, corpus, shared_grams=20).collect()} == expected


def test_archives_round_trip_and_reject_damage(spark):
    rows = [(1, "http://a", "<p>x</p>"), (2, "http://b", "<p>x</p>"), (3, None, None), (4, "http://d", "é" * 5000),
            (None, "http://e", "alone"), (4, "http://d", "é" * 5000)] + [(k, f"http://{k}", words(k, 50)) for k in range(10, 300)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    found = warc.archive_pages(pages).collect()
    top = {html or "": max((i for i, _, h in rows if (h or "") == (html or "") and i), default=None) for _, _, html in rows}
    expected = Counter((i, len((h or "").encode()), warc.payload_digest((h or "").encode()),
                        "response" if i == top[h or ""] else "revisit", None if i == top[h or ""] else top[h or ""])
                       for i, _, h in rows)
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found) == expected
    assert warc.archive_pages(pages.limit(0)).count() == 0

    headers = {"WARC-Type": "response", "WARC-Record-ID": "<urn:page:1>", "WARC-Date": "1970-01-01T00:00:00Z"}
    archive = io.BytesIO()
    warc.write_archive(archive, (warc.encode_record(headers, bytes([65 + k]) * 9000) for k in range(3)), b"")
    whole = archive.getvalue()
    assert [r.block[:1] for r in warc.read_archive(io.BytesIO(whole))] == [b"A", b"B", b"C"]
    with pytest.raises(warc.BadRecord):
        list(warc.read_archive(io.BytesIO(whole[:-3])))
    with pytest.raises(warc.BadRecord):
        warc.decode_record(warc.encode_record(headers, b"abc") + b"x")


def test_every_archive_is_read_by_a_task_of_its_own(spark, scratch):
    pages = spark.createDataFrame([(k, f"http://{k}", words(k, 30), "x") for k in range(400)] + [(400, "http://long", "é" * 3_000_000, "x")],
                                  "page_id long, url string, html string, payload string").repartition(5)
    archives = warc.write_archives(warc.page_records(pages).repartition(4), f"{scratch}/archives")
    assert archives.count() == 4 and all(r.path.startswith("file:/") for r in archives.collect())
    read = warc.read_archives(archives).withColumn("task", F.spark_partition_id())
    assert read.select("task").distinct().count() == archives.count()
    assert read.agg(F.count("*"), F.max("payload_bytes")).first()[:] == (401, 6_000_000)
    with pytest.raises(TypeError):
        warc.page_records(pages.withColumn("page_id", F.col("page_id").cast("string")))


def test_stages_run_over_a_table_location(spark, small):
    import corpus_pipeline

    result = corpus_pipeline.run(spark, small)
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars"] and result.count() > 0
    assert result.where(F.char_length("text") != F.col("n_chars")).count() == 0
