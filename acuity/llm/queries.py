"""Corpus jobs over a table location: each applies one operator to the whole table and reports per row."""

from __future__ import annotations

import hashlib
import os
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acuity.llm.common import held_out, read_corpus
from acuity.llm.decontamination import find_contamination
from acuity.llm.exact_dedup import find_copies
from acuity.llm.language_id import identify_languages, learn_languages
from acuity.llm.line_dedup import attach_bitmaps, kept_lines
from acuity.llm.mixing import plan_mix
from acuity.llm.phrases import mine_phrases
from acuity.llm.ppm import score_texts
from acuity.llm.quality import assess_quality
from acuity.llm.search import ranked_search
from acuity.llm.simhash import near_duplicates
from acuity.llm.suffix_dedup import remove_repeats
from acuity.llm.token_counts import count_tokens
from acuity.llm.warc import archive_pages
from acuity.plans.materialize import run_dir
from acuity.session import location_tag, work_dir
from acuity.sources.tables import table_path


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Counts, ratios and the keep verdict of every document."""
    return assess_quality(read_corpus(spark, location))


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """How many words the mix takes from every document, beside its size and its source's target."""
    mixed = plan_mix(read_corpus(spark, location))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "source", "copies")


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Words of every document that lie in a passage of a benchmark item, and which items they are from."""
    documents = read_corpus(spark, location)
    found = find_contamination(documents, read_corpus(spark, location, "benchmark"))
    ids = F.array_join(F.sort_array(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), "contaminated")


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    documents = read_corpus(spark, location)
    left_out = held_out(F.col("doc_id"), 3)
    found = identify_languages(documents, learn_languages(documents.where(~left_out)))
    return found.select("doc_id", left_out.alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Token counts of every document; the cache stays with the table location."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    cache = work_dir(spark, "token_counts", location_tag(location))
    return count_tokens(read_corpus(spark, location), tokenizer, cache)


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Every page written to web archives and read back, with its record type and payload facts."""
    return archive_pages(read_corpus(spark, location, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document's SimHash and its group of near duplicates, named by the smallest id."""
    found = near_duplicates(read_corpus(spark, location))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def frequent_line_removal(spark: SparkSession, location: str) -> DataFrame:
    """How many lines every document loses to line deduplication, and a digest of what stays."""
    marked, keep = attach_bitmaps(read_corpus(spark, location).select("doc_id", "text"))

    def digest(batches):
        for batch in batches:
            rows = [(n, n - len(lines), hashlib.sha256(b"\n".join(lines)).hexdigest()) for lines, n in (
                kept_lines(text, bitmap) for text, bitmap in zip(*(batch.column(i).to_pylist() for i in (1, 2))))]
            yield pa.record_batch([batch.column(0), *(pa.array([r[i] for r in rows], t) for i, t in (
                (0, pa.int64()), (1, pa.int64()), (2, pa.string())))],
                names=["doc_id", "n_lines", "n_dropped", "kept_sha256"])

    kind = marked.schema["doc_id"].dataType.simpleString()
    return marked.select("doc_id", F.col("text").cast("binary").alias("text"), keep).mapInArrow(
        digest, f"doc_id {kind}, n_lines long, n_dropped long, kept_sha256 string")


def language_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """Every document's log probability under a byte model and a word model of four fifths of them."""
    documents = read_corpus(spark, location)
    left_out = held_out(F.col("doc_id"), 5)
    scored = score_texts(documents, documents.where(~left_out))
    return scored.select("doc_id", left_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def repeated_passage_removal(spark: SparkSession, location: str) -> DataFrame:
    """How many bytes every document loses to passages that also start earlier, and a digest of what stays."""
    return remove_repeats(read_corpus(spark, location)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def collocations(spark: SparkSession, location: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words in every language."""
    return mine_phrases(read_corpus(spark, location))


def benchmark_search(spark: SparkSession, location: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    found = ranked_search(read_corpus(spark, location), read_corpus(spark, location, "benchmark"))
    return found.select("item_id", "rank", F.col("doc_id").cast("long").alias("doc_id"), "score")


def exact_copies(spark: SparkSession, location: str) -> DataFrame:
    """Every document with the one that stays of all with its text, and how many there are."""
    found = find_copies(spark, table_path(location, "documents"), run_dir(spark, "exact_copies", uuid.uuid4().hex))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
