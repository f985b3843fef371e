"""Ranked lexical search, part term at a time and part document at a time.

Documents are reduced to the terms that a block of queries asks for, with their
counts.  Each task then answers all queries over its share of the documents.
For one query, the postings of its rare terms are added up first, one term after
the other; the sums become a single list with a known bound on its scores.  That
list and those of the frequent terms are read together in document order.  Lists
whose bounds together cannot lift a document among the best so far bring in no
documents: they are only looked up at the documents that other lists name.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acuity.llm.common import text_blocks
from acuity.llm.decontamination import benchmark_words
from acuity.plans.materialize import materialize

TOP = 10
LENGTH_WEIGHT = 90        # percent of a document's length that counts against it
SHORT_SHARE = 1 / 32      # a term is rare when at most this share of a task's documents have it
QUERY_TERMS = 1_000_000   # about so many query terms are answered in one pass over the documents
_BLOCK = 2 << 20          # bytes of text handled at once
_POSTINGS = 4_000_000     # postings searched at once
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def _lists(starts: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values, kind))


def count_terms(documents: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """(doc_id, n, terms, counts) of every document with a term: its length, and which of ``vocabulary`` it has."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        asked = shared.value
        for batch in batches:
            for block in text_blocks(batch, 1, _BLOCK):
                texts = block.column(1).to_pylist()
                data = b" \n ".join((t or b"").translate(_NORMAL) for t in texts) + b" "
                ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 32) + 1
                kind, width = (pa.binary(), np.int32) if len(data) < 1 << 31 else (pa.large_binary(), np.int64)
                tokens = pa.Array.from_buffers(kind, len(ends), [
                    None, pa.py_buffer(np.concatenate([[0], ends]).astype(width)), pa.py_buffer(data)]).dictionary_encode()
                words, ids = pc.binary_slice(tokens.dictionary, 0, -1).cast(pa.binary()), tokens.indices.to_numpy()
                is_end = np.array(pc.equal(words, b"\n"))[ids]
                document = np.cumsum(is_end)
                real = np.array(pc.greater(pc.binary_length(words), 0))[ids] & ~is_end
                lengths = np.bincount(document[real], minlength=len(texts))
                term = pc.index_in(words, value_set=asked).fill_null(-1).to_numpy(zero_copy_only=False)[ids]
                pairs, n = np.unique((document.astype(np.int64) << 32 | term)[real & (term >= 0)], return_counts=True)
                some = np.flatnonzero(lengths)
                starts = np.searchsorted(pairs >> 32, np.append(some, len(texts)))
                yield pa.record_batch([
                    block.column(0).take(pa.array(some)), pa.array(lengths[some], pa.int64()),
                    _lists(starts, pairs & 0xFFFFFFFF, pa.int32()), _lists(starts, n, pa.int64())],
                    names=["doc_id", "n", "terms", "counts"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        count, f"doc_id {kind}, n long, terms array<int>, counts array<long>")


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], n_documents: int, top: int = TOP, least: int = 1,
                   short: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` documents by summed score, ``least`` at least, and their scores; equal ones in document order.

    ``lists`` holds a query's terms: ascending document numbers, and their positive scores.
    """
    short = n_documents * SHORT_SHARE if short is None else short
    rare = [x for x in lists if len(x[0]) <= short]
    lists = [x for x in lists if len(x[0]) > short]
    if rare:
        numbers, scores = (np.concatenate(side) for side in zip(*rare))
        order = np.argsort(numbers, kind="stable")
        first = np.flatnonzero(np.diff(numbers[order], prepend=-1))
        lists.append((numbers[order][first], np.add.reduceat(scores[order], first)))
    lists.sort(key=lambda x: x[1].max())
    bounds = np.cumsum([x[1].max() for x in lists])       # what the first lists can bring together
    best, best_scores, at, width = np.empty(0, np.int64), np.empty(0, np.int64), 0, 64 * top
    while at < n_documents:
        waiting = int(np.searchsorted(bounds, least))     # these lists alone cannot reach ``least``
        if waiting == len(lists):
            break
        total = np.zeros(min(width, n_documents - at), np.int64)
        for numbers, scores in lists[waiting:]:
            low, high = np.searchsorted(numbers, (at, at + len(total)))
            total[numbers[low:high] - at] += scores[low:high]
        named = np.flatnonzero(total)
        total, named = total[named], named + at
        for i in range(waiting - 1, -1, -1):
            able = total + bounds[i] >= least
            total, named = total[able], named[able]
            if not len(named):
                break
            numbers, scores = lists[i]
            place = np.minimum(np.searchsorted(numbers, named), len(numbers) - 1)
            total += np.where(numbers[place] == named, scores[place], 0)
        best, best_scores = np.concatenate([best, named]), np.concatenate([best_scores, total])
        order = np.argsort(-best_scores, kind="stable")[:top]
        best, best_scores = best[order], best_scores[order]
        if len(best) == top:
            least = max(least, int(best_scores[-1]))
        at, width = at + width, 2 * width
    good = best_scores >= least
    return best[good], best_scores[good]


def _answer(documents: DataFrame, queries: DataFrame, top: int) -> DataFrame:
    """(item_id, doc_id, score): the best documents of every task for every query; ``queries`` has a row for each term."""
    spark, asked = documents.sparkSession, queries.toArrow()
    terms = asked["term"].combine_chunks().cast(pa.binary()).dictionary_encode()
    items = asked["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    order = np.argsort(items.indices.to_numpy(), kind="stable")
    starts = np.searchsorted(items.indices.to_numpy()[order], np.arange(len(items.dictionary) + 1))
    of_query = terms.indices.to_numpy()[order]

    postings = materialize(count_terms(documents, terms.dictionary), "query_postings")
    n_documents, n_words = postings.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    found = postings.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()   # one row a query term
    weights = np.zeros(len(terms.dictionary), np.int64)
    weights[found["term"].to_numpy()] = [
        math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for df in found["count"].to_pylist()]
    shared = spark.sparkContext.broadcast((items.dictionary, starts, of_query, weights))

    def search(batches):
        names, starts, of_query, weights = shared.value
        least = np.ones(len(names), np.int64)

        def block(rows: pa.Table):
            rows = rows.sort_by([("doc_id", "ascending")])                       # NULL ids come last
            terms, counts, n = (rows[c].combine_chunks() for c in ("terms", "counts", "n"))
            document = np.repeat(np.arange(len(rows)), pc.list_value_length(terms).to_numpy())
            term, count = terms.flatten().to_numpy(), counts.flatten().to_numpy()
            length = 100 - LENGTH_WEIGHT + LENGTH_WEIGHT * n.to_numpy() * n_documents // n_words
            score = weights[term] * (10**9 * count // (1000 * count + 8 * length[document]))
            order = np.flatnonzero(score)
            order = order[np.argsort(term[order], kind="stable")]
            document, score = document[order], score[order]
            edges = np.searchsorted(term[order], np.arange(len(weights) + 1))
            for q in range(len(names)):
                lists = [(document[edges[t]:edges[t + 1]], score[edges[t]:edges[t + 1]])
                         for t in of_query[starts[q]:starts[q + 1]] if edges[t] < edges[t + 1]]
                if lists:
                    best, scores = best_documents(lists, len(rows), top, int(least[q]))
                    if len(best) == top:
                        least[q] = max(least[q], scores[-1])
                    yield np.full(len(best), q), rows["doc_id"].take(pa.array(best)), scores

        def answered(held):
            out = list(block(pa.Table.from_batches(held)))
            if out:
                query, ids, scores = zip(*out)
                ids = pa.chunked_array([c for i in ids for c in i.chunks], held[0].schema.field("doc_id").type)
                yield pa.record_batch([names.take(pa.array(np.concatenate(query))), ids.combine_chunks(),
                                       pa.array(np.concatenate(scores))], names=["item_id", "doc_id", "score"])

        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column("terms").flatten())
            if size > _POSTINGS:
                yield from answered(held)
                held, size = [], 0
        if held:
            yield from answered(held)

    item, doc = queries.schema["item_id"].dataType.simpleString(), documents.schema["doc_id"].dataType.simpleString()
    return postings.mapInArrow(search, f"item_id {item}, doc_id {doc}, score long")


def ranked_search(documents: DataFrame, queries: DataFrame, top: int = TOP,
                  query_terms: int = QUERY_TERMS) -> DataFrame:
    """The ``top`` documents of every query with a score above 0: item_id, rank, doc_id, score.

    Terms are runs of ASCII letters, digits and non-ASCII characters, A-Z in
    lower case.  A score adds up, for each different term of the query, its
    rarity times its saturated count in the document, in whole numbers.  Equal
    scores rank by doc_id, a NULL id last.  Rows of one item_id (NULL is one, too)
    make one query; NULL and wordless texts find nothing and are not found;
    repeated documents are found each; other columns are ignored; without
    documents or queries there are no rows.
    """
    asked = materialize(queries.select("item_id", F.explode(benchmark_words(F.col("text"))).alias("term")).distinct(),
                        "query_terms")
    blocks = max(1, math.ceil(asked.count() / query_terms))
    found = None
    for block in range(blocks):
        part = _answer(documents, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), top)
        found = part if found is None else found.unionByName(part)
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    # The best of each share of a query's rows first, so that no task ranks all of them.
    share = F.pmod(F.xxhash64("doc_id"), F.lit(256))
    best = found.withColumn("place", F.row_number().over(Window.partitionBy("item_id", share).orderBy(*order)))
    ranked = best.where(F.col("place") <= top).withColumn(
        "rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
