"""Removing repeated byte passages with distributed suffix sorting.

A byte goes when some ``length``-byte string over it also starts earlier in the
corpus.  Equal strings have the same smallest gram hash, their anchor, so
suffixes are dealt to tasks by anchor and equal strings always meet.  Anchors
seen once cannot repeat and stay home: a filter of fixed size, built from
anchor counts, keeps nearly all of them back (what it lets through costs time,
never results).  Where all occurrences of an anchor stand in equal stretches,
the stretch's hash settles the matter; only where they differ do bytes travel,
and equal stretches inside one block of text travel once.

Each task orders its suffixes by deep-shallow sorting.  Multikey quicksort on
eight-byte characters goes to a shallow depth; groups that still share their
prefix go through blind tries, which branch on the first byte that tells
members apart and look at nothing between.  Suffixes that share ``length``
bytes end in one leaf; all but the leaf's earliest are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acuity.llm.common import text_hash
from acuity.plans.materialize import materialize

LENGTH = 100
GRAM = 32                   # bytes of the grams whose smallest hash is a string's anchor
SHALLOW = 16                # bytes that multikey quicksort looks at before blind tries take over
FILTER_BITS = 27            # the anchor filter has 2 ** FILTER_BITS bits, however large the corpus
HOT_SHARE = 1e-6            # anchors of at least this share of all are dealt to several tasks
_HOT_ROWS = 20_000          # occurrences of a hot anchor that one task should see
_PIECE = 4 << 20
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
_BASE = 0x9E3779B97F4A7C15
_NO_ID = np.iinfo(np.int64).max


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2 ** 64."""
    def run(base: int) -> np.ndarray:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)
    return run(_BASE), run(pow(_BASE, -1, 1 << 64))


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _sliding(pick, values: np.ndarray, wanted: int) -> np.ndarray:
    """Smallest or largest of every ``wanted`` neighbours."""
    width = 1
    while width < wanted:
        hop = min(width, wanted - width)
        values, width = pick(values[:-hop], values[hop:]), width + hop
    return values


class Block:
    """Texts laid end to end, with hashes of all their substrings at hand."""

    def __init__(self, pieces: list[tuple[int, int, bytes]], length: int):
        self.rows = np.array([p[0] for p in pieces])
        self.offsets = np.array([p[1] for p in pieces])
        sizes = np.array([len(p[2]) for p in pieces])
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        self.data = b"".join(p[2] for p in pieces)
        self.length = length
        n = len(self.data)
        powers, self.inverse = _powers(1 << max(16, int(n).bit_length()))
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((np.frombuffer(self.data, np.uint8).astype(np.uint64) + np.uint64(1)) * powers[:n],
                  out=self.sums[1:])

    def hashes(self, at: np.ndarray, size) -> np.ndarray:
        """Hash of the ``size`` bytes from each position."""
        return _mixed((self.sums[at + size] - self.sums[at]) * self.inverse[at])

    def _anchored(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every gram, and the anchor of every string (the largest hash where it would cross texts)."""
        n, grams = len(self.data) - self.length + 1, len(self.data) - GRAM + 1
        if n <= 0:
            return (np.zeros(0, np.uint64),) * 2
        hashes = _mixed((self.sums[GRAM:] - self.sums[:grams]) * self.inverse[:grams])
        least = _sliding(np.minimum, hashes, self.length - GRAM + 1)
        inside = np.zeros(n + 1, np.int32)
        ends = np.maximum(self.starts[1:] - self.length + 1, self.starts[:-1])
        np.add.at(inside, np.minimum(self.starts[:-1], n), 1)
        np.add.at(inside, np.minimum(ends, n), -1)
        return hashes, np.where(np.cumsum(inside[:-1]) > 0, least, _NONE)

    def stretches(self, start: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Hash of the bytes under ``count`` neighbouring strings."""
        return self.hashes(start, count + self.length - 1) + count.astype(np.uint64)

    def anchors(self) -> np.ndarray:
        """The anchor at each place that is smallest for some string; places, unlike runs, show every repeat."""
        hashes, anchor = self._anchored()
        margin = np.zeros(self.length - GRAM, np.uint64)
        held = np.concatenate([margin, np.where(anchor == _NONE, np.uint64(0), anchor), margin])
        return hashes[hashes == _sliding(np.maximum, held, self.length - GRAM + 1)] if len(hashes) else hashes

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of neighbouring strings with one anchor: first start, count and anchor."""
        _, anchor = self._anchored()
        n = len(anchor)
        if not n:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), anchor
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        count = np.diff(np.concatenate([first, [n]]))
        known = anchor[first] != _NONE
        first, count = first[known], count[known]
        parts = -(-count // self.length)            # repetitive text has long runs
        part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(first, parts) + part * self.length
        return starts, np.minimum(np.repeat(first + count, parts) - starts, self.length), anchor[starts]

    def place(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The input row and the position in its text."""
        piece = np.searchsorted(self.starts, at, side="right") - 1
        return self.rows[piece], at - self.starts[piece] + self.offsets[piece]


def _blocks(texts: list[bytes | None], length: int) -> Iterator[Block]:
    pieces, size = [], 0
    for row, text in enumerate(texts):
        for at in range(0, max(len(text or b"") - length + 1, 0), _PIECE):
            pieces.append((row, at, text[at:at + _PIECE + length - 1]))
            size += len(pieces[-1][2])
            if size >= _PIECE // 2:
                yield Block(pieces, length)
                pieces, size = [], 0
    if pieces:
        yield Block(pieces, length)


def equal_strings(data: bytes, suffixes: np.ndarray, length: int, shallow: int = SHALLOW) -> tuple:
    """Sort suffixes by their first ``length`` bytes: their order, and a leaf number that equal strings share."""
    padded = data + bytes(8)
    words = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))
    order, leaf = np.arange(len(suffixes)), np.zeros(len(suffixes), np.int64)

    def refine(order: np.ndarray, leaf: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        by = np.lexsort((key, leaf))
        leaf, key = leaf[by], key[by]
        return order[by], np.cumsum(np.concatenate([[False], (leaf[1:] != leaf[:-1]) | (key[1:] != key[:-1])]))

    for depth in range(0, shallow, 8):              # multikey quicksort, eight bytes a character
        order, leaf = refine(order, leaf, words[suffixes[order] + depth].astype(np.uint64))

    steps = [*range(shallow, length - 8, 8), length - 8]
    live = np.ones(len(order), bool)
    while True:                                     # grows all blind tries by one branching at a time
        live &= np.bincount(leaf, minlength=1)[leaf] > 1
        member = np.flatnonzero(live)
        if not len(member):
            return order, leaf
        new = np.concatenate([[True], np.diff(leaf[member]) != 0])
        first, group = np.flatnonzero(new), np.cumsum(new) - 1
        own, lead = suffixes[order[member]], suffixes[order[member[first]]][group]
        shared, same = np.full(len(member), length), np.arange(len(member))
        for depth in steps:
            apart = words[own[same] + depth].astype(np.uint64) ^ words[lead[same] + depth].astype(np.uint64)
            differ = apart != 0
            equal_bytes = sum((apart[differ] >> np.uint64(s)) == 0 for s in range(8, 64, 8))
            shared[same[differ]] = depth + equal_bytes
            same = same[~differ]
        branch = np.minimum.reduceat(shared, first)[group]
        split = branch < length
        live[member[~split]] = False                # all bytes agree: these groups are leaves
        member, own, branch = member[split], own[split], branch[split]
        if len(member):
            octets = np.frombuffer(padded, np.uint8)[own + branch]
            order[member], inner = refine(order[member], leaf[member], octets)
            fine = np.zeros(len(leaf), np.int64)
            fine[member] = inner
            leaf = np.cumsum(np.concatenate([[False], (np.diff(leaf) != 0) | (np.diff(fine) != 0)]))


def _ranges(doc: tuple[np.ndarray, ...], start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Byte ranges with touching ones of a document joined."""
    by = np.lexsort((end, start, *doc))
    doc, start, end = [d[by] for d in doc], start[by], end[by]
    if len(by):
        other = np.any([d[1:] != d[:-1] for d in doc], axis=0)
        # Within a document the ranges have one length or follow each other, so neighbours decide.
        cut = np.concatenate([[True], other | (start[1:] > end[:-1])])
        first = np.flatnonzero(cut)
        return (*[d[first] for d in doc], start[first], np.maximum.reduceat(end, first))
    return (*doc, start, end)


def _later(group: np.ndarray, doc: np.ndarray, mark: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Members that have an earlier one in their group; equal places (a repeated row) are one member."""
    by = np.lexsort((at, mark, doc, group))
    if not len(by):
        return by
    new = np.concatenate([[True], group[by][1:] != group[by][:-1]])
    lead = by[np.flatnonzero(new)[np.cumsum(new) - 1]]
    return by[(doc[by] != doc[lead]) | (mark[by] != mark[lead]) | (at[by] != at[lead])]


_SENT = ("route long, part int, parts int, doc_id long, text_hash long, start long, bytes long, passage binary")
_FOUND = "doc_id long, text_hash long, start long, end long"


def _send(batches, length: int, bits: np.ndarray, hot: dict[int, int]):
    """Stretches whose anchor may repeat, once per block of text; equal later ones leave as known ranges."""
    hot_anchors = np.array(sorted(hot), np.uint64)

    def without_bytes(route, part, *place):
        """Rows that need no sorting: known ranges (part 0), and stretches that their hash identifies (part 1)."""
        n = len(route)
        return pa.record_batch([pa.array(route.view(np.int64)), pa.array(np.full(n, part, np.int32)),
                                pa.array(np.zeros(n, np.int32)), *map(pa.array, place), pa.nulls(n, pa.binary())],
                               names=_columns(_SENT))

    for batch in batches:
        ids = np.array([_NO_ID if i is None else i for i in batch.column(0).to_pylist()], np.int64)
        marks = batch.column(1).to_numpy(zero_copy_only=False)
        for block in _blocks(batch.column(2).to_pylist(), length):
            start, count, anchor = block.runs()
            slot = anchor >> np.uint64(64 - FILTER_BITS)
            maybe, mixed = (bits[:, slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
            start, count, anchor, mixed = start[maybe], count[maybe], anchor[maybe], mixed[maybe]
            if not len(start):
                continue
            row, at = block.place(start)
            doc, mark, size = ids[row], marks[row], count + length - 1
            content = block.stretches(start, count)
            again = _later(content, doc, mark, at)
            d, m, s, e = _ranges((doc[again], mark[again]), at[again], at[again] + size[again])
            yield without_bytes(_mixed(s.astype(np.uint64)), 0, d, m, s, e - s)
            first = np.ones(len(start), bool)
            first[again] = False
            once = np.flatnonzero(first)
            plain, sent = once[~mixed[once]], once[mixed[once]]
            yield without_bytes(content[plain], 1, doc[plain], mark[plain], at[plain], size[plain])
            part, parts = np.zeros(len(sent), np.int32), np.ones(len(sent), np.int32)
            if len(hot_anchors):
                is_hot = np.isin(anchor[sent], hot_anchors)
                spread = sent[is_hot]
                ways = np.array([hot[a] for a in anchor[spread].tolist()], np.int64)
                run = np.repeat(np.arange(len(spread)), count[spread])
                inner = np.arange(len(run)) - np.repeat(np.cumsum(count[spread]) - count[spread], count[spread])
                way = (block.hashes(start[spread][run] + inner, length) % ways[run].astype(np.uint64)).astype(np.int64)
                pairs = np.unique(np.stack([run, way], axis=1), axis=0)
                sent = np.concatenate([sent[~is_hot], spread[pairs[:, 0]]])
                part = np.concatenate([part[~is_hot], pairs[:, 1]]).astype(np.int32)
                parts = np.concatenate([parts[~is_hot], ways[pairs[:, 0]]]).astype(np.int32)
            route = _mixed(anchor[sent] + part.astype(np.uint64)).view(np.int64)
            for a in range(0, len(sent), 20_000):
                own = sent[a:a + 20_000]
                passages = [block.data[x:x + n] for x, n in zip(start[own].tolist(), size[own].tolist())]
                yield pa.record_batch(
                    [pa.array(route[a:a + 20_000]), pa.array(part[a:a + 20_000]), pa.array(parts[a:a + 20_000]),
                     pa.array(doc[own]), pa.array(mark[own]), pa.array(at[own]), pa.array(size[own]),
                     pa.array(passages, pa.binary())], names=_columns(_SENT))


def _columns(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def _repeats(batches, length: int):
    """Ranges of strings that start earlier too, from stretches sorted by route."""
    def found(table: pa.Table):
        known = table.filter(pa.compute.is_null(table["passage"]))
        if len(known):
            route, part, _, doc, mark, start, size = (known[c].to_numpy() for c in _columns(_SENT)[:7])
            whole = np.flatnonzero(part == 1)
            again = np.concatenate([np.flatnonzero(part == 0), whole[_later(
                route[whole], doc[whole], mark[whole], start[whole])]])
            yield doc[again], mark[again], start[again], start[again] + size[again]
        table = table.filter(pa.compute.is_valid(table["passage"]))
        if not len(table):
            return
        part, parts, doc, mark, at, size = (table[c].to_numpy() for c in _columns(_SENT)[1:7])
        data = b"".join(table["passage"].to_pylist())
        base, count = np.cumsum(size) - size, size - length + 1
        owner = np.repeat(np.arange(len(size)), count)
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        suffixes = base[owner] + inner
        if (parts > 1).any():
            hashes = Block([(0, 0, data)], length).hashes(suffixes, length)
            mine = hashes % parts[owner].astype(np.uint64) == part[owner].astype(np.uint64)
            owner, inner, suffixes = owner[mine], inner[mine], suffixes[mine]
        order, leaf = equal_strings(data, suffixes, length)
        twins = np.bincount(leaf)[leaf] > 1
        order, leaf = order[twins], leaf[twins]
        who = owner[order]
        d, m, s = doc[who], mark[who], at[who] + inner[order]
        again = _later(leaf, d, m, s)
        yield d[again], m[again], s[again], s[again] + length

    def settled(table: pa.Table):
        for d, m, start, end in found(table):
            yield pa.record_batch(list(map(pa.array, _ranges((d, m), start, end))), names=_columns(_FOUND))

    waiting, held = [], 0
    for batch in batches:
        waiting.append(batch)
        held += batch.nbytes
        if held > _PIECE:
            table = pa.Table.from_batches(waiting)
            routes = table["route"].to_numpy()
            cut = int(np.searchsorted(routes, routes[-1]))      # the last route may go on
            if cut:
                yield from settled(table.slice(0, cut))
                waiting = table.slice(cut).to_batches()
                held = sum(b.nbytes for b in waiting)
    if waiting:
        yield from settled(pa.Table.from_batches(waiting))


def repeated_ranges(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, text_hash, ranges) of every document with bytes to remove; ranges may overlap.

    ``doc_id`` is an integer; NULL comes last in the order of documents, and
    documents of one id are ordered by ``text_hash``.  Rows equal in both are one
    document, so a repeated row removes nothing from the other.
    """
    if length < GRAM + 8:
        raise ValueError(f"strings must have at least {GRAM + 8} bytes")
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), text_hash(F.col("text")).alias("text_hash"),
                             F.col("text").cast("binary").alias("text"))

    def anchors(batches):
        for batch in batches:
            for block in _blocks(batch.column(0).to_pylist(), length):
                anchor, n = np.unique(block.anchors(), return_counts=True)
                if len(anchor):
                    start, count, of = block.runs()
                    by = np.argsort(of)
                    content = block.stretches(start, count).view(np.int64)[by]
                    first = np.searchsorted(of[by], anchor)
                    yield pa.record_batch([*map(pa.array, (
                        anchor.view(np.int64), n, np.diff(np.concatenate([first, [len(by)]])),
                        np.minimum.reduceat(content, first), np.maximum.reduceat(content, first)))],
                        names=["anchor", "n", "runs", "low", "high"])

    counted = materialize(
        texts.select("text").mapInArrow(anchors, "anchor long, n long, runs long, low long, high long")
        .groupBy("anchor").agg(*[f(c).alias(c) for f, c in (
            (F.sum, "n"), (F.sum, "runs"), (F.min, "low"), (F.max, "high"))]).where("n > 1")
        .select("anchor", "n", ((F.col("low") != F.col("high")) | (F.col("n") > F.col("runs"))).alias("mixed")),
        "repeated_anchors")
    slot = F.shiftrightunsigned("anchor", 64 - FILTER_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int"))
    words = counted.groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.bit_or(bit).alias("repeated"), F.coalesce(F.bit_or(F.when(F.col("mixed"), bit)), F.lit(0)).alias("mixed")
    ).toPandas()
    bits = np.zeros((2, 1 << (FILTER_BITS - 6)), np.uint64)
    for row, name in zip(bits, ("repeated", "mixed")):
        row[words["word"].to_numpy(np.int64)] = words[name].to_numpy(np.int64).view(np.uint64)
    total = counted.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    hot = {r.anchor % (1 << 64): -(-r.n // _HOT_ROWS) for r in counted.where(
        F.col("n") > max(_HOT_ROWS, HOT_SHARE * total)).collect()}                 # at most 1 / HOT_SHARE
    shared = spark.sparkContext.broadcast((bits, hot))

    sent = texts.mapInArrow(lambda batches: _send(batches, length, *shared.value), _SENT)
    found = (sent.repartition("route").sortWithinPartitions("route")
             .mapInArrow(lambda batches: _repeats(batches, length), _FOUND))
    return found.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))


def cut_ranges(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int, int]:
    """What stays of a text, how many bytes go, and in how many runs."""
    if not len(starts):
        return text, 0, 0
    by = np.argsort(starts)
    starts, ends = starts[by], np.maximum.accumulate(ends[by])
    first = np.flatnonzero(np.concatenate([[True], starts[1:] > ends[:-1]]))
    starts, ends = starts[first], np.concatenate([ends[first[1:] - 1], ends[-1:]])
    kept = b"".join(text[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(text)]))
    return kept, len(text) - len(kept), len(starts)


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (the remaining bytes) of every document.

    A NULL text is empty; texts shorter than ``length`` stay whole.  Strings are
    judged on the input, and never across documents.  ``kept`` may end inside a
    character, as passages are found by bytes.
    """
    ranges = materialize(repeated_ranges(documents, length), "repeated_ranges")
    ranges = ranges.withColumn("doc_id", F.when(F.col("doc_id") != _NO_ID, F.col("doc_id"))).toDF("id", "mark", "ranges")
    joined = documents.select("doc_id", "text").join(
        ranges, F.col("doc_id").cast("long").eqNullSafe(F.col("id")) & (text_hash(F.col("text")) == F.col("mark")), "left")

    def cut(batches):
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2)):
                spans = ([np.asarray(side) for side in found.values.flatten()] if found.is_valid
                         else [np.zeros(0, np.int64)] * 2)
                rows.append((len(text or b""), *cut_ranges(text or b"", *spans)))
            size, kept, removed, spans = zip(*rows) if rows else ((),) * 4
            yield pa.record_batch([batch.column(0), pa.array(size, pa.int64()), pa.array(removed, pa.int64()),
                                   pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                                  names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return joined.select("doc_id", F.col("text").cast("binary").alias("text"), "ranges").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
