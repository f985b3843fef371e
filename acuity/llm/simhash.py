"""SimHash near-duplicates by meet-in-the-middle ball hashing.

Fingerprints at most three bits apart differ by at most one bit in one half of
their 64 bits.  So every fingerprint emits, for each half, the half's variants
within half the radius, one bit; pairs that are close meet on a shared variant.
One flipped bit changes a half's parity, so only even halves need to emit their
flips: the odd neighbour meets them with its own value.  Colliding fingerprints
are verified by their full distance and linked; groups become components.
Equal fingerprints are one node throughout, however many documents have them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acuity.llm.common import fresh, text_hash
from acuity.llm.components import connected_components
from acuity.plans.materialize import materialize

SHINGLE = 3
DISTANCE = 3
_BLOCK = 1024


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """SimHash of a UTF-8 text's word shingles, repeats included; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        octets = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id, text_hash and fingerprint (its 64 bits as a long) of every document."""
    def hashed(batches):
        for batch in batches:
            own = np.array([fingerprint(t, shingle) for t in batch.column(2).to_pylist()], np.uint64)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(own.view(np.int64))],
                                  names=["doc_id", "text_hash", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", text_hash(F.col("text")).alias("text_hash"),
                            F.col("text").cast("binary").alias("text")).mapInArrow(
        hashed, f"doc_id {kind}, text_hash long, fingerprint long")


def _variants(batches):
    """(variant, fingerprint) rows; bit 32 of a variant tells the halves apart."""
    flips = np.left_shift(np.uint64(1), np.arange(32, dtype=np.uint64))
    for batch in batches:
        whole = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        for side in (0, 1):
            half = (whole >> np.uint64(32 * side)) & np.uint64(0xFFFFFFFF)
            even = np.bitwise_count(half) % 2 == 0
            variants = np.concatenate([half, (half[even, None] ^ flips).ravel()]) | np.uint64(side << 32)
            owners = np.concatenate([whole, np.repeat(whole[even], 32)])
            yield pa.record_batch([pa.array(variants.view(np.int64)), pa.array(owners.view(np.int64))],
                                  names=["variant", "fingerprint"])


def _close(nodes: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what lies within the distance in one group, without listing its pairs.

    A large group is cut by the value of single bytes: more than ``distance``
    bytes are looked at, so close fingerprints agree in one of them.
    """
    if len(nodes) > 4 * _BLOCK:
        octets = nodes.view(np.uint8).reshape(-1, 8)
        spread = np.argsort([-len(np.unique(octets[:, i])) for i in range(8)])[:distance + 1]
        parts = [nodes[octets[:, i] == v] for i in spread for v in np.unique(octets[:, i])]
        if max(map(len, parts)) <= len(nodes) // 2:
            return [link for part in parts if len(part) > 1 for link in _close(part, distance)]
    links, waiting = [], nodes
    while len(waiting):                 # breadth first: what a reached node is close to joins its group
        reached, waiting = waiting[:1], waiting[1:]
        while len(reached) and len(waiting):
            front = reached[:_BLOCK]
            near = np.full(len(waiting), -1)
            for at in range(0, len(waiting), _BLOCK):
                apart = np.bitwise_count(waiting[at:at + _BLOCK, None] ^ front[None, :])
                near[at:at + _BLOCK] = np.where(apart.min(axis=1) <= distance, apart.argmin(axis=1), -1)
            hit = near >= 0
            links.append((waiting[hit], front[near[hit]]))
            reached, waiting = np.concatenate([reached[_BLOCK:], waiting[hit]]), waiting[~hit]
    return links


def near_links(nodes: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links between distinct fingerprints that connect all pairs within the distance (at most 3 bits)."""
    if not 0 <= distance <= 3:
        raise ValueError("one-bit variants of half fingerprints find distances of up to 3 bits")

    def verify(batches):
        for batch in batches:
            links = [link for group in batch.column(0) for link in _close(
                group.values.to_numpy(zero_copy_only=False).view(np.uint64).copy(), distance)]
            if links:
                a, b = (np.concatenate(side).view(np.int64) for side in zip(*links))
                yield pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

    met = (nodes.select("fingerprint").mapInArrow(_variants, "variant long, fingerprint long")
           .groupBy("variant").agg(F.collect_list("fingerprint").alias("group")).where(F.size("group") > 1))
    return met.select("group").mapInArrow(verify, "a long, b long")


def _grouped(documents: DataFrame, shingle: int, distance: int) -> tuple[DataFrame, DataFrame]:
    """Fingerprints of the documents, and per distinct fingerprint its first document and component."""
    prints = materialize(fingerprints(documents, shingle), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash"))     # NULL ids last
    nodes = materialize(prints.groupBy("fingerprint").agg(first.alias("first")), "distinct_fingerprints")
    groups = connected_components(near_links(nodes, distance)).withColumnRenamed("node", "fingerprint")
    return prints, nodes.join(groups, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """doc_id, fingerprint and component_id (smallest doc_id reachable over links) of every document.

    Texts without words, NULL included, have fingerprint 0 and are linked like
    any other.  Rows may repeat; a component whose ids are all NULL has a NULL
    component_id.  An empty table gives no rows.
    """
    prints, placed = _grouped(documents, shingle, distance)
    least = placed.groupBy("component").agg(F.min("first")["doc_id"].alias("component_id"))
    members = materialize(placed.join(least, "component").select("fingerprint", "component_id"), "near_groups")
    return prints.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(documents: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One document of every group of near duplicates, the one with the smallest id, with all its columns.

    Where that id's row is repeated, one of the equal rows stays.
    """
    _, placed = _grouped(documents, shingle, distance)
    keep_id, keep_hash = fresh(documents, "keep_id"), fresh(documents, "keep_hash")
    kept = materialize(placed.groupBy("component").agg(F.min("first").alias("first")).select(
        F.col("first.doc_id").alias(keep_id), F.col("first.text_hash").alias(keep_hash)), "kept_documents")
    return (documents.join(kept.hint("merge"), documents["doc_id"].eqNullSafe(kept[keep_id])
                           & (text_hash(documents["text"]) == kept[keep_hash]))
            .dropDuplicates([keep_id, keep_hash]).select(*documents.columns))
