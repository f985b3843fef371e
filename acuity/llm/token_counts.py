"""Token counts through a digest cache.

The cache is a Parquet folder of (tokenizer digest, content digest, count).
Normalised content that the cache knows is never encoded again; of the rest,
every distinct text is encoded once and appended.  Only digests are joined;
texts move only from documents that stand for a missing digest.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acuity.llm.common import spaced
from acuity.plans.materialize import materialize
from acuity.sources.sinks import path_exists

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"
_MEMO = 1_000_000      # pieces that a worker remembers before it starts afresh


def content_digest(text: Column) -> Column:
    """SHA-256 of the text with every ASCII white-space character as a space; NULL counts as empty."""
    return F.unhex(F.sha2(spaced(F.coalesce(text, F.lit(""))), 256))


@lru_cache(maxsize=1)
def piece_counter(definition: bytes) -> Callable[[str], int]:
    """Counts a text's tokens by its white-space separated pieces, remembering pieces already encoded.

    Right for tokenizers that drop white space and never join across it: the
    count of a text is then the sum over its pieces.  Where the tokenizer also
    lower-cases and cuts words from punctuation, which two probes tell, plain
    ASCII words go straight to its model.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition.decode("utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model, letters = tokenizer.model, string.ascii_lowercase
    cut = [p for p, _ in tokenizer.pre_tokenizer.pre_tokenize_str(f"{letters}.,")] if tokenizer.pre_tokenizer else []
    plain = cut == [letters, ".,"] and tokenizer.normalizer and (
        tokenizer.normalizer.normalize_str(string.ascii_uppercase) == letters)
    memo: dict[str, int] = {}

    def encode(piece: str) -> int:
        if plain and piece.isascii():
            word = piece[:-1] if piece[-1:] in (".", ",") else piece
            if word.isalpha():
                word_tokens = memo.get(word) or len(model.tokenize(word.lower()))
                return word_tokens + (encode_any(piece[-1]) if word != piece else 0)
        return encode_any(piece)

    def encode_any(piece: str) -> int:
        if piece not in memo:
            memo[piece] = len(tokenizer.encode(piece, add_special_tokens=False))
        return memo[piece]

    def count(text: str) -> int:
        pieces = text.split(" ")
        if len(memo) > _MEMO:
            memo.clear()
        for piece in set(pieces):
            if piece not in memo:
                memo[piece] = encode(piece)
        return sum(map(memo.__getitem__, pieces))

    return count


def count_tokens(documents: DataFrame, tokenizer_path: str, cache_path: str, limit: int = 2048) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of every document, filling the cache on the way.

    ``tokenizer_path`` is a tokenizers JSON file that the driver can open, of a
    tokenizer that drops white space.  NULL counts as the empty text, which has
    no tokens.  Repeated rows are answered one by one from one encoding.  The
    cache may hold a digest twice after overlapping runs; both say the same.
    """
    with open(tokenizer_path, "rb") as source:
        definition = source.read()
    version = hashlib.sha256(definition).hexdigest()
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(definition)

    digests = materialize(documents.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        content_digest(F.col("text")).alias("digest")), "text_digests")

    def known() -> DataFrame:
        stored = (spark.read.schema(CACHE_SCHEMA).parquet(cache_path) if path_exists(spark, cache_path)
                  else spark.createDataFrame([], CACHE_SCHEMA))
        return stored.where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    missing = materialize(digests.join(known(), "digest", "left_anti").groupBy("digest").agg(
        F.min("doc_id").alias("first_id")), "missing_digests")

    def encode(batches):
        count = piece_counter(shared.value)
        for batch in batches:
            found = {digest: count(text) for digest, text in zip(*(batch.column(i).to_pylist() for i in (0, 1)))}
            yield pa.record_batch([pa.array([version] * len(found), pa.string()), pa.array(list(found), pa.binary()),
                                   pa.array(list(found.values()), pa.int64())],
                                  names=["tokenizer", "digest", "n_tokens"])

    texts = documents.select("doc_id", spaced(F.coalesce("text", F.lit(""))).alias("text"))
    stand_in = (texts.withColumn("content", content_digest(F.col("text"))).join(
        missing, F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("content") == F.col("digest"))))
    encoded = stand_in.select("digest", "text").mapInArrow(encode, CACHE_SCHEMA)
    encoded.dropDuplicates(["digest"]).write.mode("append").parquet(cache_path)     # a repeated row stands in twice
    return digests.join(known(), "digest", "left").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
