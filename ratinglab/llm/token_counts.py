"""Token counts through a cache of content digests.

The cache is a Parquet folder with one row per distinct content and tokenizer version. A run looks up
the digests of its texts, encodes each distinct missing content once and appends the new counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.llm.arrow import in_chunks
from ratinglab.llm.units import UnitMemo, load_tokenizer, split_units
from ratinglab.session import path_exists

CACHE_SCHEMA = "content binary, n_tokens bigint, tokenizer string"


def content_digest(text: Column) -> Column:
    """SHA-256 of the content; null counts as empty, nothing else is equal for every tokenizer."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def tokenizer_digest(path: str) -> str:
    """Names a tokenizer's version by the SHA-256 of its file."""
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def _read_cache(spark: SparkSession, cache: str, version: str) -> DataFrame:
    if not path_exists(spark, cache):
        return spark.createDataFrame([], "content binary, n_tokens bigint")
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    # two runs at a time may have stored the same content
    return stored.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Number of tokens of every whole text, without added special tokens.

    Returns ``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row of ``docs``, repeated rows
    included. A null text counts as empty. Strings of special tokens inside a text are read as the
    tokenizers library does by default. ``tokenizer_file`` must be readable under this path on every
    node; ``cache`` is a shared folder, created on first use, that only ever grows by new counts.
    """
    spark, version = docs.sparkSession, tokenizer_digest(tokenizer_file)
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text")).withColumn("content", content_digest(F.col("text")))
    first = rows.groupBy("content").agg(F.min("key").alias("key"))
    missing = first.join(_read_cache(spark, cache, version), "content", "left_anti")
    # one text per content: joining on the key as well keeps other copies out of the shuffle's hot spot
    wanted = missing.select(F.col("key").alias("first_key"), F.col("content").alias("missing"))
    texts = rows.join(wanted, (F.col("content") == F.col("missing")) & F.col("key").eqNullSafe(F.col("first_key")), "left_semi").select("content", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_file)
        memo = UnitMemo(lambda units: [len(e) for e in tokenizer.encode_batch_fast(units, add_special_tokens=False)])
        for batch in in_chunks(batches, "text"):
            units = [split_units(t or "") for t in batch.column("text").to_pylist()]
            known = memo.look_up(units)
            counts = [sum([known[u] for u in own]) for own in units]
            yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(counts, pa.int64())], names=["content", "n_tokens"])

    counted = texts.mapInArrow(encode, "content binary, n_tokens bigint")
    counted.withColumn("tokenizer", F.lit(version)).write.mode("append").partitionBy("tokenizer").parquet(cache)
    sized = rows.select("key", "content", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    counts = _read_cache(spark, cache, version)
    return sized.join(counts, "content").select(F.col("key").alias(key), "n_bytes", "n_tokens")
