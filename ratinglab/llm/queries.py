"""The text and embedding jobs with production parameters, one function of (spark, data_dir) per job.

The folder named by the environment variable TOKENIZER_DIR holds the vocabularies, on every node.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.llm.byte_bpe import encode_documents
from ratinglab.llm.filter_audit import audit_text_filters
from ratinglab.llm.language_id import identify_languages, train_language_model
from ratinglab.llm.line_dedup import remove_repeated_passages
from ratinglab.llm.minhash_dedup import near_duplicate_texts
from ratinglab.llm.packing import pack_documents
from ratinglab.llm.sharding import shard_documents
from ratinglab.llm.speculative_bpe import encode_speculatively
from ratinglab.llm.token_counts import count_tokens
from ratinglab.llm.url_filter import judge_urls
from ratinglab.llm.vector_dedup import link_vectors
from ratinglab.llm.vector_search import search_vectors
from ratinglab.llm.whitening import whiten_vectors
from ratinglab.session import work_root

TOKEN_LIMIT = 1024
#: End of a document in the word vocabulary.
END_ID = 2
#: Host, path prefix and verdict.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    return search_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def encode_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), digests=True)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_duplicate_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), width=4)


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages that occur earlier."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_passages(docs).select("doc_id", "removed_lines", "removed", "text")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per document and whether they pass the limit; each folder of documents has a cache of its own."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    cache = f"{work_root(spark)}/token-counts/{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"
    counts = count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file("word_bpe_49k.json"), END_ID)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the URL rules allow."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), URL_RULES)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of equal document count, equal texts together."""
    placed = shard_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def text_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in every order of applying them."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit_text_filters(docs, labels)


def encode_texts_speculatively(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids, special tokens included, and of the text decoded from them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode_speculatively(docs, tokenizer_file("byte_bpe_50k.json"), digests=True)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their 16 main axes, with equal spread along each."""
    found = whiten_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").cast("bigint"))
