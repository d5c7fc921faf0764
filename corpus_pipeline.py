"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a table that the next one works on; all but the
last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.llm.language_id import UNDETERMINED, identify_languages, train_language_model
from ratinglab.llm.line_dedup import remove_repeated_passages
from ratinglab.llm.minhash_dedup import near_duplicate_texts
from ratinglab.llm.packing import pack_documents
from ratinglab.llm.queries import END_ID, tokenizer_file
from ratinglab.session import materialize

#: Texts that fit the learned languages less than this are in none of them. Other languages lie near -4 with a model
#: of a million letters, known ones above 1; with few labelled letters the model is unsure, and all texts stay.
LOWEST_FIT = -1.0


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is not in ``dropped``.

    The ids are stored first, so that Spark knows their size and moves no texts where it can broadcast them.
    """
    return docs.join(materialize(dropped.select("doc_id"), "dropped"), "doc_id", "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language: without letters, or unlike every language of the labelled documents.

    ``lang`` is left as it is. Rows with one id are one document, which stays if any of them has a
    language. Rows without an id stay.
    """
    unknown = (F.col("lang_pred") == UNDETERMINED) | (F.col("fit") < LOWEST_FIT)
    found = identify_languages(docs, train_language_model(docs)).groupBy("doc_id").agg(F.bool_and(unknown).alias("unknown"))
    return without(docs, found.where("unknown"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds, and drop documents of which nothing is left."""
    cleaned = remove_repeated_passages(docs).where("removed_lines = 0 or trim(text) <> ''")
    changed = F.when(F.col("removed_lines") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", changed.cast("bigint")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows with one id are one document, which stays if any of them is kept. Rows without an id stay.
    """
    found = near_duplicate_texts(docs).groupBy("doc_id").agg(F.bool_or("kept").alias("kept"))
    return without(docs, found.where("not kept"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of training sequences that the remaining documents fill."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), END_ID)


STAGES = [
    ("language", keep_known_languages),
    ("repeated passages", drop_repeated_passages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``, each result stored before the next stage reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
