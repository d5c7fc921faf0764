"""Near-duplicate texts by a multi-index join of b-bit MinHash signatures.

A signature has CHUNKS chunks of CHUNK components. Two signatures that differ in fewer than
2 * CHUNKS components have a chunk with one error at most, so they agree on one of its CHUNK keys that
leave out one component each: joining on these keys finds every such pair.

A group of many near-duplicates would share its keys among all its pairs. Therefore each text is first
compared with the smallest key of its buckets only; confirmed links form components, and afterwards
only texts of different components that still share a bucket are compared. No link between components
is lost, and the links inside a component are not needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.arrow import in_chunks, text_buffers
from ratinglab.llm.components import connected_components
from ratinglab.llm.shingles import shingle_sets
from ratinglab.session import discard, materialize

CHUNKS, CHUNK = 7, 6
#: A finer sketch to drop unlike pairs early: bins with three bits each, stored as bit planes.
BINS, PLANES = 512, 3
WORDS = BINS // 64

_SCALE = np.random.default_rng(7).integers(0, 1 << 63, CHUNKS * CHUNK, np.uint64) * np.uint64(2) + np.uint64(1)
_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BINS.bit_length() + 1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Sixteen bits of the smallest hash under each of the signature's hash functions."""
    low = np.full(len(_SCALE), np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 8192):
        np.minimum(low, (shingles[start : start + 8192, None] * _SCALE).min(0), out=low)
    return (low >> np.uint64(8)).astype(np.uint16).view(np.int16)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """For each bin a code of 1 to 7 for its smallest hash, 0 if it is empty; first all lowest bits, then the next."""
    at = np.searchsorted(shingles, _EDGES)
    filled = np.diff(at, append=len(shingles)) > 0
    codes = np.zeros(BINS, np.uint8)
    codes[filled] = shingles[at[filled]] % np.uint64(7) + np.uint64(1)
    return np.packbits((codes >> np.arange(PLANES, dtype=np.uint8)[:, None]) & 1, axis=1).reshape(-1).view(np.int64)


def text_features(docs: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """``id``, ``n_shingles`` and, unless there are no words, digest of the set, signature and sketch."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text"):
            sets = list(shingle_sets(*text_buffers(batch.column("text")), width))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([signature(s) if len(s) else None for s in sets], pa.list_(pa.int16())),
                    pa.array([sketch(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ],
                names=["id", "n_shingles", "digest", "signature", "sketch"],
            )

    rows = docs.select(docs[key].alias("id"), docs[text].alias("text"))
    return rows.mapInArrow(describe, "id bigint, n_shingles bigint, digest binary, signature array<smallint>, sketch array<bigint>")


def text_sets(docs: DataFrame, width: int) -> DataFrame:
    """``id`` and ``shingles``, the hashes of the whole set."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text"):
            sets = [s.view(np.int64) for s in shingle_sets(*text_buffers(batch.column("text")), width)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])

    return docs.select("id", "text").mapInArrow(collect, "id bigint, shingles array<bigint>")


def chunk_keys(signature: Column) -> Column:
    """The keys of a signature, each from one chunk without one of its components."""
    keys = []
    for chunk in range(CHUNKS):
        for left_out in range(CHUNK):
            parts = [signature[chunk * CHUNK + i] for i in range(CHUNK) if i != left_out]
            keys.append(F.struct(F.lit(chunk).alias("chunk"), F.lit(left_out).alias("left_out"), F.xxhash64(F.lit(chunk * CHUNK + left_out), *parts).alias("key")))
    return F.array(*keys)


def may_be_similar(a: Column, b: Column, sizes: Column, percent: int) -> Column:
    """False for pairs whose sketches differ in more bins than those of similar sets do.

    Every bin that differs holds a shingle that only one set has, and sets of ``sizes`` shingles together
    have a bounded number of these. For sets with more shingles than bins a statistical limit is tighter:
    four and a half standard deviations above the expected number. The condition is kept short, as the
    JVM does not compile very long methods.
    """
    differ = F.lit(0)
    for word in range(WORDS):
        unlike = F.lit(0).cast("bigint")
        for plane in range(PLANES):
            unlike = unlike.bitwiseOR(a[plane * WORDS + word].bitwiseXOR(b[plane * WORDS + word]))
        differ = differ + F.bit_count(unlike)
    share = (100 - percent) / 100
    filled = BINS * (1 - F.exp(-sizes / ((2 - share) * BINS)))
    return differ <= F.least(sizes * share / (2 - share) + 1e-6, share * filled + 4.5 * F.sqrt(share * (1 - share) * filled) + 2)


def one_key_per_chunk(a: Column, b: Column, chunk: Column, left_out: Column) -> Column:
    """True for one of the keys of a chunk that two signatures share: with an error it is the only one, else the first."""
    place = chunk * CHUNK + left_out
    return (left_out == 0) | (F.get(a, place) != F.get(b, place))


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets have the similarity asked for."""
    one, other = sets.toDF("a", "of_a"), sets.toDF("b", "of_b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    both = pairs.join(one, "a").join(other, "b")
    return both.where(100 * shared >= percent * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


def near_duplicate_texts(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Components of texts whose sets of ``width``-word shingles are at least ``percent`` % similar (Jaccard).

    Returns for every row ``key``, ``n_shingles``, ``component_id`` (the smallest key reachable by links,
    itself included) and ``kept`` (whether it is that key). A text with fewer words gives one shingle;
    null, empty and blank texts have none and link with nothing. Texts with equal sets are compared as
    one. All links are confirmed on the full sets; a pair at the limit itself is found with a
    probability above 0.999.
    """
    features = materialize(text_features(docs, key, text, width), "features")
    lowest = features.where("digest is not null").groupBy("digest").agg(F.min("id").alias("id"))
    classes = materialize(features.join(lowest, ["digest", "id"], "left_semi").dropDuplicates(["id"]).drop("digest"), "classes")
    buckets = classes.select("id", F.inline(chunk_keys(F.col("signature"))))
    shared = buckets.groupBy("key").agg(F.min("id").alias("low"), F.count("*").alias("n")).where("n > 1").select("key", "low")
    entries = materialize(buckets.join(shared, "key"), "buckets")

    sketches = classes.select("id", "sketch", "n_shingles")
    stars = entries.where("id <> low").select(F.col("low").alias("a"), F.col("id").alias("b")).distinct()
    stars = stars.join(sketches.toDF("a", "sketch_a", "n_a"), "a").join(sketches.toDF("b", "sketch_b", "n_b"), "b")
    stars = stars.where(may_be_similar(F.col("sketch_a"), F.col("sketch_b"), F.col("n_a") + F.col("n_b"), percent)).select("a", "b")
    texts = docs.select(docs[key].alias("id"), docs[text].alias("text")).join(entries.select("id").distinct(), "id", "left_semi")
    sets = materialize(text_sets(texts, width).dropDuplicates(["id"]), "sets")
    links = materialize(confirm(stars, sets, percent), "links")
    labels = materialize(connected_components(links), "components")

    placed = entries.drop("low").join(labels.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    counts = placed.groupBy("key", "component").agg(F.count("*").alias("n"))
    mixed = counts.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("n")).where("n > 1").drop("n")
    mixed = materialize(placed.join(mixed, "key").join(classes, "id"), "mixed")
    # the largest component of a bucket meets the others; these also meet each other
    a, b = mixed.where("component <> main").alias("a"), mixed.alias("b")
    across = a.join(
        b,
        (F.col("a.key") == F.col("b.key"))
        & (F.col("a.component") != F.col("b.component"))
        & ((F.col("b.component") == F.col("b.main")) | (F.col("a.id") < F.col("b.id")))
        & may_be_similar(F.col("a.sketch"), F.col("b.sketch"), F.col("a.n_shingles") + F.col("b.n_shingles"), percent)
        & one_key_per_chunk(F.col("a.signature"), F.col("b.signature"), F.col("a.chunk"), F.col("a.left_out")),
    ).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()
    # only links between components are left to follow
    between = confirm(across, sets, percent)
    for end in ("a", "b"):
        between = between.join(labels.toDF(end, f"{end}_part"), end, "left").withColumn(end, F.coalesce(f"{end}_part", end)).drop(f"{end}_part")
    joined = connected_components(between).toDF("component", "whole")
    discard(entries, mixed, sets, links)

    parts = lowest.join(labels.withColumnRenamed("node", "id"), "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    groups = parts.join(joined, "component", "left").select("digest", F.coalesce("whole", "component").alias("component"))
    found = features.select("id", "n_shingles", "digest").join(groups, "digest", "left")
    component = F.coalesce("component", "id")
    return found.select(F.col("id").alias(key), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept"))
