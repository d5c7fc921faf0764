"""Nearest neighbours by inner product with an inverted multi-index.

Both halves of the vectors have a codebook of their own; a vector is listed under the pair of its
nearest centroids. A search visits pairs by summed distance of the query's halves, here the negative
inner product, with a heap, until the visited lists hold enough vectors, and ranks their entries by the
exact inner product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratinglab.llm.vectors import to_matrix, usable_vectors
from ratinglab.session import materialize

SAMPLE_ROWS = 20_000
CENTROIDS = 64
ROUNDS = 12
#: Share of all vectors that the visited lists must hold, and the least number. Vectors without any
#: cluster structure need this much for nine of ten true neighbours; clustered ones are found in less.
VISITED_SHARE, VISITED_LEAST = 0.45, 2_000
BLOCK_ROWS = 8_192


def fit_codebook(points: np.ndarray, centroids: int = CENTROIDS, seed: int = 0) -> np.ndarray:
    """Centroids of the points by Lloyd's algorithm; fewer if there are fewer distinct points."""
    points = np.unique(points, axis=0)
    centres = points[np.random.default_rng(seed).permutation(len(points))[:centroids]]
    for _ in range(ROUNDS):
        own = nearest_centroid(points, centres)
        counts = np.bincount(own, minlength=len(centres))
        sums = np.stack([np.bincount(own, points[:, d], len(centres)) for d in range(points.shape[1])], 1)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def nearest_centroid(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)


def visit_pairs(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, enough: int) -> list[tuple[int, int]]:
    """Centroid pairs in order of summed distance until their lists hold ``enough`` vectors."""
    by_first, by_second = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
    heap, visited, held = [(first[by_first[0]] + second[by_second[0]], 0, 0)], [], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        pair = by_first[i], by_second[j]
        if sizes[pair]:
            visited.append(pair)
            held += int(sizes[pair])
        if j + 1 < len(by_second):
            heapq.heappush(heap, (first[by_first[i]] + second[by_second[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(by_first):
            heapq.heappush(heap, (first[by_first[i + 1]] + second[by_second[0]], i + 1, 0))
    return visited


def rank_entries(queries: pa.Table, entries: pa.Table, keep: int) -> pa.Table:
    """The ``keep`` best of the given entries for each query, among those in the lists that it visits."""
    if not len(queries) or not len(entries):
        return pa.table({"query": pa.array([], pa.string()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    q, v = to_matrix(queries["vector"]), to_matrix(entries["vector"])
    ids, lists = entries["id"].to_numpy(), entries["second"].to_numpy()
    visits = np.zeros((len(q), int(lists.max()) + 1), bool)
    for row, seconds in enumerate(queries["seconds"].to_pylist()):
        visits[row, [s for s in seconds if s < visits.shape[1]]] = True
    out = []
    for start in range(0, len(q), 256):
        scores = q[start : start + 256] @ v.T
        scores[~visits[start : start + 256][:, lists]] = -np.inf
        # a few more than needed, so that rounding in the matrix product can't decide who is kept
        most = min(keep + 8, scores.shape[1])
        best = np.argpartition(-scores, most - 1, axis=1)[:, :most]
        for row, own in enumerate(best):
            edge = scores[row, own].min()
            own = np.flatnonzero(scores[row] >= edge) if np.isfinite(edge) else own[np.isfinite(scores[row, own])]
            exact = (v[own] * q[start + row]).sum(1)
            order = np.lexsort((ids[own], -exact))[:keep]
            out.append((np.full(len(order), start + row), ids[own][order], exact[order]))
    rows, found, exact = (np.concatenate(c) for c in zip(*out, strict=True))
    return pa.table({"query": queries["query"].take(pa.array(rows)), "id": pa.array(found), "score": pa.array(exact)})


def search_vectors(table: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each query row the ``k`` other rows with the largest inner product that the index finds.

    Returns ``query_id``, ``rank`` (from 1), the neighbour's key under its own name and ``score``, the
    inner product in double precision; ties go to the smaller key. Vectors that are null, zero, of
    another length than most, or with null or non-finite components take no part. Every vector is
    indexed; the codebooks are fitted on the SAMPLE_ROWS vectors with the smallest key hashes.

    Repeated rows count once, as queries and as neighbours.

    Of equal vectors only the ``k`` + 1 smallest keys can be among anyone's nearest, and equal queries
    are searched once, so that a very common vector costs no more than others.
    """
    rows = usable_vectors(table.withColumn("__query", is_query), vector, {key: "id", "__query": "is_query"})
    rows = rows.withColumn("digest", F.sha2(F.to_json("vector"), 256))
    spark = table.sparkSession
    same = Window.partitionBy("digest").orderBy("id")
    entries = rows.select("digest", "id", "vector").withColumn("copy", F.dense_rank().over(same)).where(F.col("copy") <= k + 1)
    entries = materialize(entries.drop("copy").dropDuplicates(["digest", "id"]), "entries")
    sample = to_matrix(entries.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow()["vector"])
    result = "query_id bigint, rank int, " + f"`{key}` bigint, score double"
    if not len(sample):
        return spark.createDataFrame([], result)
    half = sample.shape[1] // 2
    first, second = fit_codebook(sample[:, :half]), fit_codebook(sample[:, half:])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = to_matrix(batch.column("vector"))
            lists = [pa.array(nearest_centroid(part, c).astype(np.int32)) for part, c in ((v[:, :half], first), (v[:, half:], second))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists], names=[*batch.schema.names, "first", "second"])

    element = entries.schema["vector"].dataType.simpleString()
    index = materialize(entries.select("id", "vector").mapInArrow(assign, f"id bigint, vector {element}, first int, second int"), "index")
    sizes = np.zeros((len(first), len(second)), np.int64)
    for r in index.groupBy("first", "second").count().collect():
        sizes[r["first"], r["second"]] = r["count"]
    enough = max(VISITED_LEAST, int(VISITED_SHARE * sizes.sum()))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v, rows, lists = to_matrix(batch.column("vector")), [], []
            for row, (a, b) in enumerate(zip(-v[:, :half] @ first.T, -v[:, half:] @ second.T, strict=True)):
                seen: dict[int, list[int]] = {}
                for i, j in visit_pairs(a, b, sizes, enough):
                    seen.setdefault(i, []).append(j)
                rows += [row] * len(seen)
                lists += seen.items()
            columns = [c.take(pa.array(rows, pa.int64())) for c in batch.columns]
            columns += [pa.array([i for i, _ in lists], pa.int32()), pa.array([js for _, js in lists], pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, names=["query", "vector", "first", "seconds"])

    asked = rows.where("is_query").select("digest", "id", "vector")
    distinct = asked.withColumn("copy", F.row_number().over(same)).where("copy = 1").select("digest", "vector")
    visits = materialize(distinct.mapInArrow(visit, f"query string, vector {element}, first int, seconds array<int>"), "visits")
    # both sides of a long list are dealt into parts, and each part of one side meets each of the other
    shares = sizes.sum(1) // BLOCK_ROWS + 1
    asks = np.ones(len(first), np.int64)
    for r in visits.groupBy("first").count().collect():
        asks[r["first"]] = r["count"] // BLOCK_ROWS + 1
    parts, groups = (F.element_at(F.array(*map(F.lit, n.tolist())), F.col("first") + 1) for n in (shares, asks))
    # both tables must have keys of one type to be grouped together
    dealt = index.withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int")).withColumn("group", F.explode(F.sequence(F.lit(0), groups - 1)))
    asking = visits.withColumn("group", F.pmod(F.xxhash64("query"), groups).cast("int")).withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    by = ("first", "part", "group")
    found = asking.groupBy(*by).cogroup(dealt.groupBy(*by)).applyInArrow(lambda a, b: rank_entries(a, b, k + 1), "query string, id bigint, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1).drop("place")
    pairs = asked.select(F.col("digest").alias("query"), F.col("id").alias("query_id")).distinct().join(found, "query").where("id <> query_id")
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
