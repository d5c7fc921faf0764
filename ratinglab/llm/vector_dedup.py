"""Near-duplicate embeddings by sorted projection passes.

Each pass gives a vector a key of concatenated random-hyperplane bits. Vectors are sorted by label and
key, each is compared with its nearest neighbours in that order, and pairs that are close enough are
linked. Links of all passes are united into components, in which every pair is then measured.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratinglab.llm.components import connected_components
from ratinglab.llm.vectors import to_matrix, usable_vectors
from ratinglab.session import materialize

#: At least so many passes, and as many more as keep the expected share of missed pairs at the threshold below MISSED.
PASSES, MISSED = 12, 0.001
KEY_BITS = 60
NEIGHBOURS = 24
BLOCK_ROWS = 4_096
GROUP_ROWS = 1_024


def _unit_rows(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(1, keepdims=True)
    vectors = vectors / largest
    return vectors / np.sqrt((vectors**2).sum(1, keepdims=True))


def projection_keys(vectors: np.ndarray, passes: int, seed: int = 0) -> np.ndarray:
    """One sort key per vector and pass."""
    planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], passes * KEY_BITS))
    bits = (vectors @ planes > 0).reshape(len(vectors), passes, KEY_BITS)
    return bits @ (np.int64(1) << np.arange(KEY_BITS - 1, -1, -1, dtype=np.int64))


def passes_needed(rows: int, threshold: float) -> int:
    """Passes for a label of ``rows`` vectors.

    Two vectors are neighbours in a pass if their keys agree until only NEIGHBOURS rows are left, which
    takes a bit for each halving; each bit agrees with a probability that follows from their angle.
    """
    bits = math.log2(max(rows / NEIGHBOURS, 2))
    found = (1 - math.acos(max(-1.0, min(threshold, 1.0))) / math.pi) ** bits
    return PASSES if found >= 1 else max(PASSES, math.ceil(math.log(MISSED) / math.log1p(-found)))


def link_neighbours(block: pa.Table, threshold: float) -> pa.Table:
    """Compare each row with the NEIGHBOURS rows before it and link the rows of each group found to its smallest id."""
    block = block.sort_by("place")
    x, ids, place = _unit_rows(to_matrix(block["vector"])), block["id"].to_numpy(), block["place"].to_numpy()
    group = np.stack([block["pass"].to_numpy(), block["label"].combine_chunks().dictionary_encode().indices.to_numpy()])
    pairs = []
    for step in range(1, min(NEIGHBOURS, len(ids) - 1) + 1):
        near = (group[:, :-step] == group[:, step:]).all(0) & (place[step:] - place[:-step] == step)
        at = np.flatnonzero(near)
        at = at[np.einsum("ij,ij->i", x[at], x[at + step]) >= threshold]
        pairs.append(np.stack([at, at + step]))
    a, b = np.concatenate(pairs, 1) if pairs else np.empty((2, 0), np.int64)
    low, before = ids.copy(), None
    while before is None or (low != before).any():
        before = low.copy()
        np.minimum.at(low, a, before[b])
        np.minimum.at(low, b, before[a])
    moved = low != ids
    return pa.table({"a": low[moved], "b": ids[moved]})


def count_links(block: pa.Table, threshold: float) -> pa.Table:
    """Links of each vector to the vectors of its component in this block, copies counted."""
    block = block.sort_by("component")
    x, ids, copies = _unit_rows(to_matrix(block["vector"])), block["id"].to_numpy(), block["copies"].to_numpy()
    component, side = block["component"].to_numpy(), block["side"].to_numpy()
    links = np.zeros(len(ids), np.int64)
    starts = np.flatnonzero(np.r_[True, component[1:] != component[:-1]])
    for start, end in zip(starts, [*starts[1:], len(ids)], strict=True):
        same, one, other = (start + np.flatnonzero(side[start:end] == s) for s in (0, -1, 1))
        near = x[same] @ x[same].T >= threshold
        np.fill_diagonal(near, False)
        links[same] += near @ copies[same]
        near = x[one] @ x[other].T >= threshold
        links[one] += near @ copies[other]
        links[other] += copies[one] @ near
    return pa.table({"id": ids, "n": links})


def link_vectors(
    table: DataFrame, threshold: float = 0.93, key: str = "vec_id", vector: str = "embedding", label: str = "label", passes: int | None = None
) -> DataFrame:
    """Links between vectors of one label whose cosine is ``threshold`` or more.

    Returns for every row ``key``, ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest key reachable by links, itself included) and ``kept`` (whether it is that key). Vectors
    that are null, zero, of another length than most, with null or non-finite components, or without a
    label link with nothing. Equal vectors of a label are compared as one and counted as many; a repeated
    row is one vector, whose result each of its rows carries. Links
    between components that no pass has joined would be missed; inside a component all are counted.
    Unless given, the number of ``passes`` follows from the size of the largest label.
    """
    rows = usable_vectors(table, vector, {key: "id", label: "label"}).where("label is not null")
    rows = rows.withColumn("digest", F.sha2(F.to_json("vector"), 256))
    classes = materialize(rows.groupBy("label", "digest").agg(F.min("id").alias("id"), F.count_distinct("id").alias("copies")), "classes")
    if passes is None:
        largest = classes.groupBy("label").count().agg(F.max("count")).first()[0]
        passes = passes_needed(largest or 0, threshold)
    own = ["label", "digest", "id"]
    distinct = rows.join(classes.select(*own), own, "left_semi").dropDuplicates(own).select("label", "id", "vector")
    element, kind = table.schema[vector].dataType.simpleString(), table.schema[label].dataType.simpleString()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = projection_keys(to_matrix(batch.column("vector")), passes) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(keys), pa.list_(pa.int64()))], names=["label", "id", "vector", "keys"])

    keyed = distinct.mapInArrow(project, f"label {kind}, id bigint, vector {element}, keys array<bigint>")
    keyed = materialize(keyed, "projections").select("label", "id", "vector", F.posexplode("keys").alias("pass", "sort_key"))
    order = ["pass", "label", "sort_key", "id"]
    ordered = keyed.repartitionByRange(*order).sortWithinPartitions(*order).drop("sort_key").withColumn("row", F.monotonically_increasing_id())
    ordered = materialize(ordered, "sorted").withColumn("slice", F.shiftright("row", 33))
    # one row per partition of the sort
    slices = ordered.groupBy("slice").count().withColumn(
        "before", F.coalesce(F.sum("count").over(Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    placed = ordered.join(F.broadcast(slices), "slice").withColumn("place", F.col("before") + F.col("row").bitwiseAND((1 << 33) - 1))
    block = F.floor(F.col("place") / BLOCK_ROWS)
    reaches_on = F.col("place") % BLOCK_ROWS >= BLOCK_ROWS - NEIGHBOURS
    blocks = placed.select("pass", "label", "id", "vector", "place", F.explode(F.when(reaches_on, F.array(block, block + 1)).otherwise(F.array(block))).alias("block"))
    links = blocks.groupBy("block").applyInArrow(lambda t: link_neighbours(t, threshold), "a bigint, b bigint")
    labels = connected_components(links)

    members = labels.select(F.col("node").alias("id"), "component").join(classes.select("id", "copies"), "id")
    members = materialize(members.join(distinct.select("id", "vector"), "id"), "members")
    sizes = members.groupBy("component").agg(F.floor(F.count("*") / GROUP_ROWS).alias("last"))
    dealt = members.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("id"), F.col("last") + 1))
    # large components are measured part against part; small ones share blocks
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("last"))))
    spread = F.when(F.col("last") > 0, F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(256)))
    dealt = dealt.select(
        "id", "vector", "copies", "component", F.signum(F.col("own") - F.col("other")).cast("int").alias("side"),
        F.struct(F.col("last") > 0, spread, F.least("own", "other"), F.greatest("own", "other")).alias("block"),
    )
    counted = dealt.groupBy("block").applyInArrow(lambda t: count_links(t, threshold), "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))

    found = classes.join(counted, "id", "left").join(labels.withColumnRenamed("node", "id"), "id", "left")
    found = found.select("label", "digest", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    linked = rows.select("label", "digest", "id").join(found, ["label", "digest"]).groupBy("id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    every = table.select(table[key].alias("id")).join(linked, "id", "left")
    component = F.coalesce("component_id", "id")
    return every.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))
