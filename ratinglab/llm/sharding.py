"""Balanced label propagation: deal documents into shards of equal size that keep linked documents together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.ranks import with_rank
from ratinglab.session import discard, materialize

MAX_ROUNDS = 12
FREE = -1


def plan_moves(wanted: dict[tuple[int, int], int], shards: int) -> tuple[list[tuple[int, int, int, int, int]], set[int]]:
    """How many documents may move between shards so that every shard keeps its size.

    ``wanted`` counts documents by (shard, wanted shard); wanted shard FREE stands for documents without
    links, which make room. Returns the moves as (shard, wanted shard, first rank, end rank, new shard)
    and the shards that could not take all that wanted in.
    """
    left, used = dict(wanted), dict.fromkeys(wanted, 0)
    left |= {(FREE, s): sum(wanted.values()) for s in range(shards)}

    def ring(first: int, second: int) -> list[tuple[int, int]] | None:
        """The shortest ring of requests that starts with this one."""
        before, queue = {second: first}, [second]
        for at in queue:
            for to in (*range(shards), FREE):
                if not left.get((at, to)):
                    continue
                if to == first:
                    found = [(at, to)]
                    while found[-1] != (first, second):
                        found.append((before[found[-1][0]], found[-1][0]))
                    return found
                if to not in before:
                    before[to] = at
                    queue.append(to)
        return None

    # moves in a ring keep all sizes
    for pair in sorted(p for p in wanted if p[1] != FREE):
        while left[pair] and (found := ring(*pair)):
            n = min(left[p] for p in found)
            for p in found:
                left[p] -= n
                used[p] = used.get(p, 0) + n
    allowed = {pair: n for pair, n in used.items() if FREE not in pair}
    full = {to for at, to in allowed if left[at, to]}

    def growth(shard: int) -> int:
        return sum(n * ((to == shard) - (at == shard)) for (at, to), n in allowed.items())

    moves = [(at, to, 0, n, to) for (at, to), n in sorted(allowed.items()) if n]
    room = {s: -growth(s) for s in range(shards) if growth(s) < 0}
    for shard in range(shards):
        start, left = 0, growth(shard)
        for to in sorted(room):
            n = min(left, room[to])
            if n > 0:
                moves.append((shard, FREE, start, start + n, to))
                start, left, room[to] = start + n, left - n, room[to] - n
    return moves, full


def balanced_shards(nodes: DataFrame, links: DataFrame, shards: int) -> DataFrame:
    """Assign every node to a shard so that the sizes differ by one at most and few links are cut.

    ``nodes`` has one column of distinct keys. ``links`` has a node and the name of something that it
    shares with other nodes (a text, a host): all nodes with one name are linked with each other. Nodes
    start out dealt evenly. Each round they ask for the shard that holds most of their neighbours, and
    as many move as others make room for; a shard that had to refuse takes no further requests but
    those on a tie, so that a group larger than a shard fills the next one. Returns the key and ``shard``.
    """
    spark, key = nodes.sparkSession, nodes.columns[0]
    links = links.toDF("node", "name")
    state = with_rank(nodes.select(F.col(key).alias("node"), F.lit(0).alias("all")), ["all"], ["node"])
    state, full = materialize(state.select("node", (F.col("rank") % shards).cast("int").alias("shard")), "shards"), set()
    for round_ in range(MAX_ROUNDS):
        held = links.join(state, "node").groupBy("name").agg(*(F.count_if(F.col("shard") == s).alias(f"in_{s}") for s in range(shards)))
        near = links.join(held, "name").groupBy("node").agg(F.min(F.xxhash64("name")).alias("group"), *(F.sum(f"in_{s}").alias(f"in_{s}") for s in range(shards)))
        asked = state.join(near, "node", "left")
        # on a tie the name decides, anew each round: its nodes agree, and requests of many names offset each other
        ranked = [F.struct(F.col(f"in_{s}").alias("n"), F.xxhash64("group", F.lit(round_), F.lit(s)).alias("tie"), F.lit(s).alias("s")) for s in range(shards)]
        here = F.element_at(F.array(*(F.col(f"in_{s}") for s in range(shards))), F.col("shard") + 1)
        best = F.array_max(F.array(*(F.when((F.col(f"in_{s}") == here) | F.lit(s not in full), ranked[s]) for s in range(shards))))
        want = F.when(F.col("in_0").isNull(), FREE).otherwise(best["s"])
        asked = materialize(asked.select("node", "shard", want.cast("int").alias("want")), "asked")
        wanted = {(r["shard"], r["want"]): r["count"] for r in asked.where("want <> shard").groupBy("shard", "want").count().collect()}
        moves, refused = plan_moves(wanted, shards)
        if not moves and not refused - full:
            discard(asked)
            break
        full |= refused
        plan = spark.createDataFrame(moves, "shard int, want int, first bigint, end bigint, to int")
        ranked = with_rank(asked.where("want <> shard"), ["shard", "want"], ["node"])
        # at most three rows per pair of shards
        chosen = ranked.join(F.broadcast(plan), ["shard", "want"], "left").where("rank >= first and rank < end").select("node", "to")
        moved = state.join(chosen, "node", "left").select("node", F.coalesce("to", "shard").alias("shard"))
        moved = materialize(moved, "shards")
        discard(state, asked)
        state = moved
    return state.withColumnRenamed("node", key)


def shard_documents(docs: DataFrame, shards: int = 8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Shards of equal document count that keep equal texts together as far as the count allows.

    Returns ``key``, ``size`` (UTF-8 bytes and one more), ``text_crc32``, ``shard`` and ``slot`` (the
    place in the shard, gapless from 0). Null texts count as empty and are linked like other equal
    texts. Rows with the same key are one document and share its place; a null key is a key of its own.
    """
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(
        F.col(key).alias("key"), (F.octet_length(content) + 1).cast("bigint").alias("size"), F.crc32(content).alias("text_crc32"), F.unhex(F.md5(content)).alias("digest")
    )
    rows = materialize(rows, "sizes")
    repeated = rows.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest")
    links = materialize(rows.join(repeated, "digest").where("key is not null").select("key", "digest").distinct(), "links")
    placed = with_rank(balanced_shards(rows.select("key").distinct(), links, shards), ["shard"], ["key"])
    placed = placed.select(F.col("key").alias("node"), "shard", F.col("rank").alias("slot"))
    joined = rows.join(placed, rows["key"].eqNullSafe(placed["node"]))
    return joined.select(F.col("key").alias(key), "size", "text_crc32", "shard", "slot")
