"""Approximate summaries in one bounded-memory pass with Spark's own sketches.

Distinct counts use HyperLogLog++, quantiles a Greenwald-Khanna sketch and frequent items a sketch of
bounded counters; each combines partial results before the shuffle.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, columns: list[str], rsd: float = 0.005) -> DataFrame:
    """One row: an HLL++ estimate of the distinct values of each column (relative std. error ``rsd``)."""
    return df.agg(*[F.approx_count_distinct(c, rsd=rsd).cast("double").alias(c) for c in columns])


def approx_quantiles(df: DataFrame, column: str, probs: list[float], accuracy: int = 10_000) -> DataFrame:
    """(p, value) rows: a data value whose rank is within ``1/accuracy`` of p·N."""
    q = df.agg(F.percentile_approx(column, probs, accuracy).alias("q"))
    pairs = [F.struct(F.lit(float(p)).alias("p"), F.col("q")[i].alias(column)) for i, p in enumerate(probs)]
    return q.select(F.inline(F.array(*pairs)))


def frequent_items(df: DataFrame, key: str, min_share: float, capacity: int = 10_000) -> DataFrame:
    """(key, share) for every key whose estimated share of rows is at least ``min_share``.

    At most ``1 / min_share`` keys can have that share. The sketch tracks ``capacity`` keys, and an
    estimated share is off by a few times ``1 / capacity`` at most.
    """
    most = min(ceil(1 / min_share), capacity)
    found = df.agg(F.expr(f"approx_top_k(`{key}`, {most}, {capacity})").alias("top"), F.count(F.lit(1)).alias("n"))
    items = found.select("n", F.explode("top").alias("top"))
    share = F.col("top.count") / F.col("n")
    return items.select(F.col("top.item").alias(key), share.alias("share")).where(F.col("share") >= min_share)
