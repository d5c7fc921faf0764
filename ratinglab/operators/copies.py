"""Expand counted rows back into one row per copy without a hot task.

Aggregating repeated rows to ``(row, count)`` before a shuffle keeps a group
of copies cheap to move; some outputs, though, need one row per copy again.
A single row may stand for a large share of the table, so its copies are
emitted in chunks that are spread over tasks before they are expanded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK = 100_000


def expand_copies(
    df: DataFrame, count_col: str, chunk: int = DEFAULT_CHUNK, index_col: str | None = None
) -> DataFrame:
    """One output row per unit of ``count_col`` (rows with a count <= 0 vanish).

    With ``index_col`` each copy also carries its number, 1 to the count.

    Rows whose count fits in one chunk are expanded in place. Larger counts
    are first cut into chunk rows, redistributed by chunk, and expanded there,
    so no task emits more than ``chunk`` copies of one row.
    """
    cols = [c for c in df.columns if c != count_col]
    n = F.col(count_col)
    positive = df.where(n > 0)

    small = positive.where(n <= chunk).select(
        *cols, F.explode(F.sequence(F.lit(1).cast("long"), n.cast("long"))).alias("_copy")
    )
    if index_col:
        small = small.withColumn(index_col, F.col("_copy"))

    chunk_lit = F.lit(chunk).cast("long")
    large = (
        positive.where(n > chunk)
        .select(*cols, n.cast("long").alias("_n"))
        .select(
            *cols,
            "_n",
            F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / chunk_lit))).alias("_chunk"),
        )
        .repartition("_chunk", *cols)
        .select(
            *cols,
            F.explode(
                F.sequence(
                    F.lit(1).cast("long"),
                    F.least(chunk_lit, F.col("_n") - F.col("_chunk") * chunk_lit),
                )
            ).alias("_copy"),
            "_chunk",
        )
    )
    if index_col:
        large = large.withColumn(index_col, F.col("_chunk") * chunk_lit + F.col("_copy"))
    return small.unionByName(large.drop("_chunk")).drop("_copy")
