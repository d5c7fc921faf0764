"""Helpers for columns of embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """True for vectors that are not null, not zero and hold finite numbers only."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & F.coalesce(sound, F.lit(False)) & F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False))


def usable_vectors(table: DataFrame, vector: str, columns: dict[str, str]) -> DataFrame:
    """The usable rows with ``vector`` and the given columns under new names.

    Only vectors of one length can be compared: the most frequent one, the longer on a tie.
    """
    kept = table.select(*(table[c].alias(name) for c, name in columns.items()), table[vector].alias("vector")).where(is_usable(F.col("vector")))
    lengths = kept.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return kept.where(F.size("vector") == (lengths["length"] if lengths else 0))


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows of a matrix in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else np.empty((0, 0))
