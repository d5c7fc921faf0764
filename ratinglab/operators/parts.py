"""Shuffles into parts of a bounded number of rows.

Spark sizes the tasks after a shuffle by bytes. Ratings pack into a few bytes each, so one task can get many millions
of them and the tables it builds outgrow its memory. A number of parts that follows from the work keeps tasks alike,
however much there is to do.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame

#: Ratings per task.
ROWS = 500_000


def in_parts(df: DataFrame, work: int, *keys: str, most: int | None = None) -> DataFrame:
    """``df`` dealt out by ``keys`` so that a task gets about ``most`` of all ``work`` (default ``ROWS``); small work still uses every core."""
    most = most or ROWS
    parts = max(ceil(work / most), min(ceil(10 * work / most), df.sparkSession.sparkContext.defaultParallelism), 1)
    return df.repartition(parts, *keys)
