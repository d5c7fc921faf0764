"""Exact ranks within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_rank(rows: DataFrame, by: list[str], order: list[str]) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in a new last column ``rank``.

    Each group is dealt by a hash of the ``order`` columns into shares, rows are numbered within their
    share and moved on by the sizes of the shares before, so that no task holds a whole group. ``by``
    columns must not be null.
    """
    shares = 4 * max(64, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = rows.withColumn("__share", F.pmod(F.xxhash64(*order), F.lit(shares)))
    earlier = Window.partitionBy(*by).orderBy("__share").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(*by, "__share").agg(F.count("*").alias("__n"))
    before = sizes.select(*by, "__share", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    own = F.row_number().over(Window.partitionBy(*by, "__share").orderBy(*order)) - 1
    numbered = dealt.withColumn("__own", own).join(before, [*by, "__share"])
    return numbered.select(*rows.columns, (F.col("__before") + F.col("__own")).alias("rank"))
