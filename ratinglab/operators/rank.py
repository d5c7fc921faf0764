"""Top-k reports over grouped counts and means.

Groups are aggregated first (map-side combine), so ranking only sees one row
per group; ``orderBy().limit(k)`` then runs as a per-partition top-k, and
positions are numbered on the k rows that remain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(top: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number the (at most k) rows of a top-k result 1..k in ``order``."""
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (which must end in a unique key), numbered 1..k."""
    return number_rows(df.orderBy(*order).limit(k), order, name)


def group_counts(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def group_rating_stats(df: DataFrame, key: str, rating: str = "rating") -> DataFrame:
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(rating).alias("avg"),
        F.min(rating).alias("min"),
        F.max(rating).alias("max"),
    )


def most_frequent(df: DataFrame, key: str, k: int) -> DataFrame:
    """(rank, key, n): the k most frequent values; ties to the smaller value, NULL last."""
    counts = group_counts(df, key)
    order = [F.col("n").desc(), F.col(key).asc_nulls_last()]
    return top_k(counts, order, k).select("rank", key, "n")


def highest_mean(stats: DataFrame, key: str, k: int, mean: str = "avg", tie: float = 1e-9) -> DataFrame:
    """Top k by mean (near-equal means tie), then larger n, then the smaller key, NULL last."""
    digits = len(str(int(round(1 / tie)))) - 1
    order = [F.round(F.col(mean), digits).desc(), F.col("n").desc(), F.col(key).asc_nulls_last()]
    return top_k(stats, order, k)


def global_rank(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Number all rows 1..n in ``order`` (which must end in a unique key) without a single-task sort.

    Rows are range-partitioned on the order, each range is counted, the
    running offsets of the (few) ranges are summed, and rows are numbered
    inside their own range: rank = offset of the range + position in it.
    """
    from ratinglab.session import materialize

    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(parts, *order).withColumn("_range", F.spark_partition_id()))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_range", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_range").orderBy(*order)
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn(name, F.col("_offset") + F.row_number().over(inside))
        .drop("_range", "_offset")
    )
