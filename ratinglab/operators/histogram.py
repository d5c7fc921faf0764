"""Histograms as aggregate tables: one row per non-empty bin.

The range of the values is one small aggregate; binning is a projection and
counting a grouped aggregate with map-side combine, so the data is never
sorted or gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.bins import center_width_bin, thirty_bin_rule


def thirty_bin_histogram(df: DataFrame, value: str, bins: int = 30, log10: bool = False) -> DataFrame:
    """(bin, center, n) over ``bins`` bins whose centres run from the smallest to the largest value."""
    x = F.log10(F.col(value)) if log10 else F.col(value)
    values = df.select(x.alias("x")).where(F.col("x").isNotNull())
    bounds = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return df.sparkSession.createDataFrame([], "bin int, center double, n bigint")
    lo, hi = F.lit(float(bounds["lo"])), F.lit(float(bounds["hi"]))
    k, center = thirty_bin_rule(F.col("x"), lo, hi, bins)
    return (
        values.select(k.alias("bin"), center.alias("center"))
        .groupBy("bin")
        .agg(F.first("center").alias("center"), F.count(F.lit(1)).alias("n"))
        .orderBy("bin")
    )


def width_histogram(df: DataFrame, value: str, width: float, integral: bool = False) -> DataFrame:
    """(center, n) for bins ``width`` wide centred on its multiples, closed on the right."""
    values = df.select(F.col(value).alias("x")).where(F.col("x").isNotNull())
    smallest = values.agg(F.min("x").alias("lo")).first()["lo"]
    if smallest is None:
        dtype = "bigint" if integral else "double"
        return df.sparkSession.createDataFrame([], f"center {dtype}, n bigint")
    k = center_width_bin(F.col("x").cast("double"), F.lit(float(smallest)), width)
    center = (k * F.lit(int(width))).cast("long") if integral else k * F.lit(float(width))
    return values.select(center.alias("center")).groupBy("center").agg(F.count(F.lit(1)).alias("n")).orderBy("center")
