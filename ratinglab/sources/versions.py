"""Every version of each catalogue entry, with the time in which it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ENTRY = ["title", "genres"]


def _changed(rows: DataFrame, *within: str) -> DataFrame:
    """The rows whose entry differs from the one before it; the first of each group stays."""
    order = Window.partitionBy(*within).orderBy(F.col("valid_from").asc_nulls_first())
    entry = F.struct(*ENTRY)
    return rows.withColumn("_before", F.lag(entry).over(order)).where(~entry.eqNullSafe(F.col("_before"))).drop("_before")


def catalogue_versions(movies: DataFrame, parsed: DataFrame) -> DataFrame:
    """Versions of the catalogue entries: first those of ``movies``, then what valid delivered lines changed.

    ``parsed`` comes from :func:`ratinglab.sources.text.parse_movie_delivery`. A line takes effect when it is received;
    of a movie's lines received together the greatest one does. Lines that repeat the entry in force begin no version.
    Returns movie_id, version (from 1), title, genres, valid_from (NULL for an entry of ``movies``) and valid_to (NULL
    for the entry in force).
    """
    at_once = parsed.where("reason is null").groupBy("movie_id", F.col("received_at").alias("valid_from"))
    delivered = at_once.agg(F.max(F.struct("clean_line", *ENTRY)).alias("line")).select("movie_id", "line.title", "line.genres", "valid_from")
    # a movie that is delivered all the time is thinned out day by day before its versions meet
    delivered = _changed(delivered.withColumn("day", F.to_date("valid_from")), "movie_id", "day").drop("day")
    listed = movies.select("movie_id", *ENTRY, F.lit(None).cast("timestamp").alias("valid_from"))
    versions = _changed(listed.unionByName(delivered), "movie_id")
    order = Window.partitionBy("movie_id").orderBy(F.col("valid_from").asc_nulls_first())
    return versions.select("movie_id", F.row_number().over(order).alias("version"), *ENTRY, "valid_from", F.lead("valid_from").over(order).alias("valid_to"))


def catalogue_at(versions: DataFrame, moment: str) -> DataFrame:
    """The catalogue (movie_id, title, genres) as it was at ``moment``, a timestamp as text."""
    at = F.lit(moment).cast("timestamp")
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return versions.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select("movie_id", *ENTRY)
