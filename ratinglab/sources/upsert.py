"""Merges of deliveries into the rating log and the catalogue.

Both merges are a union followed by one grouped "newest wins" aggregate per
key, so they are idempotent and independent of arrival order; the result is
then written as a new committed version of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["user_id", "movie_id"]


def merge_ratings(existing: DataFrame, delivered: DataFrame) -> DataFrame:
    """Newest rating per (user_id, movie_id) over the log and a delivery.

    Latest rated_at wins (NULL oldest); on a tie a delivered row beats an
    existing one, then the higher rating wins (NULL lowest). Existing rows
    are not validated.
    """
    old = existing.select(*KEY, "rating", "rated_at", F.lit("ratings").alias("source"))
    new = delivered.select(*KEY, "rating", "rated_at", F.lit("delivery").alias("source"))
    return newest_ratings(old.unionByName(new))


def newest_first() -> Column:
    """What decides between rows of one user and movie that carry their ``source``, by the order of :func:`merge_ratings`."""
    return F.struct(
        F.col("rated_at").isNotNull().alias("a"),
        F.col("rated_at").alias("b"),
        (F.col("source") == "delivery").alias("c"),
        F.col("rating").isNotNull().alias("d"),
        F.col("rating").alias("e"),
        F.col("source").alias("source"),
    )


def newest_ratings(rows: DataFrame) -> DataFrame:
    """One row per (user_id, movie_id) of rows that carry their ``source``, by the order of :func:`merge_ratings`."""
    return (
        rows.groupBy(*KEY)
        .agg(F.max(newest_first()).alias("best"))
        .select(*KEY, F.col("best.e").alias("rating"), F.col("best.b").alias("rated_at"), "best.source")
    )


def merge_movies(existing: DataFrame, delivered: DataFrame) -> DataFrame:
    """Catalogue with delivered ids added or replaced; other rows unchanged.

    ``delivered`` has one row per movie_id. A delivered empty genres string
    replaces the old genres.
    """
    old = existing.select("movie_id", F.col("title").alias("old_title"), F.col("genres").alias("old_genres"))
    new = delivered.select(
        "movie_id", F.col("title").alias("new_title"), F.col("genres").alias("new_genres"), F.lit(True).alias("hit")
    )
    both = old.join(new, "movie_id", "full")
    hit = F.coalesce(F.col("hit"), F.lit(False))
    return both.select(
        "movie_id",
        F.when(hit, F.col("new_title")).otherwise(F.col("old_title")).alias("title"),
        F.when(hit, F.col("new_genres")).otherwise(F.col("old_genres")).alias("genres"),
        F.when(hit, F.lit("delivery")).otherwise(F.lit("movies")).alias("source"),
    )
