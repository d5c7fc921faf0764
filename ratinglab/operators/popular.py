"""Joins of ratings with one row per movie that deal out the ratings of very popular movies.

A shuffle by movie sends all ratings of a movie to one task, and one movie can hold a tenth of them. At most
``1 / SHARE`` movies hold more than ``SHARE`` of all ratings; these few rows are copied to several places, and
each of their ratings meets one copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.operators.approx import frequent_items
from ratinglab.operators.parts import in_parts

SHARE = 0.01
PLACES = 32
PLACE = "_place"


def popular_movies(ratings: DataFrame) -> list[int]:
    """Ids of the movies with more than ``SHARE`` of all ratings, a hundred at most."""
    known = ratings.select("movie_id").where(F.col("movie_id").isNotNull())
    return sorted(r["movie_id"] for r in frequent_items(known, "movie_id", SHARE).collect())


def place(popular: list[int]) -> Column:
    """Which of a popular movie's places a rating goes to; 0 for other movies."""
    own = F.pmod(F.xxhash64("user_id"), F.lit(PLACES)).cast("int")
    return F.when(F.col("movie_id").isin(popular), own).otherwise(F.lit(0))


def deal_by_movie(ratings: DataFrame, work: int, popular: list[int]) -> DataFrame:
    """``ratings`` in parts of a bounded size, dealt out as :func:`join_movies` needs them, so that it moves none again.

    With ``popular`` movies the rows keep their place in a column ``PLACE``, which the join drops.
    """
    if not popular:
        return in_parts(ratings, work, "movie_id")
    return in_parts(ratings.withColumn(PLACE, place(popular)), work, "movie_id", PLACE)


def join_movies(ratings: DataFrame, movies: DataFrame, popular: list[int], how: str = "left") -> DataFrame:
    """``ratings`` joined with ``movies`` on movie_id; those of each ``popular`` movie are dealt to ``PLACES`` places by user.

    ``how`` is 'left' or 'inner'. The rows are the same for any list of popular movies.
    """
    if not popular:
        return ratings.join(movies, "movie_id", how)
    copies = F.when(F.col("movie_id").isin(popular), F.sequence(F.lit(0), F.lit(PLACES - 1))).otherwise(F.array(F.lit(0)))
    spread = movies.withColumn(PLACE, F.explode(copies))
    placed = ratings if PLACE in ratings.columns else ratings.withColumn(PLACE, place(popular))
    return placed.join(spread, ["movie_id", PLACE], how).drop(PLACE)
