"""From the raw rating log to usable ratings, and the rows set aside.

A row is usable when its rating is a half star from 0.5 to 5. Of the usable
rows of one (user, movie) pair the newest wins: latest ``rated_at`` (NULL
oldest), then the highest rating. Every other row is quarantined with a
reason, so that the log always equals kept rows plus quarantined rows.

The usable rows of a movie, or of a user's share of a very popular one, meet in one
of many parts of bounded size, so a task keeps a bounded number of pairs in memory and
a join with the catalogue needs no further shuffle. For the quarantine copies of a row
are counted before any shuffle, so a flood of repeated rows costs one small
partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.functions import is_valid_rating
from ratinglab.operators.copies import expand_copies
from ratinglab.operators.popular import PLACE, deal_by_movie

KEY = ["user_id", "movie_id"]
RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]
#: Stands for a NULL time: older than any other.
NO_TIME = str(-(2**63) - 1)


def _usable(ratings: DataFrame) -> DataFrame:
    return ratings.select(*RATING_COLUMNS).where(is_valid_rating("rating"))


def _kept(usable: DataFrame) -> DataFrame:
    """The winning (rating, rated_at) of each pair: the newest, then the highest rating.

    Time and rating are compared as one number, the rating's tenths in its last two digits. Unlike the
    largest struct, the largest number of each pair is found by hashing, without sorting the log.
    """
    key = [*KEY, PLACE] if PLACE in usable.columns else KEY
    no_time = F.lit(NO_TIME).cast("decimal(20,0)")
    time = F.coalesce(F.col("rated_at").cast("decimal(20,0)"), no_time)
    tenths = (F.col("rating") * 10).cast("decimal(2,0)")
    best = usable.groupBy(*key).agg(F.max(time * F.lit(100).cast("decimal(3,0)") + tenths).alias("best"))
    newest = F.floor(F.col("best") / F.lit(100).cast("decimal(3,0)"))
    return best.select(
        *KEY,
        ((F.col("best") - newest * 100) / 10).cast("double").alias("rating"),
        F.when(newest != no_time, newest.cast("bigint")).alias("rated_at"),
        *key[len(KEY):],
    )


def _counted(ratings: DataFrame) -> DataFrame:
    """Distinct usable rows with their number of copies (a partial aggregate)."""
    return _usable(ratings).groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def clean_ratings(ratings: DataFrame, popular: list[int] | None = None) -> DataFrame:
    """One usable row per (user_id, movie_id): the newest, then the highest rating.

    With a list of ``popular`` movies the rows also keep their place for :func:`~ratinglab.operators.popular.join_movies`.
    """
    return _kept(deal_by_movie(_usable(ratings), ratings.count(), popular or []))


def rating_quarantine(ratings: DataFrame) -> DataFrame:
    """Every log row that :func:`clean_ratings` does not keep, with a reason.

    ``bad_rating``: NULL or off-scale rating. ``repeat``: an extra copy of
    the kept row. ``superseded``: any other usable row of the pair.
    """
    bad = ratings.select(*RATING_COLUMNS).where(~is_valid_rating("rating")).withColumn(
        "reason", F.lit("bad_rating")
    )
    counted = _counted(ratings)
    kept = _kept(counted).select(
        *KEY, F.col("rating").alias("kept_rating"), F.col("rated_at").alias("kept_rated_at")
    )
    is_kept = (F.col("rating") == F.col("kept_rating")) & F.col("rated_at").eqNullSafe(
        F.col("kept_rated_at")
    )
    dropped = (
        counted.join(kept, KEY, "inner")
        .select(
            *RATING_COLUMNS,
            F.when(is_kept, F.lit("repeat")).otherwise(F.lit("superseded")).alias("reason"),
            F.when(is_kept, F.col("copies") - 1).otherwise(F.col("copies")).alias("copies"),
        )
    )
    return bad.unionByName(expand_copies(dropped, "copies"))
