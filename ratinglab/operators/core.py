"""The densely rated core of a rating table.

Users and movies with too few ratings are removed until none is left. Only the numbers of ratings per user and movie
change from round to round: a key that goes lowers the numbers of its partners. So the ratings are stored once, a round
reads them beside the few keys that have just gone, and the core is cut out at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.session import discard, materialize

SIDES = ("user_id", "movie_id")


def dense_core(ratings: DataFrame, min_ratings: int = 10) -> DataFrame:
    """The largest set of ratings in which every user and every movie has at least ``min_ratings`` of them.

    ``ratings`` has one row per user_id and movie_id; rows without either id are left out.
    """
    ratings = materialize(ratings.dropna(subset=list(SIDES)), "core-ratings")
    counts = {side: materialize(ratings.groupBy(side).agg(F.count(F.lit(1)).alias("n")), "core-counts") for side in SIDES}
    few = F.col("n") < min_ratings
    while True:
        gone = {side: counts[side].where(few).select(side) for side in SIDES}
        if all(keys.isEmpty() for keys in gone.values()):
            break
        left = {}
        for side, partner in (SIDES, SIDES[::-1]):
            lost = ratings.join(gone[partner], partner, "left_semi").groupBy(side).agg(F.count(F.lit(1)).alias("lost"))
            stay = counts[side].where(~few).join(lost, side, "left")
            left[side] = materialize(stay.select(side, (F.col("n") - F.coalesce("lost", F.lit(0))).alias("n")), "core-counts")
        discard(*counts.values())
        counts = left
    for side in SIDES:
        ratings = ratings.join(counts[side].select(side), side, "left_semi")
    return ratings
