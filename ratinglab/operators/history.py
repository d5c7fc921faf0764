"""What was known just before each rating.

A rating changes the totals of its movie and its user: the first one of a user and movie adds to the count, a later
one replaces the value. The totals before a moment are running sums of these changes. A popular movie has too many
changes for one task, so they are summed per day first, and only the changes of one day are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratinglab.functions import is_valid_rating
from ratinglab.session import materialize

DAY_SECONDS = 86_400


def _with_totals(changes: DataFrame, key: str, name: str) -> DataFrame:
    """Add ``<name>_n`` and ``<name>_mean``: the totals of the row's ``key`` over all changes with a smaller ``rated_at``."""
    per_day = changes.groupBy(key, "day").agg(F.sum("added").alias("added"), F.sum("more").alias("more"))
    # at most one row per calendar day and key
    earlier = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = per_day.select(key, "day", F.sum("added").over(earlier).alias("_n"), F.sum("more").over(earlier).alias("_sum"))
    same_day = Window.partitionBy(key, "day").orderBy("rated_at").rangeBetween(Window.unboundedPreceding, -1)
    nothing = F.lit(0)
    rows = changes.withColumns({"_own_n": F.sum("added").over(same_day), "_own_sum": F.sum("more").over(same_day)}).join(before, [key, "day"])
    n, total = (F.coalesce(f"_{c}", nothing) + F.coalesce(f"_own_{c}", nothing) for c in ("n", "sum"))
    return rows.select(*changes.columns, n.alias(f"{name}_n"), F.when(n > 0, total / n).alias(f"{name}_mean"))


def features_before(ratings: DataFrame) -> DataFrame:
    """One row per valid rating with the count and mean that its movie and its user had just before it.

    Ratings of one user, movie and second are one, with the highest value; ratings off the scale or without a time
    are left out. Of several ratings of a movie by one user only the newest counts at any moment, and ratings given in
    the same second do not see each other. A mean is NULL where the count is 0.
    """
    given = ratings.where(is_valid_rating("rating") & F.col("rated_at").isNotNull()).groupBy("user_id", "movie_id", "rated_at").agg(F.max("rating").alias("rating"))
    old = F.lag("rating").over(Window.partitionBy("user_id", "movie_id").orderBy("rated_at"))
    changes = given.withColumn("_old", old).select(
        "user_id",
        "movie_id",
        "rated_at",
        "rating",
        F.floor(F.col("rated_at") / DAY_SECONDS).alias("day"),
        F.when(F.col("_old").isNull(), 1).otherwise(0).alias("added"),
        (F.col("rating") - F.coalesce("_old", F.lit(0.0))).alias("more"),
    )
    changes = materialize(changes, "rating-changes")
    found = _with_totals(_with_totals(changes, "movie_id", "movie"), "user_id", "user")
    return found.select("user_id", "movie_id", "rated_at", "rating", "movie_n", "movie_mean", "user_n", "user_mean")
