"""Top-N recommendations from an additive model.

Under ``μ + b_i + b_u`` a user's predicted order of movies is the global
order of ``b_i``, so each user's list is the first N movies of one global
ranking that the user has not rated. A user with ``m`` train ratings can
skip at most ``m`` of them, so only the first ``N + m`` ranks of the most active
user matter. These few movies are stored apart; most users have rated none or a
few of them, and a user who has rated ``s`` gets the first N of ``N + s`` ranks that
are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.operators.rank import global_rank
from ratinglab.session import materialize


def recommend(
    train: DataFrame, mu: float, movie: DataFrame, user: DataFrame, n: int = 10, only: DataFrame | None = None
) -> DataFrame:
    """(user_id, rank, movie_id, predicted): the n best unrated movies of every train user, or of those in ``only``.

    ``movie`` has (movie_id, b_i) and ``user`` (user_id, b_u). Near-equal
    effects (within 1e-9) go to the smaller movie_id.
    """
    ranked = global_rank(
        movie.select("movie_id", "b_i"), [F.round("b_i", 9).desc(), F.col("movie_id").asc()], "movie_rank"
    )
    counted = train.groupBy("user_id").agg(F.count(F.lit(1)).alias("m"))
    if only is not None:
        counted = counted.join(only.select("user_id").distinct(), "user_id", "left_semi")
    users = materialize(counted, "users")
    reach = (users.agg(F.max("m")).first()[0] or 0) + n
    first = materialize(ranked.where(F.col("movie_rank") <= reach), "first-movies")
    met = train.select("user_id", "movie_id").join(first.select("movie_id", "movie_rank"), "movie_id")
    skipped = met.groupBy("user_id").agg(F.collect_set("movie_rank").alias("rated"))
    rated = F.coalesce(F.col("rated"), F.array().cast("array<bigint>"))
    ranks = F.sequence(F.lit(1).cast("bigint"), F.size(rated).cast("bigint") + n)
    lists = users.join(skipped, "user_id", "left").select("user_id", F.slice(F.array_except(ranks, rated), 1, n).alias("list"))
    picks = lists.select("user_id", F.posexplode("list").alias("place", "movie_rank")).withColumn("rank", F.col("place") + 1).join(first, "movie_rank")
    return picks.join(user.select("user_id", "b_u"), "user_id", "left").select(
        "user_id",
        F.col("rank").cast("int").alias("rank"),
        "movie_id",
        (F.lit(mu) + F.col("b_i") + F.coalesce(F.col("b_u"), F.lit(0.0))).alias("predicted"),
    )


def most_rated_unseen(train: DataFrame, users: DataFrame, n: int = 10) -> DataFrame:
    """(user_id, rank, movie_id): the n most rated movies that each of ``users`` has no train rating for.

    As with :func:`recommend`, users without any train rating get no list.
    """
    counts = train.groupBy("movie_id").agg(F.count(F.lit(1)).cast("double").alias("b_i"))
    no_effect = users.select("user_id", F.lit(0.0).alias("b_u")).limit(0)
    return recommend(train, 0.0, counts, no_effect, n, only=users).select("user_id", "rank", "movie_id")


def score_lists(lists: dict[str, DataFrame], liked: DataFrame) -> DataFrame:
    """How well each list of (user_id, rank, movie_id) finds the ``liked`` (user_id, movie_id).

    Returns ``list``, ``users`` (with a liked movie), ``liked`` (pairs), ``hits`` (liked pairs on the user's list),
    ``hit_rate`` (users with a hit), ``recall`` (hits of all liked pairs) and ``mean_reciprocal_rank`` (of each
    user's first hit, 0 without one). The last three are NULL if nobody likes a movie. Each list is read twice, so it
    should be a stored table: lists share a few movies, and only the likes of these are joined with the lists.
    """
    spark = liked.sparkSession
    total = liked.agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("liked")).first()
    hits = None
    for name, rows in lists.items():
        near = materialize(liked.join(rows.select("movie_id").distinct(), "movie_id", "left_semi"), "liked")
        found = rows.join(near, ["user_id", "movie_id"]).select(F.lit(name).alias("list"), "user_id", "rank")
        hits = found if hits is None else hits.unionByName(found)
    per_user = hits.groupBy("list", "user_id").agg(F.count(F.lit(1)).alias("hits"), F.min("rank").alias("first"))
    found = per_user.groupBy("list").agg(F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("hit_users"), F.sum(1 / F.col("first")).alias("reciprocal"))
    names = spark.createDataFrame([(n, total["users"], total["liked"]) for n in lists], "list string, users bigint, liked bigint")
    scored = names.join(found, "list", "left").na.fill(0, ["hits", "hit_users", "reciprocal"])
    return scored.select(
        "list",
        "users",
        "liked",
        "hits",
        F.try_divide("hit_users", "users").alias("hit_rate"),
        F.try_divide("hits", "liked").alias("recall"),
        F.try_divide("reciprocal", "users").alias("mean_reciprocal_rank"),
    )
