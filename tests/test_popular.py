"""A very popular movie neither fills one task nor changes a result."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ratinglab.operators.clean import clean_ratings
from ratinglab.operators.popular import join_movies, popular_movies
from ratinglab.operators.split import stratified_split

RATED = "user_id long, movie_id long, rating double, rated_at long"


def test_ratings_of_a_popular_movie_are_dealt_to_several_tasks(spark):
    ratings = spark.range(20_000).select(F.col("id").alias("user_id"), F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")).alias("movie_id"))
    movies = ratings.select("movie_id").distinct().where("movie_id <> 9").withColumn("title", F.concat(F.lit("Movie "), "movie_id"))
    popular = popular_movies(ratings)
    assert popular == [7]
    plain = ratings.join(movies, "movie_id", "left")
    dealt = join_movies(ratings, movies.hint("merge"), popular)
    assert dealt.exceptAll(plain.select(dealt.columns)).isEmpty() and dealt.count() == plain.count()
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    old = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        tasks = join_movies(ratings, movies, popular).where("movie_id = 7").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert len(tasks) > 4 and max(r["count"] for r in tasks) < 5_000


def test_holdout_stores_no_copy_of_the_ratings(spark):
    ratings = spark.createDataFrame([(u, m, 4.0, 5) for u in range(20) for m in range(5)], RATED)
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:") + "/materialized"
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    assert stratified_split(ratings).where("held_out").count() == 10
    assert (set(os.listdir(folder)) if os.path.isdir(folder) else set()) == before


def test_newest_rating_wins_at_the_ends_of_time(spark):
    least, most = -(2**63), 2**63 - 1
    rows = [(1, 1, 5.0, None), (1, 1, 0.5, least), (2, 1, 3.5, most), (2, 1, 4.5, most), (2, 1, 5.0, most - 1), (3, 1, 1.5, None), (3, 1, 1.0, None), (4, 1, 2.0, -1), (4, 1, 5.0, -2)]
    kept = {r["user_id"]: (r["rating"], r["rated_at"]) for r in clean_ratings(spark.createDataFrame(rows, RATED)).collect()}
    assert kept == {1: (0.5, least), 2: (4.5, most), 3: (1.5, None), 4: (2.0, -1)}
