"""Tasks of a bounded size, whatever the number of ratings."""

from __future__ import annotations

from pyspark.sql import functions as F

from ratinglab.operators import parts
from ratinglab.operators.clean import clean_ratings
from ratinglab.operators.popular import popular_movies
from ratinglab.operators.prepare import enrich_ratings, tidy_ratings, with_tidy_title


def test_cleaning_uses_more_tasks_for_more_ratings(spark, monkeypatch):
    monkeypatch.setattr(parts, "ROWS", 100)
    ratings = spark.range(4000).select(F.col("id").alias("user_id"), (F.col("id") % 7).alias("movie_id"), F.lit(3.5).alias("rating"), F.col("id").alias("rated_at"))
    usable = clean_ratings(ratings)
    assert usable.rdd.getNumPartitions() == 40 and usable.count() == 4000


def test_tidy_titles_come_with_the_split(spark):
    movies = spark.createDataFrame([(1, "Heat (1995)", "Crime"), (2, "Heat", None)], "movie_id long, title string, genres string")
    rated = spark.createDataFrame([(7, m, 4.0, 0, "train") for m in (1, 2, 3)], "user_id long, movie_id long, rating double, rated_at long, split string")
    tidy = tidy_ratings(enrich_ratings(rated, with_tidy_title(movies)))
    assert {tuple(r)[1:7] for r in tidy.collect()} == {(1, 4.0, 1970, "Heat", 1995, "Crime"), (2, 4.0, 1970, None, None, None), (3, 4.0, 1970, None, None, None)}
    # the only join is the one with the catalogue
    assert tidy._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_ratings_are_dealt_out_once_for_cleaning_and_the_catalogue(spark, monkeypatch):
    monkeypatch.setattr(parts, "ROWS", 100)
    ratings = spark.range(4000).select("id", F.when(F.col("id") % 4 == 0, 7).otherwise(F.col("id") % 500).alias("movie_id"), F.lit(3.5).alias("rating"), F.col("id").alias("rated_at"))
    ratings = ratings.withColumnRenamed("id", "user_id").unionByName(ratings.withColumnRenamed("id", "user_id"))
    movies = spark.range(400).select(F.col("id").alias("movie_id"), F.concat(F.lit("Movie "), "id").alias("title"), F.lit("War").alias("genres"))
    popular = popular_movies(ratings)
    assert popular == [7]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for known in (popular, []):
            enriched = enrich_ratings(clean_ratings(ratings, known), movies, known)
            # one shuffle of the ratings, one of the catalogue
            assert enriched._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
            rows = {tuple(r) for r in enriched.collect()}
            listed = {(u, m, 3.5, u, f"Movie {m}" if m < 400 else None, "War" if m < 400 else None) for u in range(4000) for m in [7 if u % 4 == 0 else u % 500]}
            assert rows == listed and enriched.count() == 4000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
