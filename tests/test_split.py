"""Cleaning and split invariants."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ratinglab.operators.clean import clean_ratings, rating_quarantine
from ratinglab.operators.copies import expand_copies
from ratinglab.operators.split import cold_start_split, stratified_split
from ratinglab.plans.prep_queries import split_integrity_check
from ratinglab.sources.tables import read_table


def test_log_equals_kept_plus_quarantined(spark, sf001):
    ratings = read_table(spark, sf001, "ratings")
    kept = clean_ratings(ratings)
    assert kept.count() + rating_quarantine(ratings).count() == ratings.count()
    assert kept.groupBy("user_id", "movie_id").count().where("count > 1").count() == 0


def test_hot_copies_are_expanded_exactly(spark):
    df = spark.createDataFrame([("a", 5), ("b", 0), ("c", 23)], "k string, n long")
    out = expand_copies(df, "n", chunk=4, index_col="i")
    got = sorted((r["k"], r["i"]) for r in out.collect())
    assert got == [("a", i) for i in range(1, 6)] + [("c", i) for i in range(1, 24)]


def test_repeated_rows_are_quarantined_once_each(spark):
    rows = [(1, 1, 4.0, 10)] * 3 + [(1, 1, 3.0, 5), (1, 1, None, 20), (2, 2, 5.0, None), (2, 2, 4.5, None)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at long")
    kept = {(r["user_id"], r["movie_id"]): (r["rating"], r["rated_at"]) for r in clean_ratings(df).collect()}
    assert kept == {(1, 1): (4.0, 10), (2, 2): (5.0, None)}
    reasons = sorted(r["reason"] for r in rating_quarantine(df).collect())
    assert reasons == ["bad_rating", "repeat", "repeat", "superseded", "superseded"]


def test_split_is_exact_and_independent_of_partitioning(spark, sf001):
    usable = clean_ratings(read_table(spark, sf001, "ratings"))
    one = stratified_split(usable).select("user_id", "movie_id", "held_out")
    other = stratified_split(usable.repartition(13, "rating")).select("user_id", "movie_id", "held_out")
    assert one.exceptAll(other).count() == 0
    strata = stratified_split(usable).groupBy("stratum").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("held_out").cast("int")).alias("held")
    )
    for row in strata.collect():
        assert row["held"] == math.ceil(row["n"] / 10)


def test_cold_start_moves_unseen_keys(spark):
    rows = [(1, 1, True), (1, 2, False), (2, 2, True), (3, 1, False)]
    flagged = spark.createDataFrame(rows, "user_id long, movie_id long, held_out boolean")
    out = {(r["user_id"], r["movie_id"]): (r["split"], r["cold_reason"]) for r in cold_start_split(flagged).collect()}
    assert out[(1, 1)] == ("validation", None)
    assert out[(2, 2)] == ("train", "user")


def test_integrity_checks_are_zero(spark, sf001):
    assert {r["check"]: r["violations"] for r in split_integrity_check(spark, sf001).collect()} == {
        "lost_or_added": 0,
        "in_both": 0,
        "unseen_user": 0,
        "unseen_movie": 0,
        "stratum_count": 0,
    }
