"""Stored splits, the checks on them, and the models' leaderboard against plain versions."""

from __future__ import annotations

import random
from collections import defaultdict
from math import sqrt

import pytest
from pyspark.sql import functions as F

from ratinglab.plans import ingest_queries, jobs, model_queries, prep_queries
from ratinglab.plans.data import SPLIT_COLUMNS, RatingData
from ratinglab.sources.store import commit_tables, job_root, read_committed, same_multiset
from tests.compare import diff


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up ratings of 60 users and 12 movies with one to three genres."""
    rng, path = random.Random(9), tmp_path_factory.mktemp("data")
    ratings = [(u, m, rng.choice([1.0, 2.5, 3.0, 4.5, 5.0]), 1_000_000_000 + u) for u in range(60) for m in range(12) if rng.random() < 0.7]
    movies = [(m, f"Movie {m} ({1990 + m})", "|".join(rng.sample(["Drama", "Comedy", "War"], rng.randint(1, 3))) if m else None) for m in range(12)]
    lines = [("2009-01-01 00:00:00", f"{m}::New {m} (2001)::War") for m in (3, 3, 50)] + [("2009-01-02 00:00:00", "junk")]
    spark.createDataFrame(ratings, "user_id long, movie_id long, rating double, rated_at long").write.parquet(f"{path}/ratings.parquet")
    spark.createDataFrame(movies, "movie_id long, title string, genres string").write.parquet(f"{path}/movies.parquet")
    table = spark.createDataFrame(lines, "at string, line string").select(F.to_timestamp("at").alias("received_at"), "line")
    table.write.parquet(f"{path}/movie_lines.parquet")
    return str(path)


def means(values, of=lambda r: r, penalty=0.0):
    sums = defaultdict(lambda: [0.0, penalty])
    for key, v in values:
        sums[key][0] += v
        sums[key][1] += 1
    return defaultdict(float, {k: s / n for k, (s, n) in sums.items()})


def plain_leaderboard(rows) -> list[float]:
    """RMSE of the five models over rows with one genre each: (split, user, movie, genre, rating)."""
    train, test = ([r[1:] for r in rows if r[0] == part] for part in ("train", "validation"))
    mu = sum(r[3] for r in train) / len(train)

    def rmse(predict) -> float:
        return sqrt(sum((r[3] - predict(*r[:3])) ** 2 for r in test) / len(test))

    def effects(penalty: float):
        movie = means([(m, r - mu) for _, m, _, r in train], penalty=penalty)
        return movie, means([(u, r - mu - movie[m]) for u, m, _, r in train], penalty=penalty)

    def additive(penalty: float) -> float:
        movie, user = effects(penalty)
        return rmse(lambda u, m, g: mu + movie[m] + user[u])

    movie, user = effects(0.0)
    genre = means([(g, r - mu - movie[m] - user[u]) for u, m, g, r in train])
    return [
        rmse(lambda u, m, g: mu),
        rmse(lambda u, m, g: mu + movie[m]),
        additive(0.0),
        rmse(lambda u, m, g: mu + movie[m] + user[u] + genre[g]),
        min(additive(i / 4) for i in range(41)),
    ]


def test_leaderboard_equals_plain_models(spark, folder):
    split = prep_queries.cold_start_split(spark, folder).collect()
    rows = [(r["split"], r["user_id"], r["movie_id"], g, r["rating"]) for r in split for g in (r["genres"] or "none").split("|")]
    assert sum(r["split"] == "validation" for r in split) > 30
    want = plain_leaderboard(rows)
    for job in (model_queries.rmse_leaderboard, jobs.model_evaluation_run):
        got = {r["position"]: (r["method"], r["rmse"]) for r in job(spark, folder).collect()}
        assert [got[i][0] for i in range(1, 6)] == model_queries.LEADERBOARD_METHODS
        assert [got[i][1] for i in range(1, 6)] == pytest.approx(want, rel=1e-9)


def test_stored_splits_are_read_back_as_written(spark, folder):
    split = RatingData(spark, folder).split
    assert [tuple(r)[1:] for r in prep_queries.split_roundtrip(spark, folder).orderBy("split").collect()] == [
        (n, n, True) for n in (split.where(F.col("split") == part).count() for part in ("train", "validation"))
    ]
    built = jobs.build_train_validation(spark, folder)
    assert diff(built.select(*SPLIT_COLUMNS, "split").toPandas(), split.toPandas()) is None


def test_a_changed_copy_is_noticed(spark, folder, tmp_path):
    train = RatingData(spark, folder).train.select(*SPLIT_COLUMNS)
    run = commit_tables(spark, str(tmp_path), {"train": train})
    stored = read_committed(spark, str(tmp_path), "train", run)
    assert same_multiset(train, stored)
    one = stored.limit(1)
    assert not same_multiset(train, stored.unionByName(one))
    assert not same_multiset(train, stored.exceptAll(one))
    assert not same_multiset(train, stored.exceptAll(one).unionByName(one.withColumn("rating", F.col("rating") + 0.5)))
    assert not same_multiset(train, stored.withColumn("rating", F.col("rating").cast("float")))


def violations(usable, split) -> dict:
    return {r["check"]: r["violations"] for r in prep_queries.split_violations(usable, split).collect()}


def test_broken_splits_are_counted(spark, folder):
    data = RatingData(spark, folder)
    usable, split = data.usable, data.flagged
    assert set(violations(usable, split).values()) == {0}
    held = split.where("split = 'validation'")
    one = held.orderBy("user_id", "movie_id").limit(1).first()
    is_one = (F.col("user_id") == one["user_id"]) & (F.col("movie_id") == one["movie_id"])
    assert violations(usable, split.where(~is_one))["lost_or_added"] == 1
    doubled = violations(usable, split.unionByName(split.where(is_one).withColumn("split", F.lit("train"))))
    assert doubled["in_both"] == 1 and doubled["lost_or_added"] == 1
    all_held = split.where(F.col("user_id") == one["user_id"]).count()
    moved = split.withColumn("split", F.when(F.col("user_id") == one["user_id"], F.lit("validation")).otherwise(F.col("split")))
    assert violations(usable, moved)["unseen_user"] == all_held
    assert violations(usable, split.withColumn("held_out", F.lit(False)))["stratum_count"] > 0


def test_predictions_for_submission_use_the_tuned_model(spark, folder):
    """One prediction per validation rating, whose weighted error is the leaderboard's last."""
    got = jobs.predict_validation(spark, folder)
    truth = RatingData(spark, folder).weighted("validation").select("user_id", "movie_id", "rating", "w")
    column = next(c for c in got.columns if c not in ("user_id", "movie_id", "rating"))
    joined = got.select("user_id", "movie_id", F.col(column).alias("p")).join(truth, ["user_id", "movie_id"])
    assert got.count() == joined.count() == truth.count()
    error = joined.agg(F.sqrt(F.sum(F.col("w") * (F.col("rating") - F.col("p")) ** 2) / F.sum("w"))).first()[0]
    best = model_queries.rmse_leaderboard(spark, folder).where("position = 5").first()["rmse"]
    assert error == pytest.approx(best)


def test_report_lists_its_stored_tables(spark, folder):
    report = {r[0]: r[1] for r in jobs.exploration_report(spark, folder).collect()}
    assert len(report) > 10
    root = job_root(spark, "exploration_report", folder)
    assert all(read_committed(spark, root, name).count() == n for name, n in report.items())


def test_catalogue_delivery_replaces_and_adds(spark, folder):
    rows = {r["movie_id"]: (r["title"], r["genres"], r["source"]) for r in ingest_queries.upsert_movie_deliveries(spark, folder).collect()}
    assert len(rows) == 13 and rows[3] == ("New 3 (2001)", "War", "delivery") and rows[50] == ("New 50 (2001)", "War", "delivery")
    assert rows[0] == ("Movie 0 (1990)", None, "movies")
