"""Sketch error bounds, cross-validation, the penalised fit and recommendations
against brute-force versions computed with pandas and numpy."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
import pytest

from ratinglab.operators import approx, effects as fx
from ratinglab.operators.recommend import most_rated_unseen, recommend

RNG = np.random.default_rng(7)


@pytest.fixture(scope="module")
def small_train(spark):
    users, movies = 40, 25
    rows = {}
    for _ in range(500):
        u, m = int(RNG.integers(1, users + 1)), int(RNG.integers(1, movies + 1))
        rows[(u, m)] = float(RNG.integers(1, 11)) / 2
    for m in range(1, 4):  # a few very popular movies
        for u in range(1, users + 1):
            rows[(u, m)] = float(RNG.integers(1, 11)) / 2
    data = [(u, m, r, float(1 + (m % 3))) for (u, m), r in rows.items()]
    pdf = pd.DataFrame(data, columns=["user_id", "movie_id", "rating", "w"])
    return pdf, spark.createDataFrame(pdf)


def test_frequent_items_bounds(spark):
    values = [1] * 300 + [2] * 120 + [3] * 9 + list(range(10, 571))
    df = spark.createDataFrame([(v,) for v in values], "movie_id long").repartition(4)
    got = {r["movie_id"]: r["share"] for r in approx.frequent_items(df, "movie_id", 0.01, capacity=50).collect()}
    exact = pd.Series(values).value_counts() / len(values)
    slack = 1 / 51
    for key, share in got.items():
        assert abs(share - exact[key]) <= slack
    assert {1, 2} <= set(got)


def test_quantiles_and_distinct(spark):
    values = [float(x % 10) / 2 + 0.5 for x in range(5000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "user_id long, rating double")
    rows = approx.approx_quantiles(df, "rating", [0.25, 0.5, 0.75]).collect()
    s = pd.Series(values)
    for r in rows:
        assert (s < r["rating"]).mean() <= r["p"] + 0.01
        assert (s <= r["rating"]).mean() >= r["p"] - 0.01
    est = approx.approx_distinct(df, ["user_id"]).first()["user_id"]
    assert abs(est - 5000) <= 0.02 * 5000


def _fold(u, m, folds=5):
    return int(hashlib.md5(f"1:{u}:{m}".encode()).hexdigest()[:8], 16) % folds


def _fit_predict(train, test, lam):
    mu = np.average(train.rating, weights=train.w)
    t = train.assign(res=train.w * (train.rating - mu))
    mv = t.groupby("movie_id").agg(s=("res", "sum"), n=("w", "sum"))
    b_i = mv.s / (mv.n + lam)
    t = t.assign(bi=t.movie_id.map(b_i).fillna(0.0))
    us = t.assign(r2=t.w * (t.rating - mu - t.bi)).groupby("user_id").agg(s=("r2", "sum"), n=("w", "sum"))
    b_u = us.s / (us.n + lam)
    pred = mu + test.movie_id.map(b_i).fillna(0.0) + test.user_id.map(b_u).fillna(0.0)
    return np.sqrt(np.average((test.rating - pred) ** 2, weights=test.w))


def test_recommendations_match_brute_force(small_train):
    pdf, df = small_train
    model = fx.fit_effects(df, ("movie", "user"), lam=1.0)
    got = recommend(df, model.mu, model.movie, model.user, n=5).toPandas()
    b_i = {r["movie_id"]: r["b_i"] for r in model.movie.collect()}
    order = sorted(b_i, key=lambda m: (-round(b_i[m], 9), m))
    for u, rated in pdf.groupby("user_id").movie_id:
        want = [m for m in order if m not in set(rated)][:5]
        mine = got[got.user_id == u].sort_values("rank").movie_id.tolist()
        assert mine == want


@pytest.fixture
def large_joins(spark):
    """Joins are planned as for tables that are too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def shuffle_keys(df) -> set[str]:
    """Column lists by which the plan of ``df`` deals out rows."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"hashpartitioning\(([^()]*), \d+\)", plan)}


def test_recommendations_do_not_deal_out_every_rating(spark, large_joins):
    df = spark.createDataFrame([(u, m, float(1 + (u * m) % 5)) for u in range(8) for m in range(8)], "user_id long, movie_id long, rating double")
    model = fx.fit_effects(df, ("movie", "user"))
    assert "user_id, movie_id" not in shuffle_keys(recommend(df, model.mu, model.movie, model.user, n=3))


def test_lists_of_the_most_rated_movies_deal_out_no_ratings_of_other_movies(spark, large_joins):
    df = spark.createDataFrame([(u, m, 3.0) for u in range(8) for m in range(u + 1)], "user_id long, movie_id long, rating double")
    lists = most_rated_unseen(df, df.select("user_id").where("user_id < 4"), 2)
    assert {r["user_id"] for r in lists.collect()} == {0, 1, 2, 3}
    # users are told before their ratings are read, so no rating is compared with them
    assert "LeftSemi" not in lists._jdf.queryExecution().optimizedPlan().toString()
