"""Model formulas on a nine-rating fixture small enough to check by hand."""

from __future__ import annotations

import math

import pytest

from ratinglab.operators import effects as fx
from ratinglab.operators.prepare import explode_genres, with_genre_weight

TRAIN = [(1, 10, 5.0), (1, 20, 3.0), (2, 10, 4.0), (2, 30, 1.0), (3, 20, 2.0), (3, 30, 3.0)]
VALID = [(1, 30, 3.0), (2, 20, 2.0), (3, 10, 4.0)]
GENRES = {10: "A|B", 20: "A", 30: None}


def _frame(spark, rows):
    data = [(u, m, r, GENRES[m]) for u, m, r in rows]
    return with_genre_weight(spark.createDataFrame(data, "user_id long, movie_id long, rating double, genres string"))


@pytest.fixture(scope="module")
def frames(spark):
    return _frame(spark, TRAIN), _frame(spark, VALID)


def _value(df, col):
    return df.first()[col]


def test_rating_grain_effects(frames):
    train, valid = frames
    model = fx.fit_effects(train, ("movie", "user"))
    assert model.mu == pytest.approx(3.0)
    b_i = {r["movie_id"]: r["b_i"] for r in model.movie.collect()}
    b_u = {r["user_id"]: r["b_u"] for r in model.user.collect()}
    assert b_i == pytest.approx({10: 1.5, 20: -0.5, 30: -1.0})
    assert b_u == pytest.approx({1: 0.5, 2: -0.75, 3: 0.25})
    preds = {(r["user_id"], r["movie_id"]): r["prediction"] for r in fx.predict(model, valid).collect()}
    assert preds == pytest.approx({(1, 30): 2.5, (2, 20): 1.75, (3, 10): 4.75})
    scores = fx.score_models(model, valid).first()
    assert scores["mean"] == pytest.approx(0.816497, abs=1e-6)
    assert scores["movie"] == pytest.approx(0.707107, abs=1e-6)
    assert scores["movie_user"] == pytest.approx(0.540062, abs=1e-6)


def test_rating_grain_shrinkage(frames):
    train, valid = frames
    model = fx.fit_effects(train, ("movie", "user"), lam=1.0)
    b_i = {r["movie_id"]: r["b_i"] for r in model.movie.collect()}
    b_u = {r["user_id"]: r["b_u"] for r in model.user.collect()}
    assert b_i == pytest.approx({10: 1.0, 20: -1 / 3, 30: -2 / 3})
    assert b_u == pytest.approx({1: 4 / 9, 2: -4 / 9, 3: 0.0})
    curve = {r["lambda"]: r["rmse"] for r in fx.sweep_movie_user(train, valid).collect()}
    assert curve[1.0] == pytest.approx(0.181444, abs=1e-6)
    assert curve[0.0] == pytest.approx(0.540062, abs=1e-6)
    best_item = fx.best_of_curve(fx.sweep_movie(train, valid)).first()
    best_both = fx.best_of_curve(fx.sweep_movie_user(train, valid)).first()
    assert (best_item["lambda"], best_both["lambda"]) == (1.5, 1.0)


def test_exploded_grain_by_weight_and_by_explode(frames):
    train, valid = frames
    weighted = fx.fit_effects(train, ("movie", "user"), weight="w")
    assert weighted.mu == pytest.approx(3.375)
    scores = fx.score_models(weighted, valid, weight="w").first()
    assert scores["mean"] == pytest.approx(0.838525, abs=1e-6)
    assert scores["movie"] == pytest.approx(0.661438, abs=1e-6)
    assert scores["movie_user"] == pytest.approx(0.592195, abs=1e-6)
    exploded = explode_genres(train)
    plain = fx.fit_effects(exploded, ("movie", "user"))
    assert plain.mu == pytest.approx(weighted.mu)
    genre = fx.fit_effects(train, ("movie", "user", "genre"), weight="w")
    rows = fx.predict(genre, explode_genres(valid))
    assert _value(rows.agg(fx.rmse_column().alias("r")), "r") == pytest.approx(0.557267, abs=1e-6)
    curve = {r["lambda"]: r["rmse"] for r in fx.sweep_movie_user(train, valid, weight="w").collect()}
    assert curve[1.0] == pytest.approx(0.208255, abs=1e-6)
    best_item = fx.best_of_curve(fx.sweep_movie(train, valid, weight="w")).first()
    best_both = fx.best_of_curve(fx.sweep_movie_user(train, valid, weight="w")).first()
    assert (best_item["lambda"], best_both["lambda"]) == (1.75, 1.25)


def test_shrinkage_never_grows_movie_effects(frames):
    train, _ = frames
    previous = None
    for lam in (0.0, 0.5, 1.0, 4.0):
        current = {r["movie_id"]: abs(r["b_i"]) for r in fx.fit_movie_effects(train, 3.0, lam).collect()}
        if previous:
            assert all(current[k] <= previous[k] + 1e-12 for k in current)
        previous = current


def test_unseen_keys_count_zero(spark, frames):
    train, _ = frames
    model = fx.fit_effects(train, ("movie", "user"))
    unseen = spark.createDataFrame([(9, 99, 4.0)], "user_id long, movie_id long, rating double")
    pred = fx.predict(model, unseen).first()["prediction"]
    assert pred == pytest.approx(3.0)
    assert not math.isnan(pred)


def test_sweep_plan_has_no_python_and_fixed_join_count(frames):
    train, valid = frames
    small = fx.sweep_movie_user(train, valid, grid=[0.0, 1.0], mu=3.0)
    large = fx.sweep_movie_user(train, valid, mu=3.0)
    plan_small = small._jdf.queryExecution().optimizedPlan().toString()
    plan_large = large._jdf.queryExecution().optimizedPlan().toString()
    assert plan_small.count("Join ") == plan_large.count("Join ")
    physical = large._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in physical and "ArrowEvalPython" not in physical


def test_best_lambda_prefers_smaller_on_near_ties(spark):
    curve = spark.createDataFrame([(0.0, 1.0), (0.25, 0.5 + 1e-13), (0.5, 0.5)], "lambda double, rmse double")
    assert fx.best_of_curve(curve).first()["lambda"] == 0.25
