"""Additive rating models: ``rating ≈ μ + b_i + b_u (+ b_g)``, and their scores.

Effects are fitted once, in order (movie, then user, then genre), each on
the residual of those before it, as plain grouped means; an optional penalty
λ shrinks each sum by ``n + λ`` instead of ``n``. All inputs may carry a row
weight: a rating that the genre explode would turn into k rows has weight k,
which gives the exploded-grain figures without materialising the explode.

Effect tables hold one row per movie, user or genre. Joins to them are
many-to-one; adaptive execution broadcasts them when their measured size is
small. Otherwise the ratings of each ``popular`` movie are dealt to several tasks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.operators.popular import join_movies
from ratinglab.operators.prepare import explode_genres

LAMBDA_GRID = [i * 0.25 for i in range(41)]


def _w(weight: str | None) -> Column:
    return F.col(weight) if weight else F.lit(1.0)


def weighted_mean(df: DataFrame, value: str = "rating", weight: str | None = None) -> float | None:
    """Σ w·x / Σ w over the rows (a single scalar, fetched once)."""
    w = _w(weight)
    row = df.agg((F.sum(w * F.col(value)) / F.sum(w)).alias("m")).first()
    return None if row is None else row["m"]


@dataclass
class EffectsModel:
    """Fitted additive model: the mean and one small table per effect."""

    mu: float
    lam: float
    movie: DataFrame | None = None  # movie_id, b_i, n
    user: DataFrame | None = None  # user_id, b_u, n
    genre: DataFrame | None = None  # genre, b_g, n
    popular: list[int] = field(default_factory=list)  # movies with too many ratings for one task


def movie_residual_stats(train: DataFrame, mu: float, weight: str | None = None) -> DataFrame:
    """(movie_id, s, n_i): Σ w·(rating − μ) and Σ w per movie, reused by every λ."""
    w = _w(weight)
    return train.groupBy("movie_id").agg(
        F.sum(w * (F.col("rating") - F.lit(mu))).alias("s"),
        F.sum(w).alias("n_i"),
    )


def fit_movie_effects(train: DataFrame, mu: float, lam: float = 0.0, weight: str | None = None) -> DataFrame:
    stats = movie_residual_stats(train, mu, weight)
    return stats.select(
        "movie_id",
        (F.col("s") / (F.col("n_i") + F.lit(float(lam)))).alias("b_i"),
        F.col("n_i").cast("long").alias("n"),
    )


def fit_user_effects(
    train: DataFrame, mu: float, movie: DataFrame, lam: float = 0.0, weight: str | None = None, popular: list[int] | None = None
) -> DataFrame:
    w = _w(weight)
    joined = join_movies(train, movie.select("movie_id", "b_i"), popular or [])
    resid = F.col("rating") - F.lit(mu) - F.coalesce(F.col("b_i"), F.lit(0.0))
    return joined.groupBy("user_id").agg(
        (F.sum(w * resid) / (F.sum(w) + F.lit(float(lam)))).alias("b_u"),
        F.sum(w).cast("long").alias("n"),
    )


def fit_genre_effects(train: DataFrame, mu: float, movie: DataFrame, user: DataFrame, popular: list[int] | None = None) -> DataFrame:
    """b_g = mean residual of μ + b_i + b_u over the exploded rows of each genre label.

    Residuals are summed per combination of genres first, so that only these sums are exploded.
    """
    rows = _with_effects(train.select("user_id", "movie_id", "rating", "genres"), movie, user, popular)
    resid = F.col("rating") - F.lit(mu) - F.col("b_i") - F.col("b_u")
    sums = explode_genres(rows.groupBy("genres").agg(F.sum(resid).alias("s"), F.count(F.lit(1)).alias("rows")))
    return sums.groupBy("genre").agg((F.sum("s") / F.sum("rows")).alias("b_g"), F.sum("rows").alias("n"))


def fit_effects(
    train: DataFrame,
    effects: tuple[str, ...] = ("movie", "user"),
    lam: float = 0.0,
    weight: str | None = None,
    mu: float | None = None,
    popular: list[int] | None = None,
) -> EffectsModel:
    """Fit the requested effects in order on ``train`` (user_id, movie_id, rating[, genres, weight])."""
    if mu is None:
        mu = weighted_mean(train, "rating", weight)
    model = EffectsModel(mu=mu, lam=lam, popular=popular or [])
    if "movie" in effects:
        model.movie = fit_movie_effects(train, mu, lam, weight)
    if "user" in effects:
        model.user = fit_user_effects(train, mu, model.movie, lam, weight, popular)
    if "genre" in effects:
        model.genre = fit_genre_effects(train, mu, model.movie, model.user, popular)
    return model


def _with_effects(df: DataFrame, movie: DataFrame | None, user: DataFrame | None, popular: list[int] | None = None) -> DataFrame:
    out = df
    if movie is not None:
        out = join_movies(out, movie.select("movie_id", "b_i"), popular or [])
    else:
        out = out.withColumn("b_i", F.lit(0.0))
    if user is not None:
        out = out.join(user.select("user_id", "b_u"), "user_id", "left")
    else:
        out = out.withColumn("b_u", F.lit(0.0))
    return out.withColumns(
        {"b_i": F.coalesce(F.col("b_i"), F.lit(0.0)), "b_u": F.coalesce(F.col("b_u"), F.lit(0.0))}
    )


def predict(model: EffectsModel, df: DataFrame, genre_col: str = "genre") -> DataFrame:
    """Add ``prediction`` = μ + b_i + b_u (+ b_g of the row's genre); a missing effect counts 0.

    Predictions are not clipped to the rating scale.
    """
    out = _with_effects(df, model.movie, model.user, model.popular)
    pred = F.lit(model.mu) + F.col("b_i") + F.col("b_u")
    if model.genre is not None:
        out = out.join(model.genre.select(F.col("genre").alias(genre_col), "b_g"), genre_col, "left")
        pred = pred + F.coalesce(F.col("b_g"), F.lit(0.0))
    return out.withColumn("prediction", pred).drop("b_i", "b_u", "b_g")


def rmse_column(actual: str = "rating", predicted: str = "prediction", weight: str | None = None) -> Column:
    """Aggregate: sqrt(Σ w·(actual − predicted)² / Σ w)."""
    w = _w(weight)
    err = F.col(actual) - F.col(predicted)
    return F.sqrt(F.sum(w * err * err) / F.sum(w))


def score_models(model: EffectsModel, evaluation: DataFrame, weight: str | None = None) -> DataFrame:
    """One row with the RMSE of the mean, movie and movie + user models, in one pass."""
    w = _w(weight)
    rows = _with_effects(evaluation, model.movie, model.user, model.popular)
    mu = F.lit(model.mu)

    def mse(pred: Column) -> Column:
        err = F.col("rating") - pred
        return F.sqrt(F.sum(w * err * err) / F.sum(w))

    return rows.agg(
        mse(mu).alias("mean"),
        mse(mu + F.col("b_i")).alias("movie"),
        mse(mu + F.col("b_i") + F.col("b_u")).alias("movie_user"),
    )


def _curve(aggregated: DataFrame, grid: list[float]) -> DataFrame:
    """Turn one wide row (se_0 .. se_k, wsum) into rows (lambda, rmse)."""
    pairs = [
        F.struct(F.lit(float(lam)).alias("lambda"), F.sqrt(F.col(f"se_{j}") / F.col("wsum")).alias("rmse"))
        for j, lam in enumerate(grid)
    ]
    return aggregated.select(F.inline(F.array(*pairs)))


def sweep_movie(
    train: DataFrame,
    evaluation: DataFrame,
    grid: list[float] = LAMBDA_GRID,
    weight: str | None = None,
    mu: float | None = None,
    popular: list[int] | None = None,
) -> DataFrame:
    """Evaluation RMSE of the shrunk movie-only model for every λ of ``grid``, in one plan.

    ``(s, n_i)`` is computed once per movie and joined once to the
    evaluation rows; each λ is one more aggregate column, not one more scan.
    """
    if mu is None:
        mu = weighted_mean(train, "rating", weight)
    w = _w(weight)
    stats = movie_residual_stats(train, mu, weight)
    rows = join_movies(evaluation, stats, popular or [])
    aggs = []
    for j, lam in enumerate(grid):
        b_i = F.coalesce(F.col("s") / (F.col("n_i") + F.lit(float(lam))), F.lit(0.0))
        err = F.col("rating") - F.lit(mu) - b_i
        aggs.append(F.sum(w * err * err).alias(f"se_{j}"))
    return _curve(rows.agg(*aggs, F.sum(w).alias("wsum")), grid)


def user_sweep_sums(
    train: DataFrame, stats: DataFrame, mu: float, grid: list[float], weight: str | None = None, popular: list[int] | None = None
) -> DataFrame:
    """Per user: ``u_j = Σ w·(rating − μ − s/(n_i + λ_j))`` for every λ, and ``n_u = Σ w``."""
    w = _w(weight)
    rows = join_movies(train, stats, popular or []).select("user_id", "rating", "s", "n_i", w.alias("__w"))
    # dealing out these few columns by user saves shuffling one sum per λ for nearly every rating
    rows, w = rows.repartition("user_id"), F.col("__w")
    aggs = []
    for j, lam in enumerate(grid):
        b_i = F.coalesce(F.col("s") / (F.col("n_i") + F.lit(float(lam))), F.lit(0.0))
        aggs.append(F.sum(w * (F.col("rating") - F.lit(mu) - b_i)).alias(f"u_{j}"))
    return rows.groupBy("user_id").agg(*aggs, F.sum(w).alias("n_u"))


def sweep_movie_user(
    train: DataFrame,
    evaluation: DataFrame,
    grid: list[float] = LAMBDA_GRID,
    weight: str | None = None,
    mu: float | None = None,
    popular: list[int] | None = None,
) -> DataFrame:
    """Evaluation RMSE of the shrunk movie + user model for every λ of ``grid``, in one plan.

    For each λ: ``b_i = s/(n_i + λ)`` and ``b_u = u_λ/(n_u + λ)``. Both effect
    tables carry one column per λ, so the plan has the same three joins and
    two aggregates whatever the grid size.
    """
    if mu is None:
        mu = weighted_mean(train, "rating", weight)
    w = _w(weight)
    stats = movie_residual_stats(train, mu, weight)
    users = user_sweep_sums(train, stats, mu, grid, weight, popular)
    rows = join_movies(evaluation, stats, popular or []).join(users, "user_id", "left")
    aggs = []
    for j, lam in enumerate(grid):
        lam_c = F.lit(float(lam))
        b_i = F.coalesce(F.col("s") / (F.col("n_i") + lam_c), F.lit(0.0))
        b_u = F.coalesce(F.col(f"u_{j}") / (F.col("n_u") + lam_c), F.lit(0.0))
        err = F.col("rating") - F.lit(mu) - b_i - b_u
        aggs.append(F.sum(w * err * err).alias(f"se_{j}"))
    return _curve(rows.agg(*aggs, F.sum(w).alias("wsum")), grid)


def best_of_curve(curve: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """(lambda, rmse) with the smallest rmse; RMSEs within ``tolerance`` tie and the smaller λ wins.

    The curve has one row per grid value, so gathering it into one array is bounded by the grid.
    """
    gathered = curve.agg(
        F.min("rmse").alias("low"), F.collect_list(F.struct("lambda", "rmse")).alias("points")
    )
    near = F.filter("points", lambda p: p["rmse"] <= F.col("low") + F.lit(tolerance))
    return gathered.select(F.array_min(near).alias("b")).select("b.lambda", "b.rmse")
