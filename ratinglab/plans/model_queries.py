"""Model jobs: effects, predictions, scores, λ sweeps and effect diagnostics.

Figures are at the exploded grain (a rating with k genre pieces counts k
times), computed as weighted aggregates over ratings with weight k; only the
genre model needs the explode itself. λ is tuned on the validation rows,
which makes the tuned score optimistic; ``lambda_cross_validation`` offers
the train-only alternative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratinglab.operators import effects as fx
from ratinglab.operators.histogram import thirty_bin_histogram
from ratinglab.operators.prepare import explode_genres, title_year as parse_titles
from ratinglab.plans.base_sql import SPLIT_CTES, with_ctes
from ratinglab.plans.data import RatingData

LEADERBOARD_METHODS = [
    "Simple model RMSE",
    "Movie Effect Model",
    "Movie + User Effects Model",
    "Movie + User + Genre Effects Model",
    "Regularized Movie + User Effect Model",
]


class ModelRun:
    """Exploded-grain models of one data folder, fitted lazily and shared by the jobs."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.data = RatingData(spark, data_dir)
        self.train = self.data.weighted("train")
        self.validation = self.data.weighted("validation")
        self._mu: float | None = None

    @property
    def mu(self) -> float:
        if self._mu is None:
            self._mu = fx.weighted_mean(self.train, "rating", "w")
        return self._mu

    def model(self, effects=("movie", "user"), lam: float = 0.0) -> fx.EffectsModel:
        return fx.fit_effects(self.train, effects, lam=lam, weight="w", mu=self.mu, popular=self.data.popular)

    def sweep_movie(self) -> DataFrame:
        return fx.sweep_movie(self.train, self.validation, weight="w", mu=self.mu, popular=self.data.popular)

    def sweep_movie_user(self) -> DataFrame:
        return fx.sweep_movie_user(self.train, self.validation, weight="w", mu=self.mu, popular=self.data.popular)

    def best_lambda(self) -> float:
        return fx.best_of_curve(self.sweep_movie_user()).first()["lambda"]


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean train rating at the exploded grain and once per rating, in one pass."""
    train = RatingData(spark, data_dir).weighted("train")
    return train.agg(
        (F.sum(F.col("w") * F.col("rating")) / F.sum("w")).alias("mu_exploded"),
        F.avg("rating").alias("mu_rating"),
    )


GLOBAL_MEAN_SQL = with_ctes(
    SPLIT_CTES, "SELECT (SELECT avg(rating) FROM etrain) AS mu_exploded, (SELECT avg(rating) FROM train) AS mu_rating"
)


def movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """b_i = mean(rating − μ) per movie over exploded train rows, with the row count n."""
    return ModelRun(spark, data_dir).model(("movie",)).movie


MOVIE_EFFECTS_SQL = with_ctes(SPLIT_CTES, "SELECT * FROM movie_fx")


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """b_u = mean(rating − μ − b_i) per user over exploded train rows."""
    return ModelRun(spark, data_dir).model(("movie", "user")).user


USER_EFFECTS_SQL = with_ctes(SPLIT_CTES, "SELECT * FROM user_fx")


def genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """b_g = mean(rating − μ − b_i − b_u) per single genre label."""
    return ModelRun(spark, data_dir).model(("movie", "user", "genre")).genre


GENRE_EFFECTS_SQL = with_ctes(SPLIT_CTES, "SELECT * FROM genre_fx")


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """μ + b_i + b_u for every validation rating (unregularised, not clipped)."""
    run = ModelRun(spark, data_dir)
    model = run.model(("movie", "user"))
    return fx.predict(model, run.data.validation.select("user_id", "movie_id", "rating")).select(
        "user_id", "movie_id", "rating", "prediction"
    )


PREDICTIONS_SQL = with_ctes(
    SPLIT_CTES,
    """SELECT v.user_id, v.movie_id, v.rating,
  (SELECT mu FROM mu) + coalesce(m.b_i, 0) + coalesce(u.b_u, 0) AS prediction
FROM validation v LEFT JOIN movie_fx m ON v.movie_id = m.movie_id LEFT JOIN user_fx u ON v.user_id = u.user_id""",
)


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    run = ModelRun(spark, data_dir)
    return fx.score_models(run.model(("movie", "user")), run.validation, weight="w")


def rmse_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of predicting the exploded train mean for every exploded validation row."""
    return _scores(spark, data_dir).select(F.col("mean").alias("rmse"))


def rmse_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of μ + b_i over exploded validation rows."""
    return _scores(spark, data_dir).select(F.col("movie").alias("rmse"))


def rmse_movie_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of μ + b_i + b_u over exploded validation rows."""
    return _scores(spark, data_dir).select(F.col("movie_user").alias("rmse"))


_SCORED_SQL = """, scored AS (
  SELECT e.rating, (SELECT mu FROM mu) AS p0,
    (SELECT mu FROM mu) + coalesce(m.b_i, 0) AS p1,
    (SELECT mu FROM mu) + coalesce(m.b_i, 0) + coalesce(u.b_u, 0) AS p2,
    (SELECT mu FROM mu) + coalesce(m.b_i, 0) + coalesce(u.b_u, 0) + coalesce(g.b_g, 0) AS p3
  FROM evalid e LEFT JOIN movie_fx m ON e.movie_id = m.movie_id
  LEFT JOIN user_fx u ON e.user_id = u.user_id LEFT JOIN genre_fx g ON e.genre = g.genre
)"""

RMSE_MEAN_SQL = with_ctes(SPLIT_CTES + _SCORED_SQL, "SELECT sqrt(avg((rating - p0) ^ 2)) AS rmse FROM scored")
RMSE_MOVIE_SQL = with_ctes(SPLIT_CTES + _SCORED_SQL, "SELECT sqrt(avg((rating - p1) ^ 2)) AS rmse FROM scored")
RMSE_MOVIE_USER_SQL = with_ctes(SPLIT_CTES + _SCORED_SQL, "SELECT sqrt(avg((rating - p2) ^ 2)) AS rmse FROM scored")
RMSE_MOVIE_USER_GENRE_SQL = with_ctes(
    SPLIT_CTES + _SCORED_SQL, "SELECT sqrt(avg((rating - p3) ^ 2)) AS rmse FROM scored"
)


def _genre_rmse(run: ModelRun) -> DataFrame:
    model = run.model(("movie", "user", "genre"))
    rows = fx.predict(model, explode_genres(run.data.validation.select("user_id", "movie_id", "rating", "genres")))
    return rows.agg(fx.rmse_column().alias("rmse"))


def rmse_movie_user_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of μ + b_i + b_u + b_g, one prediction per exploded validation row."""
    return _genre_rmse(ModelRun(spark, data_dir))


def movie_residual_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: s = Σ(rating − μ) and n_i over exploded train rows."""
    run = ModelRun(spark, data_dir)
    return fx.movie_residual_stats(run.train, run.mu, "w").select(
        "movie_id", "s", F.col("n_i").cast("long").alias("n_i")
    )


MOVIE_RESIDUAL_STATS_SQL = with_ctes(
    SPLIT_CTES, "SELECT movie_id, sum(rating - (SELECT mu FROM mu)) AS s, count(*) AS n_i FROM etrain GROUP BY movie_id"
)


def lambda_sweep_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of the shrunk movie-only model for λ = 0, 0.25, …, 10."""
    return ModelRun(spark, data_dir).sweep_movie()


def lambda_sweep_movie_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of the shrunk movie + user model for λ = 0, 0.25, …, 10."""
    return ModelRun(spark, data_dir).sweep_movie_user()


_GRID_SQL = ", grid AS (SELECT CAST(i AS DOUBLE) * 0.25 AS lambda FROM range(41) t(i))"
_STATS_SQL = """, stats AS (
  SELECT movie_id, sum(rating - (SELECT mu FROM mu)) AS s, count(*) AS n_i FROM etrain GROUP BY movie_id
), reg_movie AS (
  SELECT g.lambda, s.movie_id, s.s / (s.n_i + g.lambda) AS b_i FROM stats s, grid g
), reg_user AS (
  SELECT r.lambda, e.user_id,
    sum(e.rating - (SELECT mu FROM mu) - r.b_i) / (count(*) + r.lambda) AS b_u
  FROM etrain e JOIN reg_movie r ON e.movie_id = r.movie_id GROUP BY r.lambda, e.user_id
)"""

LAMBDA_SWEEP_MOVIE_SQL = with_ctes(
    SPLIT_CTES + _GRID_SQL + _STATS_SQL,
    """SELECT g.lambda, sqrt(avg((e.rating - (SELECT mu FROM mu) - coalesce(r.b_i, 0)) ^ 2)) AS rmse
FROM grid g CROSS JOIN evalid e LEFT JOIN reg_movie r ON r.lambda = g.lambda AND r.movie_id = e.movie_id
GROUP BY g.lambda""",
)

LAMBDA_SWEEP_MOVIE_USER_SQL = with_ctes(
    SPLIT_CTES + _GRID_SQL + _STATS_SQL,
    """SELECT g.lambda,
  sqrt(avg((e.rating - (SELECT mu FROM mu) - coalesce(r.b_i, 0) - coalesce(u.b_u, 0)) ^ 2)) AS rmse
FROM grid g CROSS JOIN evalid e
LEFT JOIN reg_movie r ON r.lambda = g.lambda AND r.movie_id = e.movie_id
LEFT JOIN reg_user u ON u.lambda = g.lambda AND u.user_id = e.user_id
GROUP BY g.lambda""",
)


def best_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """The λ with the lowest validation RMSE in each sweep (near-ties go to the smaller λ)."""
    run = ModelRun(spark, data_dir)
    movie = fx.best_of_curve(run.sweep_movie()).select(F.lit("movie").alias("sweep"), "lambda", "rmse")
    both = fx.best_of_curve(run.sweep_movie_user()).select(F.lit("movie_user").alias("sweep"), "lambda", "rmse")
    return movie.unionByName(both)


def regularized_effects(spark: SparkSession, data_dir: str, lam: float | None = None) -> DataFrame:
    """Shrunk movie then user effects at one λ (default: the tuned λ of the movie + user sweep)."""
    run = ModelRun(spark, data_dir)
    if lam is None:
        lam = run.best_lambda()
    model = run.model(("movie", "user"), lam=lam)
    return model.movie.select(F.lit("movie").alias("kind"), F.col("movie_id").alias("id"), F.col("b_i").alias("b")).unionByName(
        model.user.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), F.col("b_u").alias("b"))
    )


def leaderboard(run: ModelRun, curve: DataFrame) -> DataFrame:
    """The five models with their validation RMSE; ``curve`` is the λ sweep of the movie + user model."""
    scores = fx.score_models(run.model(("movie", "user")), run.validation, weight="w")
    rows = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(LEADERBOARD_METHODS[i]).alias("method"), F.col(score).alias("rmse"))
        for i, score in enumerate(("mean", "movie", "movie_user"))
    ]
    out = scores.select(F.inline(F.array(*rows)))
    for i, part in ((3, _genre_rmse(run)), (4, fx.best_of_curve(curve))):
        out = out.unionByName(part.select(F.lit(i + 1).alias("position"), F.lit(LEADERBOARD_METHODS[i]).alias("method"), "rmse"))
    return out


def rmse_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five models in the order they were tried, with their validation RMSE."""
    run = ModelRun(spark, data_dir)
    return leaderboard(run, run.sweep_movie_user())


def rmse_rating_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same models with every rating counted once, and the tuned shrunk model."""
    data = RatingData(spark, data_dir)
    train = data.train
    valid = data.validation
    model = fx.fit_effects(train, ("movie", "user"), popular=data.popular)
    scores = fx.score_models(model, valid)
    best = fx.best_of_curve(fx.sweep_movie_user(train, valid, mu=model.mu, popular=data.popular))
    plain = scores.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(m).alias("method"), F.lit(None).cast("double").alias("lambda"), F.col(m).alias("rmse"))
                    for m in ("mean", "movie", "movie_user")
                ]
            )
        )
    )
    return plain.unionByName(best.select(F.lit("regularized_movie_user").alias("method"), "lambda", "rmse"))


def _diagnostics(run: ModelRun) -> tuple[DataFrame, DataFrame]:
    movie = run.model(("movie",)).movie
    titles = movie_title_lookup(run.data)
    return movie, titles


def movie_title_lookup(data: RatingData) -> DataFrame:
    """(movie_id, tidy title) for the movies rated in train."""
    titles = parse_titles(data.movies).select("movie_id", "title")
    return data.train.select("movie_id").distinct().join(titles, "movie_id", "left")


def _rank(df: DataFrame, value: str, descending: bool, k: int) -> DataFrame:
    """Top k by ``value`` rounded to 1e-9 (near-ties to the smaller movie_id)."""
    key = F.round(F.col(value), 9)
    order = [key.desc() if descending else key.asc(), F.col("movie_id").asc()]
    ranked = df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.where(F.col("rank") <= k)


def _extreme_movies(spark: SparkSession, data_dir: str, descending: bool, support: bool) -> DataFrame:
    run = ModelRun(spark, data_dir)
    movie, titles = _diagnostics(run)
    candidates = movie.select("movie_id", "b_i")
    if support:
        counts = run.validation.groupBy("movie_id").agg(F.sum("w").cast("long").alias("n"))
        candidates = candidates.join(counts, "movie_id")
    top = candidates.orderBy(
        (F.round("b_i", 9).desc() if descending else F.round("b_i", 9).asc()), F.col("movie_id").asc()
    ).limit(10)
    ranked = _rank(top, "b_i", descending, 10).join(titles, "movie_id", "left")
    cols = ["rank", "movie_id", "title", "b_i"] + (["n"] if support else [])
    return ranked.select(*cols).orderBy("rank")


def best_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten movies with the largest movie effect, with titles."""
    return _extreme_movies(spark, data_dir, True, False)


def worst_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten movies with the smallest movie effect, with titles."""
    return _extreme_movies(spark, data_dir, False, False)


def best_movies_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best movies among those in validation, with their exploded validation row count."""
    return _extreme_movies(spark, data_dir, True, True)


def worst_movies_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten worst movies among those in validation, with their exploded validation row count."""
    return _extreme_movies(spark, data_dir, False, True)


def largest_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten exploded validation rows the movie model misses most, sign kept."""
    run = ModelRun(spark, data_dir)
    movie = run.model(("movie",)).movie
    rows = explode_genres(run.data.validation.select("user_id", "movie_id", "rating", "genres"))
    rows = rows.join(movie.select("movie_id", "b_i"), "movie_id", "left").withColumn(
        "residual", F.col("rating") - F.lit(run.mu) - F.coalesce(F.col("b_i"), F.lit(0.0))
    )
    # equal effects can differ in their last digits, so ties are told after rounding
    rows = rows.withColumn("size", F.round(F.abs("residual"), 9))
    top = rows.orderBy(
        F.col("size").desc(), F.col("user_id").asc(), F.col("movie_id").asc(), F.col("genre").asc()
    ).limit(10)
    titles = parse_titles(run.data.movies).select("movie_id", "title")
    return top.join(titles, "movie_id", "left").orderBy(
        F.col("size").desc(), "user_id", "movie_id", "genre"
    ).select("title", "residual")


def movie_effect_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of the movie effects b_i in 30 bins."""
    movie = ModelRun(spark, data_dir).model(("movie",)).movie
    return thirty_bin_histogram(movie, "b_i")

