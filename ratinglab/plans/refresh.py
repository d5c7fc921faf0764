"""The nightly run from raw deliveries to fresh recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.functions import is_valid_rating
from ratinglab.operators.effects import fit_effects
from ratinglab.operators.prepare import genre_weight
from ratinglab.operators.recommend import recommend
from ratinglab.plans.data import RatingData
from ratinglab.plans.ingest_queries import upsert_movie_deliveries, upsert_rating_deliveries
from ratinglab.plans.model_queries import ModelRun
from ratinglab.session import discard, materialize
from ratinglab.sources import text
from ratinglab.sources.store import commit_tables, job_root, read_committed

LIST_LENGTH = 10


def refresh_recommendations(spark: SparkSession, data_dir: str, lam: float | None = None) -> DataFrame:
    """Merge both deliveries, refit the shrunk movie + user model on all ratings and renew every user's list.

    The merged tables are stored by their own jobs. Lists, effects and quarantined lines are committed together, so a
    stopped run leaves the previous lists in force, and a repeated one gives the same. Only movies of the merged catalogue
    are recommended. Unless given, the penalty ``lam`` is the one tuned on the tables before the merge.
    """
    if lam is None:
        lam = ModelRun(spark, data_dir).best_lambda()
    catalogue = upsert_movie_deliveries(spark, data_dir).select("movie_id", "title", "genres")
    merged = upsert_rating_deliveries(spark, data_dir).where(is_valid_rating("rating"))
    rated = merged.join(catalogue, "movie_id", "left").select("user_id", "movie_id", "rating", genre_weight().alias("w"))
    rated = materialize(rated, "merged-ratings")
    model = fit_effects(rated, lam=lam, weight="w")
    movie, user = materialize(model.movie, "movie-effects"), materialize(model.user, "user-effects")

    listed = movie.join(catalogue.select("movie_id"), "movie_id", "left_semi")
    lists = recommend(rated, model.mu, listed, user, LIST_LENGTH).join(catalogue.select("movie_id", "title"), "movie_id")
    mean = spark.createDataFrame([("mean", None, model.mu)], "kind string, id bigint, b double")
    effects = mean.union(movie.select(F.lit("movie"), "movie_id", "b_i")).union(user.select(F.lit("user"), "user_id", "b_u"))
    data, bad = RatingData(spark, data_dir), F.col("reason").isNotNull()
    tables = {
        "recommendations": lists.select("user_id", "rank", "movie_id", "title", "predicted"),
        "effects": effects,
        "rating_quarantine": text.parse_rating_delivery(data.rating_lines).where(bad).select("received_at", "line", "reason"),
        "movie_quarantine": text.parse_movie_delivery(data.movie_lines).where(bad).select("received_at", "line", "reason"),
    }
    root = job_root(spark, "refresh_recommendations", data_dir)
    run = commit_tables(spark, root, tables)
    discard(rated, movie, user)
    return read_committed(spark, root, "recommendations", run)
