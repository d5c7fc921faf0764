"""End-to-end jobs that store their results.

Each job writes all of its tables as one committed run (see
:mod:`ratinglab.sources.store`), so a stopped job never leaves a half
written set of tables, and returns its main table read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.operators import effects as fx
from ratinglab.plans import model_queries as models
from ratinglab.plans import report_queries as reports
from ratinglab.plans.data import SPLIT_COLUMNS, RatingData
from ratinglab.session import discard, materialize
from ratinglab.sources.store import commit_tables, job_root, read_committed


def _split_tables(data: RatingData) -> dict[str, DataFrame]:
    flagged = data.flagged
    moved = flagged.agg(
        F.count(F.when(F.col("held_out") & (F.col("split") == "train"), 1)).alias("moved_to_train"),
        F.count(F.when(F.col("held_out"), 1)).alias("held_out"),
        F.count(F.when(F.col("split") == "validation", 1)).alias("validation_rows"),
        F.count(F.when(F.col("split") == "train", 1)).alias("train_rows"),
    )
    return {
        "train": data.train.select(*SPLIT_COLUMNS),
        "validation": data.validation.select(*SPLIT_COLUMNS),
        "split_report": moved,
    }


def _read_split(spark: SparkSession, root: str, run: str) -> DataFrame:
    parts = [
        read_committed(spark, root, name, run).withColumn("split", F.lit(name)) for name in ("train", "validation")
    ]
    return parts[0].unionByName(parts[1])


def build_train_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating log and catalogue to stored train and validation tables.

    Usable ratings are enriched with the catalogue, held out by the seeded
    stratified 10% rule and repaired for unseen users and movies. Both
    splits and a one-row report (held-out rows moved back to train) are
    committed together; the returned rows are read back from storage.
    """
    data = RatingData(spark, data_dir)
    root = job_root(spark, "build_train_validation", data_dir)
    run = commit_tables(spark, root, _split_tables(data))
    return _read_split(spark, root, run)


def model_evaluation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, fit the four additive models and both λ sweeps, and store the leaderboard.

    Stores the splits, the two λ curves, the chosen λ of each sweep and the
    five-model leaderboard as one committed run. Figures are at the exploded
    grain and λ is chosen on validation.
    """
    data = RatingData(spark, data_dir)
    run = models.ModelRun(spark, data_dir)
    curve_movie = materialize(run.sweep_movie(), "curve")
    curve_both = materialize(run.sweep_movie_user(), "curve")
    chosen = fx.best_of_curve(curve_movie).select(F.lit("movie").alias("sweep"), "lambda", "rmse").unionByName(
        fx.best_of_curve(curve_both).select(F.lit("movie_user").alias("sweep"), "lambda", "rmse")
    )
    tables = _split_tables(data)
    tables.update(
        {
            "lambda_curve_movie": curve_movie,
            "lambda_curve_movie_user": curve_both,
            "best_lambda": chosen,
            "leaderboard": models.leaderboard(run, curve_both),
        }
    )
    root = job_root(spark, "model_evaluation_run", data_dir)
    committed = commit_tables(spark, root, tables)
    discard(curve_movie, curve_both)
    return read_committed(spark, root, "leaderboard", committed).orderBy("position")


def predict_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted rating per validation rating from the shrunk movie + user model at the tuned λ.

    Writes the predictions and a one-row report with their RMSE (each
    rating once) and the λ used; returns the predictions read back.
    """
    run = models.ModelRun(spark, data_dir)
    lam = run.best_lambda()
    model = run.model(("movie", "user"), lam=lam)
    preds = fx.predict(model, run.data.validation.select("user_id", "movie_id", "rating")).select(
        "user_id", "movie_id", "rating", "prediction"
    )
    root = job_root(spark, "predict_validation", data_dir)
    committed = commit_tables(spark, root, {"predictions": preds})
    written = read_committed(spark, root, "predictions", committed)
    report = written.agg(fx.rmse_column().alias("rmse")).withColumn("lambda", F.lit(float(lam)))
    commit_tables(spark, root + "/report", {"report": report})
    return written


EXPLORATION_TABLES = [
    "table_shape",
    "distinct_counts",
    "missing_values",
    "rating_frequency",
    "top_titles_by_count",
    "top_titles_alphabetical",
    "top_rated",
    "top_rated_min_support",
    "top_genre_combinations",
    "genre_counts",
    "genre_means",
    "avg_rating_histogram",
    "movie_popularity_histogram",
    "user_activity_histogram",
    "movie_id_histogram",
    "user_mean_histogram",
    "active_user_mean_histogram",
    "rate_year_profile",
    "interaction_sample",
    "interaction_matrix",
]


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exploratory table over train, written as one committed set of tables.

    Returns an index: one row per written table with its row count, read
    back from storage.
    """
    tables = {name: getattr(reports, name)(spark, data_dir) for name in EXPLORATION_TABLES}
    root = job_root(spark, "exploration_report", data_dir)
    run = commit_tables(spark, root, tables)
    index = None
    for name in EXPLORATION_TABLES:
        row = read_committed(spark, root, name, run).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows"
        )
        index = row if index is None else index.unionByName(row)
    return index
