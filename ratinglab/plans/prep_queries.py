"""Jobs that turn the rating log and catalogue into clean, split and tidy tables.

Every function takes ``(spark, data_dir)`` and returns a DataFrame. The
``*_SQL`` constants state the same results in DuckDB SQL over the stored
tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.operators import clean, prepare
from ratinglab.plans.base_sql import SPLIT_CTES, USABLE_CTES, VALID_RATING_LIST, with_ctes
from ratinglab.operators.split import holdout_size
from ratinglab.plans.data import HOLDOUT_FRACTION, SPLIT_COLUMNS, RatingData
from ratinglab.sources.store import commit_tables, job_root, read_committed, roundtrip_splits


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable ratings: one valid row per user and movie, newest first, then highest.

    Stores the usable rows and, in the same run, every other row with the reason it was set aside.
    """
    data, root = RatingData(spark, data_dir), job_root(spark, "clean_ratings", data_dir)
    run = commit_tables(spark, root, {"usable": data.usable, "quarantine": clean.rating_quarantine(data.ratings)})
    return read_committed(spark, root, "usable", run)


CLEAN_RATINGS_SQL = with_ctes(USABLE_CTES, "SELECT * FROM usable")


def rating_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row the cleaning leaves out, with reason bad_rating, repeat or superseded."""
    return clean.rating_quarantine(RatingData(spark, data_dir).ratings)


RATING_QUARANTINE_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) AS rn
  FROM ratings WHERE rating IN {VALID_RATING_LIST}
), kept AS (SELECT * FROM r WHERE rn = 1)
SELECT user_id, movie_id, rating, rated_at, 'bad_rating' AS reason
FROM ratings WHERE rating IS NULL OR rating NOT IN {VALID_RATING_LIST}
UNION ALL
SELECT r.user_id, r.movie_id, r.rating, r.rated_at,
  CASE WHEN r.rating = k.rating AND r.rated_at IS NOT DISTINCT FROM k.rated_at
       THEN 'repeat' ELSE 'superseded' END
FROM r JOIN kept k ON r.user_id = k.user_id AND r.movie_id = k.movie_id
WHERE r.rn > 1
"""


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 10% holdout, exact within each rating-quartile stratum."""
    return RatingData(spark, data_dir).flagged.select("user_id", "movie_id", "rating", "stratum", "held_out")


STRATIFIED_SPLIT_SQL = with_ctes(SPLIT_CTES, "SELECT user_id, movie_id, rating, stratum, held_out FROM flagged")


def cold_start_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final train and validation rows; held-out rows of unseen users or movies move to train."""
    return RatingData(spark, data_dir).split


COLD_START_SPLIT_SQL = with_ctes(
    SPLIT_CTES, "SELECT user_id, movie_id, rating, rated_at, title, genres, split FROM split"
)


def cold_start_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ratings moved back to train, with reason user, movie or both."""
    return (
        RatingData(spark, data_dir)
        .flagged.where(F.col("held_out") & (F.col("split") == "train"))
        .select("user_id", "movie_id", "rating", F.col("cold_reason").alias("reason"))
    )


COLD_START_ROWS_SQL = with_ctes(
    SPLIT_CTES,
    "SELECT user_id, movie_id, rating, cold_reason AS reason FROM split WHERE held_out AND split = 'train'",
)


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable ratings with the raw title and genres of their movie (NULL when not listed)."""
    data = RatingData(spark, data_dir)
    return prepare.enrich_ratings(data.usable, data.movies, data.popular)


ENRICH_RATINGS_SQL = with_ctes(SPLIT_CTES, "SELECT * FROM enriched")


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per rating and genre piece, for both splits."""
    data = RatingData(spark, data_dir)
    return data.exploded().select("user_id", "movie_id", "rating", "split", "genres", "genre")


EXPLODE_GENRES_SQL = with_ctes(SPLIT_CTES, "SELECT * FROM exploded")


def title_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue titles split into the clean title and the premiere year."""
    return prepare.title_year(RatingData(spark, data_dir).movies)


TITLE_YEAR_SQL = with_ctes(SPLIT_CTES, "SELECT * FROM titles")


def tidy_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split rows with the UTC year of rating and the title split from its year."""
    return RatingData(spark, data_dir).tidy()


TIDY_RATINGS_SQL = with_ctes(SPLIT_CTES, "SELECT * FROM tidy")


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies rated but missing from the catalogue, with their count and rating-time range."""
    data = RatingData(spark, data_dir)
    rated = data.usable.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )
    return rated.join(data.movies.select("movie_id"), "movie_id", "left_anti")


ORPHAN_RATINGS_SQL = with_ctes(
    USABLE_CTES,
    """SELECT movie_id, count(*) AS n, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM usable WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id""",
)


def split_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of the split invariants; all zero on a correct split."""
    data = RatingData(spark, data_dir)
    return split_violations(data.usable, data.flagged)


def split_violations(usable: DataFrame, split: DataFrame) -> DataFrame:
    """How often ``split`` breaks each of five rules for a split of the ``usable`` ratings.

    Each check is one aggregate over the split, so nothing but the five
    counts reaches the driver.
    """
    key = ["user_id", "movie_id"]
    per_pair = split.groupBy(*key).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("split").alias("splits")
    )
    pairs = usable.select(*key).withColumn("usable", F.lit(True)).join(per_pair, key, "full")
    lost_or_added = pairs.agg(
        F.sum(
            F.when(F.col("rows").isNull(), 1)
            .when(F.col("usable").isNull(), F.col("rows"))
            .otherwise(F.col("rows") - 1)
        ).alias("v")
    )
    in_both = per_pair.agg(F.count(F.when(F.col("splits") > 1, 1)).alias("v"))
    train = split.where(F.col("split") == "train")
    valid = split.where(F.col("split") == "validation")
    unseen_user = valid.join(train.select("user_id").distinct(), "user_id", "left_anti").agg(
        F.count(F.lit(1)).alias("v")
    )
    unseen_movie = valid.join(train.select("movie_id").distinct(), "movie_id", "left_anti").agg(
        F.count(F.lit(1)).alias("v")
    )
    strata = split.groupBy("stratum").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("held_out").cast("long")).alias("held")
    )
    stratum_count = strata.agg(
        F.count(F.when(F.col("held") != holdout_size(F.col("n"), HOLDOUT_FRACTION), 1)).alias("v")
    )
    checks = [
        ("lost_or_added", lost_or_added),
        ("in_both", in_both),
        ("unseen_user", unseen_user),
        ("unseen_movie", unseen_movie),
        ("stratum_count", stratum_count),
    ]
    out = None
    for name, df in checks:
        row = df.select(F.lit(name).alias("check"), F.coalesce(F.col("v"), F.lit(0)).cast("long").alias("violations"))
        out = row if out is None else out.unionByName(row)
    return out


def split_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write train and validation as stored tables, read them back and compare as multisets."""
    return roundtrip_splits(spark, RatingData(spark, data_dir).split, SPLIT_COLUMNS, job_root(spark, "split_roundtrip", data_dir))
