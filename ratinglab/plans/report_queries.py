"""Exploratory reports over the train split: profiles, rankings and histograms.

Each chart of the analysis is re-aimed as the aggregate table behind it.
Every function takes ``(spark, data_dir)`` and returns a DataFrame; the
``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.functions import epoch_year, hex_digest, strip_unicode_space
from ratinglab.operators import rank
from ratinglab.operators.histogram import thirty_bin_histogram, width_histogram
from ratinglab.operators.prepare import GENRE_SEPARATOR, explode_genres, tidy_ratings, title_year
from ratinglab.plans.base_sql import SPLIT_CTES, with_ctes
from ratinglab.plans.data import SPLIT_COLUMNS, RatingData
from ratinglab.plans.model_queries import movie_title_lookup

SAMPLE_SIZE = 1000
SAMPLE_SEED = 1
MIN_SUPPORT = 200
ACTIVE_USER_MIN_RATINGS = 100


def _title_stats(data: RatingData) -> DataFrame:
    """(title, n, avg, min, max) of the train ratings; titles are joined to one row per movie, not to ratings."""
    movies = data.train.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("rating").alias("total"),
        F.min("rating").alias("min"),
        F.max("rating").alias("max"),
    )
    return movies.join(title_year(data.movies).select("movie_id", "title"), "movie_id", "left").groupBy("title").agg(
        F.sum("n").alias("n"),
        (F.sum("total") / F.sum("n")).alias("avg"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
    )


def _most_rated_titles(data: RatingData, k: int) -> DataFrame:
    order = [F.col("n").desc(), F.col("title").asc_nulls_last()]
    return rank.top_k(_title_stats(data), order, k).select("rank", "title", "n")


def movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie-to-title lookup from train: one row per train movie with its tidy title."""
    return movie_title_lookup(RatingData(spark, data_dir))


MOVIE_TITLES_SQL = with_ctes(SPLIT_CTES, "SELECT DISTINCT movie_id, title FROM tidy WHERE split = 'train'")


def top_titles_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most-rated tidy titles in train (remakes merge, NULL is a group)."""
    return _most_rated_titles(RatingData(spark, data_dir), 20)


TOP_TITLES_BY_COUNT_SQL = with_ctes(
    SPLIT_CTES,
    """SELECT CAST(row_number() OVER (ORDER BY n DESC, title ASC NULLS LAST) AS INTEGER) AS rank, title, n
FROM (SELECT title, count(*) AS n FROM tidy WHERE split = 'train' GROUP BY title) AS g
ORDER BY n DESC, title ASC NULLS LAST LIMIT 20""",
)


def top_titles_alphabetical(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 most-rated tidy titles, listed in code-point order of title."""
    top = _most_rated_titles(RatingData(spark, data_dir), 25)
    return rank.number_rows(top.drop("rank"), [F.col("title").asc_nulls_last()], "position").select(
        "position", "title", "n"
    )


TOP_TITLES_ALPHABETICAL_SQL = with_ctes(
    SPLIT_CTES,
    """SELECT CAST(row_number() OVER (ORDER BY title ASC NULLS LAST) AS INTEGER) AS position, title, n FROM (
  SELECT title, count(*) AS n FROM tidy WHERE split = 'train' GROUP BY title
  ORDER BY n DESC, title ASC NULLS LAST LIMIT 25) AS t""",
)


def _top_rated(spark: SparkSession, data_dir: str, min_support: int | None) -> DataFrame:
    stats = _title_stats(RatingData(spark, data_dir))
    if min_support is not None:
        stats = stats.where(F.col("n") > min_support)
    return rank.highest_mean(stats, "title", 20).select("rank", "title", "n", "avg", "min", "max")


def top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 tidy titles with the highest mean train rating, with count, min and max."""
    return _top_rated(spark, data_dir, None)


def top_rated_min_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """As top_rated, among titles with more than 200 train ratings."""
    return _top_rated(spark, data_dir, MIN_SUPPORT)


_TOP_RATED_BODY = """SELECT CAST(row_number() OVER (ORDER BY round(avg, 9) DESC, n DESC, title ASC NULLS LAST) AS INTEGER)
  AS rank, title, n, avg, min, max
FROM (SELECT title, count(*) AS n, avg(rating) AS avg, min(rating) AS min, max(rating) AS max
      FROM tidy WHERE split = 'train' GROUP BY title {having}) AS g
ORDER BY rank LIMIT 20"""

TOP_RATED_SQL = with_ctes(SPLIT_CTES, _TOP_RATED_BODY.format(having=""))
TOP_RATED_MIN_SUPPORT_SQL = with_ctes(SPLIT_CTES, _TOP_RATED_BODY.format(having="HAVING count(*) > 200"))


def top_genre_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most-rated raw genre strings in train."""
    return rank.most_frequent(RatingData(spark, data_dir).train, "genres", 20)


TOP_GENRE_COMBINATIONS_SQL = with_ctes(
    SPLIT_CTES,
    """SELECT CAST(row_number() OVER (ORDER BY n DESC, genres ASC NULLS LAST) AS INTEGER) AS rank, genres, n
FROM (SELECT genres, count(*) AS n FROM train GROUP BY genres) AS g ORDER BY rank LIMIT 20""",
)


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploded train rows per single genre label, largest first."""
    rows = explode_genres(RatingData(spark, data_dir).train.select("genres"))
    return rank.group_counts(rows, "genre").orderBy(F.col("n").desc(), F.col("genre").asc())


GENRE_COUNTS_SQL = with_ctes(SPLIT_CTES, "SELECT genre, count(*) AS n FROM etrain GROUP BY genre")


def genre_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean exploded train rating per genre label, the 35 highest."""
    rows = explode_genres(RatingData(spark, data_dir).train.select("rating", "genres"))
    means = rows.groupBy("genre").agg(F.avg("rating").alias("mean"))
    order = [F.round("mean", 9).desc(), F.col("genre").asc()]
    return rank.top_k(means, order, 35).select("rank", "genre", "mean")


GENRE_MEANS_SQL = with_ctes(
    SPLIT_CTES,
    """SELECT CAST(row_number() OVER (ORDER BY round(mean, 9) DESC, genre) AS INTEGER) AS rank, genre, mean
FROM (SELECT genre, avg(rating) AS mean FROM etrain GROUP BY genre) AS g ORDER BY rank LIMIT 35""",
)


def _sampled_users(data: RatingData) -> DataFrame:
    users = data.train.select("user_id").distinct()
    return (
        users.withColumn("digest", hex_digest("user_id", seed=SAMPLE_SEED))
        .orderBy("digest")
        .limit(SAMPLE_SIZE)
        .select("user_id")
    )


def interaction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """1000 distinct train users with the smallest seeded md5 digest (all when fewer)."""
    return _sampled_users(RatingData(spark, data_dir))


INTERACTION_SAMPLE_SQL = with_ctes(
    SPLIT_CTES,
    "SELECT user_id FROM (SELECT DISTINCT user_id FROM train) AS u ORDER BY md5('1:' || user_id) LIMIT 1000",
)


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse cells (user, movie, 1) of sampled users against a sample of the movies they rated.

    Both samples hold at most 1000 keys, so broadcasting them is bounded.
    """
    data = RatingData(spark, data_dir)
    users = F.broadcast(_sampled_users(data))
    rated = data.train.select("user_id", "movie_id").join(users, "user_id", "left_semi")
    movies = (
        rated.select("movie_id")
        .distinct()
        .withColumn("digest", hex_digest("movie_id", seed=SAMPLE_SEED))
        .orderBy("digest")
        .limit(SAMPLE_SIZE)
        .select("movie_id")
    )
    return rated.join(F.broadcast(movies), "movie_id", "left_semi").select(
        "user_id", "movie_id", F.lit(1).alias("rated")
    )


INTERACTION_MATRIX_SQL = with_ctes(
    SPLIT_CTES
    + """,
sampled_users AS (
  SELECT user_id FROM (SELECT DISTINCT user_id FROM train) AS u ORDER BY md5('1:' || user_id) LIMIT 1000
),
sampled_movies AS (
  SELECT movie_id FROM (SELECT DISTINCT movie_id FROM train WHERE user_id IN (SELECT user_id FROM sampled_users)) AS m
  ORDER BY md5('1:' || movie_id) LIMIT 1000
)""",
    """SELECT user_id, movie_id, 1 AS rated FROM train
WHERE user_id IN (SELECT user_id FROM sampled_users) AND movie_id IN (SELECT movie_id FROM sampled_movies)""",
)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five rows with the smallest (user_id, movie_id) of each tidy split."""
    data = RatingData(spark, data_dir)
    train, validation = (
        data.flagged.where(F.col("split") == name).orderBy("user_id", "movie_id").limit(5)
        for name in ("train", "validation")
    )
    return tidy_ratings(train.unionByName(validation)).select(
        "split", "user_id", "movie_id", "rating", "rate_year", "title", "premier_year", "genres"
    )


PREVIEW_SQL = with_ctes(
    SPLIT_CTES,
    """SELECT split, user_id, movie_id, rating, rate_year, title, premier_year, genres FROM (
  SELECT *, row_number() OVER (PARTITION BY split ORDER BY user_id, movie_id) AS rn FROM tidy) AS t
WHERE rn <= 5""",
)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of each split (the six rating columns)."""
    split = RatingData(spark, data_dir).split
    return split.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.lit(len(SPLIT_COLUMNS)).alias("n_columns")
    )


TABLE_SHAPE_SQL = with_ctes(
    SPLIT_CTES, "SELECT split, count(*) AS n_rows, CAST(6 AS INTEGER) AS n_columns FROM split GROUP BY split"
)


def compare_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train against validation: sizes, shared and one-sided columns, shared rating keys."""
    data = RatingData(spark, data_dir)
    train = data.train.select(*SPLIT_COLUMNS)
    valid = data.validation.select(*SPLIT_COLUMNS)
    common = len(set(train.columns) & set(valid.columns))
    train_only = len(set(train.columns) - set(valid.columns))
    valid_only = len(set(valid.columns) - set(train.columns))
    per_pair = data.split.groupBy("user_id", "movie_id").agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("n_train"),
        F.count(F.when(F.col("split") == "validation", 1)).alias("n_valid"),
    )
    return per_pair.agg(
        F.sum("n_train").alias("rows_train"),
        F.sum("n_valid").alias("rows_validation"),
        F.lit(common).alias("columns_common"),
        F.lit(train_only).alias("columns_train_only"),
        F.lit(valid_only).alias("columns_validation_only"),
        F.count(F.when((F.col("n_train") > 0) & (F.col("n_valid") > 0), 1)).alias("shared_keys"),
    )


COMPARE_TABLES_SQL = with_ctes(
    SPLIT_CTES,
    """SELECT (SELECT count(*) FROM train) AS rows_train, (SELECT count(*) FROM validation) AS rows_validation,
  CAST(6 AS INTEGER) AS columns_common, CAST(0 AS INTEGER) AS columns_train_only,
  CAST(0 AS INTEGER) AS columns_validation_only,
  (SELECT count(*) FROM (SELECT user_id, movie_id FROM train INTERSECT SELECT user_id, movie_id FROM validation) AS x)
  AS shared_keys""",
)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users, movies and raw genre strings (NULL counting as one) in train."""
    train = RatingData(spark, data_dir).train
    return train.agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.count_distinct(F.struct("genres")).alias("n_genre_combinations"),
    )


DISTINCT_COUNTS_SQL = with_ctes(
    SPLIT_CTES,
    """SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
  (SELECT count(*) FROM (SELECT DISTINCT genres FROM train) AS g) AS n_genre_combinations FROM train""",
)


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tidy rows whose title or premiere year is missing."""
    tidy = RatingData(spark, data_dir).tidy()
    return tidy.where(F.col("title").isNull() | F.col("premier_year").isNull()).select(
        "split", "user_id", "movie_id", "title", "premier_year"
    )


MISSING_VALUES_SQL = with_ctes(
    SPLIT_CTES,
    "SELECT split, user_id, movie_id, title, premier_year FROM tidy WHERE title IS NULL OR premier_year IS NULL",
)


def rating_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each rating value occurs in train, ascending by value."""
    return rank.group_counts(RatingData(spark, data_dir).train, "rating").orderBy("rating")


RATING_FREQUENCY_SQL = with_ctes(SPLIT_CTES, "SELECT rating, count(*) AS n FROM train GROUP BY rating ORDER BY rating")


def movie_popularity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train ratings per movie, log10 scale, 30 bins."""
    counts = rank.group_counts(RatingData(spark, data_dir).train, "movie_id")
    return thirty_bin_histogram(counts, "n", log10=True)


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train ratings per user, log10 scale, 30 bins."""
    counts = rank.group_counts(RatingData(spark, data_dir).train, "user_id")
    return thirty_bin_histogram(counts, "n", log10=True)


def avg_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating of tidy titles with more than 200 train ratings, bins 0.2 wide."""
    stats = _title_stats(RatingData(spark, data_dir))
    return width_histogram(stats.where(F.col("n") > MIN_SUPPORT), "avg", 0.2)


def movie_id_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train ratings per movie-id range of width 500."""
    return width_histogram(RatingData(spark, data_dir).train, "movie_id", 500, integral=True)


def user_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users' mean rating at the exploded grain, every user kept, 30 bins."""
    train = RatingData(spark, data_dir).weighted("train")
    means = train.groupBy("user_id").agg((F.sum(F.col("w") * F.col("rating")) / F.sum("w")).alias("mean"))
    return thirty_bin_histogram(means, "mean")


def active_user_mean_histogram(
    spark: SparkSession, data_dir: str, min_count: int = ACTIVE_USER_MIN_RATINGS
) -> DataFrame:
    """Mean rating of users with at least ``min_count`` train ratings, 30 bins."""
    train = RatingData(spark, data_dir).train
    means = (
        train.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean"))
        .where(F.col("n") >= min_count)
    )
    return thirty_bin_histogram(means, "mean")


def catalogue_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows with each defect the title and genre parsing must cope with."""
    from ratinglab.functions import title_and_year

    movies = RatingData(spark, data_dir).movies
    clean, year = title_and_year("title")
    labels = F.split(F.col("genres"), GENRE_SEPARATOR, -1)
    flags = movies.select(
        clean.isNull().alias("title_without_year"),
        (strip_unicode_space("title") != F.col("title")).alias("title_untrimmed"),
        F.col("genres").isNull().alias("genres_null"),
        (F.col("genres") == "").alias("genres_empty"),
        F.coalesce(F.array_sort(labels) != labels, F.lit(False)).alias("genres_unsorted"),
    )
    names = ["title_without_year", "title_untrimmed", "genres_null", "genres_empty", "genres_unsorted"]
    counts = flags.agg(*[F.count(F.when(F.col(c), 1)).alias(c) for c in names])
    return counts.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("issue"), F.col(c).alias("movies")) for c in names]))
    )


def rate_year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train ratings per UTC year of rating: count, mean and share of half stars."""
    train = RatingData(spark, data_dir).train
    return train.groupBy(epoch_year("rated_at").alias("rate_year")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("rating").alias("mean_rating"),
        F.avg((F.col("rating") != F.floor("rating")).cast("double")).alias("half_star_share"),
    ).orderBy("rate_year")


RATE_YEAR_PROFILE_SQL = with_ctes(
    SPLIT_CTES,
    """SELECT rate_year, count(*) AS n, avg(rating) AS mean_rating,
  avg(CASE WHEN rating <> floor(rating) THEN 1.0 ELSE 0.0 END) AS half_star_share
FROM tidy WHERE split = 'train' GROUP BY rate_year""",
)
