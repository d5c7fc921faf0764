"""Loading raw ``::`` deliveries and merging them into the stored tables.

The ingest and merge jobs write their results as committed table versions
under the session's work folder (``spark.ratinglab.workDir`` or the
checkpoint folder) and return what was read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.plans.data import RatingData
from ratinglab.session import materialize
from ratinglab.sources import daily, text
from ratinglab.sources.store import commit_tables, job_root, latest_run, new_run_id, read_committed
from ratinglab.sources.upsert import merge_movies, merge_ratings, newest_ratings
from ratinglab.sources.versions import catalogue_versions

_WS = r"[\s\v\pZ\x{85}]"

_RATING_PARTS_SQL = f"""
parsed AS (
  SELECT received_at, line,
    string_split(regexp_replace(regexp_replace(regexp_replace(line, '^\\x{{FEFF}}', ''), '\\r$', ''),
                 '^{_WS}+|{_WS}+$', '', 'g'), '::') AS p
  FROM rating_lines
)"""

READ_RATINGS_SQL = f"""
WITH parsed AS (
  SELECT string_split(regexp_replace(regexp_replace(line, '\\r$', ''), '^{_WS}+|{_WS}+$', '', 'g'), '::') AS p
  FROM rating_lines
)
SELECT CAST(p[1] AS BIGINT) AS user_id, CAST(p[2] AS BIGINT) AS movie_id,
  CAST(p[3] AS DOUBLE) AS rating, CAST(p[4] AS BIGINT) AS rated_at
FROM parsed
WHERE len(p) = 4 AND regexp_full_match(p[1], '[+-]?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(p[2], '[+-]?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(p[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
  AND regexp_full_match(p[4], '[+-]?[0-9]+') AND TRY_CAST(p[4] AS BIGINT) IS NOT NULL
"""

INGEST_RATING_LINES_SQL = (
    "WITH "
    + _RATING_PARTS_SQL.strip()
    + """,
valid AS (
  SELECT received_at, CAST(p[1] AS BIGINT) AS user_id, CAST(p[2] AS BIGINT) AS movie_id,
    CAST(p[3] AS DOUBLE) AS rating, CAST(p[4] AS BIGINT) AS rated_at
  FROM parsed
  WHERE len(p) = 4 AND regexp_full_match(p[1], '[+-]?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(p[2], '[+-]?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(p[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
    AND TRY_CAST(p[3] AS DOUBLE) IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
    AND regexp_full_match(p[4], '[+-]?[0-9]+') AND TRY_CAST(p[4] AS BIGINT) BETWEEN 0 AND 4102444799
)
SELECT user_id, movie_id, rating, rated_at, min(received_at) AS received_at
FROM valid GROUP BY user_id, movie_id, rating, rated_at"""
)

READ_MOVIES_SQL = """
WITH parts AS (
  SELECT regexp_replace(line, '\\r$', '') AS l FROM movie_lines
), split AS (
  SELECT l, strpos(l, '::') AS a FROM parts
), split2 AS (
  SELECT l, a, CASE WHEN a > 0 THEN strpos(substr(l, a + 2), '::') ELSE 0 END AS b FROM split
)
SELECT
  CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS movie_id,
  f2 AS title, f3 AS genres
FROM (
  SELECT
    CASE WHEN a = 0 THEN l ELSE substr(l, 1, a - 1) END AS f1,
    CASE WHEN a = 0 THEN '' WHEN b = 0 THEN substr(l, a + 2) ELSE substr(l, a + 2, b - 1) END AS f2,
    CASE WHEN a = 0 OR b = 0 THEN '' ELSE substr(l, a + 2 + b - 1 + 2) END AS f3
  FROM split2) AS f
"""

CATALOGUE_HISTORY_SQL = f"""
WITH clean AS (
  SELECT received_at, regexp_replace(regexp_replace(line, '^\\x{{FEFF}}', ''), '\\r$', '') AS l FROM movie_lines
), halves AS (
  SELECT received_at, l, string_split(l, '::') AS p FROM clean
), fields AS (
  SELECT received_at, l, regexp_replace(p[1], '^{_WS}+|{_WS}+$', '', 'g') AS id, coalesce(p[2], '') AS title,
    coalesce(array_to_string(p[3:], '::'), '') AS genres
  FROM halves
), valid AS (
  SELECT CAST(id AS BIGINT) AS movie_id, received_at, l, title, genres FROM fields
  WHERE regexp_full_match(id, '[+-]?[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL
    AND regexp_replace(title, '{_WS}+', '', 'g') <> ''
), entries AS (
  SELECT movie_id, title, genres, CAST(NULL AS TIMESTAMP) AS valid_from FROM movies
  UNION ALL
  SELECT movie_id, title, genres, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id, received_at ORDER BY l DESC) AS n FROM valid) WHERE n = 1
), compared AS (
  SELECT *, row_number() OVER w AS n, lag(title) OVER w AS old_title, lag(genres) OVER w AS old_genres
  FROM entries WINDOW w AS (PARTITION BY movie_id ORDER BY valid_from NULLS FIRST)
)
SELECT movie_id, CAST(row_number() OVER w AS INTEGER) AS version, title, genres, valid_from, lead(valid_from) OVER w AS valid_to
FROM compared WHERE n = 1 OR title IS DISTINCT FROM old_title OR genres IS DISTINCT FROM old_genres
WINDOW w AS (PARTITION BY movie_id ORDER BY valid_from NULLS FIRST)
"""


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating lines scanned with the plain loader rules: four typed fields, no range check."""
    return text.read_rating_text(RatingData(spark, data_dir).rating_lines)


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue lines scanned into exactly three fields, the last keeping the rest."""
    return text.read_movie_text(RatingData(spark, data_dir).movie_lines)


def ingest_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate a rating delivery; write valid ratings and quarantined lines.

    Returns the committed ratings table: one row per distinct valid rating
    with its earliest arrival.
    """
    parsed = text.parse_rating_delivery(RatingData(spark, data_dir).rating_lines)
    valid = text.distinct_delivered_ratings(parsed)
    quarantine = parsed.where(F.col("reason").isNotNull()).select("received_at", "line", "reason")
    root = job_root(spark, "ingest_rating_lines", data_dir)
    run = commit_tables(spark, root, {"ratings": valid, "quarantine": quarantine})
    return read_committed(spark, root, "ratings", run)


def ingest_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a catalogue delivery; write one row per delivered movie and the quarantined lines."""
    parsed = text.parse_movie_delivery(RatingData(spark, data_dir).movie_lines)
    latest = text.latest_movie_rows(parsed)
    quarantine = parsed.where(F.col("reason").isNotNull()).select("received_at", "line", "reason")
    root = job_root(spark, "ingest_movie_lines", data_dir)
    run = commit_tables(spark, root, {"movies": latest, "quarantine": quarantine})
    return read_committed(spark, root, "movies", run)


def upsert_rating_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the validated delivery into the rating log and earlier merges; each pair keeps its newest rating.

    The merged log is written as a new committed version; until the commit,
    readers keep seeing the previous version.
    """
    data = RatingData(spark, data_dir)
    delivered = text.distinct_delivered_ratings(text.parse_rating_delivery(data.rating_lines))
    root = job_root(spark, "upsert_rating_deliveries", data_dir)
    merged = merge_ratings(data.ratings, delivered)
    if latest_run(spark, root) is not None:
        merged = newest_ratings(merged.unionByName(read_committed(spark, root, "ratings")))
    run = commit_tables(spark, root, {"ratings": merged})
    return read_committed(spark, root, "ratings", run)


def upsert_movie_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the validated catalogue delivery: new ids added, delivered ids replaced."""
    data = RatingData(spark, data_dir)
    delivered = text.latest_movie_rows(text.parse_movie_delivery(data.movie_lines))
    merged = merge_movies(data.movies, delivered)
    root = job_root(spark, "upsert_movie_deliveries", data_dir)
    run = commit_tables(spark, root, {"movies": merged})
    return read_committed(spark, root, "movies", run)


def catalogue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each movie's title and genres with the time it was valid, so that earlier reports can be repeated.

    Stores the history and the quarantined lines. :func:`ratinglab.sources.versions.catalogue_at` gives the catalogue of any moment.
    """
    data = RatingData(spark, data_dir)
    parsed = text.parse_movie_delivery(data.movie_lines)
    quarantine = parsed.where("reason is not null").select("received_at", "line", "reason")
    root = job_root(spark, "catalogue_history", data_dir)
    run = commit_tables(spark, root, {"versions": catalogue_versions(data.movies, parsed), "quarantine": quarantine})
    return read_committed(spark, root, "versions", run)


def apply_daily_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rating deliveries day by day, each to the table that the day before left; report what each changed.

    The final table is committed, and every earlier state can be read with :func:`ratinglab.sources.daily.table_after`.
    """
    data = RatingData(spark, data_dir)
    parsed = text.parse_rating_delivery(data.rating_lines.withColumn("day", F.to_date("received_at")))
    parsed = materialize(parsed.repartition("day").sortWithinPartitions("day"), "parsed-lines")
    job = job_root(spark, "apply_daily_deliveries", data_dir)
    root = f"{job}/days/{new_run_id()}"
    daily.start_table(data.ratings, root, expected=parsed.where("reason is null"))
    # one entry per calendar day
    for row in parsed.select("day").distinct().orderBy("day").collect():
        daily.apply_delivery(spark, root, row["day"], parsed.where(F.col("day") == F.lit(row["day"])))
    quarantine = parsed.where("reason is not null").select("received_at", "line", "reason")
    commit_tables(spark, job, {"ratings": daily.table_after(spark, root), "quarantine": quarantine})
    return daily.delivery_report(spark, root, parsed)
