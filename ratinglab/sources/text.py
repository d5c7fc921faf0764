"""Parsers for raw ``::``-delimited rating and catalogue lines.

Lines arrive as a DataFrame column (from a table, a text file or a stream),
so parsing is a projection that runs on the executors next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.functions import (
    clean_line,
    is_decimal_number,
    is_valid_rating,
    is_whole_number,
    strip_unicode_space,
)
from ratinglab.functions.columns import MAX_EPOCH_SECONDS

RATING_FIELDS = ["user_id", "movie_id", "rating", "rated_at"]


def _field(parts: Column, i: int) -> Column:
    return F.get(parts, i)


def read_rating_text(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Loader semantics: four ``::`` fields that type, no range check; other lines give no row."""
    text = clean_line(line_col, strip_bom=False, trim=True)
    parts = F.split(text, "::", -1)
    typed = lines.select(parts.alias("p")).where(
        (F.size("p") == 4)
        & is_whole_number(_field(F.col("p"), 0))
        & is_whole_number(_field(F.col("p"), 1))
        & is_decimal_number(_field(F.col("p"), 2))
        & is_whole_number(_field(F.col("p"), 3))
    )
    return typed.select(
        _field(F.col("p"), 0).cast("bigint").alias("user_id"),
        _field(F.col("p"), 1).cast("bigint").alias("movie_id"),
        _field(F.col("p"), 2).cast("double").alias("rating"),
        _field(F.col("p"), 3).cast("bigint").alias("rated_at"),
    )


def read_rating_files(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless ``::`` rating text files with the loader semantics of :func:`read_rating_text`."""
    return read_rating_text(spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line"))


def split_movie_line(line: Column) -> tuple[Column, Column, Column]:
    """Split at the first two ``::``: (id text, title, rest of the line); missing fields are ''."""
    parts = F.split(line, "::", 3)
    first, second, rest = (F.coalesce(F.get(parts, i), F.lit("")) for i in range(3))
    return first, second, rest


def read_movie_text(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Catalogue loader semantics: exactly three fields, the last keeping the rest of the line.

    Only a trailing carriage return is removed; movie_id is NULL when the first
    field is not a whole decimal number. One row per line, repeats included.
    """
    text = clean_line(line_col, strip_bom=False, trim=False)
    ident, title, genres = split_movie_line(text)
    return lines.select(
        F.when(is_whole_number(ident), ident.cast("bigint")).alias("movie_id"),
        title.alias("title"),
        genres.alias("genres"),
    )


def read_movie_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``::`` catalogue text files with the semantics of :func:`read_movie_text`."""
    return read_movie_text(spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line"))


def load_text_files(spark: SparkSession, ratings_path: str, movies_path: str) -> DataFrame:
    """Ratings with title and genres from two ``::`` text files (or folders of them).

    One row per rating line that types, repeats included. A rating without a catalogue line has NULL title and genres;
    of several catalogue lines for one movie the smallest title, then the smallest genres count.
    """
    listed = read_movie_files(spark, movies_path).where(F.col("movie_id").isNotNull())
    movies = listed.groupBy("movie_id").agg(F.min(F.struct("title", "genres")).alias("m")).select("movie_id", "m.title", "m.genres")
    return read_rating_files(spark, ratings_path).join(movies, "movie_id", "left").select(*RATING_FIELDS, "title", "genres")


def parse_rating_delivery(lines: DataFrame) -> DataFrame:
    """Validate every delivered rating line.

    Returns the input columns plus ``user_id``, ``movie_id``, ``rating``,
    ``rated_at`` (NULL when invalid) and ``reason`` (NULL when valid; else
    'empty', 'field_count', 'bad_id', 'bad_rating' or 'bad_time').
    """
    text = clean_line("line", strip_bom=True, trim=True)
    parts = F.split(text, "::", -1)
    # a generator keeps the optimizer from repeating the split in every condition on its fields
    df = lines.select("*", F.inline(F.array(F.struct(parts.alias("_p"), text.alias("_t")))))
    p = F.col("_p")
    rating = F.when(is_decimal_number(_field(p, 2)), _field(p, 2).cast("double"))
    rated_at = F.when(is_whole_number(_field(p, 3)), _field(p, 3).cast("bigint"))
    reason = (
        F.when(F.col("_t") == "", F.lit("empty"))
        .when(F.size(p) != 4, F.lit("field_count"))
        .when(~is_whole_number(_field(p, 0)) | ~is_whole_number(_field(p, 1)), F.lit("bad_id"))
        .when(~is_valid_rating(rating), F.lit("bad_rating"))
        .when(
            ~F.coalesce(rated_at.between(0, MAX_EPOCH_SECONDS), F.lit(False)),
            F.lit("bad_time"),
        )
    )
    checked = df.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    return checked.select(
        *lines.columns,
        F.when(valid, _field(p, 0).cast("bigint")).alias("user_id"),
        F.when(valid, _field(p, 1).cast("bigint")).alias("movie_id"),
        F.when(valid, rating).alias("rating"),
        F.when(valid, rated_at).alias("rated_at"),
        "reason",
    )


def distinct_delivered_ratings(parsed: DataFrame) -> DataFrame:
    """One row per distinct valid (user, movie, rating, time), with its earliest arrival.

    A partial aggregate: repeated deliveries of a line are combined before the shuffle.
    """
    return (
        parsed.where(F.col("reason").isNull())
        .groupBy(*RATING_FIELDS)
        .agg(F.min("received_at").alias("received_at"))
    )


def parse_movie_delivery(lines: DataFrame) -> DataFrame:
    """Validate delivered catalogue lines: the input plus movie_id, title, genres and reason."""
    text = clean_line("line", strip_bom=True, trim=False)
    ident, title, genres = split_movie_line(text)
    ident_t = strip_unicode_space(ident)
    reason = (
        F.when(text == "", F.lit("empty"))
        .when(~is_whole_number(ident_t), F.lit("bad_id"))
        .when(strip_unicode_space(title) == "", F.lit("empty_title"))
    )
    valid = reason.isNull()
    return lines.select(
        *lines.columns,
        text.alias("clean_line"),
        F.when(valid, ident_t.cast("bigint")).alias("movie_id"),
        F.when(valid, title).alias("title"),
        F.when(valid, genres).alias("genres"),
        reason.alias("reason"),
    )


def latest_movie_rows(parsed: DataFrame) -> DataFrame:
    """One row per delivered movie_id: the latest arrival, then the greatest cleaned line."""
    best = F.max(F.struct("received_at", "clean_line", "title", "genres")).alias("b")
    return (
        parsed.where(F.col("reason").isNull())
        .groupBy("movie_id")
        .agg(best)
        .select("movie_id", "b.title", "b.genres", "b.received_at")
    )
