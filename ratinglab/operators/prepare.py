"""Enrichment, tidying and the genre explode."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.functions import epoch_year, title_and_year
from ratinglab.operators.popular import PLACE, join_movies

NO_GENRES = "(no genres listed)"
GENRE_SEPARATOR = r"\|"


def enrich_ratings(usable: DataFrame, movies: DataFrame, popular: list[int] | None = None) -> DataFrame:
    """Attach the raw title and genres of each rating's movie; unmatched ratings keep NULLs.

    ``movies`` has one row per movie_id, so the row count never changes. The
    join strategy is left to adaptive execution: the catalogue is broadcast
    only when its measured size is under the broadcast threshold. Any further
    columns of ``movies``, then of ``usable`` follow. ``popular`` lists the movies whose ratings are too many for one task.
    """
    more = [c for c in movies.columns if c not in ("movie_id", "title", "genres")]
    catalogue = movies.select("movie_id", "title", "genres", *more)
    first = ["user_id", "movie_id", "rating", "rated_at"]
    others = [c for c in usable.columns if c not in (*first, PLACE)]
    return join_movies(usable, catalogue, popular or []).select(*first, "title", "genres", *more, *others)


def title_year(movies: DataFrame) -> DataFrame:
    """(movie_id, title, premier_year): the clean title and the year in its last ``(digits)``."""
    clean, year = title_and_year("title")
    return movies.select("movie_id", clean.alias("title"), year.alias("premier_year"))


def with_tidy_title(movies: DataFrame) -> DataFrame:
    """The catalogue with ``tidy_title`` and ``premier_year`` beside the listed title."""
    clean, year = title_and_year("title")
    return movies.withColumns({"tidy_title": clean, "premier_year": year})


def tidy_ratings(split: DataFrame) -> DataFrame:
    """Rating time becomes its UTC year; the title is split from its premiere year.

    ``split`` was enriched from a catalogue :func:`with_tidy_title`: titles are parsed once per movie, and no rating
    is joined or shuffled again.
    """
    return split.select(
        "user_id",
        "movie_id",
        "rating",
        epoch_year("rated_at").alias("rate_year"),
        F.col("tidy_title").alias("title"),
        "premier_year",
        "genres",
        "split",
    )


def genre_pieces(genres: str = "genres") -> F.Column:
    """The genre labels of a raw genres string; NULL gives the single no-genres label."""
    return F.split(F.coalesce(F.col(genres), F.lit(NO_GENRES)), GENRE_SEPARATOR, -1)


def genre_weight(genres: str = "genres") -> F.Column:
    """How many rows a rating becomes in the genre explode."""
    return F.size(genre_pieces(genres)).cast("double")


def explode_genres(df: DataFrame, genres: str = "genres") -> DataFrame:
    """One row per genre piece; empty and repeated pieces each keep their row."""
    return df.withColumn("genre", F.explode(genre_pieces(genres)))


def with_genre_weight(df: DataFrame, genres: str = "genres", weight: str = "w") -> DataFrame:
    """Add the explode multiplicity as a weight column.

    Statistics that only depend on user, movie and rating are the same on
    exploded rows and on weighted ratings, so the models can skip the
    explode and its doubling of the rows.
    """
    return df.withColumn(weight, genre_weight(genres))
