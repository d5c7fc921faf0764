"""One data folder and the derived tables every job starts from.

The usable ratings and the final train/validation split are each
materialised once per session and state of the folder's files (a reliable checkpoint when the
cluster names a checkpoint folder), so the many reports and models built on
them do not redo the quantiles, the holdout search and the repair joins.
"""

from __future__ import annotations

import threading
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.operators.clean import RATING_COLUMNS, clean_ratings
from ratinglab.operators.popular import popular_movies
from ratinglab.operators.prepare import enrich_ratings, explode_genres, tidy_ratings, with_genre_weight, with_tidy_title
from ratinglab.operators.split import cold_start_split, stratified_split
from ratinglab.session import materialize
from ratinglab.sources.tables import read_table, table_path

HOLDOUT_FRACTION = 0.1
SPLIT_SEED = 1

SPLIT_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "title", "genres"]

_LOCK = threading.RLock()
_CACHE: dict[tuple, DataFrame] = {}


def table_version(spark: SparkSession, path: str) -> tuple:
    """Changes whenever a file of the table at ``path`` is added, removed or rewritten; reads no content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    state = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return tuple(files.agg(F.count(F.lit(1)), F.sum("length"), F.sum(state)).first())


class RatingData:
    """Tables of one data folder and the split derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    # raw tables -----------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def ratings(self) -> DataFrame:
        return self.table("ratings")

    @property
    def movies(self) -> DataFrame:
        return self.table("movies")

    @property
    def rating_lines(self) -> DataFrame:
        return self.table("rating_lines")

    @property
    def movie_lines(self) -> DataFrame:
        return self.table("movie_lines")

    @cached_property
    def versions(self) -> tuple:
        """State of the files that the derived tables come from, as this object first saw them."""
        return tuple(table_version(self.spark, table_path(self.data_dir, t)) for t in ("ratings", "movies"))

    # derived, materialised once -----------------------------------------------
    def _once(self, name: str, build) -> DataFrame:
        key = (self.spark.sparkContext.applicationId, self.data_dir, name, self.versions)
        with _LOCK:
            found = _CACHE.get(key)
            if found is None:
                found = materialize(build(), name)
                _CACHE[key] = found
            return found

    @cached_property
    def popular(self) -> list[int]:
        """The few movies whose ratings are too many for one task, told from the whole log."""
        return popular_movies(self.ratings)

    @property
    def enriched(self) -> DataFrame:
        """Usable ratings with their movie's title and genres; both need the log dealt out by movie, which is done once."""

        def build() -> DataFrame:
            return enrich_ratings(clean_ratings(self.ratings, self.popular), with_tidy_title(self.movies), self.popular)

        return self._once("usable", build)

    @property
    def usable(self) -> DataFrame:
        """Usable ratings: one valid row per (user_id, movie_id)."""
        return self.enriched.select(*RATING_COLUMNS)

    @property
    def flagged(self) -> DataFrame:
        """Enriched usable ratings with ``stratum``, ``held_out``, ``split`` and ``cold_reason``."""
        return self._once("split", lambda: cold_start_split(stratified_split(self.enriched, HOLDOUT_FRACTION, SPLIT_SEED)))

    @property
    def split(self) -> DataFrame:
        """cold-start-safe split: the six rating columns plus ``split``."""
        return self.flagged.select(*SPLIT_COLUMNS, "split")

    @property
    def train(self) -> DataFrame:
        return self.split.where(F.col("split") == "train")

    @property
    def validation(self) -> DataFrame:
        return self.split.where(F.col("split") == "validation")

    def weighted(self, which: str) -> DataFrame:
        """Train or validation rows with ``w``, the genre-explode multiplicity."""
        part = self.train if which == "train" else self.validation
        return with_genre_weight(part)

    def exploded(self, which: str | None = None) -> DataFrame:
        rows = self.split if which is None else self.split.where(F.col("split") == which)
        return explode_genres(rows)

    def tidy(self) -> DataFrame:
        return tidy_ratings(self.flagged)
