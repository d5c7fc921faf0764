"""Structured Streaming jobs over delivered rating lines.

The source is a folder of Parquet files of ``(received_at, line)`` that
grows as deliveries arrive; files are taken in arrival order, a bounded number of
bytes per micro-batch. Every job keeps its progress in a checkpoint folder,
so that it goes on where it stopped. Ratings are written as changes that are merged by
minimum or maximum when read, so a micro-batch that is repeated after a stop
neither loses nor doubles anything, and none needs to remember earlier lines: it
costs as much as its own lines, however large the tables are. Only the counts per
hour and day keep state, a few numbers per window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ratinglab.session import path_exists
from ratinglab.sources.tables import LINES_SCHEMA
from ratinglab.sources.text import RATING_FIELDS, distinct_delivered_ratings, parse_rating_delivery
from ratinglab.sources.upsert import merge_ratings

RATING_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at bigint"
LATE_AFTER_SECONDS = 7 * 24 * 3600
#: Bytes of files per micro-batch; a larger file is a micro-batch of its own.
BATCH_SIZE = 64 * 1024 * 1024


def line_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming DataFrame of delivered lines, oldest files first; ``BATCH_SIZE`` per micro-batch, or so many files."""
    limit = ("maxBytesPerTrigger", BATCH_SIZE) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(LINES_SCHEMA).option(*limit).parquet(source_dir).select("received_at", "line")


def _batch_path(root: str, table: str, batch_id: int) -> str:
    return f"{root}/{table}/batch_id={batch_id}"


def _read(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    """What micro-batches wrote to ``table``; no rows if the first one was stopped, or none ran yet."""
    schema = f"{schema}, batch_id bigint"
    if not path_exists(spark, f"{root}/{table}"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/{table}")


def _run(writer: DataStreamWriter, checkpoint: str) -> None:
    """Work off everything that has arrived, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def _run_changes(lines: DataFrame, root: str, table: str, changed: Callable[[DataFrame], DataFrame]) -> None:
    """Append what ``changed`` makes of each micro-batch; readers must not mind repeated rows."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        changed(batch).write.mode("append").parquet(_batch_path(root, table, batch_id))

    _run(lines.writeStream.foreachBatch(write_batch), f"{root}/_checkpoint/{table}")


def _run_quarantine(parsed: DataFrame, root: str) -> None:
    """Store each invalid line once, with its reason; the sink keeps a log of the files that count."""
    invalid = parsed.where(F.col("reason").isNotNull()).select("received_at", "line", "reason")
    _run(invalid.writeStream.format("parquet").option("path", f"{root}/quarantine"), f"{root}/_checkpoint/quarantine")


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema("received_at timestamp, line string, reason string").parquet(f"{root}/quarantine")


def first_arrivals(parsed: DataFrame) -> DataFrame:
    """Each distinct valid rating with its earliest arrival."""
    return distinct_delivered_ratings(parsed).select(*RATING_FIELDS, "received_at")


def run_ingest(spark: SparkSession, source_dir: str, root: str, files_per_batch: int | None = None) -> None:
    """Parse, validate and deduplicate lines as they arrive.

    Invalid lines go to ``quarantine`` with their reason; :func:`ingested_ratings` reads the valid ones.
    """
    parsed = parse_rating_delivery(line_stream(spark, source_dir, files_per_batch))
    _run_quarantine(parsed, root)
    _run_changes(parsed, root, "ratings", first_arrivals)


def ingested_ratings(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct valid rating with its earliest arrival, whatever the order of arrival."""
    written = _read(spark, root, "ratings", f"{RATING_SCHEMA}, received_at timestamp")
    return written.groupBy(*RATING_FIELDS).agg(F.min("received_at").alias("received_at"))


def late_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Ingested ratings that arrived more than seven days after they were given, with the delay."""
    delayed = ingested_ratings(spark, root).withColumn("delay_seconds", F.unix_timestamp("received_at") - F.col("rated_at"))
    return delayed.where(F.col("delay_seconds") > LATE_AFTER_SECONDS)


def run_upsert(spark: SparkSession, source_dir: str, root: str, files_per_batch: int | None = None) -> None:
    """Keep the newest delivered rating of each user and movie; :func:`upserted_ratings` merges them into a log.

    Invalid lines go to ``quarantine`` with their reason.
    """
    parsed = parse_rating_delivery(line_stream(spark, source_dir, files_per_batch))
    _run_quarantine(parsed, root)
    _run_changes(parsed.where(F.col("reason").isNull()), root, "changes", newest_delivered)


def newest_delivered(rows: DataFrame) -> DataFrame:
    """The latest, then highest of the valid ratings of each user and movie."""
    pairs = rows.groupBy("user_id", "movie_id").agg(F.max(F.struct("rated_at", "rating")).alias("newest"))
    return pairs.select("user_id", "movie_id", "newest.rating", "newest.rated_at")


def upserted_ratings(spark: SparkSession, base: DataFrame, root: str) -> DataFrame:
    """The log ``base`` with all delivered ratings merged in, as one merge of the whole delivery gives it."""
    return merge_ratings(base, _read(spark, root, "changes", RATING_SCHEMA))


def run_model_monitor(
    spark: SparkSession, source_dir: str, root: str, mu: float, movie: DataFrame, user: DataFrame, files_per_batch: int | None = None
) -> None:
    """Score each delivered rating with a fitted model as it arrives.

    ``movie`` has (movie_id, b_i) and ``user`` (user_id, b_u); they must not change while the job's folder is in use.
    """

    def score(lines: DataFrame) -> DataFrame:
        rows = first_arrivals(lines).join(movie.select("movie_id", "b_i"), "movie_id", "left").join(user.select("user_id", "b_u"), "user_id", "left")
        prediction = F.lit(mu) + F.coalesce("b_i", F.lit(0.0)) + F.coalesce("b_u", F.lit(0.0))
        unseen = F.col("b_i").isNull() | F.col("b_u").isNull()
        return rows.select(*RATING_FIELDS, "received_at", (F.col("rating") - prediction).alias("error"), unseen.alias("unseen"))

    _run_changes(parse_rating_delivery(line_stream(spark, source_dir, files_per_batch)), root, "scored", score)


def daily_model_errors(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of first arrival: scored ratings, those with an unknown user or movie, RMSE and mean error."""
    written = _read(spark, root, "scored", f"{RATING_SCHEMA}, received_at timestamp, error double, unseen boolean")
    once = written.groupBy(*RATING_FIELDS).agg(F.min("received_at").alias("received_at"), F.first("error").alias("error"), F.first("unseen").alias("unseen"))
    return once.groupBy(F.to_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("unseen").alias("unseen"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        F.avg("error").alias("mean_error"),
    )


def movie_running_stats(spark: SparkSession, root: str) -> DataFrame:
    """Statistics per movie over the newest delivered rating of each user and movie, as :func:`run_upsert` keeps them."""
    return movie_summary(newest_delivered(_read(spark, root, "changes", RATING_SCHEMA)))


def movie_summary(pairs: DataFrame) -> DataFrame:
    """(movie_id, n, mean_rating, last_rated_at) over one rating per (user, movie)."""
    return pairs.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"), F.max("rated_at").alias("last_rated_at")
    )


def _run_counts(counts: DataFrame, root: str) -> None:
    """Write the windows that each micro-batch changed; the newest write of a window is its current count."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(root, "updates", batch_id))

    _run(counts.writeStream.outputMode("update").foreachBatch(write_batch), f"{root}/_checkpoint")


def _current_counts(spark: SparkSession, root: str, window: str) -> DataFrame:
    updates = spark.read.parquet(f"{root}/updates")
    values = [c for c in updates.columns if c not in (window, "batch_id")]
    newest = updates.groupBy(window).agg(F.max(F.struct("batch_id", *values)).alias("newest"))
    return newest.select(window, *[F.col(f"newest.{c}") for c in values])


def run_hourly_counts(spark: SparkSession, source_dir: str, root: str, files_per_batch: int | None = None) -> None:
    """Lines per whole UTC hour of arrival, all and valid ones; no line is ever too late to count."""
    lines = parse_rating_delivery(line_stream(spark, source_dir, files_per_batch))
    counts = lines.groupBy(F.window("received_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid_lines"),
    )
    _run_counts(counts.select(F.col("w.start").alias("window_start"), "lines", "valid_lines"), root)


def current_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """The newest counts of every hour written by :func:`run_hourly_counts`."""
    counts = _current_counts(spark, root, "window_start")
    return counts.select("window_start", "lines", "valid_lines", (F.col("lines") - F.col("valid_lines")).alias("invalid_lines"))


def run_daily_counts(
    spark: SparkSession, source_dir: str, root: str, watermark: str = "2 days", files_per_batch: int | None = None
) -> None:
    """Valid ratings per UTC day of rating time with an event-time watermark.

    The watermark trails the newest rating time seen by ``watermark``;
    ratings that arrive behind it are dropped by Spark's state handling, which
    moves the watermark between micro-batches. A
    rating dated after its arrival counts on the day it arrived, so that a
    wrong date in the future cannot move the watermark past later ratings.
    """
    parsed = parse_rating_delivery(line_stream(spark, source_dir, files_per_batch)).where(
        F.col("reason").isNull()
    )
    rated = parsed.withColumn("rated_time", F.least(F.timestamp_seconds("rated_at"), F.col("received_at")))
    counts = (
        rated.withWatermark("rated_time", watermark)
        .groupBy(F.window("rated_time", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).alias("ratings"))
        .select(F.col("w.start").alias("day_start"), "ratings")
    )
    _run_counts(counts, root)


def current_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """The newest count of every day window written by :func:`run_daily_counts`."""
    return _current_counts(spark, root, "day_start").select(F.to_date("day_start").alias("day"), "ratings")
