"""Daily deliveries and text files against plain versions."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from ratinglab.plans import ingest_queries
from ratinglab.sources.text import distinct_delivered_ratings, load_text_files, parse_rating_delivery
from tests.compare import diff

RATED = "user_id bigint, movie_id bigint, rating double, rated_at bigint"
FIRST = datetime.date(2009, 1, 1)


def made_up(spark):
    """A small log and five days of lines with repeats, re-ratings, ties and junk."""
    rng = random.Random(8)
    log = [(rng.randint(1, 6), rng.randint(1, 4), rng.choice([1.0, 4.5, None, 9.0]), rng.choice([None, 5, 6, 7])) for _ in range(20)]
    lines = []
    for day in range(5):
        for _ in range(12):
            line = f"{rng.randint(1, 8)}::{rng.randint(1, 4)}::{rng.choice(['1', '4.5'])}::{rng.randint(4, 9)}" if rng.random() < 0.85 else "junk"
            lines.append((f"{FIRST + datetime.timedelta(days=day)} 0{rng.randint(0, 9)}:00:00", line))
    table = spark.createDataFrame(lines, "at string, line string").select(F.to_timestamp("at").alias("received_at"), "line")
    return spark.createDataFrame(log, RATED), table.withColumn("day", F.to_date("received_at"))


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_last_day_equals_the_merge_of_the_whole_delivery(spark, data_root):
    for folder in ("sf0.001", "odd"):
        report = ingest_queries.apply_daily_deliveries(spark, f"{data_root}/{folder}").toPandas().sort_values("delivery_date")
        merged = ingest_queries.upsert_rating_deliveries(spark, f"{data_root}/{folder}")
        stored = ingest_queries.read_committed(spark, ingest_queries.job_root(spark, "apply_daily_deliveries", f"{data_root}/{folder}"), "ratings")
        assert diff(stored.toPandas(), merged.toPandas()) is None
        assert report["table_rows"].iloc[-1] == merged.count()
        assert report["lines"].sum() == spark.read.parquet(f"{data_root}/{folder}/rating_lines.parquet").count()


def test_text_files_load_with_title_and_genres(spark, tmp_path):
    ratings = "1::10::4.5::100\r\n1::10::4.5::100\n 2::11::-3::-5 \n3::12::nan::7\n4::13::5\n5::99::1::1\n"
    movies = "10::Star:: Wars (1977)::Action|Sci-Fi\n11::Plain (2000)::Drama\r\n11::Other (2000)::Drama\n12::Unused::\nx::No id::Drama\n"
    for name, text in (("ratings", ratings), ("movies", movies)):
        (tmp_path / name).write_bytes(text.encode())
    got = rows(load_text_files(spark, f"{tmp_path}/ratings", f"{tmp_path}/movies"))
    first = (1, 10, 4.5, 100, "Star", " Wars (1977)::Action|Sci-Fi")
    assert got == [first, first, (2, 11, -3.0, -5, "Other (2000)", "Drama"), (5, 99, 1.0, 1, None, None)]
