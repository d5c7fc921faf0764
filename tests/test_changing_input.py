"""Jobs follow their input, keep folders apart and never take a failed read for an empty table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ratinglab.operators.split import cold_start_split, stratified_split
from ratinglab.plans import ingest_queries, model_queries, prep_queries, report_queries
from ratinglab.sources.store import job_root, new_run_id, read_committed
from ratinglab.sources.text import distinct_delivered_ratings, parse_rating_delivery, read_movie_text, read_rating_text
from ratinglab.sources.upsert import merge_ratings
from ratinglab.streaming import lines as streams
from tests.test_streaming import _all_lines, _write_day

MOVIES = [(1, "First (1990)", "Comedy"), (2, "Second (1991)", "Drama"), (3, "Third (1992)", None)]


def write_folder(spark, folder: str, ratings: list, lines: list | None = None) -> str:
    spark.createDataFrame(ratings, "user_id bigint, movie_id bigint, rating double, rated_at bigint").write.mode("append").parquet(f"{folder}/ratings.parquet")
    spark.createDataFrame(MOVIES, "movie_id bigint, title string, genres string").write.mode("ignore").parquet(f"{folder}/movies.parquet")
    rows = spark.createDataFrame(lines or [("2009-01-01", "")], "at string, line string").select(F.to_timestamp("at").alias("received_at"), "line")
    rows.write.mode("overwrite").parquet(f"{folder}/rating_lines.parquet")
    return folder


def test_appended_rating_shows_and_folders_stay_apart(spark, tmp_path):
    one = write_folder(spark, f"{tmp_path}/one", [(1, 1, 4.0, 10), (1, 2, 7.0, 10)])
    other = write_folder(spark, f"{tmp_path}/other", [(9, 2, 1.0, 10)])
    assert [tuple(r) for r in prep_queries.clean_ratings(spark, one).collect()] == [(1, 1, 4.0, 10)]
    assert [r["user_id"] for r in prep_queries.clean_ratings(spark, other).collect()] == [9]
    set_aside = read_committed(spark, job_root(spark, "clean_ratings", one), "quarantine").collect()
    assert [(r["rating"], r["reason"]) for r in set_aside] == [(7.0, "bad_rating")]
    write_folder(spark, one, [(2, 3, 5.0, 11)])
    assert {r["user_id"] for r in prep_queries.clean_ratings(spark, one).collect()} == {1, 2}


def test_second_delivery_builds_on_the_first(spark, tmp_path):
    folder = write_folder(spark, str(tmp_path), [(1, 1, 4.0, 10)], [("2009-01-01", "1::1::2::20"), ("2009-01-01", "2::1::3::20")])
    want = {(1, 1, 2.0, 20, "delivery"), (2, 1, 3.0, 20, "delivery")}
    for _ in range(2):
        assert {tuple(r) for r in ingest_queries.upsert_rating_deliveries(spark, folder).collect()} == want
    write_folder(spark, folder, [(5, 1, 1.0, 5)], [("2009-01-02", "2::1::5::30")])
    want = {(1, 1, 2.0, 20, "delivery"), (2, 1, 5.0, 30, "delivery"), (5, 1, 1.0, 5, "ratings")}
    assert {tuple(r) for r in ingest_queries.upsert_rating_deliveries(spark, folder).collect()} == want


def test_failed_write_stops_the_stream_and_a_restart_loses_nothing(spark, tmp_path, monkeypatch):
    source, root = f"{tmp_path}/source", f"{tmp_path}/out"
    base = spark.createDataFrame([(1, 10, 1.0, 5), (7, 10, 2.0, 5)], "user_id bigint, movie_id bigint, rating double, rated_at bigint")
    _write_day(spark, source, 0)
    streams.run_upsert(spark, source, root)
    _write_day(spark, source, 1)
    _write_day(spark, source, 2)
    write = DataFrameWriter.parquet

    def failing(self, path, *args, **options):
        if "changes" in path:
            write(self, path, *args, **options)
            raise OSError("the storage did not answer")
        return write(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", failing)
    with pytest.raises(Exception, match="did not answer"):
        streams.run_upsert(spark, source, root)
    monkeypatch.setattr(DataFrameWriter, "parquet", write)
    streams.run_upsert(spark, source, root)
    want = merge_ratings(base, distinct_delivered_ratings(parse_rating_delivery(_all_lines(spark))))
    assert {tuple(r) for r in streams.upserted_ratings(spark, base, root).select(want.columns).collect()} == {tuple(r) for r in want.collect()}


def test_merge_goes_on_after_a_stop_in_its_first_commit(spark, tmp_path):
    folder = write_folder(spark, str(tmp_path), [(1, 1, 4.0, 10)], [("2009-01-01", "1::1::2::20")])
    os.makedirs(f"{job_root(spark, 'upsert_rating_deliveries', folder)}/_commits/{new_run_id()}/_temporary/0")
    assert [tuple(r) for r in ingest_queries.upsert_rating_deliveries(spark, folder).collect()] == [(1, 1, 2.0, 20, "delivery")]


def test_numbers_are_finite_and_end_where_the_field_ends(spark):
    lines = spark.createDataFrame([("1::2::" + "9" * 400 + "::5",), ("1::2\r::3::5",), ("1::2\n::3::5",), ("1::2::3::5",)], "line string")
    assert [tuple(r) for r in read_rating_text(lines).collect()] == [(1, 2, 3.0, 5)]
    lines = spark.createDataFrame([("70\r::a::b",), ("70::a::b",)], "line string")
    assert [r["movie_id"] for r in read_movie_text(lines).collect()] == [None, 70]


def test_log_without_usable_rating_splits_into_nothing(spark):
    empty = spark.createDataFrame([], "user_id bigint, movie_id bigint, rating double, rated_at bigint")
    assert cold_start_split(stratified_split(empty)).count() == 0


def test_extreme_movies_and_catalogue_issues_by_hand(spark, tmp_path):
    """Few ratings, all in train: movie effects are the distances of their means from the overall mean."""
    ratings = [(u, m, r, 10) for u in (1, 2) for m, r in ((1, 5.0), (2, 3.0), (3, 1.0))]
    folder = write_folder(spark, str(tmp_path), ratings)
    train = prep_queries.cold_start_split(spark, folder).where("split = 'train'").collect()
    means = {m: sum(r["rating"] for r in train if r["movie_id"] == m) / sum(r["movie_id"] == m for r in train) for m in (1, 2, 3)}
    assert means == {1: 5.0, 2: 3.0, 3: 1.0}
    assert [r["title"] for r in model_queries.best_movies(spark, folder).collect()] == ["First", "Second", "Third"]
    assert [r["title"] for r in model_queries.worst_movies(spark, folder).collect()] == ["Third", "Second", "First"]
    assert sum(r[-1] for r in report_queries.movie_id_histogram(spark, folder).collect()) == len(train)
