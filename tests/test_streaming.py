"""Stream jobs give the batch result, also when stopped and restarted."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from ratinglab.sources.text import distinct_delivered_ratings, parse_rating_delivery
from ratinglab.sources.upsert import merge_ratings
from ratinglab.streaming import lines as streams

# made-up deliveries: repeats, a re-rating, a late rating and junk lines
DAYS = [
    [("2009-01-01 01:00:00", "1::10::4::1230771600"), ("2009-01-01 02:00:00", "junk"),
     ("2009-01-01 03:00:00", "2::10::5::1230771600")],
    [("2009-01-02 01:00:00", "1::10::4::1230771600"), ("2009-01-02 02:00:00", "1::10::2::1230858000"),
     ("2009-01-02 03:00:00", "3::11::3.5::1200000000")],
    [("2009-01-03 01:00:00", "4::12::1::1230940800"), ("2009-01-03 05:00:00", "4::12::1::1230940800\r")],
]


def _write_day(spark, folder, i):
    df = spark.createDataFrame(DAYS[i], "received_at string, line string").withColumn(
        "received_at", F.to_timestamp("received_at")
    )
    df.coalesce(1).write.parquet(f"{folder}/day={i}")


def _all_lines(spark):
    rows = [r for day in DAYS for r in day]
    return spark.createDataFrame(rows, "received_at string, line string").withColumn(
        "received_at", F.to_timestamp("received_at")
    )


def test_ingest_restart_gives_batch_rows(spark):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, root = f"{scratch}/source", f"{scratch}/out"
    _write_day(spark, source, 0)
    streams.run_ingest(spark, source, root)
    _write_day(spark, source, 1)
    _write_day(spark, source, 2)
    streams.run_ingest(spark, source, root)
    got = streams.ingested_ratings(spark, root)
    want = distinct_delivered_ratings(parse_rating_delivery(_all_lines(spark)))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    late = streams.late_ratings(spark, root).collect()
    assert [(r["user_id"], r["movie_id"]) for r in late] == [(3, 11)]
    assert streams.read_quarantine(spark, root).count() == 1


def test_upsert_stream_equals_one_merge(spark):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, root = f"{scratch}/source", f"{scratch}/out"
    base = spark.createDataFrame(
        [(1, 10, 3.0, 1230000000), (5, 15, None, 1), (2, 10, 5.0, 1230771600)],
        "user_id long, movie_id long, rating double, rated_at long",
    )
    for i in range(3):
        _write_day(spark, source, i)
        streams.run_upsert(spark, source, root)
    got = streams.upserted_ratings(spark, base, root)
    want = merge_ratings(base, distinct_delivered_ratings(parse_rating_delivery(_all_lines(spark))))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_running_stats_and_hourly_counts(spark):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, root = f"{scratch}/source", f"{scratch}/out"
    for i in range(3):
        _write_day(spark, source, i)
    streams.run_upsert(spark, source, root)
    stats = {r["movie_id"]: (r["n"], r["mean_rating"]) for r in streams.movie_running_stats(spark, root).collect()}
    assert stats == {10: (2, 3.5), 11: (1, 3.5), 12: (1, 1.0)}
    streams.run_hourly_counts(spark, source, f"{scratch}/hourly")
    hourly = streams.current_hourly_counts(spark, f"{scratch}/hourly")
    assert hourly.agg(F.sum("lines")).first()[0] == sum(len(d) for d in DAYS)
    assert hourly.agg(F.sum("invalid_lines")).first()[0] == 1


def test_first_arrival_counts_whatever_the_order(spark):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, root = f"{scratch}/source", f"{scratch}/out"
    for i in (2, 1, 0):
        _write_day(spark, source, i)
        streams.run_ingest(spark, source, root)
    want = distinct_delivered_ratings(parse_rating_delivery(_all_lines(spark)))
    assert {tuple(r) for r in streams.ingested_ratings(spark, root).collect()} == {tuple(r) for r in want.collect()}


@pytest.mark.parametrize("table", ["ratings", "quarantine"])
def test_ingest_stopped_in_its_first_write_goes_on(spark, table):
    """A stop can leave a folder that holds nothing but temporary files."""
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, root = f"{scratch}/source", f"{scratch}/out"
    os.makedirs(f"{root}/{table}/_temporary/0")
    assert streams.ingested_ratings(spark, root).count() == 0
    for i in range(3):
        _write_day(spark, source, i)
    streams.run_ingest(spark, source, root)
    assert streams.ingested_ratings(spark, root).count() == distinct_delivered_ratings(parse_rating_delivery(_all_lines(spark))).count()
    assert streams.read_quarantine(spark, root).count() == 1


def test_model_monitor_scores_each_rating_once(spark):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, root = f"{scratch}/source", f"{scratch}/out"
    movie = spark.createDataFrame([(10, 0.5), (11, -1.0)], "movie_id long, b_i double")
    user = spark.createDataFrame([(1, 0.25), (3, 0.0)], "user_id long, b_u double")
    for i in range(3):
        _write_day(spark, source, i)
        streams.run_model_monitor(spark, source, root, 3.0, movie, user)
    rows = {str(r["received_date"]): tuple(r)[1:] for r in streams.daily_model_errors(spark, root).collect()}
    # errors by day: 4 - 3.75 and 5 - 3.5; 2 - 3.75 and 3.5 - 2; 1 - 3
    assert rows["2009-01-01"] == pytest.approx((2, 1, math.sqrt((0.25**2 + 1.5**2) / 2), 0.875))
    assert rows["2009-01-02"] == pytest.approx((2, 0, math.sqrt((1.75**2 + 1.5**2) / 2), -0.125))
    assert rows["2009-01-03"] == pytest.approx((1, 1, 2.0, -2.0)) and len(rows) == 3


def test_rating_dated_in_the_future_does_not_stop_the_daily_counts(spark):
    """The first file holds a made-up rating dated 2099; those of the following days still count."""
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, root = f"{scratch}/source", f"{scratch}/out"
    first = spark.createDataFrame([("2009-01-01 01:00:00", "9::10::4::4080000000")], "at string, line string")
    first.select(F.to_timestamp("at").alias("received_at"), "line").coalesce(1).write.parquet(f"{source}/day=first")
    streams.run_daily_counts(spark, source, root)
    for i in range(3):
        _write_day(spark, source, i)
        streams.run_daily_counts(spark, source, root)
    counts = {str(r["day"]): r["ratings"] for r in streams.current_daily_counts(spark, root).collect()}
    assert counts == {"2009-01-01": 4, "2009-01-02": 1, "2009-01-03": 2}


def test_many_small_files_are_one_micro_batch_without_state(spark):
    """The number of files, and not only that of lines, must not decide how long a job takes."""
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = f"{scratch}/source"
    for i in range(3):
        _write_day(spark, source, i)
    effects = spark.createDataFrame([(1, 0.5)], "movie_id long, b_i double"), spark.createDataFrame([(1, 0.5)], "user_id long, b_u double")
    streams.run_ingest(spark, source, f"{scratch}/ingest")
    streams.run_upsert(spark, source, f"{scratch}/upsert")
    streams.run_model_monitor(spark, source, f"{scratch}/monitor", 3.0, *effects)
    streams.run_hourly_counts(spark, source, f"{scratch}/hourly")
    streams.run_daily_counts(spark, source, f"{scratch}/daily")
    for table in ("ingest/ratings", "upsert/changes", "monitor/scored", "hourly/updates"):
        assert os.listdir(f"{scratch}/{table}") == ["batch_id=0"]
    for checkpoint in ("ingest/_checkpoint/ratings", "upsert/_checkpoint/changes", "monitor/_checkpoint/scored"):
        assert not os.path.exists(f"{scratch}/{checkpoint}/state")
    assert [f for f in os.listdir(f"{scratch}/daily/_checkpoint/sources/0") if f[0] != "."] == ["0"]
