"""Versions of the catalogue and the nightly refresh against hand-made deliveries and a plain version."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ratinglab.plans import ingest_queries, refresh
from ratinglab.sources.store import job_root, read_committed
from ratinglab.sources.text import parse_movie_delivery
from ratinglab.sources.versions import catalogue_at, catalogue_versions


def delivery(spark, rows):
    return spark.createDataFrame(rows, "at string, line string").select(F.to_timestamp("at").alias("received_at"), "line")


def test_versions_follow_changes_only(spark):
    movies = spark.createDataFrame([(1, "One", "War"), (2, "Two", None), (3, "Three", "War")], "movie_id long, title string, genres string")
    lines = [
        ("2020-01-01 10:00:00", "1::One::War"),  # as listed
        ("2020-01-01 11:00:00", "1::Uno::War"),
        ("2020-01-01 11:00:00", "1::Uno::Drama"),  # the smaller line of one moment
        ("2020-01-01 12:00:00", "1::Uno::War"),
        ("2020-01-02 09:00:00", "1::Uno::War"),  # the same on the next day
        ("2020-01-03 09:00:00", "1::One::War"),  # the first title is back
        ("2020-01-03 09:00:00", "1::One::War"),
        ("2020-01-02 00:00:00", "2::Two::"),  # empty genres are not missing ones
        ("2020-01-02 00:00:00", "4::Four::A::B"),
        ("2020-01-02 00:00:00", "x::bad::War"),
    ]
    versions = catalogue_versions(movies, parse_movie_delivery(delivery(spark, lines)))
    first, back, second = datetime(2020, 1, 1, 11), datetime(2020, 1, 3, 9), datetime(2020, 1, 2)
    assert [tuple(r) for r in versions.orderBy("movie_id", "version").collect()] == [
        (1, 1, "One", "War", None, first),
        (1, 2, "Uno", "War", first, back),
        (1, 3, "One", "War", back, None),
        (2, 1, "Two", None, None, second),
        (2, 2, "Two", "", second, None),
        (3, 1, "Three", "War", None, None),
        (4, 1, "Four", "A::B", second, None),
    ]
    then = {r["movie_id"]: r["title"] for r in catalogue_at(versions, "2020-01-01 11:00:00").collect()}
    assert then == {1: "Uno", 2: "Two", 3: "Three"}


def test_entries_in_force_are_the_merged_catalogue(spark, sf001):
    versions = ingest_queries.catalogue_history(spark, sf001)
    merged = ingest_queries.upsert_movie_deliveries(spark, sf001).select("movie_id", "title", "genres")
    current = versions.where("valid_to is null").select("movie_id", "title", "genres")
    assert current.exceptAll(merged).isEmpty() and merged.exceptAll(current).isEmpty()


def plain_lists(ratings: dict, genres: dict, lam: float, k: int) -> dict:
    """Lists by the model's formulas, each rating counted once per genre of its movie."""
    weight = {m: len((genres.get(m) or "none").split("|")) for _, m in ratings}
    mu = sum(weight[m] * r for (_, m), r in ratings.items()) / sum(weight[m] for _, m in ratings)

    def shrunk(key, rest):
        sums = defaultdict(lambda: [0.0, lam])
        for pair, r in ratings.items():
            sums[pair[key]][0] += weight[pair[1]] * rest(pair, r)
            sums[pair[key]][1] += weight[pair[1]]
        return {k: s / n for k, (s, n) in sums.items()}

    movie = shrunk(1, lambda pair, r: r - mu)
    user = shrunk(0, lambda pair, r: r - mu - movie[pair[1]])
    out = {}
    for u in user:
        unseen = sorted((-round(b, 9), m) for m, b in movie.items() if m in genres and (u, m) not in ratings)
        out |= {(u, rank): (m, mu + movie[m] + user[u]) for rank, (_, m) in enumerate(unseen[:k], 1)}
    return out


def test_refresh_equals_a_plain_run(spark, tmp_path):
    """Made-up ratings and deliveries: a re-rating, a new user, a movie that is in no catalogue, and bad lines."""
    rng = random.Random(5)
    ratings = {(u, m): rng.choice([1.0, 2.5, 3.0, 4.5]) for u in range(20) for m in range(25) if rng.random() < 0.4} | {(0, 0): 3.0}
    genres = {m: "|".join(rng.sample(["Drama", "Comedy", "War"], rng.randint(1, 3))) for m in range(25)}
    rows = [(u, m, r, 1_000) for (u, m), r in ratings.items()] + [(77, 1, 9.0, 1_000)]
    spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at long").write.parquet(f"{tmp_path}/ratings.parquet")
    spark.createDataFrame([(m, f"Movie {m}", g) for m, g in genres.items()], "movie_id long, title string, genres string").write.parquet(f"{tmp_path}/movies.parquet")
    day = "2020-01-01 00:00:00"
    delivery(spark, [(day, line) for line in ("0::0::5::2000", "50::3::4::2000", "50::99::5::2000", "junk")]).write.parquet(f"{tmp_path}/rating_lines.parquet")
    delivery(spark, [(day, "2::New 2::War|Drama"), (day, "::")]).write.parquet(f"{tmp_path}/movie_lines.parquet")

    def lists():
        return {(r["user_id"], r["rank"]): tuple(r)[2:] for r in refresh.refresh_recommendations(spark, str(tmp_path), 2.0).collect()}

    got = lists()
    want = plain_lists(ratings | {(0, 0): 5.0, (50, 3): 4.0, (50, 99): 5.0}, genres | {2: "War|Drama"}, 2.0, 10)
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    assert all(v[2] == pytest.approx(want[k][1]) and v[1] == ("New 2" if v[0] == 2 else f"Movie {v[0]}") for k, v in got.items())
    again = lists()
    assert {k: v[:2] for k, v in again.items()} == {k: v[:2] for k, v in got.items()}
    root = job_root(spark, "refresh_recommendations", str(tmp_path))
    assert [r["line"] for name in ("rating_quarantine", "movie_quarantine") for r in read_committed(spark, root, name).collect()] == ["junk", "::"]
    assert read_committed(spark, root, "effects").where("kind = 'mean'").count() == 1
