"""Histograms, top lists and catalogue checks on small tables whose results are worked out by hand.

A held-out rating returns to train when its user or its movie has no other one. In most tables here that
holds for every rating, so train is the whole table.
"""

from __future__ import annotations

import pandas as pd
import pytest

from ratinglab.plans import model_queries as models
from ratinglab.plans import report_queries as reports
from ratinglab.plans.data import RatingData


@pytest.fixture
def folder(tmp_path):
    """Writes a data folder from (user_id, movie_id, rating) and (movie_id, title, genres)."""

    def write(ratings, movies=()):
        table = pd.DataFrame([(*r, 1_000_000_000) for r in ratings], columns=["user_id", "movie_id", "rating", "rated_at"])
        table.astype({"rating": "float64"}).to_parquet(tmp_path / "ratings.parquet")
        known = list(movies) or [(m, f"Movie {m} (1999)", "Drama") for m in sorted({r[1] for r in ratings})]
        pd.DataFrame(known, columns=["movie_id", "title", "genres"]).to_parquet(tmp_path / "movies.parquet")
        return str(tmp_path)

    return write


def rows(df):
    return [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()]


def once_per_user(counts, rating=3.0):
    """``counts`` gives the number of ratings by movie; every user rates one movie."""
    movies = [m for m, n in counts.items() for _ in range(n)]
    return [(user, movie, rating) for user, movie in enumerate(movies, 1)]


#: Centre of the value halfway between the ends 0 and 2 of 30 bins: it lies on an edge and belongs to the lower bin.
HALFWAY = round(14 * 2 / 29, 9)


def test_movie_popularity_and_movie_ids(spark, folder):
    data = folder(once_per_user({250: 1, 750: 10, 751: 100}))
    assert rows(reports.movie_popularity_histogram(spark, data)) == [(0, 0.0, 1), (14, HALFWAY, 1), (29, 2.0, 1)]
    # 250 and 750 lie on edges: the smallest id goes up, the other stays in the bin that ends there
    assert rows(reports.movie_id_histogram(spark, data)) == [(500, 11), (1000, 100)]


def test_user_activity(spark, folder):
    users = [u for u, n in {1: 1, 2: 10, 3: 100}.items() for _ in range(n)]
    data = folder([(user, movie, 3.0) for movie, user in enumerate(users, 1)])
    assert rows(reports.user_activity_histogram(spark, data)) == [(0, 0.0, 1), (14, HALFWAY, 1), (29, 2.0, 1)]


def test_mean_per_title_needs_more_than_200_ratings(spark, folder):
    ratings = once_per_user({1: 201}, 3.5) + [(u + 1000, m, r) for u, m, r in once_per_user({2: 201}, 4.5)]
    ratings += [(u + 2000, m, r) for u, m, r in once_per_user({3: 200}, 2.0)]
    assert rows(reports.avg_rating_histogram(spark, folder(ratings))) == [(3.6, 1), (4.4, 1)]


def test_user_means_count_genre_rows(spark, folder):
    movies = [(1, "A (1999)", "Comedy|Drama"), (2, "B (1999)", "Drama"), (3, "C (1999)", None), (4, "D (1999)", "Drama")]
    data = folder([(1, 1, 5.0), (1, 2, 2.0), (2, 3, 1.0), (3, 4, 2.5)], movies)
    assert rows(reports.user_mean_histogram(spark, data)) == [(0, 1.0, 1), (14, round(1 + 14 * 3 / 29, 9), 1), (29, 4.0, 1)]
    assert rows(reports.active_user_mean_histogram(spark, data, min_count=2)) == [(0, 3.5, 1)]
    assert rows(reports.active_user_mean_histogram(spark, data)) == []


def test_movie_effects_ranked(spark, folder):
    data = folder([(1, 10, 1.0), (2, 20, 5.0), (3, 30, 3.0), (4, 25, 5.0), (5, 5, 1.0)])
    assert rows(models.movie_effect_histogram(spark, data)) == [(0, -2.0, 2), (14, round(-2 + 14 * 4 / 29, 9), 1), (29, 2.0, 2)]
    best = [(1, 20, "Movie 20", 2.0), (2, 25, "Movie 25", 2.0), (3, 30, "Movie 30", 0.0), (4, 5, "Movie 5", -2.0), (5, 10, "Movie 10", -2.0)]
    assert rows(models.best_movies(spark, data)) == best
    worst = [best[3], best[4], best[2], best[0], best[1]]
    assert rows(models.worst_movies(spark, data)) == [(i, *r[1:]) for i, r in enumerate(worst, 1)]
    assert rows(models.best_movies_support(spark, data)) == []


def test_catalogue_issues(spark, folder):
    movies = [(1, "A (1999)", "Comedy|Drama"), (2, "B", None), (3, " C (1999)", ""), (4, "D (1999)\t", "Drama|Comedy"), (5, "E", "a|B")]
    found = dict(rows(reports.catalogue_issues(spark, folder([(1, 1, 3.0)], movies))))
    assert found == {"title_without_year": 2, "title_untrimmed": 2, "genres_null": 1, "genres_empty": 1, "genres_unsorted": 2}


def test_validation_lists_against_plain_python(spark, folder):
    ratings = [(u, m, ((u * 7 + m * m) % 10 + 1) / 2) for u in range(1, 31) for m in range(1, 16)]
    movies = [(m, f"Movie {m} (1999)", "|".join("abc"[: m % 3 + 1])) for m in range(1, 16)]
    data = folder(ratings, movies)
    split = RatingData(spark, data).split.collect()
    weight = {m: len(g.split("|")) for m, _, g in movies}
    train, held = ([r for r in split if r["split"] == s] for s in ("train", "validation"))
    assert held
    mu = sum(weight[r.movie_id] * r.rating for r in train) / sum(weight[r.movie_id] for r in train)
    effect = {m: sum(own) / len(own) - mu for m in weight if (own := [r.rating for r in train if r.movie_id == m])}

    missed = [(r.rating - mu - effect[r.movie_id], r.user_id, r.movie_id) for r in held for _ in range(weight[r.movie_id])]
    missed.sort(key=lambda x: (-round(abs(x[0]), 9), *x[1:]))
    assert rows(models.largest_residuals(spark, data)) == [(f"Movie {m}", round(d, 9)) for d, _, m in missed[:10]]

    support = {m: sum(weight[m] for r in held if r.movie_id == m) for m in {r.movie_id for r in held}}
    for job, sign in ((models.best_movies_support, -1), (models.worst_movies_support, 1)):
        order = sorted(support, key=lambda m: (sign * round(effect[m], 9), m))[:10]
        got = [(r["rank"], r["movie_id"], r["n"]) for r in job(spark, data).collect()]
        assert got == [(i, m, support[m]) for i, m in enumerate(order, 1)]
