"""The densely rated core against plain removal, one key at a time."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ratinglab.operators.core import dense_core

RATED = "user_id long, movie_id long, rating double"


def plain_core(pairs: set, k: int) -> set:
    while pairs:
        users, movies = Counter(u for u, _ in pairs), Counter(m for _, m in pairs)
        few = next((("u", u) for u in users if users[u] < k), None) or next((("m", m) for m in movies if movies[m] < k), None)
        if few is None:
            break
        pairs = {(u, m) for u, m in pairs if few not in (("u", u), ("m", m))}
    return pairs


@pytest.mark.parametrize("k", [0, 1, 3, 4, 50])
def test_core_equals_plain_removal(spark, k):
    rng = random.Random(k)
    # movie 0 is rated by everyone; most others are rated rarely
    pairs = {(u, m) for u in range(60) for m in range(40) if rng.random() < (1.0 if m == 0 else 2.5 / (1 + m / 4) / 4)}
    rows = spark.createDataFrame([(u, m, u + m / 100) for u, m in pairs], RATED)
    core = dense_core(rows, k)
    found = [(r["user_id"], r["movie_id"]) for r in core.collect()]
    assert len(found) == len(set(found)) and set(found) == plain_core(pairs, k)
    assert all(r["rating"] == r["user_id"] + r["movie_id"] / 100 for r in core.collect())
    assert dense_core(core, k).count() == len(found)


def test_a_chain_falls_apart_from_its_ends(spark):
    """Each user shares one movie with the next; only a closed ring keeps two ratings per key."""
    chain = [(u, m, 3.0) for u in range(6) for m in (u, u + 1)]
    ring = [(100 + u, 100 + m, 3.0) for u in range(4) for m in (u, (u + 1) % 4)]
    found = dense_core(spark.createDataFrame([*chain, *ring, (None, 100, 3.0)], RATED), 2)
    assert sorted(map(tuple, found.select("user_id", "movie_id", "rating").collect())) == sorted(ring)


def test_no_ratings_have_no_core(spark):
    assert dense_core(spark.createDataFrame([], RATED)).count() == 0
