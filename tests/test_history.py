"""Features before each rating against a loop over all earlier ratings."""

from __future__ import annotations

import random

from ratinglab.operators.history import features_before


def test_features_equal_a_plain_loop(spark):
    rng = random.Random(10)
    rows = [(rng.randint(1, 6), rng.randint(1, 5), rng.choice([0.5, 2.0, 4.5, None, 7.0]), rng.choice([None, *range(0, 400_000, 40_000)])) for _ in range(300)]
    given: dict = {}
    for user, movie, rating, at in rows:
        if at is not None and rating in (0.5, 2.0, 4.5):
            given[user, movie, at] = max(rating, given.get((user, movie, at), 0.0))
    want = {}
    for (user, movie, at), rating in given.items():
        newest = {k[:2]: v for k, v in sorted(given.items(), key=lambda x: x[0][2]) if k[2] < at}
        parts = []
        for own in ([v for (_, m), v in newest.items() if m == movie], [v for (u, _), v in newest.items() if u == user]):
            parts += [len(own), sum(own) / len(own) if own else None]
        want[user, movie, at] = (rating, *parts)
    table = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at long")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in features_before(table).collect()}
    assert got == want
