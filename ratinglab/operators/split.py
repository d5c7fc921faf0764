"""Seeded stratified holdout and cold-start repair.

The holdout is exact and independent of partitioning: in each rating stratum
the ``ceil(p·n)`` rows with the smallest md5 digest of ``'<seed>:user:movie'``
are held out. Ranking a whole stratum would need one sorted task per stratum,
so instead the k-th smallest digest of each stratum is found by counting
digest prefixes: a first pass counts 3-hex-digit prefixes, the next passes
count 3 more digits inside the one boundary prefix of each stratum (at most
4096 counts per stratum each time), and only the rows of the final boundary
prefix, about n / 16^9, are ranked. A row is then held out when its digest
is at most its stratum's threshold, a map-only projection.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratinglab.functions import hex_digest
from ratinglab.session import materialize

KEY = ["user_id", "movie_id"]
QUANTILE_PROBS = [0.25, 0.5, 0.75]
PREFIX_STEP = 3
PREFIX_LEVELS = 3


def rating_quartiles(usable: DataFrame, rating_col: str = "rating") -> list[float]:
    """Exact 25th, 50th and 75th percentiles, interpolated at ``1 + (n - 1)·p``.

    Spark's exact percentile keeps one counter per distinct value, and ratings
    have few distinct values, so the aggregate stays small at any scale.
    """
    row = usable.agg(F.percentile(F.col(rating_col), QUANTILE_PROBS).alias("q")).first()
    if row is None or row["q"] is None:
        return []
    return [float(v) for v in row["q"]]


def stratum_column(rating: str, quartiles: list[float]) -> F.Column:
    """How many distinct quartile values the rating strictly exceeds (0 to 3)."""
    distinct = sorted(set(quartiles))
    out = F.lit(0)
    for q in distinct:
        out = out + F.when(F.col(rating) > F.lit(q), F.lit(1)).otherwise(F.lit(0))
    return out.cast("int")


def holdout_size(n: F.Column, fraction: float) -> F.Column:
    """``ceil(fraction·n)`` in exact decimal arithmetic (0.1·30 is 3, not 3.0000000000000004)."""
    frac = F.lit(repr(float(fraction))).cast("decimal(20,18)")
    return F.ceil(n.cast("decimal(38,0)") * frac).cast("long")


def _counts_by_prefix(keyed: DataFrame, length: int, within: dict[int, str]) -> dict[int, list[tuple[str, int]]]:
    """Rows per (stratum, digest prefix of ``length``) inside each stratum's current prefix.

    At most ``16 ** PREFIX_STEP`` prefixes per stratum, so the counts come to the driver.
    """
    cond = None
    for stratum, prefix in within.items():
        c = (F.col("stratum") == F.lit(stratum)) & F.col("digest").startswith(prefix)
        cond = c if cond is None else cond | c
    rows = (
        (keyed if cond is None else keyed.where(cond))
        .groupBy("stratum", F.substring("digest", 1, length).alias("prefix"))
        .agg(F.count(F.lit(1)).alias("count"))
        .collect()
    )
    out: dict[int, list[tuple[str, int]]] = {}
    for r in rows:
        out.setdefault(r["stratum"], []).append((r["prefix"], r["count"]))
    return out


def holdout_thresholds(keyed: DataFrame, fraction: float) -> dict[int, tuple[int, int, str]]:
    """{stratum: (n, k, threshold)}: the k-th smallest digest of each stratum, k = ceil(fraction·n).

    ``keyed`` has columns ``stratum`` and ``digest`` (unique within the data).
    Each level counts rows per digest prefix, PREFIX_STEP hex digits longer
    than the last, inside the prefix that holds the k-th digest; only the
    rows of the last boundary prefix (about n / 16^9) are ranked.
    """
    counts = _counts_by_prefix(keyed, PREFIX_STEP, {})
    sizes = {s: sum(c for _, c in pairs) for s, pairs in counts.items()}
    need = {s: int(math.ceil(Decimal(n) * Decimal(repr(float(fraction))))) for s, n in sizes.items()}
    need = {s: k for s, k in need.items() if k > 0}
    within = {s: "" for s in need}
    rank_left = dict(need)
    length = PREFIX_STEP
    for level in range(PREFIX_LEVELS):
        if level > 0:
            length += PREFIX_STEP
            counts = _counts_by_prefix(keyed, length, within)
        for stratum in list(within):
            seen = 0
            for prefix, count in sorted(counts.get(stratum, [])):
                if seen + count >= rank_left[stratum]:
                    within[stratum] = prefix
                    rank_left[stratum] -= seen
                    break
                seen += count
    cond = None
    for stratum, prefix in within.items():
        c = (F.col("stratum") == F.lit(stratum)) & F.col("digest").startswith(prefix)
        cond = c if cond is None else cond | c
    ranked = keyed.where(cond).withColumn(
        "pos", F.row_number().over(Window.partitionBy("stratum").orderBy("digest"))
    )
    pick = None
    for stratum, k in rank_left.items():
        c = (F.col("stratum") == F.lit(stratum)) & (F.col("pos") == F.lit(k))
        pick = c if pick is None else pick | c
    found = {r["stratum"]: r["digest"] for r in ranked.where(pick).select("stratum", "digest").collect()}
    return {s: (sizes[s], need[s], found[s]) for s in need}


def stratified_split(
    usable: DataFrame, fraction: float = 0.1, seed: int = 1, rating_col: str = "rating"
) -> DataFrame:
    """Flag a seeded, exactly stratified holdout of ``fraction`` of the rows.

    Adds ``stratum`` (int) and ``held_out`` (boolean) to ``usable``, whose
    (user_id, movie_id) must be unique. The result does not depend on
    partitioning or row order. ``usable`` is scanned several times, so it should
    be a stored table; the digests are computed anew in each scan, which is cheaper
    than storing 32 random characters with every rating.
    """
    quartiles = rating_quartiles(usable, rating_col)
    keyed = usable.withColumns(
        {
            "stratum": stratum_column(rating_col, quartiles),
            "digest": hex_digest("user_id", "movie_id", seed=seed),
        }
    )
    thresholds = {} if keyed.isEmpty() else holdout_thresholds(keyed.select("stratum", "digest"), fraction)
    limit = F.lit(None).cast("string")
    for stratum, (_, _, digest) in sorted(thresholds.items()):
        limit = F.when(F.col("stratum") == F.lit(stratum), F.lit(digest)).otherwise(limit)
    return keyed.withColumn("held_out", F.coalesce(F.col("digest") <= limit, F.lit(False))).drop("digest")


def cold_start_split(flagged: DataFrame) -> DataFrame:
    """Final splits: held-out rows whose user or movie never appears with
    ``held_out`` false move back to train, so validation keys are always known.

    Adds ``split`` ('train' or 'validation') and ``cold_reason`` (NULL, 'user',
    'movie' or 'both') for the rows moved back. Only the held-out tenth of
    the rows is joined, with the few users and movies that are unseen; these
    are stored first, so that Spark knows how few they are.
    """

    def unseen(key: str, name: str) -> DataFrame:
        keys = flagged.groupBy(key).agg(F.min("held_out").alias(name)).where(name)
        return materialize(keys, name)

    kept = flagged.where(~F.col("held_out")).withColumns(
        {"split": F.lit("train"), "cold_reason": F.lit(None).cast("string")}
    )
    held = flagged.where(F.col("held_out")).join(unseen("user_id", "new_user"), "user_id", "left").join(unseen("movie_id", "new_movie"), "movie_id", "left")
    reason = (
        F.when(F.col("new_user") & F.col("new_movie"), F.lit("both"))
        .when(F.col("new_user"), F.lit("user"))
        .when(F.col("new_movie"), F.lit("movie"))
    )
    held = held.withColumn("cold_reason", reason).withColumn(
        "split", F.when(F.col("cold_reason").isNull(), F.lit("validation")).otherwise(F.lit("train"))
    )
    return kept.unionByName(held.drop("new_user", "new_movie"))
