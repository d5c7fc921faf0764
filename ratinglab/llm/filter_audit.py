"""How much each of several quality filters removes, in every order of applying them.

Which filters a document fails decides all orders, so the audit counts documents by that set and tabulates
what every coalition of filters removes together. A filter's step in an order is the difference between two
coalitions, and its fair share over all orders is the solution of a small weighted least-squares problem.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.session import materialize

WORD_GAP = r"[\x20\x09-\x0D]+"
LEAST_WORDS = 50


def text_failures(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails the filters A (length), B (repetition), C (capitals) and D (symbols)."""
    text = F.coalesce(text, F.lit(""))
    # at most the first and the last part are empty
    words = F.array_remove(F.split(text, WORD_GAP), "")
    capitals = F.octet_length(F.regexp_replace(text, "[^A-Z]+", ""))
    hundred = F.lit(100).cast("bigint")
    return {
        "A": F.size(words) < LEAST_WORDS,
        "B": F.size(F.array_distinct(words)) * hundred < F.size(words).cast("bigint") * 65,
        "C": capitals * hundred > F.char_length(text).cast("bigint") * 5,
        "D": text.rlike("[#$%&*|]"),
    }


def solve(rows: list[list[Fraction]]) -> list[list[Fraction]]:
    """Solve a square linear system given with its right-hand sides, exactly (Gauss-Jordan)."""
    size = len(rows)
    for i in range(size):
        pivot = next(k for k in range(i, size) if rows[k][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [v / rows[i][i] for v in rows[i]]
        for k in range(size):
            if k != i and rows[k][i]:
                rows[k] = [a - rows[k][i] * b for a, b in zip(rows[k], rows[i], strict=True)]
    return [r[size:] for r in rows]


def shapley_weights(players: int) -> list[list[Fraction]]:
    """For each player the weight of every coalition's value in the player's Shapley value.

    These values minimise the kernel-weighted squared error of an additive model over all coalitions, under the
    condition that they add up to what all players reach together (efficiency). The normal equations, with a
    multiplier for the condition, are solved for all coalition values at once. Coalitions are sets of bits.
    """
    everyone = (1 << players) - 1
    members = [[s >> i & 1 for i in range(players)] for s in range(everyone + 1)]
    kernel = [Fraction(0)] * (everyone + 1)
    for s in range(1, everyone):
        size = sum(members[s])
        kernel[s] = Fraction(players - 1, comb(players, size) * size * (players - size))
    equations = []
    for i in range(players):
        left = [sum(kernel[s] * members[s][i] * members[s][j] for s in range(everyone + 1)) for j in range(players)]
        equations.append([*left, Fraction(1), *(kernel[s] * members[s][i] for s in range(everyone + 1))])
    equations.append([*[Fraction(1)] * players, Fraction(0), *(Fraction(int(s == everyone)) for s in range(everyone + 1))])
    return solve(equations)[:players]


def audit_filters(failures: DataFrame, filters: str, part: str, lost: list[str]) -> DataFrame:
    """What each filter removes at each step of every order.

    ``failures`` has one row per document: a boolean column per letter of ``filters`` (true: the document fails),
    the column ``part`` and boolean columns ``lost`` for kinds of documents whose loss is counted. Null counts
    as false, and as the empty string in ``part``; repeated rows count each.

    Returns one row per part, order of the filters and step, zeros included: ``part``, ``filter_order``, ``step``,
    ``kept`` (after the step), ``removed`` (by it), ``redundant`` (fail its filter, removed earlier),
    ``unique_fails`` (fail its filter only), ``<name>_lost`` (removed by it) for each kind and ``shapley`` (removed by its
    filter, summed over all orders). An empty table gives no rows.
    """
    bits = {f: 1 << i for i, f in enumerate(filters)}
    everyone = (1 << len(filters)) - 1

    def as_set(holds) -> Column:
        return sum((F.when(holds(f), b).otherwise(0) for f, b in bits.items()), F.lit(0))

    failed = as_set(lambda f: F.coalesce(F.col(f), F.lit(False)))
    kinds = [F.count_if(F.coalesce(F.col(c), F.lit(False))).alias(c) for c in lost]
    counts = failures.groupBy(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), failed.alias("failed")).agg(F.count("*").alias("all"), *kinds)

    def by_coalition(count: str) -> Column:
        """What each coalition removes: all documents that fail any of its filters."""
        return F.array(*(F.sum(F.when(F.col("failed").bitwiseAND(s) != 0, F.col(count)).otherwise(0)) for s in range(everyone + 1)))

    unique = F.array(*(F.sum(F.when(F.col("failed") == b, F.col("all")).otherwise(0)) for b in bits.values()))
    fails = F.array(*(F.sum(F.when(F.col("failed").bitwiseAND(b) != 0, F.col("all")).otherwise(0)) for b in bits.values()))
    removals = counts.groupBy("part").agg(
        F.sum("all").alias("total"), unique.alias("unique"), fails.alias("fails"), *(by_coalition(c).alias(f"by_{c}") for c in ["all", *lost])
    )
    orders = factorial(len(filters))
    shares = []
    for weights in shapley_weights(len(filters)):
        whole = [w * orders for w in weights]
        shares.append(sum((F.col("by_all")[s] * int(w) for s, w in enumerate(whole) if w), F.lit(0)))
    removals = removals.withColumn("shares", F.array(*shares))

    every_order = F.array(*(F.lit("".join(o)) for o in permutations(filters)))
    steps = removals.withColumn("filter_order", F.explode(every_order)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
    before, after = (as_set(lambda f, n=n: F.substring("filter_order", F.lit(1), n).contains(f)) for n in (F.col("step") - 1, F.col("step")))
    steps = steps.withColumns({"before": before, "after": after, "own": F.instr(F.lit(filters), F.substring("filter_order", F.col("step"), F.lit(1))) - 1})

    def removed(count: str) -> Column:
        return F.get(f"by_{count}", F.col("after")) - F.get(f"by_{count}", F.col("before"))

    return steps.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - F.get("by_all", F.col("after"))).alias("kept"),
        removed("all").alias("removed"),
        (F.get("fails", F.col("own")) - removed("all")).alias("redundant"),
        F.get("unique", F.col("own")).alias("unique_fails"),
        *(removed(c).alias(f"{c}_lost") for c in lost),
        F.get("shares", F.col("own")).cast("bigint").alias("shapley"),
    )


def audit_text_filters(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """Audit five filters of texts by ``part``: too short, repetitive, many capitals, odd symbols, seen before.

    A text fails the last filter, E, if a document with a smaller key has the same text; null counts as an
    empty text, and rows without a key never fail it. ``labels`` has ``key``, ``quality`` and ``toxic``; the losses
    counted are documents of quality 1 and toxic ones. Of several labels for one key the largest values count.
    For the columns see :func:`audit_filters`.
    """
    content = F.unhex(F.md5(F.coalesce(docs[text], F.lit("")).cast("binary")))
    rows = docs.select(docs[key].alias("key"), docs[part].alias("part"), content.alias("digest"), *(c.alias(f) for f, c in text_failures(docs[text]).items()))
    rows = materialize(rows, "filter-failures")
    # found by key and digest, so that the copies of a common text need not meet
    first = rows.groupBy("digest").agg(F.min("key").alias("key")).withColumn("first", F.lit(True))
    marks = labels.groupBy(labels[key].alias("key")).agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    joined = rows.join(first, ["key", "digest"], "left").join(marks, "key", "left")
    return audit_filters(joined.withColumn("E", F.col("first").isNull() & F.col("key").isNotNull()), "ABCDE", "part", ["good", "toxic"])
