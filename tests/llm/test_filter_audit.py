"""The audit of quality filters against applying them one after the other in every order."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from itertools import permutations

from ratinglab.llm.filter_audit import audit_text_filters, shapley_weights
from tests.llm.conftest import ODD_TEXTS


def fails(text: str, seen_before: bool) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": seen_before,
    }
    return {f for f, failed in tests.items() if failed}


def expected(docs: list, labels: dict) -> dict:
    """Rows by part, order and step from removing documents in turn."""
    texts = {}
    for key, text, _ in docs:
        if key is not None:
            texts[text or ""] = min(key, texts.get(text or "", key))
    failed = [(part or "", fails(text or "", key is not None and texts[text or ""] < key), labels.get(key, (None, None))) for key, text, part in docs]
    out = {}
    for part in {p for p, _, _ in failed}:
        own, shares, rows = [(f, m) for p, f, m in failed if p == part], dict.fromkeys("ABCDE", 0), {}
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [m for f, m in left if letter in f]
                left = [(f, m) for f, m in left if letter not in f]
                shares[letter] += len(gone)
                redundant = sum(letter in f for f, _ in own) - len(gone)
                unique = sum(f == {letter} for f, _ in own)
                rows[part, "".join(order), step] = [len(left), len(gone), redundant, unique, sum(m[0] == 1 for m in gone), sum(m[1] == 1 for m in gone)]
        for (_, order, step), row in rows.items():
            row.append(shares[order[step - 1]])
        out |= rows
    return out


def check(spark, docs: list, labels: dict) -> None:
    table = spark.createDataFrame([(*d, "clash", 1) for d in docs], "doc_id bigint, text string, source string, digest string, part int")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id bigint, quality int, toxic int")
    rows = audit_text_filters(table, marks).collect()
    got = {(r["part"], r["filter_order"], r["step"]): [r[c] for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")] for r in rows}
    assert len(got) == len(rows) and got == expected(docs, labels)


def test_audit_equals_removing_in_turn(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["one", "two", "Three", "FOUR", "#5", *map(str, range(rng.choice([5, 90])))], k=rng.randint(0, 90))) for _ in range(60)]
    docs = [(i, rng.choice([*texts, *ODD_TEXTS]), rng.choice(["web", "books", "", None])) for i in rng.sample(range(1_000), 400)]
    docs += docs[:10] + [(None, texts[0], "web"), (None, "only here", "web")]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i, _, _ in docs[:200]}
    check(spark, docs, labels)


def test_an_empty_table_has_no_parts(spark):
    check(spark, [], {})


def test_weights_are_the_shares_over_all_orders():
    for players in (1, 2, 3, 5):
        orders = list(permutations(range(players)))
        want = [[Fraction(0)] * (1 << players) for _ in range(players)]
        for order in orders:
            reached = 0
            for p in order:
                want[p][reached] -= Fraction(1, len(orders))
                reached |= 1 << p
                want[p][reached] += Fraction(1, len(orders))
        got = shapley_weights(players)
        # no filters remove nothing, so the weight of the empty coalition is free
        assert [w[1:] for w in got] == [w[1:] for w in want]
