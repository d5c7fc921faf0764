"""Vector search, near-duplicate vectors and URL rules against brute force."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from ratinglab.llm import url_filter
from ratinglab.llm.vector_dedup import link_vectors
from ratinglab.llm.vector_search import search_vectors, visit_pairs
from tests.llm.test_texts import components

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, vector int, digest string"


def vector_table(spark, vectors: dict, labels: dict | None = None):
    """A table with the given vectors and made-up rows whose vectors can't be used."""
    bad = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0] * 3]
    rows = [(k, [float(x) for x in v], labels[k] if labels else 0) for k, v in vectors.items()]
    rows += [(10_000 + i, v, 0) for i, v in enumerate(bad)]
    return spark.createDataFrame([(*r, "clash", 1, None) for r in rows], SCHEMA), [10_000 + i for i in range(len(bad))]


def test_search_finds_nearest(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((3_000, 16)).astype(np.float32)
    x[100:200] = x[100]
    table, _ = vector_table(spark, dict(enumerate(x)))
    found = defaultdict(list)
    for r in search_vectors(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 3_000, 50))
    exact, hits = x.astype(np.float64), 0
    for q, rows in found.items():
        scores = (exact * exact[q]).sum(1)
        assert [r for r, _, _ in rows] == list(range(1, 21))
        assert all(abs(scores[i] - s) < 1e-12 for _, i, s in rows)
        assert [(-s, i) for _, i, s in rows] == sorted((-s, i) for _, i, s in rows)
        order = [i for i in np.lexsort((np.arange(len(x)), -scores)) if i != q][:20]
        hits += len(set(order) & {i for _, i, _ in rows})
    assert hits >= 0.9 * 20 * len(found)
    assert [i for _, i, _ in found[100]] == list(range(101, 121))


def test_search_in_tiny_tables(spark):
    table, _ = vector_table(spark, {1: [1.0] * 16, 2: [2.0] * 16, 3: [1.0] * 16})
    rows = search_vectors(table, F.col("vec_id") == 1).orderBy("rank").collect()
    assert [(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in rows] == [(1, 1, 2, 32.0), (1, 2, 3, 16.0)]
    assert search_vectors(table.limit(0), F.lit(True)).count() == 0


def test_repeated_rows_count_once(spark):
    table, _ = vector_table(spark, {1: [1.0] * 16, 2: [2.0] * 16, 3: [1.0] * 16, 4: [-1.0] * 16})
    twice = table.unionByName(table.where("vec_id in (1, 2)"))
    rows = search_vectors(twice, F.col("vec_id") == 1).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in rows] == [(1, 2), (2, 3), (3, 4)]
    linked = sorted(tuple(r) for r in link_vectors(twice).where("vec_id < 10").collect())
    assert linked == [(1, 2, 1, True)] * 2 + [(2, 2, 1, False)] * 2 + [(3, 2, 1, False), (4, 0, 4, True)]


def test_pairs_come_in_order_of_summed_distance():
    rng = np.random.default_rng(2)
    first, second = rng.random(9), rng.random(7)
    pairs = visit_pairs(first, second, np.ones((9, 7), int), 63)
    sums = [first[i] + second[j] for i, j in pairs]
    assert len(set(pairs)) == 63 and sums == sorted(sums)


def test_linked_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 16))
    x = np.concatenate([centres[rng.integers(0, 40, 300)] + 0.12 * rng.standard_normal((300, 16)), rng.standard_normal((500, 16))])
    x[700:720] = x[700]
    x = x.astype(np.float32)
    labels = {i: None if i % 97 == 0 else i % 2 for i in range(len(x))}
    table, bad = vector_table(spark, dict(enumerate(x)), labels)
    unit = x.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = unit @ unit.T >= 0.93
    links = [(a, b) for a, b in zip(*np.nonzero(near), strict=True) if a != b and labels[a] is not None and labels[a] == labels[b]]
    want, degree = components([*range(len(x)), *bad], links), defaultdict(int)
    for a, _ in links:
        degree[a] += 1
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in link_vectors(table).collect()}
    assert got == {k: (degree[k], want[k], want[k] == k) for k in want}
    assert link_vectors(table.limit(0)).count() == 0


def test_pairs_in_a_large_label_are_found(spark):
    rng = np.random.default_rng(5)
    x, y = rng.standard_normal((2, 10_000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    y -= (x * y).sum(1)[:, None] * x
    y /= np.linalg.norm(y, axis=1)[:, None]
    pairs = np.concatenate([x, 0.931 * x[:2000] + np.sqrt(1 - 0.931**2) * y[:2000]])
    table, _ = vector_table(spark, dict(enumerate(pairs)))
    assert link_vectors(table).where("n_links = 1 and vec_id < 2000").count() >= 1990


def test_large_components_are_counted_in_parts(spark, monkeypatch):
    monkeypatch.setattr("ratinglab.llm.vector_dedup.GROUP_ROWS", 30)
    rng = np.random.default_rng(4)
    x = rng.standard_normal(16) + 0.01 * rng.standard_normal((200, 16))
    table, _ = vector_table(spark, dict(enumerate(x)))
    assert {r["n_links"] for r in link_vectors(table).where("vec_id < 10000").collect()} == {199}


RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/fr/", "block")]


def plain_verdict(url: str | None) -> tuple:
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fits = [(h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    rule, verdict = max(fits, key=lambda f: len(f[0]), default=(None, "allow"))
    return host, path, rule, verdict


def test_url_verdicts_equal_plain_rules(spark):
    rng = random.Random(7)
    hosts = ["example.com", "WWW.Example.com", "a.b.example.com", "notexample.com", "x.net", "net", "com", "a..com", "", "com."]
    tails = ["/en/", "/en", "/fr/x?y=/en/", "?/en/", "#/", "/", "", "/en/a#b?c", "//en/"]
    urls = [f"{rng.choice(['http', 'https', ''])}://{h}{t}" for h in hosts for t in tails]
    urls += [None, "", "no scheme", "http:/x.com/", "http://a.com/\n/x", "http://x.com/" + "p" * 50_000, "a://b.net/fr/://c.com/en/"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id bigint, url string, host string")
    got = {r["page_id"]: tuple(r)[1:] for r in url_filter.judge_urls(pages, RULES).collect()}
    assert got == {i: plain_verdict(u) for i, u in enumerate(urls)}
    assert {r["verdict"] for r in url_filter.judge_urls(pages, [], default="block").collect()} == {"block"}
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0


def test_colliding_digests_are_told_apart(monkeypatch, tmp_path):
    monkeypatch.setattr(url_filter.xxhash, "xxh64_intdigest", lambda text: len(text) % 3)
    (tmp_path / "index").write_bytes(url_filter.build_index(RULES))
    index = url_filter.UrlIndex(str(tmp_path / "index"))
    assert index.judge(["www.example.com", "b.net", "org"], ["/en/1", "/fr/", "/"]) == [("www.example.com/en/", "allow"), ("net/fr/", "block"), None]
