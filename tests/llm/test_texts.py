"""Near-duplicates, repeated lines, languages and shards of documents."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from ratinglab.llm.language_id import identify_languages, train_language_model
from ratinglab.llm.line_dedup import remove_repeated_passages
from ratinglab.llm.minhash_dedup import near_duplicate_texts
from ratinglab.llm.sharding import balanced_shards, plan_moves, shard_documents
from tests.llm.conftest import ODD_TEXTS


def shingles(text: str | None, width: int) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def components(nodes, links) -> dict:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def check_near_duplicates(docs, texts: dict, width: int) -> None:
    sets, where = {k: shingles(t, width) for k, t in texts.items()}, defaultdict(list)
    for key, own in sets.items():
        for s in own:
            where[s].append(key)
    common = Counter(pair for keys in where.values() for pair in combinations(sorted(keys), 2))
    links = [(a, b) for (a, b), n in common.items() if 100 * n >= 80 * (len(sets[a]) + len(sets[b]) - n)]
    want = components(texts, links)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicate_texts(docs, width).collect()}
    assert got == {k: (len(sets[k]), want[k], want[k] == k) for k in texts}


def test_near_duplicates_equal_brute_force(spark, odd_docs, documents):
    check_near_duplicates(odd_docs, dict(enumerate(ODD_TEXTS)), 5)
    check_near_duplicates(documents, {r["doc_id"]: r["text"] for r in documents.collect()}, 4)
    assert near_duplicate_texts(odd_docs.limit(0)).count() == 0


def test_chains_of_near_duplicates_stay_whole(spark):
    """Made-up texts, each a few words away from the one before, and a group of copies of one text."""
    rng = random.Random(5)
    words = [f"w{rng.randrange(10**6)}" for _ in range(150)]
    texts = {}
    for key in range(60):
        texts[key] = " ".join(words)
        words[rng.randrange(150)] = f"w{rng.randrange(10**6)}"
    base = [f"v{i}" for i in range(200)]
    for key in range(60, 200):
        own = base.copy()
        for _ in range(rng.randint(0, 9)):
            own[rng.randrange(200)] = f"x{rng.randrange(10**6)}"
        texts[key] = " ".join(own)
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    check_near_duplicates(docs, texts, 5)


def without_repeats(texts: dict) -> dict:
    """Plain version of the passage removal."""
    seen, out = set(), {}
    for key in sorted(texts):
        if texts[key] is None:
            out[key] = None
            continue
        lines, gone = texts[key].split("\n"), set()
        filled = [i for i, line in enumerate(lines) if line.strip(" ")]
        for i in range(len(filled) - 2):
            window = tuple(lines[j] for j in filled[i : i + 3])
            if window in seen:
                gone |= set(range(filled[i], filled[i + 2] + 1))
            seen.add(window)
        out[key] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    return out


def test_repeated_passages_equal_plain_version(spark, odd_docs):
    rng = random.Random(6)
    texts = {k: "\n".join(rng.choices(["a", "b", "", " ", "c c"], k=rng.randint(0, 12))) for k in range(300)}
    texts |= {400: None, 401: "\n".join(map(str, range(5_000))), 402: "x\n" + "\n".join(map(str, range(5_000)))}
    docs = spark.createDataFrame([(k, t, "clash") for k, t in texts.items()], "doc_id bigint, text string, digest string")
    out = remove_repeated_passages(docs)
    assert {r["doc_id"]: r["text"] for r in out.collect()} == without_repeats(texts)
    assert out.columns == ["doc_id", "text", "digest", "removed", "removed_lines"]
    assert {r["doc_id"]: r["text"] for r in remove_repeated_passages(odd_docs).collect()} == dict(enumerate(ODD_TEXTS))
    assert remove_repeated_passages(odd_docs.limit(0)).count() == 0
    # every line that was removed is still somewhere
    assert {line for t in texts.values() if t for line in t.split("\n") if line.strip()} <= {line for r in out.collect() if r["text"] for line in r["text"].split("\n")}


def test_passages_within_lines_are_found(spark):
    """The texts are made up for the test."""
    passage = "The old mill stands by the river. It ground corn for the whole valley until the flood. Now only owls live there."
    texts = {
        1: f"A first text. {passage} Its own end.",
        2: f"Something else here. {passage} Another end.\nLast line.",
        3: f"Begins apart. {passage}\nNext line.",
        4: passage.replace(". ", ".\n"),
        5: "J. R. R. Smith wrote. J. R. R. Smith read.",
        6: "One sentence that is long enough to count as a passage of its own, as it has well over a hundred characters in all. Six.",
        7: "Seven. One sentence that is long enough to count as a passage of its own, as it has well over a hundred characters in all.",
    }
    out = {r["doc_id"]: r for r in remove_repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()}
    # one sentence alone is no passage, however long
    cut = {2: "Something else here. Another end.\nLast line.", 3: "Begins apart.\nNext line.", 4: ""}
    assert {k: r["text"] for k, r in out.items()} == texts | cut
    assert {k: r["removed_lines"] for k, r in out.items() if r["removed"]} == {2: 1, 3: 1, 4: 3}


def test_sentences_equal_plain_version(spark):
    """Sentences within a line are cut like lines of their own."""
    rng = random.Random(7)
    texts = {k: " ".join(rng.choices(["One.", "Two!", "Three?", "Four four."], k=rng.randint(1, 12))) for k in range(300)}
    lines = without_repeats({k: re.sub(r"([.!?]) ", r"\1\n", t) for k, t in texts.items()})
    out = remove_repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"))
    assert {r["doc_id"]: r["text"].strip() for r in out.collect()} == {k: t.replace("\n", " ") for k, t in lines.items()}
    assert out.where("removed_lines > 0").count() == sum(t != texts[k].replace("\n", " ") for k, t in ((k, t.replace("\n", " ")) for k, t in lines.items()))


def test_passages_and_shards_need_no_python_in_tasks(spark, odd_docs):
    for df in (remove_repeated_passages(odd_docs), shard_documents(odd_docs, 3)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Python|Pandas|Arrow", plan)


def test_numerals_are_no_letters(spark, documents):
    docs = spark.createDataFrame([(1, "\u00bd \u00b2 \u2167 12"), (2, "\u00bd a")], "doc_id bigint, text string")
    found = {r["doc_id"]: r["lang_pred"] for r in identify_languages(docs, train_language_model(documents)).collect()}
    assert found[1] == "und" and found[2] != "und"


def test_languages_of_held_out_documents(documents, odd_docs):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_language_model(documents.where(~held_out))
    found = documents.where(held_out).select("doc_id", "lang").join(identify_languages(documents, model), "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.98 * len(found)
    odd = {r["doc_id"]: r for r in identify_languages(odd_docs, model).collect()}
    assert [k for k, r in sorted(odd.items()) if r["lang_pred"] == "und"] == [0, 1, 2, 5]
    assert all(0 <= r["score"] <= 1 for r in odd.values())
    untrained = train_language_model(odd_docs.limit(0))
    assert {r["lang_pred"] for r in identify_languages(odd_docs, untrained).collect()} == {"und"}


def test_mixed_document_gives_both_languages(spark, documents):
    model = train_language_model(documents)
    parts = [documents.where((F.col("lang") == lang) & (F.length("text") > 1500)).orderBy("doc_id").first()["text"] for lang in ("en", "de")]
    mixed = spark.createDataFrame([(1, parts[0][:1500] + " " + parts[1][:500])], "doc_id bigint, text string")
    found = identify_languages(mixed, model).first()
    assert [x["lang"] for x in found["languages"]] == ["en", "de"] and 0.5 < found["score"] < 0.8


def check_shards(rows, shards: int) -> dict:
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r["shard"]].append(r["slot"])
    sizes = [len(by_shard[s]) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    return {r["doc_id"]: r["shard"] for r in rows}


def test_shards_are_even_and_keep_equal_texts_together(documents, odd_docs, spark):
    shard = check_shards(shard_documents(documents).collect(), 8)
    groups = defaultdict(set)
    for r in documents.collect():
        groups[r["text"]].add(shard[r["doc_id"]])
    assert all(len(s) == 1 for s in groups.values())
    check_shards(shard_documents(odd_docs, 3).collect(), 3)
    assert shard_documents(odd_docs.limit(0)).count() == 0
    # a group of 500 of 1000 documents needs four of eight shards
    hot = spark.range(1000).selectExpr("id as doc_id", "if(id % 2 = 0, 'same', cast(id as string)) as text")
    shard = check_shards(shard_documents(hot).collect(), 8)
    assert len({s for k, s in shard.items() if k % 2 == 0}) == 4


def test_pairs_of_equal_texts_share_a_shard(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "cast(id % 2000 as string) as text")
    shard = check_shards(shard_documents(docs).collect(), 8)
    assert sum(shard[k] != shard[k + 2000] for k in range(2000)) <= 20


def test_shards_follow_overlapping_links(spark):
    """Two communities with links of their own and a single one between them."""
    links = [(n, f"{side}-{k}") for side in (0, 1) for n in range(side * 50, side * 50 + 50) for k in range(3) if (n * (k + 1)) % 7 < 6]
    placed = balanced_shards(spark.range(100), spark.createDataFrame([*links, (0, "x"), (99, "x")], "node bigint, name string"), 2)
    shard = {r["id"]: r["shard"] for r in placed.collect()}
    assert Counter(shard.values()) == {0: 50, 1: 50}


def test_moves_keep_sizes():
    moves, full = plan_moves({(0, 1): 10, (1, 0): 4, (1, -1): 3, (2, 1): 1, (2, -1): 5}, 3)
    change = Counter()
    for at, _, first, end, to in moves:
        change[at] -= end - first
        change[to] += end - first
    assert not any(change.values()) and full == {1}


def test_texts_in_no_learned_language_do_not_fit(spark, documents):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_language_model(documents.where(~held_out))
    known = identify_languages(documents.where(held_out), model).select("fit").collect()
    assert all(r["fit"] > 1 for r in known)
    # made up: Greek, letters without a language, encoded bytes, numbers only
    texts = ["Το κείμενο αυτό δεν μοιάζει με τα άλλα", "xq zvkj wqpt jjxk qzzv bvxq kqjw", "TWFuIGlzIGRpc3Rpbmd1aXNoZWQsIG5vdCBvbmx5", "12 34"]
    found = identify_languages(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), model)
    fits = [r["fit"] for r in found.orderBy("doc_id").collect()]
    assert all(f < -1 for f in fits[:3]) and fits[3] is None
