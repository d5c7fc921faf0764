"""Encoding, token counts and packing against the public tokenizer libraries."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from ratinglab.llm import byte_bpe, packing
from ratinglab.llm.token_counts import count_tokens
from ratinglab.llm.units import UnitMemo
from tests.llm.conftest import ODD_TEXTS


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def bpe():
    ranks = byte_bpe.read_ranks(vocabulary("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return byte_bpe.ByteBpe(ranks), library


def test_encoding_equals_library_and_round_trips(bpe):
    own, library = bpe
    rng = random.Random(1)
    texts = [t or "" for t in ODD_TEXTS] + ["".join(rng.choices(" \n\t\x1c\u00a0\u3000abc\u00e91'!sS.\u00df", k=rng.randint(1, 60))) for _ in range(3_000)]
    for text, ids in zip(texts, own.encode(texts), strict=True):
        assert ids.tolist() == library.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_long_pieces_merge_like_short_ones(bpe):
    own, _ = bpe
    rng = random.Random(2)
    for _ in range(50):
        piece = "".join(rng.choices("abenrst", k=rng.randint(2, 300)))
        assert own._merge_long(piece.encode()) == own._encode_pieces([piece])[0]


def test_documents_encode_with_ids_and_text(spark, odd_docs, bpe):
    rows = byte_bpe.encode_documents(odd_docs, vocabulary("byte_bpe_50k.tiktoken")).collect()
    assert len(rows) == len(ODD_TEXTS)
    for r in rows:
        text = ODD_TEXTS[r["doc_id"]] or ""
        assert r["ids"] == bpe[1].encode_ordinary(text) and bytes(r["decoded"]) == text.encode() and r["n_tokens"] == len(r["ids"])


def test_memo_starts_anew_when_full():
    memo = UnitMemo(lambda units: [len(u) for u in units], entries=3)
    for texts in ([["a", "bb"], ["a"]], [["a", "ccc", "dddd"]], [["e" * 100, "a"]]):
        known = memo.look_up(texts)
        assert all(known[u] == len(u) for own in texts for u in own)
        assert len(memo.known) <= 3


def test_token_counts_fill_and_use_the_cache(spark, odd_docs, tmp_path):
    cache, path = f"file://{tmp_path}/counts", vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    want = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t in enumerate(ODD_TEXTS)}
    for _ in range(2):
        got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in count_tokens(odd_docs, path, cache).collect()}
        assert got == want
        assert spark.read.parquet(cache).count() == len({t or "" for t in ODD_TEXTS})
    # a stored count is trusted, so a changed one shows that nothing was encoded again
    other = f"file://{tmp_path}/changed"
    spark.read.parquet(cache).selectExpr("content", "n_tokens + 1 as n_tokens", "tokenizer").write.partitionBy("tokenizer").parquet(other)
    assert {r["doc_id"]: r["n_tokens"] - 1 for r in count_tokens(odd_docs, path, other).collect()} == {i: n for i, (_, n) in want.items()}
    assert count_tokens(odd_docs.limit(0), path, cache).count() == 0


def test_rows_without_an_id_are_counted(spark, tmp_path):
    docs = spark.createDataFrame([(None, "only here"), (None, "twice"), (1, "twice"), (2, "other")], "doc_id bigint, text string")
    rows = count_tokens(docs, vocabulary("byte_bpe_50k.json"), f"file://{tmp_path}/counts").collect()
    assert Counter((r["doc_id"], r["n_bytes"]) for r in rows) == Counter([(None, 9), (None, 5), (1, 5), (2, 5)])


def test_closest_fill_is_optimal():
    rng = random.Random(3)
    for _ in range(200):
        counts = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(4)}
        room = rng.randint(1, 60)
        sums = {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        taken = packing.closest_fill(counts, room)
        assert all(k <= counts[n] for n, k in taken.items())
        assert sum(n * k for n, k in taken.items()) == max(s for s in sums if s <= room)


def check_packing(rows, texts: dict, size: int) -> int:
    """Every id lies in one piece and sequences are filled without gaps; returns the number of sequences."""
    library, by_doc, by_sequence = Tokenizer.from_file(vocabulary("word_bpe_49k.json")), defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(by_doc) == set(texts)
    for key, pieces in by_doc.items():
        ids, at = np.array([*library.encode(texts[key] or "", add_special_tokens=False).ids, 2], "<u4"), 0
        for r in sorted(pieces, key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids)
            assert r["ids_crc32"] == zlib.crc32(ids[at : at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= size
    return len(by_sequence)


def test_packing_keeps_every_token(odd_docs, documents):
    path = vocabulary("word_bpe_49k.json")
    rows = packing.pack_documents(odd_docs, path, 2, size=512).collect()
    check_packing(rows, dict(enumerate(ODD_TEXTS)), 512)
    rows = packing.pack_documents(documents, path, 2).collect()
    used = check_packing(rows, {r["doc_id"]: r["text"] for r in documents.collect()}, 4096)
    assert used <= 1.01 * sum(r["length"] for r in rows) / 4096 + 1
    assert packing.pack_documents(odd_docs.limit(0), path, 2).count() == 0


def test_plan_repeats_patterns():
    counts = Counter({100: 1_000_000, 4000: 10, 96: 20, 4096: 7})
    plan = packing.plan_sequences(counts)
    assert len(plan) < 20 and {tuple(r[:2]) for r in plan.tolist()} >= {(4096, 0), (4000, 0), (96, 0), (100, 0)}
