"""Guessed and checked encoding against the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from ratinglab.llm.speculative_bpe import SHORT, SpeculativeBpe, encode_speculatively
from tests.llm.conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def both(path):
    return SpeculativeBpe(path), Tokenizer.from_file(path)


def test_ids_equal_the_library(both):
    own, library = both
    rng = random.Random(5)
    texts = [t or "" for t in ODD_TEXTS]
    texts += ["".join(rng.choices("abenrsth '", k=rng.randint(1, 60))) for _ in range(3_000)]
    texts += ["".join(rng.choices("a-=", weights=[5, 2, 1], k=rng.randint(1, 300))) for _ in range(500)]
    # any characters, some of them newer than the tables of Python
    texts += ["".join(chr(rng.choice([rng.randrange(0x20, 0x3000), rng.randrange(0x1F000, 0x20000), rng.randrange(0x323B0, 0x33480)])) for _ in range(20)) for _ in range(3_000)]
    for text, ids in zip(texts, own.encode(texts), strict=True):
        want = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == want
        assert own.decode(ids) == library.decode(want, skip_special_tokens=False)
    assert 0 < own.failed < own.guessed


def test_long_words_merge_like_short_ones(both):
    merges, rng = both[0].merges, random.Random(6)
    for _ in range(100):
        ids = [both[0].single[b] for b in rng.choices(b"abenrst", k=rng.randint(1, SHORT))]
        assert merges._merge_long(list(ids)) == merges.merge(list(ids))


def test_documents(spark, odd_docs, path, both):
    rows = encode_speculatively(odd_docs, path).collect()
    assert len(rows) == len(ODD_TEXTS)
    for r in rows:
        text = ODD_TEXTS[r["doc_id"]] or ""
        assert r["ids"] == both[1].encode(text, add_special_tokens=False).ids and r["decoded"] == text and r["n_tokens"] == len(r["ids"])
    assert encode_speculatively(odd_docs.limit(0), path, digests=True).count() == 0
