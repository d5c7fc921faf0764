"""Byte-level BPE that guesses first: longest matches stand where no merge would cross them.

Each distinct word is cut greedily into the longest tokens of the vocabulary. Such a cut is what merging
gives exactly if no merge joins two neighbours before both are complete, which is checked for all
neighbours at once. Only the words that fail are merged pair by pair.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ratinglab.llm.arrow import in_chunks
from ratinglab.llm.byte_bpe import SPLIT_PATTERN
from ratinglab.llm.units import MEMO_ENTRIES, UnitMemo, load_tokenizer, split_units

NEVER = 1 << 40
NO_MERGE = NEVER, -1
SHORT = 100
PRE_TOKENIZER = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
#: Words are guessed together up to so many bytes, or one at a time.
PART_BYTES = 1 << 19

#: The vocabulary writes printable bytes as themselves and the others, in order, as characters from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_OF = {b: b for b in _PRINTABLE} | {0x100 + i: b for i, b in enumerate(sorted(set(range(256)) - _PRINTABLE))}


def token_bytes(token: str) -> bytes:
    """The bytes that a token of the vocabulary stands for."""
    if all(ord(c) in _BYTE_OF for c in token):
        return token.translate(_BYTE_OF).encode("latin-1")
    return token.encode()


class Merges:
    """The merges of a vocabulary, which token each makes, and whether tokens can stand side by side."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]]) -> None:
        size = max(vocab.values()) + 1
        self.rank, self.left, self.right = np.full(size, -1), np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.known: dict[int, tuple[int, int]] = {}
        for rank, (left, right) in enumerate(merges):
            a, b, made = vocab[left], vocab[right], vocab[left + right]
            if self.rank[made] >= 0 or max(self.rank[a], self.rank[b]) >= rank or len(token_bytes(left + right)) < 2:
                raise ValueError(f"merge {rank} of the vocabulary makes a token that exists already")
            self.rank[made], self.left[made], self.right[made] = rank, a, b
            self.known[a << 32 | b] = rank, made
        self.keys = np.array(sorted(self.known), np.int64)
        self.ranks = np.array([self.known[k][0] for k in self.keys.tolist()], np.int64)

    def merge_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank at which each pair merges, or NEVER."""
        if not len(self.keys):
            return np.full(len(a), NEVER)
        key = a << 32 | b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray | int = NEVER) -> np.ndarray:
        """True where merging the bytes of ``a`` and ``b`` up to ``limit`` joins nothing across their border.

        The check goes back in time. At the border lie the last part of one token and the first part of the
        other; they could merge until one of them became part of something larger. On a tie the merge
        further to the left comes first.
        """
        fits, todo = np.ones(len(a), bool), np.arange(len(a))
        limit = np.broadcast_to(limit, len(a))
        while len(todo):
            crossed = self.merge_rank(a, b) < limit
            fits[todo[crossed]] = False
            on = ~crossed & ((self.rank[a] >= 0) | (self.rank[b] >= 0))
            todo, a, b = todo[on], a[on], b[on]
            made_a, made_b = self.rank[a], self.rank[b]
            a_last = made_a > made_b
            limit = np.where(a_last, made_a, made_b + 1)
            a, b = np.where(a_last, self.right[a], a), np.where(a_last, b, self.left[b])
        return fits

    def reachable(self, ids: np.ndarray) -> np.ndarray:
        """Which of the tokens merging can make; a few vocabularies hold others."""
        made = self.rank >= 0
        fits = np.ones(len(self.rank), bool)
        fits[made] = self.compatible(self.left[made], self.right[made], self.rank[made])
        while True:
            lost = fits & made & ~(fits[self.left] & fits[self.right])
            if not lost.any():
                return fits[ids]
            fits &= ~lost

    def merge(self, ids: list[int]) -> list[int]:
        """Merge exactly: the lowest rank first, the leftmost of equal ones."""
        if len(ids) > SHORT:
            return self._merge_long(ids)
        known = self.known
        ranks = [known.get(a << 32 | b, NO_MERGE)[0] for a, b in zip(ids, ids[1:])]
        while ranks and (least := min(ranks)) != NEVER:
            i = ranks.index(least)
            ids[i : i + 2] = [known[ids[i] << 32 | ids[i + 1]][1]]
            del ranks[i]
            if i:
                ranks[i - 1] = known.get(ids[i - 1] << 32 | ids[i], NO_MERGE)[0]
            if i < len(ranks):
                ranks[i] = known.get(ids[i] << 32 | ids[i + 1], NO_MERGE)[0]
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same merges in the same order, found with a queue, for words in which looking at all pairs takes long."""
        size, after, before = len(ids), list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < size and (found := self.known.get(ids[i] << 32 | ids[after[i]])):
                heapq.heappush(queue, (found[0], i, ids[i], ids[after[i]]))

        for i in range(size - 1):
            offer(i)
        while queue:
            _, i, left, right = heapq.heappop(queue)
            j = after[i]
            if ids[i] != left or j >= size or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = self.known[left << 32 | right][1], -1, after[j]
            if after[j] < size:
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [i for i in ids if i >= 0]


class LongestMatch:
    """A trie of tokens that is searched from all places of a text at once."""

    def __init__(self, tokens: dict[bytes, int]) -> None:
        nodes, found = {b"": 0}, {}
        for token in sorted(tokens):
            for end in range(1, len(token) + 1):
                if token[:end] not in nodes:
                    nodes[token[:end]] = len(nodes)
                    found[nodes[token[: end - 1]] << 8 | token[end - 1]] = nodes[token[:end]]
        self.keys = np.array(sorted(found), np.int64)
        self.child = np.array([found[k] for k in self.keys.tolist()], np.int64)
        self.token = np.full(len(nodes), -1)
        for token, id_ in tokens.items():
            self.token[nodes[token]] = id_

    def search(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The longest token that starts at each place and ends by ``ends`` there, and its length."""
        best, length = np.full(len(data), -1), np.ones(len(data), np.int64)
        place, node, depth = np.arange(len(data)), np.zeros(len(data), np.int64), 0
        while len(place):
            key = node << 8 | data[place + depth]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[at] == key
            place, node, depth = place[hit], self.child[at[hit]], depth + 1
            token = self.token[node]
            full = token >= 0
            best[place[full]], length[place[full]] = token[full], depth
            on = place + depth < ends[place]
            place, node = place[on], node[on]
        return best, length


class SpeculativeBpe:
    """Encodes texts to token ids and back, with the results of the tokenizers library."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        vocab, added = stored["model"]["vocab"], stored["added_tokens"]
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("added tokens that depend on the text around them are not supported")
        if stored["normalizer"] or stored["pre_tokenizer"] != PRE_TOKENIZER:
            raise ValueError("only byte-level vocabularies without normalisation are supported")
        self.pattern, self.library_split = regex.compile(SPLIT_PATTERN), load_tokenizer(path).pre_tokenizer.pre_tokenize_str
        self.merges = Merges(vocab, [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in stored["model"]["merges"]])
        self.added = {t["content"]: t["id"] for t in added}
        self.bytes = {i: token_bytes(t) for t, i in (vocab | self.added).items()}
        ids = np.array([i for t, i in vocab.items() if t not in self.added], np.int64)
        ids = ids[self.merges.reachable(ids)]
        # tokens that no merge makes are of use only if they are single bytes
        self.match = LongestMatch({self.bytes[i]: i for i in ids.tolist() if self.merges.rank[i] >= 0 or len(self.bytes[i]) == 1})
        self.single = {self.bytes[i][0]: i for i in ids.tolist() if len(self.bytes[i]) == 1}
        longest_first = [re.escape(t) for t in sorted(self.added, key=len, reverse=True)]
        self.special = re.compile("(" + ("|".join(longest_first) or "(?!)") + ")")
        self.words = UnitMemo(self._encode_words, MEMO_ENTRIES // 2)
        self.units = UnitMemo(self._encode_units, MEMO_ENTRIES // 2)
        self.guessed = self.failed = 0

    def _guess(self, words: list[bytes]) -> list[bytes]:
        """Ids of the words by longest matches, merged exactly where these can't be right."""
        data = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        ends = np.cumsum([len(w) for w in words])
        best, length = self.match.search(data, np.repeat(ends, np.diff(ends, prepend=0)))
        steps, places, at = length.tolist(), [], 0
        # every match ends within its word, so one walk visits all words
        while at < len(steps):
            places.append(at)
            at += steps[at]
        ids, owner = best[places], np.searchsorted(ends, places, "right")
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        wrong = np.unique(owner[inner[~self.merges.compatible(ids[inner], ids[inner + 1])]])
        self.guessed, self.failed = self.guessed + len(words), self.failed + len(wrong)
        cuts = np.searchsorted(owner, np.arange(len(words) + 1)) * 4
        packed = ids.astype("<u4").tobytes()
        out = [packed[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
        for i in wrong.tolist():
            out[i] = np.array(self.merges.merge([self.single[b] for b in words[i]]), "<u4").tobytes()
        return out

    def _encode_words(self, words: list[str]) -> list[bytes]:
        out, part, held = [], [], 0
        for raw in map(str.encode, words):
            if part and held + len(raw) > PART_BYTES:
                out += self._guess(part)
                part, held = [], 0
            part.append(raw)
            held += len(raw)
        return out + self._guess(part)

    def _split(self, unit: str) -> list[str]:
        """The words of a unit. Characters that Python does not know yet may be letters to the library, which then splits."""
        if unit.strip().isprintable():
            return self.pattern.findall(unit)
        return [unit[a:b] for _, (a, b) in self.library_split(unit)]

    def _encode_units(self, units: list[str]) -> list[bytes]:
        words = [() if u in self.added else self._split(u) for u in units]
        known = self.words.look_up(words)
        return [b"".join([known[w] for w in own]) if own else self.added[u].to_bytes(4, "little") for u, own in zip(units, words, strict=True)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        # a special token is a unit of its own, which no other unit equals
        units = [[u for i, p in enumerate(self.special.split(t)) for u in ([p] if i % 2 else split_units(p))] for t in texts]
        known = self.units.look_up(units)
        return [np.frombuffer(b"".join([known[u] for u in own]), "<u4") for own in units]

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids stand for; bytes that are not UTF-8 become U+FFFD."""
        tokens = self.bytes
        return b"".join([tokens[i] for i in ids.tolist()]).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def speculative_bpe(path: str) -> SpeculativeBpe:
    """One encoder for all tasks of a worker process; the file must not change while a session runs."""
    return SpeculativeBpe(path)


def encode_speculatively(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", digests: bool = False) -> DataFrame:
    """Token ids of every whole text, without added special tokens, and the text that they decode to.

    Returns ``key``, ``n_tokens``, ``ids`` (array of int) and ``decoded`` (string); with ``digests`` the
    SHA-256 of the decimal ids joined by commas and of the decoded text stand in for the last two, as
    ``ids_sha256`` and ``decoded_sha256``. Strings of special tokens inside a text become those tokens. A
    null or empty text has no tokens. Repeated rows are encoded like any others, an empty table gives no
    rows, and other columns are ignored. ``tokenizer_file`` must be readable under this path on every node.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = speculative_bpe(tokenizer_file)
        for batch in in_chunks(batches, "text"):
            ids = bpe.encode([t or "" for t in batch.column("text").to_pylist()])
            out = [batch.column("key"), pa.array([len(i) for i in ids], pa.int64())]
            if digests:
                out.append(pa.array([hashlib.sha256(",".join(map(str, i.tolist())).encode()).hexdigest() for i in ids], pa.string()))
                out.append(pa.array([hashlib.sha256(bpe.decode(i).encode()).hexdigest() for i in ids], pa.string()))
            else:
                out.append(pa.array([i.astype(np.int32) for i in ids], pa.list_(pa.int32())))
                out.append(pa.array([bpe.decode(i) for i in ids], pa.string()))
            yield pa.RecordBatch.from_arrays(out, names=names)

    names = [key, "n_tokens", *(("ids_sha256", "decoded_sha256") if digests else ("ids", "decoded"))]
    kinds = ("string", "string") if digests else ("array<int>", "string")
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, n_tokens bigint, {names[2]} {kinds[0]}, {names[3]} {kinds[1]}"
    return docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(encode, schema)
