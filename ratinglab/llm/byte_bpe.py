"""Byte-level BPE encoding and decoding with numpy.

Distinct pieces of text are laid out as rows of padded matrices, one matrix per length class. Each
round, every row merges its leftmost pair of minimum rank, found through a hash table of token pairs,
and closes the gap; rows without a pair left are taken out.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ratinglab.llm.arrow import in_chunks
from ratinglab.llm.shingles import mix
from ratinglab.llm.units import MEMO_ENTRIES, UnitMemo, split_units

#: How the vocabulary's authors cut text into pieces before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_PAIR = np.int64(1 << 40)
MATRIX_BYTES = 512


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a vocabulary file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PairTable:
    """Open-addressing hash table from two adjacent tokens to the token they merge into."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        pairs = {
            (ranks[token[:k]] << 32) | ranks[token[k:]]: rank
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        }
        size = 1 << (4 * len(pairs) + 16).bit_length()
        self.mask = np.uint64(size - 1)
        self.keys, self.values = np.full(size, -1, np.int64), np.full(size, NO_PAIR, np.int64)
        keys, values = np.fromiter(pairs.keys(), np.int64, len(pairs)), np.fromiter(pairs.values(), np.int64, len(pairs))
        slots = self._slots(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[slots] == -1)
            _, first = np.unique(slots[free], return_index=True)
            placed = free[first]
            self.keys[slots[placed]], self.values[slots[placed]] = keys[placed], values[placed]
            rest = np.ones(len(keys), bool)
            rest[placed] = False
            keys, values, slots = keys[rest], values[rest], (slots[rest] + 1) & int(self.mask)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys.astype(np.uint64)) & self.mask).astype(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged token of each pair, NO_PAIR where there is none; -1 stands for padding."""
        keys = (left.astype(np.int64) << 32) | right.astype(np.int64)
        out = np.full(keys.shape, NO_PAIR, np.int64)
        todo = np.flatnonzero((left >= 0).ravel() & (right >= 0).ravel())
        flat, result = keys.ravel(), out.ravel()
        slots = self._slots(flat[todo])
        while len(todo):
            seen = self.keys[slots]
            hit = seen == flat[todo]
            result[todo[hit]] = self.values[slots[hit]]
            on = ~hit & (seen != -1)
            todo, slots = todo[on], (slots[on] + 1) & int(self.mask)
        return result.reshape(keys.shape)


class ByteBpe:
    """Encodes texts to token ids and back, with the results of the tiktoken library."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.pairs = PairTable(ranks)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.ranks = ranks
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.pieces = UnitMemo(self._encode_pieces, MEMO_ENTRIES // 2)
        self.units = UnitMemo(self._encode_units, MEMO_ENTRIES // 2)

    def _merge_rows(self, rows: np.ndarray, ids: np.ndarray, out: list) -> None:
        """Merge the rows of a padded matrix to the end; results go to ``out`` at ``rows``."""
        ranks = self.pairs.merged(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = np.take_along_axis(ranks, at[:, None], 1)[:, 0] if ranks.shape[1] else np.full(len(rows), NO_PAIR)
            done = best == NO_PAIR
            for row, tokens in zip(rows[done].tolist(), ids[done], strict=True):
                out[row] = tokens[tokens >= 0].astype("<u4").tobytes()
            rows, ids, ranks, at, best = rows[~done], ids[~done], ranks[~done], at[~done], best[~done]
            if not len(rows):
                return
            column, each = np.arange(ids.shape[1] - 1), np.arange(len(rows))
            ids = np.take_along_axis(ids, column + (column > at[:, None]), 1)
            ids[each, at] = best
            column = column[:-1]
            ranks = np.take_along_axis(ranks, column + (column >= at[:, None]), 1)
            for place in (at - 1, at):
                ok = (place >= 0) & (place < ranks.shape[1])
                r, c = each[ok], place[ok]
                ranks[r, c] = self.pairs.merged(ids[r, c], ids[r, c + 1])

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges in the same order for a very long piece, with a heap of its pairs."""
        ids = self.single[np.frombuffer(piece, np.uint8)].tolist()
        size, tokens, ranks = len(ids), self.tokens, self.ranks
        after, before, alive = list(range(1, size + 1)), list(range(-1, size - 1)), [True] * size

        def rank(i: int) -> int | None:
            return ranks.get(tokens[ids[i]] + tokens[ids[after[i]]]) if after[i] < size else None

        heap = [(r, i, ids[i], ids[i + 1]) for i in range(size - 1) if (r := rank(i)) is not None]
        heapq.heapify(heap)
        while heap:
            r, i, left, right = heapq.heappop(heap)
            j = after[i]
            if not alive[i] or j >= size or ids[i] != left or ids[j] != right:
                continue
            ids[i], alive[j], after[i] = r, False, after[j]
            if after[j] < size:
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and (new := rank(k)) is not None:
                    heapq.heappush(heap, (new, k, ids[k], ids[after[k]]))
        return np.array([t for t, on in zip(ids, alive, strict=True) if on], "<u4").tobytes()

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        raw = [p.encode() for p in pieces]
        sizes, out = np.fromiter(map(len, raw), np.int64, len(raw)), [b""] * len(raw)
        width = 4
        while width <= MATRIX_BYTES:
            rows = np.flatnonzero((sizes <= width) & (sizes > (width // 2 if width > 4 else 0)))
            step = max(1, (1 << 20) // width)
            for start in range(0, len(rows), step):
                part = rows[start : start + step]
                data = np.frombuffer(b"".join(raw[i].ljust(width, b"\0") for i in part), np.uint8).reshape(-1, width)
                self._merge_rows(part, np.where(np.arange(width) < sizes[part, None], self.single[data], -1), out)
            width *= 2
        for row in np.flatnonzero(sizes > MATRIX_BYTES).tolist():
            out[row] = self._merge_long(raw[row])
        return out

    def _encode_units(self, units: list[str]) -> list[bytes]:
        pieces = [self.pattern.findall(u) for u in units]
        known = self.pieces.look_up(pieces)
        return [b"".join([known[p] for p in own]) for own in pieces]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        units = [split_units(t) for t in texts]
        known = self.units.look_up(units)
        return [np.frombuffer(b"".join([known[u] for u in own]), "<u4") for own in units]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        tokens = self.tokens
        return b"".join([tokens[i] for i in ids.tolist()])


def encode_documents(docs: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text", digests: bool = False) -> DataFrame:
    """Token ids of every whole text and the text that they decode to.

    Returns ``key``, ``n_tokens``, ``ids`` (array of int) and ``decoded`` (binary); with ``digests``
    the SHA-256 of the little-endian unsigned 32-bit ids and of the decoded bytes stand in for the
    last two, as ``ids_sha256`` and ``decoded_sha256``. A null or empty text has no tokens. Repeated
    rows are encoded like any others; other columns are ignored. ``ranks_file`` must be readable
    under this path on every node.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(read_ranks(ranks_file))
        for batch in in_chunks(batches, "text"):
            ids = bpe.encode([t or "" for t in batch.column("text").to_pylist()])
            out = [batch.column("key"), pa.array([len(i) for i in ids], pa.int64())]
            if digests:
                out.append(pa.array([hashlib.sha256(i.tobytes()).hexdigest() for i in ids]))
                out.append(pa.array([hashlib.sha256(bpe.decode(i)).hexdigest() for i in ids]))
            else:
                out.append(pa.array([i.astype(np.int32) for i in ids], pa.list_(pa.int32())))
                out.append(pa.array([bpe.decode(i) for i in ids], pa.binary()))
            yield pa.RecordBatch.from_arrays(out, names=names)

    names = [key, "n_tokens", *(("ids_sha256", "decoded_sha256") if digests else ("ids", "decoded"))]
    kinds = ("string", "string") if digests else ("array<int>", "binary")
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, n_tokens bigint, {names[2]} {kinds[0]}, {names[3]} {kinds[1]}"
    return docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(encode, schema)
