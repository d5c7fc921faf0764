"""Pack tokenized documents into training sequences by minimum bin slack.

Documents longer than a sequence fill whole sequences by themselves; what is left of each document is
a piece shorter than a sequence. Only the number of pieces per length matters for the plan, so it is
made from a histogram with at most one entry per length: the longest remaining piece opens a sequence,
a subset-sum table held in the bits of one integer finds the multiset of lengths that comes closest to
the room left, and the sequence is repeated as often as the remaining pieces allow.
"""

from __future__ import annotations

import re
import struct
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratinglab.llm.arrow import in_chunks
from ratinglab.llm.ranks import with_rank
from ratinglab.llm.units import MEMO_ENTRIES, UnitMemo, load_tokenizer, split_words
from ratinglab.session import materialize

SEQUENCE_TOKENS = 4096
#: Texts cut into words at a time; their words take many times that in memory, beside those that are kept.
PART_BYTES = 1 << 20
_LETTERS_OR_OTHERS = re.compile(r"[^\W\d_]+|[\W\d_]+")


def closest_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of available lengths whose sum comes closest to ``room`` without passing it."""
    reached, steps = 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left and not reached >> room & 1:
            copies = min(copies, left)
            steps.append((length, copies, reached))
            reached |= reached << length * copies & (2 << room) - 1
            left, copies = left - copies, copies * 2
    total, taken = reached.bit_length() - 1, {}
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + copies
            total -= length * copies
    return taken


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Where the pieces of each length go.

    Each row is (length, rank of its first piece, pieces per sequence, first sequence, offset there).
    """
    counts, used, plan, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    for longest in sorted(counts, reverse=True):
        while counts.get(longest):
            counts[longest] -= 1
            if not counts[longest]:
                del counts[longest]
            taken = closest_fill(counts, size - longest)
            counts[longest] = counts.get(longest, 0) + 1
            taken[longest] = taken.get(longest, 0) + 1
            times, offset = min(counts[n] // k for n, k in taken.items()), 0
            for n, k in taken.items():
                plan.append((n, used[n], k, sequence, offset))
                offset += n * k
                used[n] += k * times
                counts[n] -= k * times
                if not counts[n]:
                    del counts[n]
            sequence += times
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


class WordEncoder:
    """Ids of words as bytes, for a vocabulary that ignores case and never joins letters with other characters.

    Letters are therefore looked up apart from the punctuation around them. Words that can hold a
    contraction, a special token or a character that depends on its neighbours are encoded whole.
    """

    def __init__(self, tokenizer) -> None:
        self.tokenizer, self.parts = tokenizer, UnitMemo(self._encode_parts, MEMO_ENTRIES // 2)
        self.words = UnitMemo(self._encode_words)

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in found]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        parts = [
            [w] if "'" in w or "<" in w or "\u03a3" in w or not unicodedata.is_normalized("NFC", w) else _LETTERS_OR_OTHERS.findall(w.lower())
            for w in words
        ]
        known = self.parts.look_up(parts)
        return [b"".join([known[p] for p in own]) for own in parts]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for all tasks of a worker process, so that later tasks find the words of earlier ones.

    A vocabulary file must not change while a session runs.
    """
    return WordEncoder(load_tokenizer(tokenizer_file))


def tokenize_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, key: str, text: str, size: int) -> DataFrame:
    """Cut every document's ids, with ``end_id`` after the last, at multiples of ``size``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer_file), struct.pack("<I", end_id)
        for batch in in_chunks(batches, "text", PART_BYTES):
            units = [split_words(t or "") for t in batch.column("text").to_pylist()]
            known, rows, out = encoder.words.look_up(units), [], []
            for row, own in enumerate(units):
                ids = b"".join([known[u] for u in own]) + end
                for start in range(0, len(ids), 4 * size):
                    piece = ids[start : start + 4 * size]
                    rows.append(row)
                    out.append((start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            columns = [pa.array(c, pa.int64()) for c in zip(*out, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(rows)), *columns], names=names)

    names = [key, "start", "length", "ids_crc32", "doc_tokens"]
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, " + ", ".join(f"{n} bigint" for n in names[1:])
    return docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(cut, schema)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text", size: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    Returns one row per piece: ``key``, ``start`` (the document's ids before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. A null or empty text is one piece with the end id
    alone; repeated rows are packed once each; an empty table gives no pieces. The driver sees only
    the number of pieces per length.
    """
    pieces = materialize(tokenize_pieces(docs, tokenizer_file, end_id, key, text, size), "pieces")
    by_length = pieces.groupBy("length").count().collect()
    plan = plan_sequences({r["length"]: r["count"] for r in by_length}, size)
    ranked = with_rank(pieces, ["length"], [key, "start"])

    names = [*pieces.columns, "sequence_id", "offset"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = plan[:, 0] << 48 | plan[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            _, first, each, sequence, offset = plan[np.searchsorted(starts, length << 48 | rank, "right") - 1].T
            turn, within = np.divmod(rank - first, each)
            columns = [*batch.columns[:-1], pa.array(sequence + turn), pa.array(offset + within * length)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint")
