"""Languages of a document as a mixture, estimated from character n-grams.

Training counts byte trigrams per language over all labelled texts. A document is taken as a mixture:
each of its words comes from one of the languages, with the likelihood of the word's trigrams. An
expectation-maximisation loop estimates the share of every language; languages are added to the set
one by one, largest share first, while the likelihood grows by more than a penalty.

How well the mixture explains a text tells whether it is in any learned language at all: if trigrams
drawn evenly would explain it better, it is not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.arrow import in_chunks, text_buffers
from ratinglab.llm.shingles import words_by_span

UNDETERMINED = "und"
FEATURES = 1 << 16
ROUNDS = 12
_LETTER = regex.compile(r"\p{L}")
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


@dataclass
class LanguageModel:
    """Log probability of each trigram class by language; the last row is for bytes that are no letters."""

    languages: list[str]
    log_p: np.ndarray


def trigrams(part: np.ndarray) -> np.ndarray:
    """Class of the trigram around each byte, FEATURES for bytes that are no letters; these count as spaces."""
    filled = _IS_LETTER[part]
    code = np.where(filled, _LOWER[part], np.uint32(32))
    around = code << np.uint32(8)
    around[1:] |= code[:-1] << np.uint32(16)
    around[0] |= np.uint32(32 << 16)
    around[:-1] |= code[1:]
    around[-1] |= np.uint32(32)
    return np.where(filled, (around * np.uint32(2654435761)) >> np.uint32(16), np.uint32(FEATURES))


def train_language_model(labelled: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Learn from every row with a language. The driver gets one count per language and trigram class."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in in_chunks(batches, "text"):
            data, offsets = text_buffers(batch.column("text"))
            languages, own = np.unique(batch.column("language").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            counts = np.zeros((len(languages), FEATURES + 1), np.int64)
            for part, _, _, start in words_by_span(data, offsets):
                owner = own[np.searchsorted(offsets, start + np.arange(len(part)), "right") - 1]
                np.add(counts, np.bincount(owner * (FEATURES + 1) + trigrams(part), minlength=counts.size).reshape(counts.shape), out=counts)
            for name, row in zip(languages.tolist(), counts, strict=True):
                totals[name] = totals.get(name, 0) + row
        for name, row in totals.items():
            seen = np.flatnonzero(row[:FEATURES])
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen)), pa.array(seen), pa.array(row[seen])], names=["language", "feature", "n"])

    rows = labelled.select(labelled[text].alias("text"), labelled[language].alias("language")).where("language is not null and text is not null")
    counted = rows.mapInArrow(count, "language string, feature bigint, n bigint").groupBy("language", "feature").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["language"].unique().tolist())
    n = np.full((FEATURES + 1, len(languages)), 0.5)
    np.add.at(n, (counted["feature"].to_numpy(np.int64), np.searchsorted(languages, counted["language"].to_numpy(str)) if languages else []), counted["n"].to_numpy(float))
    log_p = np.log(n / n.sum(0)).astype(np.float32)
    log_p[FEATURES] = 0
    return LanguageModel(languages, log_p)


def word_likelihoods(data: np.ndarray, offsets: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Likelihood of each word by language, relative to its best language, and the bounds of the texts.

    Then for each word its letters and by how much its best language explains it better than trigrams
    drawn evenly (a difference of logarithms).
    """
    found, places = [np.empty((0, len(model.languages)), np.float32)], [np.empty(0, np.int64)]
    letters, gains = [np.empty(0, np.int64)], [np.empty(0)]
    for part, _, begins, start in words_by_span(data, offsets):
        classes = trigrams(part)
        log_p = np.add.reduceat(model.log_p[classes], begins, axis=0)
        best = log_p.max(1)
        found.append(np.exp(log_p - best[:, None]))
        places.append(begins + start)
        letters.append(np.add.reduceat((classes < FEATURES).astype(np.int64), begins))
        gains.append(best + letters[-1] * np.log(FEATURES))
    words = np.maximum(np.concatenate(found), np.float32(1e-12))
    return words, np.searchsorted(np.concatenate(places), offsets), np.concatenate(letters), np.concatenate(gains)


def mixture_shares(words: np.ndarray, sizes: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages and the log likelihood, for texts of ``sizes`` words each."""
    shares, starts = allowed / allowed.sum(1, keepdims=True), np.cumsum(sizes) - sizes
    shares = shares.astype(np.float32)
    for _ in range(ROUNDS):
        parts = np.repeat(shares, sizes, axis=0) * words
        total = parts.sum(1, keepdims=True)
        shares = np.add.reduceat(parts / total, starts, axis=0) / sizes[:, None].astype(np.float32)
    total = (np.repeat(shares, sizes, axis=0) * words).sum(1)
    return shares, np.add.reduceat(np.log(total, dtype=np.float64), starts)


def language_sets(words: np.ndarray, sizes: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Shares by text over the language set of best penalised likelihood, zero outside the set, and its log likelihood."""
    n, width = len(sizes), words.shape[1]
    full, _ = mixture_shares(words, sizes, np.ones((n, width), bool))
    order = np.argsort(-full, axis=1, kind="stable")
    best, best_value, likelihood = np.zeros((n, width), np.float32), np.full(n, -np.inf), np.zeros(n)
    active = np.arange(n)
    for k in range(1, width + 1):
        allowed = np.zeros((len(active), width), bool)
        np.put_along_axis(allowed, order[active, :k], True, 1)
        chosen = np.zeros(n, bool)
        chosen[active] = True
        own = words if chosen.all() else words[np.repeat(chosen, sizes)]
        shares, unpenalised = mixture_shares(own, sizes[active], allowed)
        value = unpenalised - penalty * k * np.log(sizes[active] + 1)
        better = value > best_value[active]
        active = active[better]
        if not len(active):
            break
        best[active], best_value[active], likelihood[active] = shares[better], value[better], unpenalised[better]
    return best, likelihood


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text", penalty: float = 2.0) -> DataFrame:
    """The languages of every whole text.

    Returns ``key``, ``languages`` (array of language and share, largest first), ``lang_pred`` (the
    language with the largest share), ``score`` (that share, 0 to 1) and ``fit``: by how much, per letter
    byte and as a difference of logarithms, this mixture explains the text better than trigrams drawn
    evenly. Well below zero the text is in none of the languages. A text that is null or has no letter, and
    every text under a model without languages, gets ``und``, score 0, no languages and no fit.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text"):
            data, offsets = text_buffers(batch.column("text"))
            found, fit = [[] for _ in range(batch.num_rows)], [None] * batch.num_rows
            if model.languages:
                words, bounds, letters, gains = word_likelihoods(data, offsets, model)
                sizes = np.diff(bounds)
                filled = np.flatnonzero(sizes)
                shares, gain, letters_in = [], [], []
                if len(filled):
                    shares, likelihood = language_sets(words, sizes[filled], penalty)
                    gain = likelihood + np.add.reduceat(gains, bounds[filled])
                    letters_in = np.add.reduceat(letters, bounds[filled])
                texts = batch.column("text")
                for row, own, above, n in zip(filled.tolist(), shares, gain, letters_in, strict=True):
                    if _LETTER.search(texts[row].as_py()):
                        fit[row] = float(above / n)
                        found[row] = [{"lang": model.languages[i], "share": min(1.0, float(own[i]))} for i in np.argsort(-own, kind="stable") if own[i] > 0]
            first = [f[0] if f else {"lang": UNDETERMINED, "share": 0.0} for f in found]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key"),
                    pa.array(found, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))),
                    pa.array([f["lang"] for f in first], pa.string()),
                    pa.array([f["share"] for f in first], pa.float64()),
                    pa.array(fit, pa.float64()),
                ],
                names=[key, "languages", "lang_pred", "score", "fit"],
            )

    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, languages array<struct<lang: string, share: double>>, lang_pred string, score double, fit double"
    return docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(identify, schema)
