"""Language identification with error-correcting output codes.

Every language has a codeword. Each of its bits splits the languages in two, and a binary classifier over letter
n-grams predicts that bit for a text. The nearest codeword wins, where a bit counts by how confidently and how reliably
it is predicted; a text whose two nearest codewords are nearly as far is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatloom.llm.sampling import sample_by_class
from flatloom.llm.text_hashes import Texts, text_slices

UNDETERMINED = "und"
_BUCKET_BITS = 15
_N_BUCKETS = 1 << _BUCKET_BITS
#: Bytes as they count in n-grams: lower-case letters, bytes of letters beyond ASCII, and 0 for all else.
_LETTERS = np.zeros(256, np.uint32)
_LETTERS[0x61:0x7B] = np.arange(0x61, 0x7B)
_LETTERS[0x41:0x5B] = np.arange(0x61, 0x7B)
_LETTERS[0x80:] = np.arange(0x80, 0x100)


@dataclass
class LanguageModel:
    """Languages with their codewords (-1 or 1 per bit), n-gram weights per bit, and how much each bit counts."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray
    scale: float = 8.0


def codewords(n_languages: int, n_bits: int) -> np.ndarray:
    """Distinct rows of -1 and 1, far apart; every column holds both values where there are two languages or more."""
    if n_languages < 2:
        return np.ones((n_languages, n_bits), np.int8)
    random, best, best_distance = np.random.default_rng(11), None, -1
    for _ in range(200):
        codes = random.choice(np.array([-1, 1], np.int8), (n_languages, n_bits))
        lone = np.abs(codes.sum(0)) == n_languages
        codes[0, lone] *= -1
        distance = ((n_bits - codes.astype(int) @ codes.T) // 2 + n_bits * np.eye(n_languages, dtype=int)).min()
        if distance > best_distance:
            best, best_distance = codes, distance
    return best


def ngram_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the three letters that end at each byte, and which texts hold any letter byte.

    Case doesn't count for A-Z and the two-byte capitals of Latin-1. N-grams don't reach into the text before.
    """
    letters = _LETTERS[texts.octets]
    capital = (texts.octets[1:] >= 0x80) & (texts.octets[1:] < 0x9F) & (texts.octets[:-1] == 0xC3)
    letters[1:][capital] += 0x20
    grams = letters.copy()
    grams[1:] += letters[:-1] * np.uint32(257)
    grams[2:] += letters[:-2] * np.uint32(65_537)
    firsts = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    for shift in (0, 1):
        at = firsts + shift
        grams[at[at < len(grams)]] = 0
    sums = np.concatenate([[0], np.cumsum(letters > 0)])
    return (grams * np.uint32(2_654_435_769)) >> np.uint32(32 - _BUCKET_BITS), np.diff(sums[texts.offsets]) > 0


def train_languages(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    per_language: int = 1000, n_bits: int = 15) -> LanguageModel:
    """Learns from at most `per_language` whole texts of each language, chosen by hash; null texts and languages don't count."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    chosen = sample_by_class(rows.filter("text is not null"), "id", "lang", per_language)
    texts = rows.select("id", "text").join(F.broadcast(chosen), "id").select("label", "text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = batch.column("label").to_pylist()
            for part in text_slices(batch.column("text"), 1):  # one text at a time
                buckets, _ = ngram_buckets(part)
                counts = np.bincount(buckets, minlength=_N_BUCKETS)
                label = labels[part.first]
                totals[label] = totals.get(label, 0) + counts / max(1, counts.sum())
        if totals:
            yield pa.RecordBatch.from_pylist([{"lang": k, "shares": v.tobytes()} for k, v in totals.items()])

    # The sample is bounded, so a few tasks suffice and the driver gets a few vectors per language.
    found = texts.repartition(8).mapInArrow(counted, "lang string, shares binary").collect()
    languages = sorted({r.lang for r in found})
    codes = codewords(len(languages), n_bits)
    shares = np.zeros((len(languages), _N_BUCKETS))
    for r in found:
        shares[languages.index(r.lang)] += np.frombuffer(bytes(r.shares))
    shares = (shares + 1e-9) / np.maximum(shares.sum(1, keepdims=True), 1e-9)
    ones, zeros = (codes.T == 1).astype(float), (codes.T == -1).astype(float)
    ones, zeros = ones / np.maximum(ones.sum(1, keepdims=True), 1), zeros / np.maximum(zeros.sum(1, keepdims=True), 1)
    floor = 1e-6
    weights = np.log((ones @ shares + floor) / (zeros @ shares + floor)).T if languages else np.zeros((_N_BUCKETS, n_bits))
    # A bit is trusted by the least margin with which it tells a language that it was taught.
    margins = (shares @ weights) * codes if languages else np.zeros((0, n_bits))
    trust = np.clip(margins.min(0, initial=1.0), 0.05, None)
    return LanguageModel(languages, codes, weights.astype(np.float32), (trust / trust.mean()).astype(np.float32))


def classify(model: LanguageModel, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text the number of its language, a score from 0 to 1, and the same score of the second nearest."""
    buckets, lettered = ngram_buckets(texts)
    n_texts, filled = len(texts.offsets) - 1, np.diff(texts.offsets) > 0
    margins = np.zeros((n_texts, model.weights.shape[1]), np.float32)
    if filled.any():
        for bit, weights in enumerate(np.ascontiguousarray(model.weights.T)):
            margins[filled, bit] = np.add.reduceat(weights[buckets], texts.offsets[:-1][filled])
    margins /= np.maximum(np.diff(texts.offsets), 1)[:, None]
    losses = np.log1p(np.exp(-model.scale * margins[:, None, :] * model.codes[None])) @ model.trust
    nearness = np.exp(losses.min(1, keepdims=True) - losses)
    scores = nearness / nearness.sum(1, keepdims=True)
    order = np.argsort(-scores, axis=1, kind="stable")
    first = np.where(lettered, order[:, 0], -1)
    second = scores[np.arange(n_texts), order[:, 1]] if scores.shape[1] > 1 else np.zeros(n_texts)
    return first, scores[np.arange(n_texts), order[:, 0]], second


def add_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", ambiguous_at: float = 0.8) -> DataFrame:
    """Adds `language`: a struct of lang, score (0 to 1) and ambiguous (the runner-up has `ambiguous_at` of the score).

    A text that is null or has no letter is `und` with score 0 and not ambiguous; so is every text if the model knows
    no language.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def language(texts: pd.Series) -> pd.DataFrame:
        known = sent.value
        column = pa.array(texts, pa.string(), from_pandas=True)
        out = []
        for part in text_slices(column) if known.languages else ():
            first, score, second = classify(known, part)
            for i in np.flatnonzero(first >= 0):  # bytes beyond ASCII may be no letters
                octets = part.octets[part.offsets[i]: part.offsets[i + 1]]
                if _LETTERS[octets[octets < 0x80]].any():
                    continue
                if not any(map(str.isalpha, octets.tobytes().decode())):
                    first[i] = -1
            names = np.array([*known.languages, UNDETERMINED], object)[first]
            out.append(pd.DataFrame({"lang": names, "score": np.where(first < 0, 0.0, score),
                                     "ambiguous": (first >= 0) & (second >= ambiguous_at * score)}))
        if not out:
            return pd.DataFrame({"lang": [UNDETERMINED] * len(texts), "score": 0.0, "ambiguous": False})
        return pd.concat(out, ignore_index=True)

    return docs.withColumn("language", language(F.col(text_col)))
