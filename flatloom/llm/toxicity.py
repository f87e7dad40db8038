"""Toxicity scores by FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Training visits a bounded sample of labelled texts in a fixed order. Every feature has its own learning rate, and the
L1 term keeps most weights at exactly zero, so the model is a short list of hashes and weights that each task holds.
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
from flatloom.llm.text_hashes import Texts, mixed, text_slices, words_of

_PAIR, _SKIP = np.uint64(0xA24BAED4963EE407), np.uint64(0x9FB21C651E98DF25)


@dataclass
class ToxicityModel:
    """Sorted feature hashes with their weights, the log odds of a text without any, and how many texts taught them."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    n_examples: int


def text_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature hash) of each word, pair of neighbours, and pair with one word between; A-Z count as a-z."""
    words = words_of(texts, lower=True)
    text = np.repeat(np.arange(len(texts.offsets) - 1), np.diff(words.bounds))
    hashes, owners = [words.hashes], [text]
    for gap, salt in ((1, _PAIR), (2, _SKIP)):
        same = text[gap:] == text[:-gap]
        hashes.append(mixed(words.hashes[:-gap] * salt + words.hashes[gap:])[same])
        owners.append(text[gap:][same])
    return np.concatenate(owners), (np.concatenate(hashes) >> np.uint64(32)).astype(np.uint32)


def fit_ftrl(examples: list[np.ndarray], labels: np.ndarray, *, alpha: float = 2.0, beta: float = 1.0,
             l1: float = 3.0, l2: float = 0.01, passes: int = 6,
             min_examples: int = 3) -> tuple[np.ndarray, np.ndarray, float]:
    """Feature hashes, weights and bias of a logistic regression; an example is its distinct feature hashes.

    Features in fewer than `min_examples` texts are left out: they would only learn those texts by heart.
    """
    every = np.concatenate([*examples, np.empty(0, np.uint32)])
    known, counts = np.unique(every, return_counts=True)
    known = known[counts >= min_examples]
    places = np.searchsorted(known, every).astype(np.int32)
    used = np.append(known, every[:1])[places] == every if len(known) else np.zeros(len(every), bool)
    ends = np.cumsum(used)[np.cumsum([len(e) for e in examples]) - 1] if len(every) else []
    rows = np.split(places[used], ends[:-1])
    z, n = np.zeros(len(known)), np.zeros(len(known))
    bias, bias_n = 0.0, 1.0

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + np.sqrt(n)) / alpha + l2)

    for _ in range(passes):
        for row, label in zip(rows, labels):
            z_row, n_row = z[row], n[row]
            w = weights(z_row, n_row)
            gradient = 1 / (1 + np.exp(-np.clip(bias + w.sum(), -30, 30))) - label
            squared = gradient * gradient
            z[row] = z_row + gradient - (np.sqrt(n_row + squared) - np.sqrt(n_row)) / alpha * w
            n[row] = n_row + squared
            bias_n += squared
            bias -= alpha * gradient / np.sqrt(bias_n)
    w = weights(z, n)
    return known[w != 0], w[w != 0].astype(np.float32), bias


def train_toxicity(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", per_class: int = 4000) -> ToxicityModel:
    """Learns from at most `per_class` labelled texts of each class (0 and 1), chosen by hash.

    Labels that are null or neither 0 nor 1 are left out. Without labelled texts the model scores every text 0.5.
    """
    chosen = sample_by_class(labels.filter(F.col(label_col).isin(0, 1)), id_col, label_col, per_class)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).join(
        F.broadcast(chosen.withColumnRenamed(id_col, "id")), "id")  # 2 * per_class narrow rows at most

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                owners, hashes = text_features(part)
                pairs = np.unique(owners.astype(np.uint64) << np.uint64(32) | hashes)
                cuts = np.searchsorted(pairs >> np.uint64(32), np.arange(len(part.offsets)))
                packed = pairs.astype(np.uint32)
                rows = batch.slice(part.first, len(part.offsets) - 1)
                yield pa.RecordBatch.from_arrays([
                    rows.column("id").cast(pa.int64()), rows.column("label").cast(pa.int32()),
                    rows.column("stands_for"),
                    pa.array([packed[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())],
                    ["id", "label", "stands_for", "features"])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for batch in batches for r in batch.to_pylist()]
        rows.sort(key=lambda r: (hash((r["id"], 1)), r["features"]))
        truth = np.array([r["label"] for r in rows], float)
        counts = np.array([r["stands_for"] for r in rows], float)
        features, weights, bias = fit_ftrl([np.frombuffer(r["features"], np.uint32) for r in rows], truth)
        if 0 < truth.sum() < len(truth):  # the sample holds more of one class than all labelled rows do
            bias += np.log(counts[truth == 1].mean()) - np.log(counts[truth == 0].mean())
        yield pa.RecordBatch.from_pylist(
            [{"features": features.tobytes(), "weights": weights.tobytes(), "bias": float(bias),
              "n_examples": len(rows)}])

    model = (texts.select("id", "label", "stands_for", "text")
             .mapInArrow(examples, "id bigint, label int, stands_for bigint, features binary")
             .repartition(1).mapInArrow(fitted, "features binary, weights binary, bias double, n_examples bigint").first())
    if model is None:
        return ToxicityModel(np.empty(0, np.uint32), np.empty(0, np.float32), 0.0, 0)
    return ToxicityModel(np.frombuffer(bytes(model.features), np.uint32),
                         np.frombuffer(bytes(model.weights), np.float32), model.bias, model.n_examples)


def score_texts(model: ToxicityModel, texts: Texts) -> np.ndarray:
    """The probability that each text is toxic. A feature counts once, however often it occurs."""
    likely = np.zeros(1 << 20, bool)  # most features have no weight; a small table tells nearly all of them
    likely[model.features & np.uint32(0xFFFFF)] = True
    owners, hashes = text_features(texts)
    found = np.flatnonzero(likely[hashes & np.uint32(0xFFFFF)])
    pairs = np.unique(owners[found].astype(np.uint64) << np.uint64(32) | hashes[found])
    owners, hashes = (pairs >> np.uint64(32)).astype(np.int64), pairs.astype(np.uint32)
    odds = np.full(len(texts.offsets) - 1, model.bias)
    if len(model.features):
        place = np.minimum(np.searchsorted(model.features, hashes), len(model.features) - 1)
        odds += np.bincount(owners, np.where(model.features[place] == hashes, model.weights[place], 0), len(odds))
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def add_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """Adds a score from 0 to 1 to every row; null and empty texts get the score of a text without known features."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        column = pa.array(texts, pa.string(), from_pandas=True)
        return pd.Series(np.concatenate([score_texts(sent.value, t) for t in text_slices(column)] or [np.empty(0)]))

    return docs.withColumn(score_col, score(F.col(text_col)))
