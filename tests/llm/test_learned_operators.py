"""Classifiers on held-out rows and vectors against all cosines; all rows are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from flatloom.llm.language_codes import add_language, train_languages
from flatloom.llm.near_vectors import near_vectors
from flatloom.llm.sampling import held_out
from flatloom.llm.toxicity import add_toxicity, train_toxicity

ODD = [(9001, None), (9002, ""), (9003, "123 !"), (9004, "…")]


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    words = {"aa": "the with and they house".split(), "bb": "der mit und sie haus".split(), "cc": "el con y ellos casa".split()}
    rows = [(i, " ".join(rng.choices(words[lang], k=30)), lang) for i in range(600) for lang in [rng.choice("abc") * 2]]
    docs = spark.createDataFrame(rows + [(i, t, None) for i, t in ODD], "doc_id bigint, text string, lang string")
    model = train_languages(docs.filter(~held_out("doc_id")))
    found = {r.doc_id: r.language for r in add_language(docs, model).collect()}
    assert all(found[i].lang == lang and 0 <= found[i].score <= 1 for i, _, lang in rows)
    assert {found[i].lang for i, _ in ODD} == {"und"}
    untaught = train_languages(docs.limit(0))
    assert {r.language.lang for r in add_language(docs, untaught).collect()} == {"und"}


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(3)
    rows = []
    for i in range(800):
        text = rng.choices([f"word{k}" for k in range(200)], k=60)
        toxic = i % 5 == 0
        if toxic:  # made-up stand-ins for insults
            text[10:12] = rng.choices(["grumbleface", "nitwitted", "blockhead"], k=2)
        rows.append((i, " ".join(text), int(toxic)))
    docs = spark.createDataFrame([r[:2] for r in rows] + ODD, "doc_id bigint, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(9001, None), (9002, 7)], "doc_id bigint, toxic int")
    model = train_toxicity(docs, labels.filter(~held_out("doc_id")))
    found = {r.doc_id: r.toxicity for r in add_toxicity(docs, model).collect()}
    assert np.mean([(found[i] >= 0.3) == bool(t) for i, _, t in rows]) > 0.98
    assert all(0 <= found[i] < 0.3 for i, _ in ODD)
    assert add_toxicity(docs, train_toxicity(docs, labels.limit(0))).first().toxicity == 0.5


def test_near_vectors_find_all_links(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((20, 16))
    vectors = [(centres[i % 20] + rng.normal(0, 0.12, 16)).tolist() for i in range(300)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(400 + i, vectors[0], 0) for i in range(5)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15]
    unlinked = [(500 + i, v, 0) for i, v in enumerate(odd)] + [(600, vectors[0], None)]
    frame = spark.createDataFrame(rows + unlinked, "vec_id bigint, embedding array<double>, label int")
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    found = {r.vec_id: r for r in near_vectors(frame, block=8).collect()}
    assert [found[r[0]].n_links for r in rows] == (near.sum(1) - 1).tolist()
    assert all(found[rows[a][0]].component_id == found[rows[b][0]].component_id for a, b in zip(*np.nonzero(near)))
    assert all(found[i].n_links == 0 and found[i].kept for i, _, _ in unlinked)
    assert near_vectors(frame.limit(0)).count() == 0


def test_near_vectors_find_isolated_pairs_around_a_common_direction(spark):
    """One large label whose vectors all point nearly the same way, with pairs that have no other neighbour."""
    rng = np.random.default_rng(6)

    def unit(x):
        return x / np.linalg.norm(x, axis=-1, keepdims=True)

    single = unit(3 * unit(rng.standard_normal(64)) + unit(rng.standard_normal((6000, 64))))
    vectors = np.concatenate([single, unit(single[:500] + 0.18 * unit(rng.standard_normal((500, 64))))])
    near = vectors @ vectors.T >= 0.98
    np.fill_diagonal(near, False)
    assert near.sum() == 1000  # each planted pair from both sides, and nothing else
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)],
                                  "vec_id bigint, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(frame).collect()}
    assert found == {i: (int(i < 500 or i >= 6000), i - 6000 if i >= 6000 else i) for i in range(len(vectors))}
