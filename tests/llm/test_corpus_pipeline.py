"""Stages of the corpus pipeline on small tables made up for the tests."""

from __future__ import annotations

import random

from corpus_pipeline import drop_contaminated, drop_similar, drop_toxic

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], DOCS)


def made_up_text(seed: int) -> str:
    return " ".join(random.Random(seed).choices([f"word{k}" for k in range(500)], k=150))


def kept(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_all_documents_stay_without_labels(spark, tmp_path):
    rows = [(1, made_up_text(1)), (2, made_up_text(2))]
    for name, labels in (("none", []), ("others", [(77, 3, 1), (78, 3, 0)])):
        spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        assert kept(drop_toxic(spark, documents(spark, rows), f"{tmp_path}/{name}")) == rows


def test_documents_without_an_id_are_compared_like_others(spark, tmp_path):
    a, b, c = map(made_up_text, (1, 2, 3))
    docs = documents(spark, [(None, a), (None, a + " end"), (None, b), (5, b + " end"), (None, c), (6, made_up_text(4))])
    found = kept(drop_similar(spark, docs, ""))
    assert len(found) == 4 and {(5, b + " end"), (None, c), (6, made_up_text(4))} < set(found)
    assert {t for i, t in found if i is None and t != c} < {a, a + " end"}
    item = " ".join(c.split()[20:40])
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert kept(drop_contaminated(spark, docs, str(tmp_path))) == kept(docs.filter(docs.text != c))


def test_repeated_rows_stay_once(spark):
    rows = [(1, made_up_text(1)), (2, made_up_text(2)), (None, made_up_text(3))]
    assert kept(drop_similar(spark, documents(spark, rows * 3), "")) == sorted(rows, key=str)
