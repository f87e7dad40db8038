"""Prepares a training corpus from raw documents in five stages.

Each stage takes (spark, docs, sf_dir) and works on all that the one before kept; `sf_dir` holds the tables `labels`
and `benchmark`. All but the last return the columns of `documents`. Rows with equal doc_id must be equal.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatloom.llm.contamination import find_contamination
from flatloom.llm.packing import pack_documents
from flatloom.llm.secret_ledger import find_secrets, redact
from flatloom.llm.similar_sets import similar_documents
from flatloom.llm.staging import scratch_path, stored
from flatloom.llm.toxicity import add_toxicity, train_toxicity


def _with_key(docs: DataFrame) -> DataFrame:
    """Adds `_key`: the doc_id or, where that is null, a hash of the whole row, which is above all ids in use."""
    hashed = F.xxhash64(*docs.columns).bitwiseAND((1 << 62) - 1).bitwiseOR(1 << 62)
    return docs.withColumn("_key", F.coalesce("doc_id", hashed))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents with a toxicity below 0.3, as learned from all labels; all of them if no document has a label."""
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    if not model.n_examples:
        return docs
    return add_toxicity(docs, model, score_col="_toxicity").filter("_toxicity < 0.3").drop("_toxicity")


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document of smallest id of each group that shares four fifths of its five-word shingles.

    One without an id is kept if no document of its group has one. Of repeated rows one is kept.
    """
    keyed = _with_key(docs)
    groups = similar_documents(keyed, percent=80, shingle_words=5, id_col="_key")
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("_key"))
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that hold no ten consecutive words of a benchmark item."""
    keyed = _with_key(docs)
    found = find_contamination(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col="_key")
    return keyed.join(found.filter("n_hit > 0").select(F.col("doc_id").alias("_key")), "_key", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps all documents and replaces the secrets in their texts."""
    found = find_secrets(docs, scratch_path(spark, "secret-ledger"))
    text = F.when(F.size("secrets") > 0, redact(F.col("text"), F.col("secrets"))).otherwise(F.col("text"))
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return (found.withColumn("text", text).withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
            .select(docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the token ids of all documents into sequences of 1024."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("keep one of similar documents", drop_similar),
    ("drop contaminated documents", drop_contaminated),
    ("mask secrets", mask_secrets),
    ("pack into sequences", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages over the table `documents`; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
