"""Queries over a folder of Parquet tables (`documents`, `embeddings`, `benchmark`, `labels`).

Each takes (spark, tables_dir) and applies one operator of this package to a whole table, with the settings used in
production. Digest columns are derived here from the operators' outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatloom.llm.contamination import find_contamination
from flatloom.llm.filter_audit import audit_orders, count_failures, quality_failures
from flatloom.llm.language_codes import add_language, train_languages
from flatloom.llm.near_vectors import near_vectors
from flatloom.llm.packing import pack_documents
from flatloom.llm.repeated_bytes import remove_repeated_bytes
from flatloom.llm.repeated_windows import remove_repeated_windows
from flatloom.llm.sampling import held_out
from flatloom.llm.secret_ledger import find_secrets
from flatloom.llm.similar_sets import similar_documents
from flatloom.llm.staging import scratch_path
from flatloom.llm.target_sampling import draw_like_target
from flatloom.llm.token_counts import count_tokens
from flatloom.llm.token_planes import read_token_store, write_token_store
from flatloom.llm.toxicity import add_toxicity, train_toxicity


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_store_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the token store of all documents and returns, per document, what it reads back from the files."""
    path = scratch_path(spark, "token-store")
    write_token_store(_table(spark, tables_dir, "documents"), path, _tokenizer_file(), end_id=2)
    return read_token_store(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs all documents into sequences of 1024 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"), _tokenizer_file(), end_id=0).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Scores all documents with a model that never saw the labels of the held-out quarter."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = train_toxicity(docs, labels.filter(~held_out("doc_id")))
    return add_toxicity(docs.select("doc_id", "text"), model, score_col="score").select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicts the language of all documents with a model that never saw the held-out quarter."""
    docs = _table(spark, tables_dir, "documents")
    model = train_languages(docs.filter(~held_out("doc_id")))
    return add_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out("doc_id").alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score",
        "language.ambiguous")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents, scanned into a new ledger. The base digest covers the first three rules."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, scratch_path(spark, "secret-ledger")).drop("text")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["rule"], s["start"], s["end"])), ",")

    def count(rule):
        return F.size(F.filter("secrets", lambda s: s["rule"] == rule)).cast("long")

    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"),
                        F.sha2(joined(F.filter("secrets", lambda s: s["rank"] < 3)), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of all documents that lie inside a window of ten words of any benchmark item, and those items."""
    found = find_contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.col("n_words").cast("long"), F.col("n_hit").cast("long"),
                        F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups all documents that share nine tenths of their three-word shingles, directly or through others."""
    return similar_documents(_table(spark, tables_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links all embeddings of equal label with a cosine of 0.98 or more."""
    return near_vectors(_table(spark, tables_dir, "embeddings"))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removes from all documents the words of every passage of 35 words or more that occurs more than once."""
    return remove_repeated_windows(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_strings_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removes from all documents the bytes of strings of 50 bytes or more that an earlier document holds."""
    return remove_repeated_bytes(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def filter_order_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each source of the documents, at each step of every order of applying them."""
    docs = _table(spark, tables_dir, "documents")
    counts = count_failures(docs, quality_failures(F.col("text")), _table(spark, tables_dir, "labels"))
    return audit_orders(counts, "ABCDE")


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 2048) -> DataFrame:
    """Token counts of all documents through a new cache, and whether they exceed a model's context."""
    docs = _table(spark, tables_dir, "documents")
    found = count_tokens(docs, scratch_path(spark, "token-counts"), _tokenizer_file("word_bpe_49k.json"))
    return found.withColumn("over_limit", F.col("n_tokens") > limit)


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draws a tenth of the documents, those most like the benchmark items."""
    return draw_like_target(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
