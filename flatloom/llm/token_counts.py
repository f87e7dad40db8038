"""Token counts of texts, kept in a cache so that no text is encoded twice by one tokenizer.

The cache is a Parquet folder with a row for each tokenizer version and text, both known by their SHA-256. A run looks
all texts up, encodes one copy of each that is missing, and appends the counts. Texts that a tokenizer can't tell apart
share a row: if it treats every run of white space as one space, so does the digest.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, __version__

from flatloom.llm.staging import path_exists, stored

CACHE_SCHEMA = "digest binary, n_tokens bigint, tokenizer string"
_LOADED: dict[str, Tokenizer] = {}


def tokenizer_version(tokenizer: bytes) -> str:
    """A digest of a tokenizer file and of the library that reads it: either can change the counts."""
    return hashlib.sha256(__version__.encode() + b"\0" + tokenizer).hexdigest()


def folds_spaces(tokenizer: bytes) -> bool:
    """Whether the tokenizer itself turns each run of white space into one space."""
    normalizer = json.loads(tokenizer).get("normalizer") or {}
    steps = normalizer.get("normalizers", [normalizer])
    return any(s.get("type") == "Replace" and s["pattern"] == {"Regex": r"\s+"} and s["content"] == " " for s in steps)


def _loaded(version: str, tokenizer: bytes) -> Tokenizer:
    """The tokenizer, loaded once in each worker."""
    if version not in _LOADED:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        _LOADED.clear()
        _LOADED[version] = Tokenizer.from_buffer(tokenizer)
        _LOADED[version].no_truncation()
        _LOADED[version].no_padding()
    return _LOADED[version]


def read_token_cache(spark: SparkSession, cache_path: str, version: str) -> DataFrame:
    """digest and n_tokens of the texts that this tokenizer version has counted; none if the cache doesn't exist.

    Runs at the same time can each append a text; it still has one row here.
    """
    if not path_exists(spark, cache_path):
        return spark.createDataFrame([], "digest binary, n_tokens bigint")
    rows = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).filter(F.col("tokenizer") == version)
    return rows.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, cache_path: str, tokenizer_file: str, *, id_col: str = "doc_id",
                 text_col: str = "text", batch_bytes: int = 1 << 20) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8) and n_tokens, without tokens that the tokenizer would add.

    Brings the cache up to date first. Names of special tokens inside a text count as the tokenizer's default has it.
    Null texts count as empty: 0 bytes, 0 tokens. Repeated rows stay separate rows; rows without an id are counted too.
    Other columns are ignored, and an empty table gives no rows. A text is encoded whole, so a worker needs some
    hundred times the memory of the longest one.
    """
    spark, content = docs.sparkSession, Path(tokenizer_file).read_bytes()
    version, tokenizer = tokenizer_version(content), docs.sparkSession.sparkContext.broadcast(content)

    def digest(text: Column) -> Column:
        return F.unhex(F.sha2(F.regexp_replace(text, r"[\t-\r ]+", " ") if folds_spaces(content) else text, 256))

    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    texts = texts.withColumn("digest", digest(F.col("text")))
    places = stored(texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest"), "text-digests")
    distinct = places.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    missing = distinct.join(read_token_cache(spark, cache_path, version), "digest", "left_anti")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _loaded(version, tokenizer.value).encode_batch_fast
        for batch in batches:
            digests, rows = batch.column("digest"), batch.column("text")
            first = size = 0
            for i, text in enumerate(rows):
                size += len(text.as_buffer())
                if size >= batch_bytes or i + 1 == len(rows):
                    found = encode(rows[first: i + 1].to_pylist(), add_special_tokens=False)
                    yield pa.RecordBatch.from_arrays([digests[first: i + 1], pa.array(map(len, found), pa.int64())],
                                                     ["digest", "n_tokens"])
                    first, size = i + 1, 0

    # An id may stand for several texts, and a text for rows without an id, so both columns must match.
    same = texts["doc_id"].eqNullSafe(missing["doc_id"]) & (texts["digest"] == missing["digest"])
    (texts.join(missing, same, "left_semi").select("digest", "text")
     .mapInArrow(counted, "digest binary, n_tokens bigint").withColumn("tokenizer", F.lit(version))
     .write.mode("append").partitionBy("tokenizer").parquet(cache_path))
    # Stored, so that Spark can split the rows of a text with very many copies in the last join.
    known = stored(distinct.select("digest").join(read_token_cache(spark, cache_path, version), "digest"), "text-counts")
    return places.join(known, "digest", "left").select("doc_id", "n_bytes", "n_tokens")
