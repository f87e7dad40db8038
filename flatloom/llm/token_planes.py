"""A store of token ids: fixed-size blocks of ids, transposed into byte or bit planes, each compressed with zstandard.

High bytes of neighbouring ids are nearly equal, so planes compress far better than whole ids. The store is a folder:

- `blocks`: one row per block with its planes and the documents that start in it. All blocks of a part hold
  `block_ids` ids but the last. Parts follow each other in ascending document order.
- `index`: one row per block with the number of its first id in the whole store, to find any id without decoding.

Both are Parquet, so Spark's commit protocol leaves no half-written store when a task is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatloom.llm.token_encoding import shared_encoder

BLOCKS_SCHEMA = (
    "part int, block int, n_ids int, planes array<binary>, doc_ids array<bigint>, doc_starts array<bigint>"
)
_ARROW = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int32()), ("planes", pa.list_(pa.binary())),
    ("doc_ids", pa.list_(pa.int64())), ("doc_starts", pa.list_(pa.int64())),
])


def to_planes(ids: np.ndarray, kind: str = "byte", level: int = 3) -> list[bytes]:
    """Compressed planes of unsigned 32-bit ids: 4 byte planes, or 32 bit planes, lowest first."""
    octets = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if kind == "byte":
        planes = octets.T
    elif kind == "bit":
        planes = np.packbits(np.unpackbits(octets, axis=1, bitorder="little").T, axis=1, bitorder="little")
    else:
        raise ValueError(f"unknown kind of plane: {kind}")
    pack = zstandard.ZstdCompressor(level=level).compress
    return [pack(np.ascontiguousarray(p).tobytes()) for p in planes]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids that `to_planes` was given."""
    unpack = zstandard.ZstdDecompressor().decompress
    rows = np.stack([np.frombuffer(unpack(p), np.uint8) for p in planes]) if n_ids else np.empty((4, 0), np.uint8)
    if len(planes) == 32 and n_ids:
        bits = np.unpackbits(rows, axis=1, bitorder="little")[:, :n_ids]
        rows = np.packbits(bits.T, axis=1, bitorder="little").T
    return np.ascontiguousarray(rows.T).view("<u4").reshape(-1)


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str, *, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", block_ids: int = 65_536, planes: str = "byte") -> None:
    """Writes the token ids of every document, in ascending order of its id, each followed by `end_id`.

    A null text counts as an empty one: its document holds `end_id` alone. Repeated document ids stay separate
    documents next to each other. Other columns are ignored. An empty table gives a store without blocks.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_bytes())

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = shared_encoder(tokenizer.value), TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        held, n_done, block = bytearray(), 0, 0
        ids: list[int] = []
        starts: list[int] = []

        def row(size: int) -> pa.RecordBatch:
            cut = np.searchsorted(starts, n_done + size)
            values = np.frombuffer(bytes(held[: 4 * size]), "<u4")
            made = {"part": part, "block": block, "n_ids": size, "planes": to_planes(values, planes),
                    "doc_ids": ids[:cut], "doc_starts": starts[:cut]}
            del held[: 4 * size], ids[:cut], starts[:cut]
            return pa.RecordBatch.from_pylist([made], schema=_ARROW)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids.append(doc_id.as_py())
                starts.append(n_done + len(held) // 4)
                held += encoder.encode(text.as_py() or "") + end
                while len(held) >= 4 * block_ids:
                    yield row(block_ids)
                    n_done, block = n_done + block_ids, block + 1
        if held:
            yield row(len(held) // 4)

    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    ordered.mapInArrow(blocks, BLOCKS_SCHEMA).write.option("compression", "none").parquet(f"{path}/blocks")

    spark = docs.sparkSession
    sizes = spark.read.schema(BLOCKS_SCHEMA).parquet(f"{path}/blocks").select("part", "block", "n_ids")
    # One row per writing task; only these few rows meet in one place.
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n")).withColumn(
        "part_start", F.sum("n").over(Window.orderBy("part")) - F.col("n"))
    within = Window.partitionBy("part").orderBy("block")
    (sizes.join(parts.select("part", "part_start"), "part")
     .withColumn("first_id", F.col("part_start") + F.sum("n_ids").over(within) - F.col("n_ids"))
     .select("part", "block", "first_id", "n_ids", "part_start").write.parquet(f"{path}/index"))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a store: doc_id, start (ids of all documents before it) and ids (little-endian uint32)."""
    blocks = spark.read.schema(BLOCKS_SCHEMA).parquet(f"{path}/blocks")
    index = spark.read.schema("part int, block int, part_start bigint").parquet(f"{path}/index")
    parts = index.filter("block = 0").select("part", "part_start")  # one row per task that wrote the store

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, begun, pieces = None, 0, None, []

        def closed() -> list[tuple[int, int, bytes]]:
            return [] if begun is None else [(*begun, b"".join(pieces))]

        for batch in batches:
            for row in batch.to_pylist():
                out = []
                if row["part"] != part:
                    out, part, start, begun, pieces = closed(), row["part"], 0, None, []
                octets = from_planes(row["planes"], row["n_ids"]).tobytes()
                at = 0
                for doc_id, doc_start in zip(row["doc_ids"], row["doc_starts"]):
                    cut = 4 * (doc_start - start)
                    pieces.append(octets[at:cut])
                    out += closed()
                    at, begun, pieces = cut, (doc_id, row["part_start"] + doc_start), []
                pieces.append(octets[at:])
                start += row["n_ids"]
                yield _document_rows(out)
        yield _document_rows(closed())

    return (blocks.join(F.broadcast(parts), "part")
            .select("part", "block", "n_ids", "planes", "doc_ids", "doc_starts", "part_start")
            .repartition("part").sortWithinPartitions("part", "block")
            .mapInArrow(documents, "doc_id bigint, start bigint, ids binary"))


def _document_rows(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    ids, starts, octets = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(octets, pa.binary())],
        ["doc_id", "start", "ids"])
