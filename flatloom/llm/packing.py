"""Packs documents into training sequences of equal length and nearly equal attention cost.

Attention inside a document costs a linear and a quadratic share of its length. Documents go, longest first, to the
sequence of lowest estimated cost that still has room; what doesn't fit is cut and goes on in the next one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatloom.llm.token_encoding import shared_encoder

PIECES_SCHEMA = "doc_id bigint, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64())])


def balance(lengths: list[int], capacity: int, linear: float, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of documents with these lengths.

    Uses the least number of sequences; all are full but for less than `capacity` tokens in total. Whole sequences
    are cut from the front of long documents first; the rests are balanced. Equal lengths keep their order.
    """
    pieces, rests = [], []
    n_sequences = 0
    for doc, length in enumerate(lengths):
        whole = length // capacity
        pieces += [(doc, i * capacity, capacity, n_sequences + i, 0) for i in range(whole)]
        n_sequences += whole
        if length % capacity:
            rests.append((length % capacity, doc, whole * capacity))
    open_sequences = [(0.0, n_sequences + i, 0) for i in range(-(-sum(r[0] for r in rests) // capacity))]
    for rest, doc, start in sorted(rests, key=lambda r: -r[0]):
        while rest:
            cost, sequence, used = heapq.heappop(open_sequences)
            size = min(rest, capacity - used)
            pieces.append((doc, start, size, sequence, used))
            if used + size < capacity:
                heapq.heappush(open_sequences, (cost + linear * size + quadratic * size * size, sequence, used + size))
            rest, start = rest - size, start + size
    return pieces


def pack_documents(docs: DataFrame, tokenizer_file: str, *, end_id: int, sequence_tokens: int = 1024,
                   linear_cost: float = 1.0, quadratic_cost: float = 1 / 1024, id_col: str = "doc_id",
                   text_col: str = "text", group_tokens: int = 2_000_000) -> DataFrame:
    """One row per piece of a document: its token ids, where they start in it, and their sequence and offset there.

    Every task packs its own documents in groups of about `group_tokens`, so nothing is shuffled and memory stays
    bounded; each group leaves less than one sequence unfilled. A null text counts as empty: the document is `end_id`
    alone. Repeated rows are packed as separate documents. An empty table gives no rows; other columns are ignored.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_bytes())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer.value)
        end = end_id.to_bytes(4, "little")
        next_sequence = TaskContext.get().partitionId() << 36  # tasks number their sequences apart
        held: list[tuple[int, bytes]] = []
        held_tokens = 0

        def packed() -> pa.RecordBatch:
            nonlocal next_sequence
            made = balance([len(ids) // 4 for _, ids in held], sequence_tokens, linear_cost, quadratic_cost)
            columns = zip(*((held[d][0], start, held[d][1][4 * start: 4 * (start + size)], len(held[d][1]) // 4,
                             next_sequence + sequence, offset) for d, start, size, sequence, offset in made))
            next_sequence += 1 + max(m[3] for m in made)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                held.append((doc_id.as_py(), encoder.encode(text.as_py() or "") + end))
                held_tokens += len(held[-1][1]) // 4
                if held_tokens >= group_tokens:
                    yield packed()
                    held, held_tokens = [], 0
        if held:
            yield packed()

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(pieces, PIECES_SCHEMA))
