"""Removes passages that occur more than once, judged by windows of consecutive words.

Every window has a minimiser, the smallest hash among the short word runs inside it. Consecutive windows mostly share
theirs and travel together, packed into one row, to the bucket that the minimiser names. Equal windows have equal
minimisers, so each bucket finds all repeats of its windows by sorting them. A minimiser that occurs once in the whole
corpus can't belong to a repeated window; such rows are dropped before anything is packed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatloom.llm.text_hashes import Words, sequence_hashes, text_slices, words_of

def sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Where the least of each `width` neighbouring values stands; the first place of equals."""
    def lower(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where(values[right] < values[left], right, left)

    places, reach = np.arange(len(values)), 1
    while 2 * reach <= width:
        places, reach = lower(places[:-reach], places[reach:]), 2 * reach
    rest = width - reach
    return lower(places[:-rest], places[rest:]) if rest else places


def packed_windows(words: Words, window: int, run: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one minimiser in one place: text, first word within it, number of windows, minimiser.

    Equal windows have theirs in the same place, so no run holds two of them. A run has `window - run + 1` at most.
    """
    n = len(words.hashes)
    none = np.empty(0, np.int64)
    if n < window:
        return none, none, none, none
    firsts = np.arange(n - run + 1)
    hashes = sequence_hashes(words.hashes, firsts, firsts + run)
    least = sliding_argmin(hashes, window - run + 1)
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    starts = np.flatnonzero(text[: n - window + 1] == text[window - 1:])
    heads = np.flatnonzero(np.diff(least[starts], prepend=-1))  # places differ between texts, too
    first = starts[heads]
    return (text[first], first - words.bounds[text[first]], np.diff(np.append(heads, len(starts))),
            hashes[least[first]].view(np.int64))


def remove_repeated_windows(docs: DataFrame, *, window: int = 35, minimiser_words: int = 12, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and kept, the words left over joined by one space.

    A word goes if any window of `window` words around it also starts elsewhere, be it in the same document. Words are
    what stands between ASCII white space. Null and empty texts have none; texts shorter than a window stay whole.
    Rows with equal ids must be equal; they count as repeats of each other.
    """
    most = window - minimiser_words + 1
    if not 1 <= most <= 63:
        raise ValueError("a minimiser must be shorter than its window, by 62 words at most")  # marks share one long
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for part in text_slices(batch.column("text")):
                text, first, size, key = packed_windows(words_of(part), window, minimiser_words)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(ids[part.first + text]), pa.array(first, pa.int32()), pa.array(size, pa.int32())],
                    ["key", "doc_id", "first", "size"])

    by_key = Window.partitionBy("key").orderBy("doc_id", "first")
    shared = (texts.mapInArrow(minimisers, "key bigint, doc_id bigint, first int, size int")
              .withColumn("shared", F.lag("size").over(by_key).isNotNull() | F.lead("size").over(by_key).isNotNull())
              .filter("shared")
              .groupBy("doc_id").agg(F.collect_set(F.struct("first", "size", "key")).alias("runs")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, runs = batch.column("doc_id").to_numpy(), batch.column("runs")
            for part in text_slices(batch.column("text")):
                words = words_of(part)
                own = runs.slice(part.first, len(part.offsets) - 1)
                text = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())
                first, size, key = (own.flatten().field(i).to_numpy() for i in range(3))
                places = np.repeat(words.bounds[text] + first - (np.cumsum(size) - size), size) + np.arange(size.sum())
                hashes = sequence_hashes(words.hashes, places, places + window).view(np.int64)
                ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(ids[part.first + text]), pa.array(first),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes))], ["key", "doc_id", "first", "windows"])

    same_window = Window.partitionBy("key", "window").orderBy("doc_id", "first", "place")
    repeated = F.lag("place").over(same_window).isNotNull() | F.lead("place").over(same_window).isNotNull()
    marks = (texts.join(shared, "doc_id").mapInArrow(pack, "key bigint, doc_id bigint, first int, windows array<bigint>")
             .repartition("key")
             .select("key", "doc_id", "first", F.posexplode("windows").alias("place", "window"))
             .withColumn("repeated", repeated).filter("repeated")
             .groupBy("key", "doc_id", "first").agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("marks"))
             .groupBy("doc_id").agg(F.collect_list(F.struct("first", "marks")).alias("runs")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                words, n_texts = words_of(part), len(part.offsets) - 1
                own = batch.column("runs").slice(part.first, n_texts)
                text = np.repeat(np.arange(n_texts), own.value_lengths().fill_null(0).to_numpy())
                first, marks = (own.flatten().field(i).to_numpy() for i in range(2))
                run, place = np.nonzero((marks[:, None] >> np.arange(most)) & 1)
                starts = words.bounds[text[run]] + first[run] + place
                steps = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(steps, starts, 1)
                np.add.at(steps, starts + window, -1)
                removed = np.cumsum(steps)[:-1] > 0
                octets, kept = part.octets.tobytes(), []
                for a, b in zip(words.bounds, words.bounds[1:]):
                    left = a + np.flatnonzero(~removed[a:b])
                    kept.append(b" ".join([octets[s:e] for s, e in zip(words.starts[left].tolist(), words.ends[left].tolist())]))
                sums = np.concatenate([[0], np.cumsum(removed)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(part.first, n_texts), pa.array(np.diff(words.bounds)),
                     pa.array(np.diff(sums[words.bounds])), pa.array(kept, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept"])

    return texts.join(marks, "doc_id", "left").mapInArrow(cut, "doc_id bigint, n_words bigint, n_removed bigint, kept string")
