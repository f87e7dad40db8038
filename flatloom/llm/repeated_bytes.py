"""Removes byte strings that an earlier document already holds, judged by windows of consecutive bytes.

Every window belongs to the bucket of its minimiser, the smallest hash of the short strings inside it. Consecutive windows
with one minimiser form a run. Exact copies of an earlier document go first and take no further part. Then only hashes of
runs are shuffled: a run that an earlier document holds unchanged is removed at once. Where runs of one minimiser differ, as at the edges of a repeated passage, one copy of each travels to
its bucket as a string, and sorted windows show which document had each of them first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatloom.llm.repeated_windows import packed_windows
from flatloom.llm.text_hashes import Texts, Words, byte_values, sequence_hashes, text_slices

_CHUNK_BYTES = 4 << 20
_SIZE_BITS = 6  # a run's first byte and its number of windows share one long
_SIZE_MASK = (1 << _SIZE_BITS) - 1


def _bytes_of(texts: Texts) -> Words:
    places = np.arange(len(texts.octets))
    return Words(places, places + 1, byte_values(texts.octets), texts.offsets)


def _listed(lists: pa.Array, part: Texts) -> tuple[np.ndarray, pa.Array]:
    """The entries that some texts have in a column of lists, and the text of each."""
    own = lists.slice(part.first, len(part.offsets) - 1)
    return np.repeat(np.arange(len(own)), own.value_lengths().fill_null(0).to_numpy()), own.flatten()


class _FirstHolders:
    """Says which windows an earlier document had, for strings that come sorted by minimiser and document."""

    def __init__(self, window: int):
        self._window = window
        self._key, self._seen = None, np.empty((2, 0), np.int64)  # windows of a minimiser that goes on: hash, document

    def marks(self, keys: np.ndarray, docs: np.ndarray, strings: pa.Array) -> np.ndarray:
        """For each string the bits of its windows that a document with a smaller id holds."""
        part = next(text_slices(strings, 1 << 62))
        sizes = np.diff(part.offsets) - self._window + 1
        row = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        starts = part.offsets[row] + place
        hashes = sequence_hashes(byte_values(part.octets), starts, starts + self._window).view(np.int64)
        if keys[0] != self._key:
            self._seen = np.empty((2, 0), np.int64)
        every = np.concatenate([self._seen[0], hashes])
        owners = np.concatenate([self._seen[1], docs[row]])
        order = np.lexsort((owners, every))
        new = np.flatnonzero(np.diff(every[order], prepend=~every[order[:1]]))
        least = np.empty(len(every), np.int64)
        least[order] = np.repeat(owners[order[new]], np.diff(np.append(new, len(every))))
        earlier = least[self._seen.shape[1]:] < docs[row]
        last = keys[row] == keys[-1]
        kept = np.append(np.full(self._seen.shape[1], keys[0] == keys[-1]), last)[order[new]]
        self._key, self._seen = keys[-1], np.stack([every[order[new]], owners[order[new]]])[:, kept]
        found = np.zeros(len(sizes), np.int64)
        np.bitwise_or.at(found, row[earlier], np.int64(1) << place[earlier])
        return found


def remove_repeated_bytes(docs: DataFrame, *, window: int = 50, minimiser_bytes: int = 16, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept (binary).

    A byte goes if any window of `window` bytes around it also starts in a document with a smaller id. Null and empty
    texts have no bytes; texts shorter than a window stay whole. Rows with equal ids must be equal; they never remove
    each other's bytes.
    """
    most = window - minimiser_bytes + 1
    if not 1 <= most <= 63:
        raise ValueError("a minimiser must be shorter than its window, by 62 bytes at most")  # marks share one long
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))

    digests = texts.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    originals = digests.groupBy("digest").agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("last"))
    copies = (digests.join(originals.filter("original < last"), "digest").filter("original < doc_id")
              .groupBy("doc_id").agg(F.lit(True).alias("is_copy")))
    known = texts.join(copies, "doc_id", "left")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for part in text_slices(batch.column("text")):
                octets = _bytes_of(part)
                text, first, size, key = packed_windows(octets, window, minimiser_bytes)
                starts = part.offsets[text] + first
                whole = sequence_hashes(octets.hashes, starts, starts + size + window - 1).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(whole), pa.array(ids[part.first + text]), pa.array(first << _SIZE_BITS | size)],
                    ["key", "whole", "doc_id", "place"])

    same_key, same_run = Window.partitionBy("key"), Window.partitionBy("key", "whole").orderBy("doc_id")
    differ = [F.min(c).over(same_key) != F.max(c).over(same_key) for c in ("whole", "doc_id")]
    shared = (known.filter("is_copy is null")
              .mapInArrow(runs, "key bigint, whole bigint, doc_id bigint, place bigint").repartition("key")
              .withColumn("held", F.first("doc_id").over(same_run) < F.col("doc_id"))
              .withColumn("unclear", differ[0] & differ[1] & ~F.col("held")).filter("held or unclear")
              .groupBy("doc_id").agg(F.collect_set(F.when(F.col("held"), F.col("place"))).alias("held"),
                                     F.collect_set(F.when(F.col("unclear"), F.col("place"))).alias("unclear")))
    # All uses read all columns, so that Spark shuffles texts and runs once for all of them.
    found = known.join(shared, "doc_id", "left")

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for part in text_slices(batch.column("text")):
                text, place = _listed(batch.column("unclear"), part)
                if not len(text):
                    continue
                place = place.to_numpy()
                first, size = place >> _SIZE_BITS, place & _SIZE_MASK
                starts, octets = part.offsets[text] + first, part.octets.tobytes()
                all_text, all_first, _, keys = packed_windows(_bytes_of(part), window, minimiser_bytes)
                key = keys[np.searchsorted(part.offsets[all_text] + all_first, starts)]  # cheaper than shuffling keys
                cut = [octets[a:b] for a, b in zip(starts.tolist(), (starts + size + window - 1).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(ids[part.first + text]), pa.array(first), pa.array(cut, pa.binary())],
                    ["key", "doc_id", "first", "string"])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = _FirstHolders(window)
        for batch in batches:
            step = max(1, _CHUNK_BYTES // (window + most))
            for at in range(0, batch.num_rows, step):
                rows = batch.slice(at, step)
                key, doc, string = rows.column("key").to_numpy(), rows.column("doc_id").to_numpy(), rows.column("string")
                found = holders.marks(key, doc, string)
                hit = np.flatnonzero(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc[hit]), rows.column("first").take(pa.array(hit)), pa.array(found[hit])], ["doc_id", "first", "marks"])

    marks = (found.mapInArrow(strings, "key bigint, doc_id bigint, first bigint, string binary")
             .repartition("key").sortWithinPartitions("key", "doc_id")
             .mapInArrow(mark, "doc_id bigint, first bigint, marks bigint")
             .groupBy("doc_id").agg(F.collect_list(F.struct("first", "marks")).alias("runs")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                n_texts = len(part.offsets) - 1
                text, runs = _listed(batch.column("runs"), part)
                first, marks = (runs.field(i).to_numpy() for i in range(2))
                run, place = np.nonzero((marks[:, None] >> np.arange(most)) & 1)
                starts = part.offsets[text[run]] + first[run] + place
                text, held = _listed(batch.column("held"), part)
                held = held.to_numpy()
                held_starts = part.offsets[text] + (held >> _SIZE_BITS)
                is_copy = batch.column("is_copy").slice(part.first, n_texts).is_valid().to_numpy(zero_copy_only=False)
                copy = np.flatnonzero(is_copy & (np.diff(part.offsets) >= window))
                begun = np.concatenate([starts, held_starts, part.offsets[copy]])
                ended = np.concatenate([starts + window, held_starts + (held & _SIZE_MASK) + window - 1, part.offsets[copy + 1]])
                steps = np.bincount(begun, minlength=len(part.octets) + 1) - np.bincount(ended, minlength=len(part.octets) + 1)
                removed = np.cumsum(steps)[:-1] > 0
                begins = removed.copy()
                begins[1:] &= ~removed[:-1]
                edges = part.offsets[:-1][np.diff(part.offsets) > 0]
                begins[edges] = removed[edges]  # a run ends with its document
                sums, spans = (np.concatenate([[0], np.cumsum(x)])[part.offsets] for x in (removed, begins))
                left = part.octets[~removed].tobytes()
                ends = (part.offsets - sums).tolist()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(part.first, n_texts), *(pa.array(np.diff(x)) for x in (part.offsets, sums, spans)),
                     pa.array([left[a:b] for a, b in zip(ends, ends[1:])], pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return found.join(marks, "doc_id", "left").mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
