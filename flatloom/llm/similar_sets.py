"""Exact Jaccard join of documents on word n-grams by vertical partitioning.

All n-grams have one global order, that of their hashes, and every document's set is cut at the same places of it into
fragments. Two similar sets differ in few n-grams. With more fragments than they can differ in, some are equal in both,
and at least one of these is among the rarer ones of each; documents that share such a fragment form a group. Within a
group, overlaps are counted fragment by fragment for all pairs of two blocks at once and summed per pair; only links that
connect something new are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatloom.llm.components import components, paired_blocks, spanning_links
from flatloom.llm.staging import stored
from flatloom.llm.text_hashes import Texts, mixed, sequence_hashes, text_slices, words_of


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed n-grams of each text, ascending, and where each text's begin; A-Z count as a-z.

    A text with fewer words than `size` has its whole sequence as its one n-gram; without words it has none.
    """
    words = words_of(texts, lower=True)
    counts = np.diff(words.bounds)
    n_grams = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    owners = np.repeat(np.arange(len(counts)), n_grams)
    firsts = np.arange(len(owners)) - (np.cumsum(n_grams) - n_grams)[owners] + words.bounds[:-1][owners]
    hashes = sequence_hashes(words.hashes, firsts, firsts + np.minimum(size, counts)[owners])
    order = np.lexsort((hashes, owners))
    owners, hashes = owners[order], hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[new], np.searchsorted(owners[new], np.arange(len(counts) + 1))


class SizeClasses:
    """Ranges of set sizes such that similar sets lie in one class or in neighbouring ones.

    `percent` is the least similarity. `differences` holds by how many n-grams two similar sets can differ when neither
    is larger than the largest of a class. A class has a quarter more fragments than that: similar sets share these.
    """

    def __init__(self, percent: int, largest: int):
        self.firsts = [1]
        while self.firsts[-1] <= largest:
            self.firsts.append(self.firsts[-1] * 100 // percent + 1)
        self.firsts.append(self.firsts[-1] * 100 // percent + 1)
        self.differences = [(2 * (last - 1) * (100 - percent)) // (100 + percent) for last in self.firsts[1:]]
        self.n_fragments = [n + 1 + (n + 3) // 4 for n in self.differences]

    def of(self, size: int) -> int:
        return int(np.searchsorted(self.firsts, size, "right")) - 1


def fragment_keys(hashes: np.ndarray, class_number: int, n_fragments: int, difference: int) -> tuple[np.ndarray, int]:
    """A key for each fragment of a set, and how many of them it can do without.

    Equal keys mean equal fragments of one class. Two similar sets still share a key when each leaves out that many of
    its keys, the last ones in any order that is the same for all sets. Empty fragments get a key only in a set with no
    more than `difference` filled ones: only then can two similar sets have nothing but empty fragments in common.
    """
    number = ((hashes >> np.uint64(32)) * np.uint64(n_fragments)) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(number, prepend=np.uint64(n_fragments)))
    keys = np.add.reduceat(mixed(hashes), starts)
    filled = number[starts]
    spare = len(starts) - difference - 1
    if spare < 0:
        empty = np.setdiff1d(np.arange(n_fragments, dtype=np.uint64), filled)
        keys, filled = np.append(keys, np.zeros(len(empty), np.uint64)), np.append(filled, empty)
    return mixed(keys + mixed(filled + np.uint64(class_number << 32))), max(spare, 0)


def count_overlaps(a: list[np.ndarray], b: list[np.ndarray], width: int = 16_384) -> np.ndarray:
    """How many n-grams each set of `a` shares with each of `b`, summed over fragments of `width` distinct n-grams."""
    grams, places = np.unique(np.concatenate([*a, *b]), return_inverse=True)
    rows = np.repeat(np.arange(len(a) + len(b)), [len(s) for s in (*a, *b)])
    order = np.argsort(places, kind="stable")
    rows, places = rows[order], places[order]
    total = np.zeros((len(a), len(b)), np.float32)
    for first in range(0, len(grams), width):
        cut = slice(*np.searchsorted(places, [first, first + width]))
        held = np.zeros((len(a) + len(b), min(width, len(grams) - first)), np.float32)
        held[rows[cut], places[cut] - first] = 1
        total += held[: len(a)] @ held[len(a):].T
    return total


def similar_documents(docs: DataFrame, *, percent: int = 90, shingle_words: int = 3, id_col: str = "doc_id",
                      text_col: str = "text", block: int = 256) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id that links lead to.

    Documents link when their sets share `percent` or more of all their n-grams. Equal sets are compared once. Null
    and empty texts, and texts without words, have no n-grams and link with nothing. Rows with equal ids and texts
    stay separate rows of one component.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                hashes, bounds = shingle_sets(part, shingle_words)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(part.first, len(bounds) - 1), pa.array(np.diff(bounds), pa.int64()),
                    pa.array(sequence_hashes(hashes, bounds[:-1], bounds[1:]).view(np.int64))],
                    ["doc_id", "n_shingles", "set_id"])

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The keys of each set's fragments; copies within a task need theirs only once."""
        classes, seen = SizeClasses(percent, 1 << 16), set()
        for batch in batches:
            for part in text_slices(batch.column("text")):
                hashes, bounds = shingle_sets(part, shingle_words)
                ids = sequence_hashes(hashes, bounds[:-1], bounds[1:]).view(np.int64)
                keys, rows = [np.empty(0, np.uint64)], []
                for i, size in enumerate(np.diff(bounds)):
                    if not size or ids[i] in seen:
                        continue
                    if len(seen) < 1_000_000:
                        seen.add(ids[i])
                    if size >= classes.firsts[-2]:
                        classes = SizeClasses(percent, 2 * int(size))
                    c = classes.of(size)
                    for k in (c, c + 1):
                        own, spare = fragment_keys(hashes[bounds[i]: bounds[i + 1]], k, classes.n_fragments[k], classes.differences[k])
                        keys.append(own)
                        rows.append((ids[i], k, spare, len(own)))
                sets, size_classes, spares, n_keys = np.array(rows, np.int64).reshape(-1, 4).T
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(sets, n_keys)),
                    pa.array(np.repeat(size_classes.astype(np.int32), n_keys)), pa.array(np.repeat(spares.astype(np.int32), n_keys))],
                    ["key", "set_id", "size_class", "spare"])

    sets = stored(texts.mapInArrow(numbered, "doc_id bigint, n_shingles bigint, set_id bigint"), "set-ids")
    by_key = Window.partitionBy("key").orderBy("set_id")
    whole = by_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rarest_last = Window.partitionBy("set_id", "size_class").orderBy(F.desc("n_sets"), "key")
    shared = (texts.mapInArrow(fragments, "key bigint, set_id bigint, size_class int, spare int")
              .withColumn("before", F.lag("set_id").over(by_key)).filter("before is null or before != set_id")
              .withColumn("n_sets", F.count("*").over(whole)).filter("n_sets > 1")
              .withColumn("place", F.row_number().over(rarest_last)).filter("place > spare")
              .withColumn("first", F.first("set_id").over(by_key)).filter("first != set_id")
              .select(F.col("first").alias("a"), F.col("set_id").alias("b")))
    groups = components(shared).withColumnsRenamed({"node": "set_id", "component": "group"})
    chosen = (sets.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).join(groups, "set_id")
              .select("doc_id", "set_id", "group"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                hashes, bounds = shingle_sets(part, shingle_words)
                rows = batch.slice(part.first, len(bounds) - 1)
                yield pa.RecordBatch.from_arrays([
                    rows.column("set_id"), rows.column("group"),
                    pa.array([hashes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
                    ["set_id", "group", "hashes"])

    members = stored(texts.join(chosen, "doc_id").select("set_id", "group", "text")
                     .mapInArrow(packed, "set_id bigint, group bigint, hashes binary"), "sets")

    def links(table: pa.Table) -> pa.Table:
        ids = table.column("set_id").to_numpy()
        own = [np.frombuffer(h, np.uint64) for h in table.column("hashes").to_pylist()]
        in_a, in_b = (np.flatnonzero(table.column(c).to_numpy(zero_copy_only=False)) for c in ("in_a", "in_b"))
        sizes = np.array([len(s) for s in own])
        shared = count_overlaps([own[i] for i in in_a], [own[i] for i in in_b]).astype(np.int64)
        union = sizes[in_a][:, None] + sizes[in_b][None] - shared
        first, second = np.nonzero(100 * shared >= percent * union)
        first, second = spanning_links(len(own), in_a[first], in_b[second])
        return pa.table({"a": ids[first], "b": ids[second]})

    linked = components(paired_blocks(members, "group", "set_id", block).groupBy("group", "block_a", "block_b")
                        .applyInArrow(links, "a bigint, b bigint"))
    named = sets.join(linked.withColumnRenamed("node", "set_id"), "set_id")
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    alone = sets.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("least_copy"))
    label = linked.withColumnRenamed("node", "set_id").join(least, "component").select("set_id", "component_id")
    labels = alone.join(label, "set_id", "left").select(
        "set_id", F.coalesce("component_id", "least_copy").alias("component_id"))
    return sets.join(labels, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
