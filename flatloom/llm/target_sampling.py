"""Draws the documents that look most like a target collection, by importance resampling on hashed word n-grams.

Every n-gram falls into a bucket. A bucket's gain tells how much more frequent it is in the target than in the
documents; a document's weight is the sum of its n-grams' gains. A Gumbel number derived from its id is added, so taking
the highest scores draws without replacement in proportion to the weights.

The cutoff among all scores is found without sorting them. Each partition reports the median of its remaining keys, and
their median, weighted by how many keys each stands for, is the next pivot: a quarter of all keys or more lies on either
side of it. One side is discarded, until the pivot is the key searched for. Only the drawn rows are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatloom.llm.staging import stored

#: A-Z become a-z; digits, a-z and all bytes of other letters stay; what stands between words becomes a space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_LAST_KEY = (2**63 - 1, 2**63 - 1)


class _Buckets(dict):
    """Bucket of each n-gram; forgets all when it has grown to `most` n-grams."""

    def __init__(self, n_buckets: int, most: int = 500_000):
        super().__init__()
        self.n_buckets, self.most = n_buckets, most

    def __missing__(self, gram: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        self[gram] = bucket = zlib.crc32(gram) % self.n_buckets
        return bucket


def text_buckets(text: bytes, longest: int, buckets: _Buckets) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of each run of 1 to `longest` consecutive words."""
    runs = words = text.translate(_WORD_BYTES).split()
    for size in range(2, longest + 1):
        runs = runs + [b" ".join(words[i: i + size]) for i in range(len(words) - size + 1)]
    return len(words), np.fromiter(map(buckets.__getitem__, runs), np.int64, len(runs))


def bucket_counts(texts: DataFrame, text_col: str, longest: int, n_buckets: int) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket. Each task adds up its own, so little is shuffled."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = _Buckets(n_buckets), np.zeros(n_buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(text_buckets(text.as_py() or b"", longest, known)[1], minlength=n_buckets)
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(total[full])], ["bucket", "n"])

    rows = (texts.select(F.col(text_col).cast("binary")).mapInArrow(counted, "bucket bigint, n bigint")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())  # at most n_buckets rows
    found = np.zeros(n_buckets, np.int64)
    for bucket, n in rows:
        found[bucket] = n
    return found


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Gain of each bucket in thousandths, rounded down: the log of its smoothed share in the target over the source's."""
    s_all, t_all, n = int(source.sum()), int(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weighted_median(keys: list[tuple], sizes: list[int]) -> tuple:
    """The key up to which the sizes of all keys in ascending order first reach half of their sum."""
    half, reached = sum(sizes) / 2, 0
    for key, size in sorted(zip(keys, sizes)):
        reached += size
        if reached >= half:
            return key
    raise ValueError("no keys")


def select_key(keys: DataFrame, k: int) -> tuple[int, int] | None:
    """The k-th smallest of all (a, b) of a frame with these two bigint columns, counted from 1; None if there is none.

    Each round is one pass over the keys that remain. Per partition, three numbers and two medians reach the driver.
    """
    if k < 1:
        return None

    def parts_of(pivot: tuple[int, int]):
        def halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = [np.stack([c.to_numpy() for c in b.columns]) for b in batches if b.num_rows]
            a, b = np.concatenate(held, axis=1) if held else np.empty((2, 0), np.int64)
            below, equal = (a < pivot[0]) | (a == pivot[0]) & (b < pivot[1]), (a == pivot[0]) & (b == pivot[1])
            rows = [("equal", int(equal.sum()), *pivot)]
            for side, chosen in (("below", below), ("above", ~below & ~equal)):
                if n := int(chosen.sum()):
                    rows.append((side, n, *_median(a[chosen], b[chosen])))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["side", "n", "a", "b"])
        return halves

    low, high, pivot = None, None, _LAST_KEY  # the key searched for lies between low and high
    while True:
        rest = keys.select("a", "b")
        if low:
            rest = rest.filter((F.col("a") >= low[0]) & ~_up_to(low))
        if high:
            rest = rest.filter(_up_to((high[0], high[1] - 1)))
        found = rest.mapInArrow(parts_of(pivot), "side string, n bigint, a bigint, b bigint").collect()
        n = {side: sum(r.n for r in found if r.side == side) for side in ("below", "equal", "above")}
        if k <= n["below"]:
            side, high = "below", pivot
        elif k <= n["below"] + n["equal"]:
            return pivot
        elif n["above"]:
            side, low = "above", pivot
            k -= n["below"] + n["equal"]
        else:
            return None
        held = [r for r in found if r.side == side]
        pivot = weighted_median([(r.a, r.b) for r in held], [r.n for r in held])


def _up_to(key: tuple[int, int]) -> Column:
    """Whether (a, b) is at most this key."""
    return (F.col("a") <= key[0]) & ((F.col("a") < key[0]) | (F.col("b") <= key[1]))


def _median(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """The lower median of the pairs (a, b)."""
    middle = (len(a) - 1) // 2
    first = np.partition(a, middle)[middle]
    ties = np.sort(b[a == first])
    return int(first), int(ties[middle - int((a < first).sum())])


def draw_like_target(docs: DataFrame, target: DataFrame, *, percent: int = 10, least_words: int = 20, longest: int = 1,
                     n_buckets: int = 10_000, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_features, weight, score and rank (from 1; null if not drawn).

    Draws `percent` of the documents with `least_words` or more, rounded down: the highest scores, of equal ones the
    smaller ids. Null texts have no words and weigh 0. Rows without an id come after all others of their score and
    share one random number; repeated rows are drawn one by one. An empty target leaves all gains near 0. Other
    columns are ignored, and an empty table gives no rows.
    """
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(
        bucket_counts(docs, text_col, longest, n_buckets), bucket_counts(target, text_col, longest, n_buckets)))

    def weighted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, gain = _Buckets(n_buckets), gains.value
        for batch in batches:
            rows = [(n, len(found), int(gain[found].sum())) for n, found in (
                text_buckets(text.as_py() or b"", longest, known) for text in batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ((), (), ())))],
                ["doc_id", "n_words", "n_features", "weight"])

    drawn_by = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(
        ""))), 256), 1, 8), 16, 10).cast("double")
    chance = F.floor(-1000 * F.log(-F.log((drawn_by + 0.5) / 4294967296.0)))
    scored = stored(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
        .mapInArrow(weighted, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
        .withColumn("score", F.col("weight") + chance)
        # Ascending keys: the highest score first, then the smallest id.
        .withColumns({"a": -F.col("score"), "b": F.coalesce("doc_id", F.lit(_LAST_KEY[1]))}), "target-scores")
    eligible = F.col("n_words") >= least_words
    n_drawn = scored.filter(eligible).count() * percent // 100
    cutoff = select_key(scored.filter(eligible), n_drawn)
    columns = ["doc_id", "n_features", "weight", "score"]
    if cutoff is None:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    within = eligible & _up_to(cutoff)

    # A row's number is its partition's in the upper bits and its place in the partition in the lower 33.
    winners = stored(scored.filter(within).repartitionByRange("a", "b").sortWithinPartitions("a", "b")
                     .select(*columns, F.monotonically_increasing_id().alias("at")), "drawn")
    winners = winners.withColumns({"part": F.shiftright("at", 33), "place": F.col("at").bitwiseAND(2**33 - 1)})
    before = winners.groupBy("part").agg(F.count("*").alias("n")).withColumn(  # a row for each sorted partition
        "before", F.sum("n").over(Window.orderBy("part")) - F.col("n")).select("part", "before")
    rank = F.col("before") + F.col("place") + 1
    ranked = winners.join(F.broadcast(before), "part").select(
        *columns, F.when(rank <= n_drawn, rank).alias("rank"))  # beyond it lie further copies of the last row
    return ranked.unionByName(scored.filter(~within).select(*columns, F.lit(None).cast("long").alias("rank")))
