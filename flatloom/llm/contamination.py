"""Finds passages of benchmark items in documents with a prefix-filtered set join.

An item is cut into windows of consecutive words, and a window into short shingles. A document that contains a window
contains all its shingles, the rarest included, so only that one (the necessary prefix for full containment) needs to
be joined. Its place in the window gives the place where the window would start; bounds on that and the presence of
every other shingle in its place confirm the window exactly. Documents are read as text once; what is shuffled are
their few shingles that occur in the benchmark at all.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatloom.llm.staging import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # in text whose capitals are as they were


def plain_words(text: Column) -> Column:
    """Words of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lower-cased. Null has none."""
    spaced = F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _NO_WORD, " ")
    return F.array_remove(F.split(F.trim(spaced), " "), "")


def shingle_rows(rows: DataFrame, size: int) -> DataFrame:
    """Replaces the column `words` by a row for each `size` neighbouring words: their position `at` and their hash."""
    neighbours = F.arrays_zip(*[F.slice("words", k + 1, F.greatest(F.size("words"), F.lit(1))) for k in range(size)])
    others = [c for c in rows.columns if c != "words"]
    return (rows.select(*others, F.posexplode(neighbours).alias("at", "w")).filter(F.col("w")[str(size - 1)].isNotNull())
            .select(*others, "at", F.xxhash64(F.lit(size), "w").alias("shingle")))


def item_windows(items: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """One row per item and window: item_id, window_id, n_words and the window's words.

    An item with fewer words than a window is one window; one without words has none.
    """
    words = items.select(F.col(id_col).cast("string").alias("item_id"), plain_words(F.col(text_col)).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    windows = words.filter(F.size("words") > 0).select("item_id", F.explode(
        F.transform(starts, lambda s: F.slice("words", s, window))).alias("words"))
    return windows.select("item_id", F.xxhash64("words").alias("window_id"), F.size("words").alias("n_words"), "words").distinct()


def find_contamination(docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text", window: int = 10,
                       shingle: int = 3) -> DataFrame:
    """One row per row of `docs`: doc_id, n_words, n_hit (words inside any item window) and item_ids, sorted as strings.

    Items without an id still mark words. Null and empty texts have no words. Items may repeat and documents may hold
    a window any number of times. Documents with equal ids share their hits and should be equal.
    """
    windows = stored(item_windows(items, item_id_col, item_text_col, window), "item-windows")
    sizes = [r[0] for r in windows.select(F.least("n_words", F.lit(shingle))).distinct().collect()]  # within 1 .. shingle
    texts = docs.select(F.col(id_col).alias("doc_id"), plain_words(F.col(text_col)).alias("words"))

    def of_each_size(rows_of: Callable[[int], DataFrame], name: str) -> DataFrame:
        return stored(reduce(DataFrame.union, [rows_of(size) for size in sizes or [shingle]]), name)

    places = of_each_size(lambda size: shingle_rows(
        windows.filter(F.least("n_words", F.lit(shingle)) == size).select("window_id", "n_words", "words").distinct(), size)
        .withColumnRenamed("at", "place"), "item-shingles")
    wanted = places.select("shingle").distinct()
    found = of_each_size(lambda size: shingle_rows(texts, size).join(wanted, "shingle").select("doc_id", "at", "shingle"),
                         "found-shingles")

    counts = found.groupBy("shingle").count()
    rarest = places.join(counts, "shingle", "left").groupBy("window_id", "n_words").agg(
        F.count("*").alias("n_shingles"), F.min(F.struct(F.coalesce("count", F.lit(0)), "place", "shingle")).alias("first"))
    prefixes = rarest.filter("first.col1 > 0").select("window_id", "n_words", "n_shingles", "first.place", "first.shingle")
    candidates = (found.join(prefixes, "shingle").withColumn("start", F.col("at") - F.col("place")).filter("start >= 0")
                  .select("doc_id", "start", "window_id", "n_words", "n_shingles").distinct())
    expected = candidates.join(places.select("window_id", "place", "shingle"), "window_id").withColumn(
        "at", F.col("start") + F.col("place"))
    hits = stored(
        expected.join(found, ["doc_id", "at", "shingle"]).groupBy("doc_id", "start", "window_id", "n_words", "n_shingles")
        .agg(F.size(F.collect_set("place")).alias("n")).filter("n = n_shingles")
        .select("doc_id", "start", "n_words", "window_id"), "item-hits")

    nothing = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    covered = F.aggregate(F.array_sort("ranges"), nothing, lambda done, r: F.struct(
        F.greatest(done["end"], r["start"] + r["n_words"]).alias("end"),
        (done["n"] + F.greatest(F.lit(0), r["start"] + r["n_words"] - F.greatest(done["end"], r["start"]))).alias("n")))["n"]
    words_hit = hits.groupBy("doc_id").agg(F.collect_set(F.struct("start", "n_words")).alias("ranges")).select(
        "doc_id", covered.alias("n_hit"))
    items_hit = (hits.select("doc_id", "window_id").distinct().join(windows.select("window_id", "item_id"), "window_id")
                 .groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids")))
    # Counted without splitting: words are one more than the spaces between them.
    spaced = docs.select(F.col(id_col).alias("doc_id"), F.trim(F.regexp_replace(
        F.coalesce(text_col, F.lit("")), _BETWEEN_WORDS, " ")).alias("spaced"))
    n_words = F.length("spaced") - F.length(F.replace("spaced", F.lit(" "), F.lit(""))) + F.when(
        F.col("spaced") == "", 0).otherwise(1)
    return (spaced.select("doc_id", n_words.alias("n_words"))
            .join(words_hit, "doc_id", "left").join(items_hit, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))
