"""How filters interact: what each removes in every order of applying them.

A document's failed filters form a set. Documents are counted by source and set, so all orders are computed from a few
counts. The filters applied so far are a state of the lattice of subsets; applying one more follows an edge to a larger
state. Every edge is computed once. The number of orders that reach its start, times those that lead on from its end,
is the number of orders that use it: weighted so, an edge's removals add up to the Shapley value of its filter.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatloom.llm.staging import stored

#: All orders of more filters than this would be too many rows to read.
MOST_FILTERS = 7
_SPACE = r"[\x20\x09-\x0D]+"


def path_counts(n: int) -> tuple[list[int], list[int]]:
    """For every subset of `n` filters: the orders that reach it from none, and those that lead from it to all."""
    reaching, leaving = [0] * 2**n, [0] * 2**n
    reaching[0] = leaving[-1] = 1
    for state in range(2**n):
        for k in range(n):
            if not state >> k & 1:
                reaching[state | 1 << k] += reaching[state]
    for state in reversed(range(2**n)):
        for k in range(n):
            if state >> k & 1:
                leaving[state & ~(1 << k)] += leaving[state]
    return reaching, leaving


def quality_failures(text: Column) -> dict[str, Column]:
    """Whether a text fails each of four filters; null counts as empty. Words lie between ASCII white space.

    A: fewer than 200 words. B: fewer than half of the words are distinct. C: more than 2 % of the characters are A-Z.
    D: a character of `#$%&*|` occurs.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, _SPACE, -1), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {"A": F.size(words) < 200, "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * capitals > 2 * F.length(text), "D": text.rlike("[#$%&*|]")}


def count_failures(docs: DataFrame, failures: dict[str, Column], labels: DataFrame, *, id_col: str = "doc_id",
                   text_col: str = "text", part_col: str = "source") -> DataFrame:
    """Documents by part and set of failed filters: part, failed (bit k for filter k), n, n_good and n_toxic.

    `failures` are conditions on the text alone. One more filter, the last bit, fails copies: of all rows with one
    text, those but the first. The first has the smallest id; rows without an id come last, and of equal rows any one.
    Null texts count as empty, and a null part as the empty string. `labels` holds doc_id, quality and toxic; of
    repeated ids the largest values count. Documents that it lacks are neither good nor toxic.
    """
    failed = sum((c.cast("int") * 2**k for k, c in enumerate(failures.values())), F.lit(0))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                       F.unhex(F.sha2(F.coalesce(text_col, F.lit("")), 256)).alias("digest"), failed.alias("failed"))
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max("quality").alias("good"), F.max("toxic").alias("toxic"))
    value = lambda c: F.coalesce((F.col(c) == 1).cast("long"), F.lit(0).cast("long")).alias(c)
    rows = stored(rows.join(known, "id", "left").select("id", "part", "digest", "failed", value("good"), value("toxic")),
                  "filter-failures")

    # The failures of a text are those of all its copies. So all rows count as copies, and then each text's first row
    # moves from the copies to the originals. Both sums fold before they are shuffled, however often a text occurs.
    copy = (F.col("failed") + 2 ** len(failures)).alias("failed")
    everything = rows.groupBy("part", "failed").agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    firsts = (rows.groupBy("digest", "failed")
              .agg(F.min(F.struct(F.col("id").isNull().alias("last"), "id", "part", "good", "toxic")).alias("first"))
              .groupBy("first.part", "failed")
              .agg(F.count("*").alias("n"), F.sum("first.good").alias("good"), F.sum("first.toxic").alias("toxic")))
    moved = firsts.select("part", copy, *[(-F.col(c)).alias(c) for c in ("n", "good", "toxic")])
    return (everything.select("part", copy, "n", "good", "toxic").unionByName(firsts).unionByName(moved)
            .groupBy("part", "failed")
            .agg(F.sum("n").alias("n"), F.sum("good").alias("n_good"), F.sum("toxic").alias("n_toxic")).filter("n > 0"))


def audit_orders(counts: DataFrame, names: str) -> DataFrame:
    """One row per part, order of the filters and step, from the rows of `count_failures`.

    `names` has one letter per filter, in the order of their bits. Columns: part, filter_order, step (from 1), kept,
    removed, redundant (failing the step's filter, removed before), unique_fails (failing no other filter), good_lost
    and toxic_lost (removed here), and shapley: what the filter removes, summed over all orders. No counts, no rows.
    """
    n = len(names)
    if not 0 < n <= MOST_FILTERS or len(set(names)) < n:
        raise ValueError(f"needs 1 to {MOST_FILTERS} filters with a letter of their own, not {names!r}")
    reaching, leaving = path_counts(n)
    edges = [(state, k, reaching[state] * leaving[state | 1 << k])
             for state in range(2**n) for k in range(n) if not state >> k & 1]
    edge = F.explode(F.array(*[F.struct(F.lit(s).alias("state"), F.lit(k).alias("filter"), F.lit(1 << k).alias("bit"), F.lit(w).alias("orders"))
                               for s, k, w in edges])).alias("edge")
    left = F.col("failed").bitwiseAND(F.col("state")) == 0
    fails = F.col("failed").bitwiseAND(F.col("bit")) != 0
    total = lambda condition, c: F.sum(F.when(condition, F.col(c)).otherwise(F.lit(0).cast("long")))
    steps = (counts.select("*", edge).select("*", "edge.*").groupBy("part", "state", "filter", "orders")
             .agg(total(left & ~fails, "n").alias("kept"), total(left & fails, "n").alias("removed"),
                  total(~left & fails, "n").alias("redundant"), total(F.col("failed") == F.col("bit"), "n").alias("unique_fails"),
                  total(left & fails, "n_good").alias("good_lost"), total(left & fails, "n_toxic").alias("toxic_lost")))
    used = [("".join(names[k] for k in order), i + 1, sum(1 << k for k in order[:i]), order[i])
            for order in permutations(range(n)) for i in range(n)]
    orders = counts.sparkSession.createDataFrame(used, "filter_order string, step int, state int, filter int")
    value = (steps.groupBy("part", "filter").agg(F.sum(F.col("orders") * F.col("removed")).alias("shapley")))
    return (steps.join(value, ["part", "filter"]).join(F.broadcast(orders), ["state", "filter"])
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                    "toxic_lost", "shapley"))
