"""Connected components of large graphs, and comparison of all members of a group in bounded blocks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatloom.llm.staging import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b: bigint); a component is named after its smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours move to its smallest neighbour, then
    its smaller ones do. Each step is a partial minimum and a join, and rounds grow with the logarithm of the largest
    component. Rounds are stored as Parquet, so a lost executor repeats one round at most.
    """
    def step(edges: DataFrame, larger: bool) -> DataFrame:
        rows = edges.union(edges.select("b", "a")).toDF("a", "b") if larger else edges.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = rows.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        joined = rows.join(least, "a")
        if larger:
            moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
        return moved.filter("a != b").distinct()

    def mark(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = stored(edges.select("a", "b").filter("a != b").distinct(), "edges")
    before = mark(edges)
    while before[0]:
        edges = stored(step(step(edges, True), False), "edges")
        after = mark(edges)
        if after == before:
            break
        before = after
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select("b", "b").distinct())


def paired_blocks(members: DataFrame, group_col: str, id_col: str, size: int, weight: Column | None = None) -> DataFrame:
    """Repeats rows so that any two of one group meet in some (group, block_a, block_b), each of about 2 * `size` rows.

    `in_a` and `in_b` tell on which side of the comparison a row stands; in a block paired with itself it is both.
    A row counts as `weight` rows, one if not given. Rows come out partitioned by (group, block_a, block_b), so that the
    comparisons of a large group spread over tasks; without that, they would stay where the group was counted.
    """
    total = F.count("*") if weight is None else F.sum(weight)
    counts = members.groupBy(group_col).agg(F.ceil(total / size).cast("int").alias("n_blocks"))
    own = F.pmod(F.xxhash64(id_col), F.col("n_blocks")).cast("int")
    return (members.join(counts, group_col).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
            .withColumns({"block_a": F.least("own", "other"), "block_b": F.greatest("own", "other"),
                          "in_a": F.col("own") <= F.col("other"), "in_b": F.col("own") >= F.col("other")})
            .drop("own", "other", "n_blocks").repartition(group_col, "block_a", "block_b"))


def spanning_links(n: int, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same of `n` nodes as the given ones do, fewer than `n` of them."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[first], label[second])
        new = label.copy()
        np.minimum.at(new, first, least)
        np.minimum.at(new, second, least)
        new = new[new]
        if (new == label).all():
            linked = np.flatnonzero(label != np.arange(n))
            return linked, label[linked]
        label = new
