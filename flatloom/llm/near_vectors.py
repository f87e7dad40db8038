"""Near-duplicate embeddings by exact comparison of all vectors of a label.

Vectors of one label are dealt into blocks, and any two blocks meet in one task, which computes all their cosines. No
pair is left out, however many vectors a label has and wherever they point. Work grows with the square of a label's
distinct vectors, but only link counts and the links that connect something new leave a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatloom.llm.components import components, paired_blocks, spanning_links
from flatloom.llm.staging import stored

_ROUNDING = 1e-12  # sums of products in another order may differ by this much


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of length one, in double precision."""
    rows = np.stack([np.asarray(v, np.float64) for v in vectors.to_numpy(zero_copy_only=False)])
    rows /= np.abs(rows).max(1, keepdims=True)  # squares of very large or small components stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _near_blocks(unit: np.ndarray, in_a: np.ndarray, in_b: np.ndarray, least_cosine: float, height: int = 256):
    """Yields (rows, columns, near) for parts of the comparison of `in_a` with `in_b`; what it leaves out is not near.

    Single precision finds the rows and columns that may hold a near pair, double precision decides on those.
    """
    single = unit.astype(np.float32)
    others = single[in_b].T
    same_block = len(in_a) == len(in_b) == len(unit)
    error = (unit.shape[1] + 8) * 2.0**-23  # more than a single-precision sum of so many products can be off
    for start in range(0, len(in_a), height):
        rows = in_a[start: start + height]
        maybe = single[rows] @ others >= least_cosine - error
        if same_block:  # no vector is its own neighbour
            maybe[np.arange(len(rows)), start + np.arange(len(rows))] = False
        rows, columns = rows[maybe.any(1)], in_b[maybe.any(0)]
        if len(rows):
            near = unit[rows] @ unit[columns].T >= least_cosine - _ROUNDING
            yield rows, columns, near & (rows[:, None] != columns[None])


def near_vectors(vectors: DataFrame, *, least_cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", block: int = 16_384) -> DataFrame:
    """One row per vector: vec_id, n_links (other vectors linked directly), component_id and kept.

    Vectors of equal label link at `least_cosine` or more. Vectors that are null, empty or zero or hold a null or
    non-finite component, and those without a label, link with nothing. Equal vectors are compared once and count each.
    A task compares two blocks of about `block` vectors; those of more than 64 components count for more.
    """
    value = F.transform(F.col(vector_col), lambda x: x.cast("double") + F.lit(0.0))  # also makes -0.0 equal to 0.0
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = finite & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull()
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"), value.alias("vector"))
    rows = rows.withColumn("same", F.when(F.coalesce(usable, F.lit(False)), F.sha2(F.concat_ws(
        ",", "label", F.col("vector").cast("array<string>")), 256)))
    copies = rows.filter("same is not null").groupBy("same").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
    narrow = vectors.select(vector_col).schema[0].dataType.simpleString() == "array<float>"  # rows go to many blocks
    distinct = stored(rows.join(copies, "same").filter("vec_id = rep").dropDuplicates(["same"])
                      .select("rep", "label", "copies", F.col("vector").cast("array<float>" if narrow else "array<double>")),
                      "distinct-vectors")

    def links(table: pa.Table) -> pa.Table:
        """The links that each vector has here (a = b, n), and enough links to connect all that are linked (a, b, 0)."""
        ids, copies = table.column("rep").to_numpy(), table.column("copies").to_numpy()
        in_a, in_b = (np.flatnonzero(table.column(c).to_numpy(zero_copy_only=False)) for c in ("in_a", "in_b"))
        counts, ends = np.zeros(len(ids), np.int64), [(in_a[:0], in_a[:0])]
        for rows, columns, near in _near_blocks(_matrix(table.column("vector").combine_chunks()), in_a, in_b, least_cosine):
            counts[rows] += near @ copies[columns]
            if len(in_a) < len(ids):  # two different blocks: each side gets its links to the other
                counts[columns] += near.T @ copies[rows]
            first, second = np.nonzero(near)
            ends.append(spanning_links(len(ids), rows[first], columns[second]))
        first, second = spanning_links(len(ids), *(np.concatenate(e) for e in zip(*ends)))
        linked = np.flatnonzero(counts)
        return pa.table({"a": ids[np.append(linked, first)], "b": ids[np.append(linked, second)],
                         "n": np.append(counts[linked], np.zeros(len(first), np.int64))})

    members = distinct.select(F.struct("label", F.size("vector")).alias("kind"), "rep", "copies", "vector")
    weight = F.greatest(F.size("vector") / 64, F.lit(1.0))
    found = stored(paired_blocks(members, "kind", "rep", block, weight).groupBy("kind", "block_a", "block_b")
                   .applyInArrow(links, "a bigint, b bigint, n bigint"), "vector-links")
    groups = components(found.select("a", "b")).withColumnRenamed("node", "rep")
    direct = found.groupBy(F.col("a").alias("rep")).agg(F.sum("n").alias("n"))
    named = copies.join(direct, "rep", "left").join(groups, "rep", "left").select(
        "same", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id"))
    return rows.select("vec_id", "same").join(named, "same", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
