"""Comparing two wide tables value by value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatloom.sources.sinks import read_back


def _as_text(name: str, dtype: T.DataType):
    column = F.col(name)
    return F.to_json(column) if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)) else column.cast("string")


def compare_tables(baseline: DataFrame, candidate: DataFrame, key: list[str], path: str,
                   columns: list[str] | None = None) -> DataFrame:
    """Matches the rows of two tables by ``key`` and writes every differing value to ``path``.

    The differences are a Parquet table with the key, ``column_name`` and both values as text (``baseline_value``,
    ``candidate_value``). Returned is one row per column: matched rows with the same or a different value, and rows
    found on one side only. Nulls are equal to nulls alone, also within a key; lists compare in order. The key must be
    unique in both tables. ``columns`` are compared, by default all but the key.
    """
    columns = columns or [c for c in baseline.columns if c not in key]
    side = lambda frame, prefix: frame.select(*[F.col(f"`{k}`").alias(f"{prefix}k{i}") for i, k in enumerate(key)], *[
        F.col(f"`{c}`").alias(f"{prefix}c{i}") for i, c in enumerate(columns)], F.lit(True).alias(f"{prefix}here"))
    left, right = side(baseline, "b"), side(candidate, "c")
    same_key = [F.col(f"bk{i}").eqNullSafe(F.col(f"ck{i}")) for i in range(len(key))]
    both = F.col("bhere").isNotNull() & F.col("chere").isNotNull()
    counts = Observation()
    pairs = left.join(right, same_key, "full_outer").observe(
        counts, F.count_if(both).alias("matched"), F.count_if(F.col("chere").isNull()).alias("only_baseline"),
        F.count_if(F.col("bhere").isNull()).alias("only_candidate"))
    types = baseline.select(*[F.col(f"`{c}`") for c in columns]).schema
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"bc{i}").eqNullSafe(F.col(f"cc{i}")), F.struct(
            F.lit(c).alias("column_name"), _as_text(f"bc{i}", types[i].dataType).alias("baseline_value"),
            _as_text(f"cc{i}", types[i].dataType).alias("candidate_value")))
        for i, c in enumerate(columns)]))
    keys = [F.col(f"bk{i}").alias(k) for i, k in enumerate(key)]
    rows = pairs.select(*keys, F.when(both, differing).alias("_d")).select(*[f"`{k}`" for k in key], F.inline("_d"))
    rows.write.parquet(path)  # the same pass gives the counts of matched and unmatched rows
    n = counts.get
    found = read_back(baseline.sparkSession, path, rows.schema).groupBy("column_name").agg(F.count("*").alias("different"))
    names = baseline.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    different = F.coalesce("different", F.lit(0)).cast("bigint")
    return names.join(found, "column_name", "left").select(
        "column_name", (F.lit(n["matched"]) - different).cast("bigint").alias("same"), different.alias("different"),
        F.lit(n["only_baseline"]).cast("bigint").alias("only_baseline"), F.lit(n["only_candidate"]).cast("bigint").alias("only_candidate"))
