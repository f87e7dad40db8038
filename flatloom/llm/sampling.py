"""Bounded samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str) -> Column:
    """True for the quarter of ids that no model may learn from."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(4)) == 2


def sample_by_class(rows: DataFrame, id_col: str, class_col: str, per_class: int) -> DataFrame:
    """At most `per_class` ids of each class, with the number of rows that each stands for.

    Ids fall into `per_class` slots by hash and each slot keeps one. The sums are partial before the shuffle, so a
    class that holds most rows costs no more than others. Rows without id or class are left out.
    """
    slot = F.pmod(F.xxhash64(id_col), F.lit(per_class))
    return (rows.filter(F.col(id_col).isNotNull() & F.col(class_col).isNotNull())
            .groupBy(F.col(class_col).alias("label"), slot.alias("slot"))
            .agg(F.min(id_col).alias(id_col), F.count("*").alias("stands_for")).drop("slot"))
