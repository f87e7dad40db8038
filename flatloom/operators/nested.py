"""Schema-independent operators over nested columns.

``unnest`` is the one generator behind every level of the flattening jobs;
``auto_flatten`` walks any schema and turns each array level into long-form rows
without crossing sibling arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def compute_once(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    """Adds columns whose expressions are evaluated exactly once per row.

    The optimizer pushes filters below projections by copying the projected
    expressions into them, so a filter on an expensive array column would
    evaluate it twice. Expressions evaluated inside a generator are never
    copied: later filters only see the generator's output.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()]))))


def rename_dotted(df: DataFrame, sep: str = "-") -> DataFrame:
    """Replaces dots in top-level column names; nested names are untouched."""
    return df.toDF(*[c.replace(".", sep) for c in df.columns])


def lift_struct_fields(df: DataFrame, col: str, fields: list[str], prefix: str) -> DataFrame:
    """Promotes struct fields to prefixed top-level columns in one projection."""
    return df.withColumns({f"{prefix}{f}": F.col(col).getField(f) for f in fields})


def first_service_fields(df: DataFrame, col: str, fields: list[str], prefix: str) -> DataFrame:
    """Promotes fields of the first element of an array of structs."""
    first = F.get(F.col(col), 0)
    return df.withColumns({f"{prefix}{f}": first.getField(f) for f in fields})


def prefix_columns(df: DataFrame, prefix: str, keep: list[str]) -> DataFrame:
    """Prefixes every column not in ``keep``."""
    return df.withColumnsRenamed({c: f"{prefix}{c}" for c in df.columns if c not in keep})


def strip_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Removes a leading marker from the names that have it."""
    return df.toDF(*[c[len(prefix):] if c.startswith(prefix) else c for c in df.columns])


def select_columns(df: DataFrame, keep: list[str] | None = None, drop: list[str] | None = None) -> DataFrame:
    out = df.select(*keep) if keep is not None else df
    return out.drop(*(drop or []))


def null_filter(df: DataFrame, col: str | Column, keep_null: bool) -> DataFrame:
    """Keeps rows where a (possibly nested) column is null, or is not."""
    c = F.col(col) if isinstance(col, str) else col
    return df.filter(c.isNull() if keep_null else c.isNotNull())


def unnest(df: DataFrame, path: str | Column, alias: str, index: str | None = None,
           outer: bool = False) -> DataFrame:
    """One row per element of an array column, optionally with its zero-based position.

    Inner by default: a null or empty array removes the row; ``outer`` keeps it
    with nulls.
    """
    arr = F.col(path) if isinstance(path, str) else path
    if index is None:
        gen = F.explode_outer(arr) if outer else F.explode(arr)
        return df.select("*", gen.alias(alias))
    gen = F.posexplode_outer(arr) if outer else F.posexplode(arr)
    return df.select("*", gen.alias(index, alias))


def preview_rows(df: DataFrame, n: int, order_by: list[str]) -> DataFrame:
    """The first ``n`` rows in a fixed order, ascending with nulls first.

    Planned as a bounded top-k (each task keeps n rows), not a full sort.
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)


def _leaves(value: Column, dtype: T.DataType, path: list[str], position: Column) -> Column:
    """All leaves of a value as an array of (path, position, value); null and empty arrays have none."""
    if isinstance(dtype, T.StructType):
        return F.concat(*[_leaves(value.getField(f.name), f.dataType, path + [f.name], position) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        def element(e: Column, i: Column) -> Column:
            return _leaves(e, dtype.elementType, path + ["[]"], F.concat(position, F.lit("/"), i.cast("string")))

        return F.flatten(F.transform(F.coalesce(value, F.array()), element))
    text = F.to_json(value) if isinstance(dtype, T.MapType) else value.cast("string")
    return F.array(F.struct(F.lit("/".join(path)).alias("path"), F.substring(position, 2, 1 << 30).alias("position"), text.alias("value")))


def auto_flatten(df: DataFrame, keys: list[str]) -> DataFrame:
    """Flattens any nested rows into long form: one row per leaf value.

    Columns: the ``keys``, ``path`` (field names joined by ``/`` with ``[]`` per
    array level), ``position`` (the element positions along the path, joined by
    ``/``) and ``value`` (the leaf as text). Struct fields are lifted and each
    array level is unnested along its own path only, so sibling arrays are never
    crossed. Each row gathers its leaves in one array, so the input is read once.
    """
    leaves = [_leaves(F.col(f"`{f.name}`"), f.dataType, [f.name], F.lit("")) for f in df.schema.fields if f.name not in keys]
    return df.select(*keys, F.inline(F.concat(*leaves)))
