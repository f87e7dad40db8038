"""Maintaining the stored flat offer table.

The table is Parquet partitioned by ``capture_day``, the day folder of the
capture file holding each transaction's chosen message.

- ``write_flat_table`` writes it, refusing to replace an existing table unless
  asked, and replaces only the days being written.
- ``reprocess_day`` rebuilds one day and swaps only that partition.
- ``merge_transactions`` replaces every row of the transactions that arrived
  again. It rewrites only the days that hold old or new rows of those
  transactions; the new content of each is materialised to the checkpoint
  folder first, so the table is never read while it is being replaced. A day
  left with no rows is emptied by Spark's static partition overwrite.
"""

from __future__ import annotations

from datetime import date

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatloom.plans.offers import flat_offer_columns
from flatloom.plans.options import FlattenOptions
from flatloom.session import ensure_checkpoint_dir
from flatloom.sources.sinks import path_exists, read_back, replace_partitions, validate_columns

PARTITION = "capture_day"


def flat_table_columns(codes: list[str], options: FlattenOptions | None = None) -> list[str]:
    return flat_offer_columns(codes, options) + [PARTITION]


def write_flat_table(spark: SparkSession, flat: DataFrame, path: str, codes: list[str],
                     overwrite: bool = False, options: FlattenOptions | None = None) -> None:
    """Writes the flat table by capture day after checking its columns.

    An existing table is refused unless ``overwrite``; with it, only the days
    present in ``flat`` are replaced.
    """
    validate_columns(flat, flat_table_columns(codes, options))
    if path_exists(spark, path) and not overwrite:
        raise FileExistsError(f"{path} already holds a table; pass overwrite=True to replace its days")
    replace_partitions(flat, path, [PARTITION])


def stage_counts_path(path: str, day: date | None = None) -> str:
    """Where the stage counts of a flat table live, or of one rebuilt day: beside its partitions, hidden from readers."""
    return f"{path.rstrip('/')}/_stage_counts" + (f"_{day.isoformat()}" if day else "")


def write_stage_counts(counts: DataFrame, path: str, day: date | None = None) -> None:
    """Publishes the row counts of a flattening run as a side table of the flat table."""
    counts.write.mode("overwrite").parquet(stage_counts_path(path, day))


def reprocess_day(spark: SparkSession, flat: DataFrame, path: str, day: date, codes: list[str]) -> None:
    """Replaces one day of the stored table with freshly computed rows of that day, even if there are none."""
    rows = flat.filter(F.col(PARTITION) == F.lit(day))
    validate_columns(rows, flat_table_columns(codes))
    if rows.isEmpty():  # a dynamic overwrite leaves days alone that it has no rows for
        empty_partitions(spark, path, flat.schema, [day])
        return
    replace_partitions(rows, path, [PARTITION])


def merge_transactions(spark: SparkSession, path: str, new_rows: DataFrame, replaced: DataFrame,
                       codes: list[str]) -> None:
    """Replaces all stored rows of the ``replaced`` transaction ids with ``new_rows``.

    ``replaced`` has one column, ``transactionId``. Days touched are those of the
    old rows of these transactions and of the new rows; other days are untouched.
    Rerunning the same merge rewrites the same content.
    """
    ensure_checkpoint_dir(spark)
    validate_columns(new_rows, flat_table_columns(codes))
    new_rows = new_rows.checkpoint(eager=True)
    stored = read_back(spark, path, new_rows.schema)
    old_days = stored.join(replaced, "transactionId", "left_semi").select(PARTITION)
    # The touched days: a short list (bounded by the table's days), read before anything is replaced.
    touched = [r[0] for r in old_days.union(new_rows.select(PARTITION)).distinct().collect()]
    days = sorted(d for d in touched if d is not None)
    in_days = F.col(PARTITION).isin(days)
    if None in touched:  # rows of files without a date have a partition of their own
        in_days = in_days | F.col(PARTITION).isNull()
    kept = stored.filter(in_days).join(replaced, "transactionId", "left_anti")
    content = kept.select(*flat_table_columns(codes)).unionByName(new_rows).checkpoint(eager=True)
    replace_partitions(content, path, [PARTITION])
    present = {r[0] for r in content.select(PARTITION).distinct().collect()}
    empty_partitions(spark, path, new_rows.schema, [d for d in days if d not in present])


def empty_partitions(spark: SparkSession, path: str, schema: T.StructType, days: list) -> None:
    """Leaves the given day partitions of the table at ``path`` with no rows.

    Dynamic overwrite cannot express an empty partition, so this runs Spark's
    static partition overwrite with an empty query through a temporary external
    table over the same folder; dropping that table afterwards keeps the data.
    """
    if not days:
        return
    name = f"flatloom_merge_{uuid.uuid4().hex}"
    data_cols = [f for f in schema.fields if f.name != PARTITION]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols)
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
    spark.sql(f"CREATE TABLE {name} ({ddl}, {PARTITION} date) USING parquet PARTITIONED BY ({PARTITION}) "
              f"LOCATION '{path}'")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        for day in days:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({PARTITION} = DATE'{day.isoformat()}') "
                      f"SELECT {nothing} FROM VALUES (0) AS v(x) WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
