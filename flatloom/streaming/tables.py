"""Tables appended by streaming micro-batches, exactly once.

Each micro-batch writes its rows into its own ``batch_id=<n>`` folder and
overwrites that folder if the batch is replayed after a failure, so a replay
never duplicates rows. Spark's checkpoint commit log decides which batches are
replayed; the table itself is the durable state that later batches read (for
example, the transaction ids already stored).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatloom.sources.sinks import path_exists

BATCH_COLUMN = "batch_id"


class BatchTable:
    """A Parquet table partitioned by the micro-batch that wrote each row."""

    def __init__(self, path: str, schema: T.StructType | None = None):
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int, partition_by: list[str] | None = None) -> None:
        """Replaces the rows of one batch; replaying the batch rewrites the same rows."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path}/{BATCH_COLUMN}={batch_id}")

    def exists(self, spark: SparkSession) -> bool:
        """Whether any batch has written rows; one without rows may leave an empty folder."""
        return path_exists(spark, f"{self.path}/{BATCH_COLUMN}=*/{{*.parquet,*/*.parquet}}")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """All rows, or those of batches before ``before``; None when nothing was written yet."""
        if not self.exists(spark):
            return None
        reader = spark.read.option("basePath", self.path)
        df = (reader if self.schema is None else reader.schema(self.schema)).parquet(self.path)
        if before is not None:
            df = df.filter(F.col(BATCH_COLUMN) < F.lit(before))
        return df

    def read_batch(self, spark: SparkSession, batch_id: int, schema: T.StructType) -> DataFrame:
        """The rows that one batch has written, even if there are none."""
        return spark.read.schema(schema).parquet(f"{self.path}/{BATCH_COLUMN}={batch_id}")

    def rows(self, spark: SparkSession) -> DataFrame | None:
        df = self.read(spark)
        return None if df is None else df.drop(BATCH_COLUMN)
