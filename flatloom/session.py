"""Session settings and the shared work folder.

Jobs that persist intermediate tables or stream state write below the folder the
cluster names in ``spark.checkpoint.dir``. It is read from the session and never
invented here: a machine-local fallback would break on a cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings a job relies on: UTC dates, runtime re-planning and skew splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

READ_BATCH_CONF = "spark.sql.parquet.columnarReaderBatchSize"
READ_BATCH_ROWS = 256


def read_in_small_batches(spark: SparkSession) -> None:
    """Lets Parquet readers of this session hold at most a few hundred rows at once.

    A task keeps a whole batch of each column in one array. With Spark's usual 4,096 rows, message bodies fill hundreds
    of megabytes, copied each time the array grows. A smaller size set by the user stays.
    """
    if int(spark.conf.get(READ_BATCH_CONF)) > READ_BATCH_ROWS:
        spark.conf.set(READ_BATCH_CONF, READ_BATCH_ROWS)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a folder every executor can reach "
            "before running jobs that persist intermediate tables"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Registers the configured folder with the SparkContext for ``DataFrame.checkpoint``."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/flatloom/{name}/{uuid.uuid4().hex}"


def apply_recommended_conf(spark: SparkSession) -> None:
    """Sets the recommended runtime settings on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
