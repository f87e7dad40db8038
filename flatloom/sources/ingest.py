"""Batch ingest of capture events.

One pass over the captures classifies every body, writes the parsed messages
as Parquet partitioned by capture day, writes bad bodies (with their raw
bytes) to a quarantine table, and records the counts of rows read, ok,
corrupt and missing. The classified events are checkpointed once so the three
outputs do not parse the bodies three times.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatloom.plans.captures_reports import ingest_status, quarantine_rows
from flatloom.session import ensure_checkpoint_dir
from flatloom.sources.captures import STATUS_CORRUPT, STATUS_MISSING, STATUS_OK, classify_bodies, explode_messages
from flatloom.sources.sinks import parquet_sink


@dataclass
class IngestResult:
    messages_path: str
    quarantine_path: str
    counts_path: str
    status: DataFrame


def ingest(spark: SparkSession, captures: DataFrame, root: str) -> IngestResult:
    """Ingests ``captures`` into ``root``/messages, ``root``/quarantine and ``root``/counts."""
    ensure_checkpoint_dir(spark)
    classified = classify_bodies(captures).checkpoint(eager=True)
    messages_path, quarantine_path, counts_path = f"{root}/messages", f"{root}/quarantine", f"{root}/counts"
    parquet_sink(explode_messages(classified), messages_path, "error", ["capture_day"])
    parquet_sink(quarantine_rows(classified), quarantine_path, "error", ["capture_day"])
    counts = classified.agg(
        F.count("*").alias("read"),
        F.count_if(F.col("status") == STATUS_OK).alias("ok"),
        F.count_if(F.col("status") == STATUS_CORRUPT).alias("corrupt"),
        F.count_if(F.col("status") == STATUS_MISSING).alias("missing"),
    )
    parquet_sink(counts, counts_path, "error")
    return IngestResult(messages_path, quarantine_path, counts_path, ingest_status(classified))
