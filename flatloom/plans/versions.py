"""The flat offer table in versions: one for each batch of captures, readable at any time and switched in one step.

A version holds what flattening all captures up to its batch gives. Only what a batch changes is written: the messages
newly chosen for their transactions, and the flat rows of those. A reader takes each transaction's rows from the last
version that changed it. The folder holds

- ``choices``: the chosen message of a transaction, from the version on that chose it,
- ``rows``: the flat rows of these messages, both in folders by run and version,
- ``stage_counts``: how many rows each stage of a run's flattening gave, and
- ``manifests``: numbered files. The one with the highest number lists the table's versions and the runs that wrote them.

Data are written before the manifest that names them, and nothing is overwritten. So a reader sees a whole version
during a merge, and a merge that fails leaves nothing visible behind.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatloom.operators.nested import compute_once
from flatloom.plans.audits import observe_stages, observed_stages
from flatloom.plans.messages import smallest_bodies
from flatloom.plans.offers import flatten_offers
from flatloom.sources.captures import body_text, message_columns, parse_messages

CHOICES_SCHEMA = "transactionId string, body binary, msg_pos int, run string, version int"
# Bodies shrink about tenfold in a file, so a group of this size holds some tens of megabytes of them.
ROW_GROUP_BYTES = 4 << 20


class OfferVersions:
    """A versioned flat offer table below ``root``, with the count columns of ``codes``."""

    def __init__(self, spark: SparkSession, root: str, codes: list[str]):
        self.spark, self.root, self.codes = spark, root.rstrip("/"), codes
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _manifest(self) -> tuple[int, dict]:
        """Number and content of the current manifest."""
        folder = self._path(f"{self.root}/manifests")
        names = [f.getPath().getName() for f in self._files.listStatus(folder)] if self._files.exists(folder) else []
        number = max((int(n) for n in names if n.isdigit()), default=0)
        if not number:
            return 0, {"versions": [], "schema": None}
        # One file of a few hundred bytes per version.
        return number, json.loads(self.spark.read.text(f"{self.root}/manifests/{number}", wholetext=True).first()[0])

    def _publish(self, number: int, manifest: dict) -> None:
        """Makes a manifest current, unless another one took its number meanwhile."""
        draft, final = (self._path(f"{self.root}/manifests/{n}") for n in (f"draft-{uuid.uuid4().hex}", number))
        out = self._files.create(draft, False)
        out.write(bytearray(json.dumps(manifest).encode()))
        out.close()
        if self._files.exists(final) or not self._files.rename(draft, final):
            raise RuntimeError(f"another merge has published manifest {number}; merge again")

    def versions(self) -> list[dict]:
        """``version``, ``batch`` and ``run`` of every version, oldest first."""
        return self._manifest()[1]["versions"]

    def _stored(self, table: str, schema, versions: list[dict]) -> DataFrame:
        """Stored rows of these versions; folders of other runs aren't listed."""
        if not versions:
            return self.spark.createDataFrame([], schema)
        runs = sorted({v["run"] for v in versions})
        rows = (self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}")
                .parquet(*[f"{self.root}/{table}/run={r}" for r in runs]))
        return rows.filter(F.concat_ws("/", "run", "version").isin([f"{v['run']}/{v['version']}" for v in versions]))

    def merge(self, captures: DataFrame, batch: Column) -> list[int]:
        """Adds a version for each value of ``batch``, in ascending order, and returns their numbers.

        Batches up to the last one merged are left out, so a repeated merge changes nothing. All new versions appear
        at once. Of each transaction, one message per batch and the one chosen before are shuffled.
        """
        number, manifest = self._manifest()
        last = manifest["versions"][-1]["batch"] if manifest["versions"] else None
        labelled = captures.withColumn("_batch", batch.cast("string")).filter("_batch is not null")
        labelled = labelled if last is None else labelled.filter(F.col("_batch") > last)
        labels = sorted(r[0] for r in labelled.select("_batch").distinct().collect())
        if not labels:
            return []
        run, first = uuid.uuid4().hex, len(manifest["versions"]) + 1
        added = [{"version": first + i, "batch": b, "run": run} for i, b in enumerate(labels)]
        numbered = F.element_at(F.create_map(*[F.lit(x) for v in added for x in (v["batch"], v["version"])]), F.col("_batch"))

        arrived = smallest_bodies(labelled.withColumn("version", numbered), ["version"])
        before = self.latest_choices(manifest["versions"]).join(arrived.select("transactionId").distinct(), "transactionId", "left_semi")
        candidates = arrived.select("transactionId", "body", "msg_pos", "version").unionByName(
            before.select("transactionId", "body", "msg_pos", F.lit(0).alias("version")))
        earlier = Window.partitionBy("transactionId").orderBy("version").rowsBetween(Window.unboundedPreceding, -1)
        changed = candidates.withColumn("_least", F.min("body").over(earlier)).filter(
            "version > 0 and (_least is null or body < _least)").drop("_least")
        self._write(changed, "choices", run)

        chosen = self._stored("choices", CHOICES_SCHEMA, added)
        parsed = compute_once(chosen, {"_m": F.get(parse_messages(body_text("body")), F.col("msg_pos"))})
        messages, counts = observe_stages(parsed.select("version", *message_columns(F.col("_m"))), self.codes)
        flat = flatten_offers(messages, self.codes, extra=["version"])
        self._write(flat, "rows", run)
        observed_stages(self.spark, counts).write.parquet(f"{self.root}/stage_counts/run={run}")
        self._publish(number + 1, {"versions": manifest["versions"] + added, "schema": flat.drop("version").schema.jsonValue()})
        return [v["version"] for v in added]

    def _write(self, rows: DataFrame, table: str, run: str) -> None:
        """Writes in small row groups: a reader holds thousands of rows at once, but never more than one group's."""
        rows.write.partitionBy("version").option("parquet.block.size", ROW_GROUP_BYTES).parquet(f"{self.root}/{table}/run={run}")

    def latest_choices(self, versions: list[dict]) -> DataFrame:
        """The message of each transaction after the last of these versions."""
        choices = self._stored("choices", CHOICES_SCHEMA, versions)
        last = choices.groupBy("transactionId").agg(F.max("version").alias("version"))
        return choices.join(last, ["transactionId", "version"])

    def _rows(self, versions: list[dict], schema: dict | None) -> DataFrame:
        fields = T.StructType.fromJson(schema) if schema else T.StructType([T.StructField("transactionId", T.StringType())])
        folders = [T.StructField("run", T.StringType()), T.StructField("version", T.IntegerType())]
        return self._stored("rows", T.StructType([*fields, *folders]), versions)

    def read(self, version: int | None = None) -> DataFrame:
        """The flat offer table as of a version, by default the latest."""
        manifest = self._manifest()[1]
        known = [v for v in manifest["versions"] if version is None or v["version"] <= version]
        if version is not None and (not known or known[-1]["version"] != version):
            raise ValueError(f"there is no version {version}")
        last = self._stored("choices", CHOICES_SCHEMA, known).groupBy("transactionId").agg(F.max("version").alias("version"))
        return self._rows(known, manifest["schema"]).join(last, ["transactionId", "version"], "left_semi").drop("run", "version")

    def go_back(self, version: int) -> None:
        """Makes an earlier version the latest; later ones disappear, and their batches can be merged again."""
        number, manifest = self._manifest()
        if version not in [v["version"] for v in manifest["versions"]]:
            raise ValueError(f"there is no version {version}")
        self._publish(number + 1, manifest | {"versions": [v for v in manifest["versions"] if v["version"] <= version]})

    def history(self) -> DataFrame:
        """Rows and transactions of every version, and how many transactions are new, changed or gone since the last.

        Only transactions that a version touched are compared with their state before; running sums give the rest.
        """
        manifest = self._manifest()[1]
        versions = manifest["versions"]
        rows = self._rows(versions, manifest["schema"])
        content = F.to_json(F.struct(*[F.col(c) for c in rows.columns if c not in ("run", "version")]), {"ignoreNullFields": "false"})
        digests = rows.groupBy("transactionId", "version").agg(F.count("*").alias("n"), F.sum(
            F.xxhash64(content).cast("decimal(38,0)")).alias("digest"))  # a sum doesn't depend on the order of rows
        states = self._stored("choices", CHOICES_SCHEMA, versions).select("transactionId", "version").join(
            digests, ["transactionId", "version"], "left").fillna(0, ["n"])
        by_transaction = Window.partitionBy("transactionId").orderBy("version")
        steps = states.withColumns({"n0": F.coalesce(F.lag("n").over(by_transaction), F.lit(0)), "digest0": F.lag("digest").over(by_transaction)})
        per_version = steps.groupBy("version").agg(
            F.sum(F.col("n") - F.col("n0")).alias("more"), F.count_if(F.expr("n > 0 and n0 = 0")).alias("new_transactions"),
            F.count_if(F.expr("n > 0 and n0 > 0 and (n != n0 or digest != digest0)")).alias("changed_transactions"),
            F.count_if(F.expr("n = 0 and n0 > 0")).alias("dropped_transactions"))
        listed = self.spark.createDataFrame([(v["version"], v["batch"]) for v in versions], "version int, batch string")
        counts = ["more", "new_transactions", "changed_transactions", "dropped_transactions"]
        so_far = Window.orderBy("version")  # one row per version
        return listed.join(per_version, "version", "left").fillna(0, counts).select(
            "version", "batch", F.sum("more").over(so_far).alias("flat_rows"),
            F.sum(F.col("new_transactions") - F.col("dropped_transactions")).over(so_far).alias("transactions"), *counts[1:])
