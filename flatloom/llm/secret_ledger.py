"""Secret scans over every version of every text, driven by a ledger of what has been scanned.

A text is known by its SHA-256. The ledger is a Parquet folder with a row for each text and run that scanned it, holding
the rules it went through and what they found. A run scans only texts and rule versions that the ledger lacks, then
joins all findings back to every place where a text occurs. Spans count code points; their end is exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPANS = "array<struct<start:int,end:int>>"
LEDGER_SCHEMA = f"blob binary, rule string, version int, spans {_SPANS}"


@dataclass(frozen=True)
class Rule:
    """A kind of secret. `value_group` must match `min_length` characters, else the match is dropped."""

    name: str
    pattern: str
    value_group: int = 0
    min_length: int = 1
    version: int = 1


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def rule_spans(text: Column, rule: Rule) -> Column:
    """Where a rule matches, leftmost first and without overlap. The text between matches gives their positions."""
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    found = F.arrays_zip(
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.value_group)), F.length).alias("value"), gaps.alias("gap"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(done: Column, match: Column) -> Column:
        start = done["at"] + match["gap"]
        end = start + F.coalesce(match["size"], F.lit(0))
        keep = F.coalesce(match["value"] >= rule.min_length, F.lit(False))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(keep, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return F.when(text.rlike(rule.pattern), F.aggregate(found, empty, step)["spans"]).otherwise(empty["spans"])


def scan_unseen(versions: DataFrame, ledger_path: str, *, id_col: str = "doc_id", text_col: str = "text",
                rules: tuple[Rule, ...] = RULES) -> None:
    """Scans what the ledger lacks and appends it. Null texts count as empty; an empty history appends nothing."""
    spark = versions.sparkSession
    history = versions.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    history = history.withColumn("blob", _address(F.col("text")))
    keepers = history.groupBy("blob").agg(F.min("id").alias("id"))
    current = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(r.version).alias("version")) for r in rules])
    seen = read_ledger(spark, ledger_path).groupBy("blob").agg(F.collect_set(F.struct("rule", "version")).alias("seen"))
    todo = (keepers.join(seen, "blob", "left")
            .withColumn("missing", F.array_except(current, F.coalesce("seen", F.array().cast("array<struct<rule:string,version:int>>"))))
            .filter(F.size("missing") > 0).select("id", "blob", "missing"))
    # An id may stand for several rows, so the address must match as well; equal rows give equal findings. A text that
    # only rows without an id hold has none for a keeper.
    places = history.select(F.col("id").alias("at"), F.col("blob").alias("held"), "text")
    texts = todo.join(places, F.col("id").eqNullSafe(F.col("at")) & (F.col("blob") == F.col("held")))
    scans = F.array(*[
        F.when(F.array_contains(F.col("missing"), F.struct(F.lit(r.name).alias("rule"), F.lit(r.version).alias("version"))),
               F.struct(F.lit(r.name).alias("rule"), F.lit(r.version).alias("version"),
                        rule_spans(F.col("text"), r).alias("spans"))) for r in rules])
    texts.select("blob", F.inline(F.filter(scans, lambda s: s.isNotNull()))).write.mode("append").parquet(ledger_path)


def read_ledger(spark, ledger_path: str) -> DataFrame:
    """All ledger rows; a ledger that was never written has none."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(ledger_path)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)


def find_secrets(versions: DataFrame, ledger_path: str, *, id_col: str = "doc_id", text_col: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Adds `secrets` to every version: structs of start, rank of the rule, end and rule, in that order.

    Brings the ledger up to date first. Texts without findings, and null ones, get an empty array.
    """
    scan_unseen(versions, ledger_path, id_col=id_col, text_col=text_col, rules=rules)
    ranks = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (f"{r.name}@{r.version}", i)])
    rank = ranks[F.concat_ws("@", "rule", "version")]
    hits = (read_ledger(versions.sparkSession, ledger_path).filter(F.size("spans") > 0).withColumn("rank", rank)
            .filter("rank is not null")
            .select("blob", "rank", "rule", F.explode("spans").alias("span"))
            .groupBy("blob").agg(F.array_sort(F.collect_set(F.struct("span.start", "rank", "span.end", "rule"))).alias("secrets")))
    address = _address(F.coalesce(F.col(text_col), F.lit("")))
    nothing = F.array().cast("array<struct<start:int,rank:int,end:int,rule:string>>")
    return (versions.withColumn("_blob", address).join(hits.withColumnRenamed("blob", "_blob"), "_blob", "left")
            .withColumn("secrets", F.coalesce("secrets", nothing)).drop("_blob"))


def redact(text: Column, secrets: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span replaced by `mark`; overlapping spans give one mark."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, s: Column) -> Column:
        piece = F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mark))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= done["at"], piece).otherwise(done["out"]).alias("out"))

    end = F.aggregate(secrets, start, step)
    return F.when(F.size(secrets) == 0, text).otherwise(F.concat(end["out"], F.substring(text, end["at"] + 1, F.length(text))))


def _address(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))
