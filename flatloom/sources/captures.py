"""Capture files: reading, decoding, classifying and parsing message bodies.

A capture event carries one binary ``body`` holding UTF-8 JSON: one message object,
or an array of message objects. Everything downstream starts from here.

Parsing happens exactly once per body. ``from_json`` runs inside a generator so the
optimizer cannot copy the parse into every filter that reads its result, and the
same pass yields both the body's status and its messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatloom.functions.columns import capture_day
from flatloom.session import read_in_small_batches
from flatloom.sources.message_schema import BODY_SCHEMA, TOP_LEVEL_KEYS

# Avro data source class; the short name is not registered in every install.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

EVENT_COLUMNS = [
    "event_id", "hub_partition", "sequence_number", "enqueued_at", "landed_at",
    "capture_path", "partition_key",
]

STATUS_OK = "ok"
STATUS_MISSING = "missing"
STATUS_CORRUPT = "corrupt"


def read_capture_table(spark: SparkSession, path: str) -> DataFrame:
    """Reads a capture table stored as Parquet (one row per captured event)."""
    read_in_small_batches(spark)
    return spark.read.parquet(path)


def avro_capture_scan(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Reads Avro capture files recursively, with or without the ``.avro`` extension.

    ``path`` may be a folder, a glob such as ``root/*/2026/06/0[1-3]`` or a list of
    them; only matching folders are listed, so dated globs prune whole days. Files
    that carry a ``capture_path`` column keep it; otherwise it is the file's path.
    """
    reader = (
        spark.read.format(AVRO_FORMAT)
        .option("recursiveFileLookup", "true")
        .option("ignoreExtension", "true")
    )
    paths = [path] if isinstance(path, str) else list(path)
    df = reader.load(paths)
    if "capture_path" in df.columns:
        return df
    return df.withColumn("capture_path", F.col("_metadata.file_path"))


def avro_body_scan(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Reads Avro files whose records hold nothing but a ``Body``, as captures.

    The event id is a digest of the body, so a record that landed twice is one event; the path is the file's.
    """
    bodies = avro_capture_scan(spark, path)
    return bodies.select(F.xxhash64("Body").alias("event_id"), "capture_path", F.col("Body").alias("body"))


def write_capture_files(captures: DataFrame, root: str, mode: str = "error") -> None:
    """Writes capture events as Avro files in dated folders ``partition=P/year=Y/month=M/day=D``.

    Folders come from each event's bus partition and capture day, so a reader can
    list one day's files without touching others; the events keep all columns.
    """
    day = capture_day("capture_path")
    dated = captures.withColumns({
        "partition": F.col("hub_partition"),
        "year": F.date_format(day, "yyyy"), "month": F.date_format(day, "MM"), "day": F.date_format(day, "dd"),
    })
    dated.write.mode(mode).format(AVRO_FORMAT).partitionBy("partition", "year", "month", "day").save(root)


def dated_globs(root: str, days: list) -> list[str]:
    """Folder globs ``root/*/YYYY/MM/DD`` for the given days of a capture tree."""
    return [f"{root.rstrip('/')}/*/{d:%Y/%m/%d}" for d in days]


def body_text(body: Column | str = "body") -> Column:
    """The body bytes as a string, byte for byte."""
    b = F.col(body) if isinstance(body, str) else body
    return b.cast("string")


def body_decode(df: DataFrame, body: str = "body") -> DataFrame:
    """Decodes each body to text; invalid UTF-8 sequences become U+FFFD."""
    raw = body_text(body)
    return df.withColumns({
        "body_text": F.when(F.col(body).isNotNull(), F.make_valid_utf8(raw)),
        "body_bytes": F.octet_length(F.col(body)).cast("int"),
    })


_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Both patterns begin with literal text, which the matcher finds without trying every position of a body.
_NUMBER_VALUE = r'"value\.numberValue"\s*:\s*(-?[0-9][0-9.eE+-]*)'
_KEY_WITHOUT_TEXT = (r'"request\.(?:transactionId|criteria\.(?:displayCurrency|merchandisingPos|salesCity))"'
                     r'(?=\s*:\s*[^"\s])')


def parse_messages(text: Column, schema: T.DataType = BODY_SCHEMA) -> Column:
    """The messages of a body, or null if it holds anything but one JSON object or an array.

    JSON text converts to a declared type more freely than messages may, so two things are settled first: a top-level
    text key holding a number, an object or another kind is put out of sight and reads as null, and attribute numbers
    are quoted, so they keep their spelling (`1.50` stays `1.50`).
    """
    # Few bodies hold such a key, and a search doesn't copy the others.
    text = F.when(text.rlike(_KEY_WITHOUT_TEXT), F.regexp_replace(text, _KEY_WITHOUT_TEXT, '"-"')).otherwise(text)
    if "request.criteria.optionalServiceMatches" in schema.elementType.fieldNames():
        text = F.regexp_replace(text, _NUMBER_VALUE, '"value.numberValue":"$1"')
    return F.from_json(text, schema, _STRICT_JSON)


def _one_json_value(text: Column) -> Column:
    """Whether a text holds exactly one valid JSON value, with nothing after it."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))


def classify_bodies(captures: DataFrame, body: str = "body", schema: T.DataType = BODY_SCHEMA) -> DataFrame:
    """Adds the parsed messages of each body and the body's status.

    ``status`` is ``missing`` for a null or zero-byte body; ``ok`` for valid UTF-8
    holding one JSON object or an array of only objects; ``corrupt`` otherwise, as
    with text after the value, single quotes or a null among the messages.
    Unknown keys never make a body corrupt, and a declared key holding the wrong
    JSON kind reads as null. ``_msgs`` holds the parsed messages of ok bodies,
    read with ``schema`` (the full message, or only what a job needs; any schema
    that is an array of structs gives the same status).
    """
    text = body_text(body)
    parsed = captures.select("*", F.inline_outer(F.array(F.struct(parse_messages(text, schema).alias("_msgs")))))
    b = F.col(body)
    status = (
        F.when(b.isNull() | (F.octet_length(b) == 0), F.lit(STATUS_MISSING))
        .when(F.is_valid_utf8(text) & F.col("_msgs").isNotNull() & ~F.exists("_msgs", lambda m: m.isNull())
              & _one_json_value(text), F.lit(STATUS_OK))
        .otherwise(F.lit(STATUS_CORRUPT))
    )
    return parsed.withColumns({
        "status": status,
        "capture_day": capture_day("capture_path"),
        "body_bytes": F.octet_length(b).cast("int"),
    }).withColumn("_msgs", F.when(F.col("status") == STATUS_OK, F.col("_msgs")))


def json_schema_parse(df: DataFrame, col: str, schema=BODY_SCHEMA) -> DataFrame:
    """Parses a JSON text column with a declared schema into ``parsed``; unparsable text gives null."""
    return df.select("*", F.inline_outer(F.array(F.struct(F.from_json(F.col(col), schema).alias("parsed")))))


def message_columns(m: Column, keys: list[str] | None = None) -> list[Column]:
    """The message's top-level keys (all declared ones, or ``keys``) as short-named columns."""
    wanted = list(TOP_LEVEL_KEYS) if keys is None else keys
    return [m.getField(key).alias(TOP_LEVEL_KEYS[key][0]) for key in wanted]


def explode_messages(classified: DataFrame, keep_body: bool = True) -> DataFrame:
    """One row per message of every ok body, with its zero-based position ``msg_pos``.

    Event columns ride along; ``body`` is kept for the bytewise dedupe rule.
    """
    event_cols = [c for c in EVENT_COLUMNS + ["capture_day", "body_bytes"] if c in classified.columns]
    if keep_body:
        event_cols.append("body")
    exploded = classified.filter(F.col("status") == STATUS_OK).select(
        *event_cols, F.posexplode("_msgs").alias("msg_pos", "_m")
    )
    parsed_keys = classified.schema["_msgs"].dataType.elementType.fieldNames()
    return exploded.select(*event_cols, "msg_pos", *message_columns(F.col("_m"), parsed_keys))


def messages(captures: DataFrame, keep_body: bool = True) -> DataFrame:
    """All messages of all ok bodies, copies and resends included."""
    return explode_messages(classify_bodies(captures), keep_body=keep_body)
