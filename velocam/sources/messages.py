"""Broker records: decoding JSON sightings and subscribing to camera topics.

A record's `value` is UTF-8 JSON written by a producer. Decoding never fails: a
record that is not a JSON object, or whose fields have the wrong JSON type, is
flagged `corrupt` and all its fields are null, so it can be set aside instead
of stopping detection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocam.functions.timeparse import parse_local_datetime
from velocam.schemas import MESSAGE_FIELDS, MESSAGE_SCHEMA, RECORD_SCHEMA

_CORRUPT = "_corrupt_record"
_PARSE_SCHEMA = T.StructType(list(MESSAGE_SCHEMA.fields) + [T.StructField(_CORRUPT, T.StringType())])
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false"}

# JSON text in which a field may have another type than its own: from_json turns
# any value into text, takes a quoted "NaN" for a number and stops at the end of
# the object. Everyday records match none of it.
_DOUBTFUL = (
    r'"(?:event_id|car_plate|timestamp|producer_id|kafka_timestamp)"\s*:\s*[^"n\s]'
    r'|"speed_reading"\s*:\s*"|\}\s*\S|\\u'
)
# The everyday record: one object whose string fields hold plain text and whose
# number fields hold bare words. A single pass over the text finds it, and nothing
# in it is doubtful.
PLAIN_RECORD = (
    r'^\s*+\{(?:\s*+"(?:(?:batch_id|camera_id|speed_reading)"\s*+:\s*+[\w.+-]++'
    r'|(?!speed_reading")\w++"\s*+:\s*+(?:"[^"\\}]*+"|null))\s*+,?+)*+\s*+\}\s*+\z'
)
_BARE_NUMBERS = r'("speed_reading"\s*:\s*)(?:NaN|[+-]?Infinity|[+-]?INF)(\s*[,}])'
_VARIANT_TYPES = {"string": "STRING", "int": "BIGINT", "double": r"BIGINT|DOUBLE|DECIMAL\(.*"}

DECODED_COLUMNS = (
    ["topic", "partition", "offset", "corrupt"]
    + [name for name, _ in MESSAGE_FIELDS]
    + ["event_time", "processing_time"]
)


def _has_own_types(text: Column) -> Column:
    """The text is one JSON object, with each field null or of its own type."""
    # In brackets, text after the object is an error or a second element.
    whole = F.try_parse_json(F.concat(F.lit("["), F.regexp_replace(text, _BARE_NUMBERS, "$1 0$2"), F.lit("]")))

    def typed(value: Column) -> Column:
        ok = value.isNotNull() & F.try_variant_get(value, "$[1]", "variant").isNull()
        for name, kind in MESSAGE_FIELDS:
            found = F.schema_of_variant(F.try_variant_get(value, f"$[0].{name}", "variant"))
            ok = ok & F.coalesce(found.rlike(f"^(VOID|{_VARIANT_TYPES[kind.simpleString()]})$"), F.lit(True))
        return ok

    return F.exists(F.array(whole), typed)


def decode_records(records: DataFrame) -> DataFrame:
    """Decode `value` into the eight message fields plus parsed times.

    Keeps every input column except `value`; adds `corrupt`, the fields,
    `event_time` (from `timestamp`) and `processing_time` (from
    `kafka_timestamp`). Works on batch and streaming frames alike.
    """
    text = F.col("value").cast("string")
    keep = [c for c in records.columns if c != "value"]
    # The parse is the output of a one-row generator: predicates on its fields
    # cannot be pushed below it, so each record is parsed exactly once.
    blank = F.coalesce(F.trim(text) == "", F.lit(True))
    doubtful = ~text.rlike(PLAIN_RECORD) & text.rlike(_DOUBTFUL)
    typed = F.when(blank | ~F.is_valid_utf8(text), False).when(doubtful, _has_own_types(text)).otherwise(True)
    parsed = records.select(
        *keep, F.explode(F.array(F.struct(F.from_json(text, _PARSE_SCHEMA, _PARSE_OPTIONS).alias("m"), typed.alias("typed")))).alias("_found")
    ).select(*keep, F.col("_found.m").alias("_msg"), F.col("_found.typed").alias("_typed"))
    corrupt = F.col(f"_msg.{_CORRUPT}").isNotNull() | ~F.col("_typed")
    fields = [F.when(~F.col("corrupt"), F.col(f"_msg.{n}")).alias(n) for n, _ in MESSAGE_FIELDS]
    return (
        parsed.withColumn("corrupt", corrupt)
        .select(*keep, "corrupt", *fields)
        .withColumn("event_time", parse_local_datetime("timestamp"))
        .withColumn("processing_time", parse_local_datetime("kafka_timestamp"))
    )


def speed_is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def quarantine_reason() -> Column:
    """First reason a decoded record yields no sighting, or null.

    Checked in order: corrupt, car_plate, camera_id, event_time, speed_reading
    (null, NaN or infinite). An unknown camera is not a reason.
    """
    return (
        F.when(F.col("corrupt"), F.lit("corrupt"))
        .when(F.col("car_plate").isNull(), F.lit("car_plate"))
        .when(F.col("camera_id").isNull(), F.lit("camera_id"))
        .when(F.col("event_time").isNull(), F.lit("event_time"))
        .when(~speed_is_finite(F.col("speed_reading")), F.lit("speed_reading"))
    )


def sightings_from_records(records: DataFrame) -> DataFrame:
    """Decoded records that make a sighting: a plate, a camera, a parseable
    event time and a finite speed. Repeated deliveries stay separate rows."""
    return decode_records(records).where(quarantine_reason().isNull())


def quarantined_records(records: DataFrame) -> DataFrame:
    """Records that yield no sighting, with the first failing check."""
    return (
        decode_records(records)
        .withColumn("reason", quarantine_reason())
        .where(F.col("reason").isNotNull())
        .select("topic", "partition", "offset", "reason")
    )


def read_record_stream(
    spark: SparkSession,
    *,
    fmt: str = "kafka",
    path: str | None = None,
    topics: list[str] | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Subscribe to camera records as a stream.

    With `fmt="kafka"` this subscribes to `topics` from the latest offsets and
    goes on past lost offsets (`failOnDataLoss=false`); pass
    `kafka.bootstrap.servers` in `options`. Any other format reads record
    files (columns of RECORD_SCHEMA) dropped into `path`.
    Returns topic, partition, offset, msg_time, value.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        reader = spark.readStream.format("kafka")
        opts.setdefault("startingOffsets", "latest")
        opts.setdefault("failOnDataLoss", "false")
        if topics:
            opts.setdefault("subscribe", ",".join(topics))
        df = reader.options(**opts).load()
        return df.select(
            "topic",
            F.col("partition").cast("int").alias("partition"),
            F.col("offset").cast("bigint").alias("offset"),
            F.col("timestamp").alias("msg_time"),
            "value",
        )
    df = spark.readStream.format(fmt).schema(RECORD_SCHEMA).options(**opts).load(path)
    return df.select("topic", "partition", "offset", "msg_time", "value")
