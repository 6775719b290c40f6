"""Producer side: publish batches of accepted CSV lines as JSON messages.

A producer groups its file's accepted lines by batch_id (a recurring id joins
its earlier batch), sends batches in first-seen order and lines in file order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocam.operators.ranking import chunked_rank

LINES_PER_CHUNK = 1_000_000


def event_batches(accepted: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK) -> DataFrame:
    """One row per file and batch_id: batch_seq, first_line, n_lines, line_nos."""
    per_batch = accepted.groupBy("source_file", "batch_id").agg(
        F.min("line_no").alias("first_line"),
        F.count("*").alias("n_lines"),
        F.array_sort(F.collect_list("line_no")).alias("line_nos"),
    )
    ranked = chunked_rank(per_batch, "source_file", "first_line", lines_per_chunk, "batch_seq")
    return ranked.select("source_file", "batch_id", "batch_seq", "first_line", "n_lines", "line_nos")


def iso_micros(ts: Column) -> Column:
    """A timestamp as ISO-8601 text with six fraction digits."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def encode_message(kafka_timestamp: Column) -> Column:
    """The producer's JSON message; null fields are written as JSON null."""
    payload = F.struct(
        "event_id",
        "batch_id",
        "car_plate",
        "camera_id",
        "timestamp",
        "speed_reading",
        "producer_id",
        kafka_timestamp.alias("kafka_timestamp"),
    )
    return F.to_json(payload, {"ignoreNullFields": "false"})


def publish_rows(accepted: DataFrame, clock: Column, lines_per_chunk: int = LINES_PER_CHUNK) -> DataFrame:
    """Accepted lines (with producer_id and topic) as messages to publish.

    Columns: source_file, line_no, topic, producer_id, batch_id, batch_seq,
    value. Every message of one run carries the same ingest time `clock`.
    """
    seq = event_batches(accepted, lines_per_chunk).select("source_file", "batch_id", "batch_seq")
    return accepted.join(seq, ["source_file", "batch_id"]).select(
        "source_file",
        "line_no",
        "topic",
        "producer_id",
        "batch_id",
        "batch_seq",
        encode_message(iso_micros(clock)).alias("value"),
    )


def publish_order(messages: DataFrame) -> DataFrame:
    """Range-partition by (topic, batch_seq, line_no) and sort inside each
    partition, so partitions written in index order send batches in order
    without funnelling a topic through one task."""
    return messages.repartitionByRange("topic", "batch_seq", "line_no").sortWithinPartitions(
        "topic", "batch_seq", "line_no"
    )


def write_topic_files(messages: DataFrame, path: str) -> None:
    """File stand-in for a broker: one folder per topic, batches in order."""
    publish_order(messages).select("topic", "batch_seq", "line_no", "value").write.mode("overwrite").partitionBy(
        "topic"
    ).parquet(path)


def write_topics_kafka(messages: DataFrame, options: dict) -> None:
    """Send messages to their topics (needs the Kafka connector)."""
    publish_order(messages).select("topic", F.col("value").cast("binary").alias("value")).write.format(
        "kafka"
    ).options(**options).save()
