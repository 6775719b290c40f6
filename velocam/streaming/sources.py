"""Streaming sources: one record stream per camera topic, each with its own
event-time allowance taken from the feed configuration."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocam.sources.messages import decode_records, quarantine_reason, read_record_stream, sightings_from_records

SIGHTING_COLUMNS = ["topic", "partition", "offset", "car_plate", "camera_id", "event_time", "speed_reading", "producer_id", "processing_time"]


class FeedConfigError(ValueError):
    """The feed configuration is not one delay per topic."""


def feed_delays(feeds: DataFrame) -> dict[str, str]:
    """{topic: watermark_delay} from the feed configuration."""
    rows = feeds.select("topic", "watermark_delay").distinct().collect()
    delays: dict[str, str] = {}
    for r in rows:
        if r.topic in delays:
            raise FeedConfigError(f"topic {r.topic} has several delays")
        delays[r.topic] = r.watermark_delay
    return delays


def file_record_reader(spark: SparkSession, topic_path: Callable[[str], str], options: dict | None = None):
    """A reader of per-topic record folders, for `record_streams`."""
    return lambda topic: read_record_stream(spark, fmt="parquet", path=topic_path(topic), options=options)


def kafka_record_reader(spark: SparkSession, options: dict):
    """A reader subscribing to one Kafka topic, for `record_streams`."""
    return lambda topic: read_record_stream(spark, fmt="kafka", topics=[topic], options=options)


def record_streams(reader, topics) -> dict[str, DataFrame]:
    return {t: reader(t) for t in topics}


def judged_records(streams: dict[str, DataFrame]) -> DataFrame:
    """All topics' records, decoded once: sightings, where `reason` is null, and
    records that yield none, with the reason."""
    records = [df for _, df in sorted(streams.items())]
    out = records[0]
    for r in records[1:]:
        out = out.unionByName(r)
    return decode_records(out).select(*SIGHTING_COLUMNS, quarantine_reason().alias("reason"))


def watermarked_sightings(streams: dict[str, DataFrame], delays: dict[str, str]) -> DataFrame:
    """Union of per-topic sightings, each watermarked with its own delay.

    The query's watermark is the minimum over topics, so the slowest feed
    decides when windows close; records of faster feeds are never dropped
    earlier than their own allowance would drop them.
    """
    parts = [
        sightings_from_records(df).withWatermark("event_time", delays[topic]) for topic, df in sorted(streams.items())
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def decoded_streams(streams: dict[str, DataFrame]) -> DataFrame:
    """Union of all topics' records, decoded, with no watermark."""
    from velocam.sources.messages import DECODED_COLUMNS, decode_records

    parts = [decode_records(df).select(*DECODED_COLUMNS) for _, df in sorted(streams.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def max_event_time_per_topic(streams: dict[str, DataFrame]) -> DataFrame:
    """Streaming aggregate: latest event time per topic, late rows included."""
    parts = [sightings_from_records(df).select("topic", "event_time") for _, df in sorted(streams.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("topic").agg(F.max("event_time").alias("max_event_time"))
