"""The detection plan shared by batch jobs and the stream's micro-batches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocam.functions.timeparse import parse_local_datetime
from velocam.operators import detect
from velocam.sources.messages import speed_is_finite
from velocam.sources.plate_reads import accepted_lines, with_producer


@dataclass
class Detection:
    pairs: DataFrame
    instant: DataFrame
    average: DataFrame
    violations: DataFrame
    unmatched: DataFrame


def detect_all(sightings: DataFrame, topo: detect.Topology, streaming_bound_us: int | None = None) -> Detection:
    """Instantaneous and average-speed violations plus unmatched starts.

    `streaming_bound_us` bounds the gap of a pair, so that a stream can evict
    join state.
    """
    pairs = detect.segment_pairs(sightings, topo, streaming_bound_us)
    instant = detect.instant_violations(sightings, topo)
    average = detect.average_speed_violations(detect.matched_pairs(pairs))
    return Detection(
        pairs=pairs,
        instant=instant,
        average=average,
        violations=detect.all_violations(instant, average),
        unmatched=detect.unmatched_sightings(pairs),
    )


def file_sightings(lines: DataFrame, feeds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sightings, quarantined lines) from CSV export lines.

    A sighting needs an accepted line with a plate, an ISO local date-time and
    a finite speed. `processing_time` is null: files carry no ingest time.
    """
    acc = with_producer(accepted_lines(lines), feeds).withColumn(
        "event_time", parse_local_datetime("timestamp")
    )
    reason = (
        F.when(F.col("car_plate").isNull(), F.lit("car_plate"))
        .when(F.col("event_time").isNull(), F.lit("timestamp"))
        .when(~speed_is_finite(F.col("speed_reading")), F.lit("speed_reading"))
    )
    acc = acc.withColumn("reason", reason)
    sightings = acc.where(F.col("reason").isNull()).select(
        "source_file",
        "line_no",
        "car_plate",
        "camera_id",
        "event_time",
        "speed_reading",
        "producer_id",
        F.lit(None).cast("timestamp").alias("processing_time"),
    )
    return sightings, acc.where(F.col("reason").isNotNull()).select("source_file", "line_no", "reason")
