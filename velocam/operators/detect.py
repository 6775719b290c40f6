"""Violation detection: speed-limit lookup, segment interval join, outputs.

Every operator takes sightings (car_plate, camera_id, event_time,
speed_reading, producer_id, processing_time, ...) as a batch or streaming
DataFrame, plus a validated `Topology` snapshot of the camera table.

The average-speed test is an interval join: a sighting at a segment's start
camera matches every same-plate sighting at its end camera with
0 < t_end - t_start < budget_us. To keep join groups small even for a plate
seen on every road, the equi-key is (plate, end camera, time bucket) with a
bucket width of `bucket_factor` budgets. Each start falls in one bucket; an
end sighting is also copied into the previous bucket when it lies within one
budget of its bucket's start. Every matching pair therefore meets in exactly
one bucket and every start row appears once on the left side, so a single
left outer join yields matched pairs and unmatched starts together.

Each side is shuffled by a plain join, so Spark can split the partitions of a
plate that is seen far more often than others. A constant bound on the gap
makes `segment_pairs` fit for streams, where it lets Spark evict join state.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocam.functions.timeparse import elapsed_seconds
from velocam.operators.cameras import CameraTableError, require_unique_ids, require_usable, segment_rows
from velocam.schemas import PAIRS_COLUMNS, UNMATCHED_COLUMNS
from velocam.session import scratch_path

BUCKET_FACTOR = 4

VIOLATION_COLUMNS = [
    "car_plate",
    "violation_type",
    "camera_id_start",
    "camera_id_end",
    "timestamp_start",
    "timestamp_end",
    "speed_reading",
]


@dataclass
class Topology:
    """Checked snapshot of the camera table used by one detection plan."""

    limits: DataFrame  # camera_id, speed_limit
    segments: DataFrame | None  # camera_id_start, camera_id_end, distance_km, budget_us, bucket_us
    max_budget_us: int


def prepare_topology(cameras: DataFrame, with_segments: bool = True, bucket_factor: int = BUCKET_FACTOR) -> Topology:
    """Check the camera table and keep a snapshot of its limits and segments.

    Fails on a repeated camera_id; with segments, also on a non-positive limit
    and on segments lacking positions or an end limit. The snapshot is a table
    in the shared folder: a live job keeps it while the camera table changes,
    and Spark knows its size and picks the join by it.
    """
    require_unique_ids(cameras)
    spark = cameras.sparkSession
    bucket = (F.greatest("budget_us", F.lit(1)) * bucket_factor).alias("bucket_us")
    rows = segment_rows(cameras, keep_first=True).select("*", bucket)
    path = scratch_path(spark, "camera-snapshot")
    rows.write.parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)
    limits = rows.where("camera_id_end is not null").select(F.col("camera_id_end").alias("camera_id"), "speed_limit")
    if not with_segments:
        return Topology(limits, None, 0)
    lawless = limits.where("speed_limit <= 0").orderBy("camera_id").collect()
    if lawless:
        raise CameraTableError(f"non-positive speed_limit at cameras {[r.camera_id for r in lawless]}")
    segments = rows.where("camera_id_start is not null")
    require_usable(segments)
    longest = segments.agg(F.max("budget_us")).first()[0] or 0
    columns = ["camera_id_start", "camera_id_end", "distance_km", "budget_us", "bucket_us"]
    return Topology(limits, segments.select(*columns), int(longest))


def with_speed_limits(sightings: DataFrame, topo: Topology) -> DataFrame:
    """Attach the camera's speed_limit; null for cameras not in the table."""
    return sightings.join(topo.limits, "camera_id", "left")


def instant_violations(sightings: DataFrame, topo: Topology) -> DataFrame:
    """Sightings strictly faster than their known camera's limit."""
    return (
        sightings.join(topo.limits, "camera_id", "inner")
        .where(F.col("speed_reading") > F.col("speed_limit"))
        .select(
            "car_plate",
            F.lit("INSTANTANEOUS").alias("violation_type"),
            F.col("camera_id").alias("camera_id_start"),
            F.col("camera_id").alias("camera_id_end"),
            F.col("event_time").alias("timestamp_start"),
            F.col("event_time").alias("timestamp_end"),
            "speed_reading",
        )
    )


def segment_starts(sightings: DataFrame, topo: Topology) -> DataFrame:
    """Sightings at a segment's start camera, with its end, length and budget."""
    return sightings.join(topo.segments, F.col("camera_id") == F.col("camera_id_start"), "inner")


def floor_div(a: str, b: str):
    """Whole-number quotient rounded down, also for times before 1970."""
    return F.expr(f"(({a}) - pmod({a}, {b})) div ({b})")


def _starts_side(sightings: DataFrame, topo: Topology, tag: list[str]) -> DataFrame:
    return segment_starts(sightings, topo).select(
        F.col("car_plate").alias("s_plate"),
        F.col("camera_id_start").alias("s_camera"),
        F.col("camera_id_end").alias("s_next"),
        F.col("event_time").alias("s_time"),
        F.col("speed_reading").alias("s_speed"),
        F.col("producer_id").alias("s_producer"),
        F.col("processing_time").alias("s_processing"),
        F.col("distance_km").alias("s_distance"),
        F.col("budget_us").alias("s_budget"),
        F.unix_micros("event_time").alias("s_us"),
        "bucket_us",
        *[F.col(c).alias("s_tag") for c in tag],
    ).withColumn("s_bucket", floor_div("s_us", "bucket_us")).drop("bucket_us")


def _ends_side(sightings: DataFrame, topo: Topology, tag: list[str]) -> DataFrame:
    ends = sightings.join(
        topo.segments.where(F.col("budget_us") > 1).select("camera_id_end", "budget_us", "bucket_us"),
        F.col("camera_id") == F.col("camera_id_end"),
        "inner",
    ).select(
        F.col("car_plate").alias("e_plate"),
        F.col("camera_id").alias("e_camera"),
        F.col("event_time").alias("e_time"),
        F.col("speed_reading").alias("e_speed"),
        F.unix_micros("event_time").alias("e_us"),
        "budget_us",
        "bucket_us",
        *[F.col(c).alias("e_tag") for c in tag],
    )
    own = floor_div("e_us", "bucket_us")
    buckets = F.when(
        F.expr("pmod(e_us, bucket_us) < budget_us"), F.array(own, own - F.lit(1))
    ).otherwise(F.array(own))
    return ends.select(
        "e_plate", "e_camera", "e_time", "e_speed", "e_us", *["e_tag" for _ in tag], F.explode(buckets).alias("e_bucket")
    )


def segment_pairs(sightings: DataFrame, topo: Topology, streaming_bound_us: int | None = None, tag: str | None = None) -> DataFrame:
    """Left interval join of start sightings to end sightings.

    One row per matching (start, end) pair, many-to-many, and one row with
    null end fields for a start with no match. With `streaming_bound_us`, a
    constant event-time bound is added so a streaming join can evict state. A
    column `tag` of the sightings comes out as <tag>_start and <tag>_end.
    """
    tags = [tag] if tag else []
    starts = _starts_side(sightings, topo, tags)
    ends = _ends_side(sightings, topo, tags)
    gap = F.col("e_us") - F.col("s_us")
    cond = (
        (F.col("s_plate") == F.col("e_plate"))
        & (F.col("s_next") == F.col("e_camera"))
        & (F.col("s_bucket") == F.col("e_bucket"))
        & (gap > 0)
        & (gap < F.col("s_budget"))
    )
    if streaming_bound_us is not None:
        cond = (
            cond
            & (F.col("e_time") > F.col("s_time"))
            & (F.col("e_time") < F.col("s_time") + F.lit(dt.timedelta(microseconds=streaming_bound_us)))
        )
    joined = starts.join(ends, cond, "left_outer")
    return joined.select(
        F.col("s_plate").alias("car_plate"),
        F.col("s_camera").alias("camera_id_start"),
        F.col("e_camera").alias("camera_id_end"),
        F.col("s_time").alias("timestamp_start"),
        F.col("e_time").alias("timestamp_end"),
        F.col("s_speed").alias("speed_start"),
        F.col("e_speed").alias("speed_end"),
        F.col("s_producer").alias("producer_id"),
        F.col("s_processing").alias("processing_time"),
        F.col("s_distance").alias("distance_km"),
        F.col("s_budget").alias("budget_us"),
        *[F.col(f"{side}_tag").alias(f"{c}_{name}") for c in tags for side, name in (("s", "start"), ("e", "end"))],
    )


def matched_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs with a partner; Catalyst turns the outer join into an inner one."""
    return pairs.where(F.col("camera_id_end").isNotNull())


def unmatched_sightings(pairs: DataFrame) -> DataFrame:
    """Start sightings with no partner at the next camera in time."""
    return pairs.where(F.col("camera_id_end").isNull()).select(*UNMATCHED_COLUMNS)


def average_speed_violations(matched: DataFrame) -> DataFrame:
    """Every matched pair as an AVERAGE violation with its mean speed (km/h)."""
    seconds = elapsed_seconds("timestamp_start", "timestamp_end")
    return matched.select(
        "car_plate",
        F.lit("AVERAGE").alias("violation_type"),
        "camera_id_start",
        "camera_id_end",
        "timestamp_start",
        "timestamp_end",
        (F.col("distance_km") / (seconds / F.lit(3600.0))).alias("speed_reading"),
        "speed_start",
        "speed_end",
    )


def all_violations(instant: DataFrame, average: DataFrame) -> DataFrame:
    """Both kinds in the flat violations schema (union with repeats)."""
    return instant.select(*VIOLATION_COLUMNS).unionByName(average.select(*VIOLATION_COLUMNS))


def pairs_output(pairs: DataFrame) -> DataFrame:
    """The public columns of the pair table."""
    return pairs.select(*PAIRS_COLUMNS)
