"""Camera dimension: order, segments, checks and the stored camera table.

Cameras of one road are adjacent in ascending camera_id; each camera after
the first closes a segment with its predecessor. The camera table is a small,
hand-kept dimension: it is checked before use, and an error names every row at
fault. Spark picks the way to join it by its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocam.functions.packing import geojson_point
from velocam.functions.typing import all_failures


class CameraTableError(ValueError):
    """The camera table breaks a rule the job depends on."""


def repeated_ids(cameras: DataFrame) -> list[int]:
    """Every camera_id that occurs more than once."""
    repeated = cameras.where("camera_id is not null").groupBy("camera_id").count().where("count > 1")
    return sorted(r.camera_id for r in repeated.collect())


def require_unique_ids(cameras: DataFrame) -> None:
    """Fail when a camera_id repeats."""
    repeated = repeated_ids(cameras)
    if repeated:
        raise CameraTableError(f"camera_id repeats in the camera table: {repeated}")


def ordered_cameras(cameras: DataFrame) -> DataFrame:
    """Cameras with road_rank, the rank by ascending id within the road."""
    require_unique_ids(cameras)
    w = Window.partitionBy("road_id").orderBy("camera_id")
    return cameras.select(
        "camera_id", "road_id", "position", "speed_limit", F.row_number().over(w).alias("road_rank")
    )


def segment_rows(cameras: DataFrame, keep_first: bool = False) -> DataFrame:
    """Adjacent camera pairs per road with distance and budget, unchecked.

    Each row is a camera (camera_id_end) with its predecessor on the road;
    with `keep_first`, a road's first camera is kept with null start fields.
    """
    w = Window.partitionBy("road_id").orderBy("camera_id")
    prev = cameras.select(
        "road_id",
        F.lag("camera_id").over(w).alias("camera_id_start"),
        F.lag("position").over(w).alias("position_start"),
        F.col("camera_id").alias("camera_id_end"),
        F.col("position").alias("position_end"),
        "speed_limit",
    )
    if not keep_first:
        prev = prev.where(F.col("camera_id_start").isNotNull())
    distance = F.col("position_end") - F.col("position_start")
    budget_s = F.round(F.col("distance_km") * F.lit(3600) / F.col("speed_limit"), 9)
    # Floor through a decimal so 32.727272727 s gives exactly 32727272 us.
    budget_us = F.floor(F.col("budget_seconds").cast("decimal(24,9)") * F.lit(1_000_000)).cast("bigint")
    return (
        prev.withColumn("distance_km", distance)
        .withColumn("budget_seconds", F.when(F.col("speed_limit") > 0, budget_s))
        .withColumn("budget_us", budget_us)
    )


def segment_problem(r) -> str:
    """Why a segment row cannot be used, or '' when it can."""
    if r.position_start is None or r.position_end is None:
        return f"{r.camera_id_start}->{r.camera_id_end}: position missing"
    if r.speed_limit is None or r.speed_limit <= 0:
        return f"{r.camera_id_start}->{r.camera_id_end}: end camera limit {r.speed_limit}"
    return ""


def require_usable(segments: DataFrame) -> None:
    """Fail when a segment has a null position or no positive end limit."""
    usable = F.col("position_start").isNotNull() & F.col("position_end").isNotNull() & (F.col("speed_limit") > 0)
    bad = segments.where(~F.coalesce(usable, F.lit(False))).collect()
    if bad:
        raise CameraTableError("segments without positions or a positive end limit: " + ", ".join(map(segment_problem, bad)))


def camera_segments(cameras: DataFrame) -> DataFrame:
    """Road segments between adjacent cameras with length and time budget.

    budget_seconds = round(distance_km * 3600 / end speed_limit, 9) and
    budget_us its exact floor in microseconds. Fails on a repeated id, a null
    position, or a null or non-positive limit at a segment's end camera.
    """
    require_unique_ids(cameras)
    seg = segment_rows(cameras)
    require_usable(seg)
    return seg.select(
        "road_id", "camera_id_start", "camera_id_end", "distance_km", "speed_limit", "budget_seconds", "budget_us"
    )


def cameras_with_location(cameras: DataFrame) -> DataFrame:
    """Camera rows in stored form, with a GeoJSON point per camera."""
    return cameras.select(
        "camera_id",
        "road_id",
        geojson_point("longitude", "latitude").alias("location"),
        "position",
        "speed_limit",
    )


def _location_ok(loc):
    coords = loc["coordinates"]
    return (
        (loc["type"] == F.lit("Point"))
        & (F.size(coords) == 2)
        & F.forall(coords, lambda x: x.isNotNull())
    )


def validate_cameras(cameras: DataFrame) -> DataFrame:
    """Rows breaking the cameras schema, with the failed field names.

    Checks in order: camera_id, location (a 'Point' with exactly two non-null
    coordinates), position, speed_limit.
    """
    stored = cameras_with_location(cameras)
    errors = all_failures(
        [
            ("camera_id", F.col("camera_id").isNotNull()),
            ("location", _location_ok(F.col("location"))),
            ("position", F.col("position").isNotNull()),
            ("speed_limit", F.col("speed_limit").isNotNull()),
        ]
    )
    return stored.select("camera_id", errors.alias("errors")).where(F.size("errors") > 0)


def check_camera_load(cameras: DataFrame) -> None:
    """Fail, naming the rows, when any camera row is incomplete or repeated."""
    incomplete = cameras.where(
        F.col("camera_id").isNull()
        | F.col("latitude").isNull()
        | F.col("longitude").isNull()
        | F.col("position").isNull()
        | F.col("speed_limit").isNull()
    ).collect()
    repeated = repeated_ids(cameras)
    problems = []
    if incomplete:
        problems.append("incomplete rows: " + "; ".join(str(r.asDict()) for r in incomplete))
    if repeated:
        problems.append(f"repeated camera_id: {repeated}")
    if problems:
        raise CameraTableError("camera table not loaded; " + " | ".join(problems))
