"""Stored violations looked at again: repeat offenders, and what still holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocam.functions.timeparse import elapsed_seconds, elapsed_us
from velocam.operators.cameras import camera_segments
from velocam.operators.daily import valid_stored_elements
from velocam.schemas import ELEMENT_FIELDS

OFFENCE_DAYS = 3
WITHIN_DAYS = 30


def repeat_offenders(stored: DataFrame, days: int = OFFENCE_DAYS, within: int = WITHIN_DAYS) -> DataFrame:
    """Plates with violations on at least `days` days of some `within` in a row.

    `reached_on` is the first violation day that makes so many with the days
    before it. Counts per day come first, so a plate's rows are its days."""
    per_day = valid_stored_elements(stored).groupBy("car_plate", "date").agg(F.count("*").alias("n"))
    recent = Window.partitionBy("car_plate").orderBy(F.unix_date("date")).rangeBetween(1 - within, 0)
    counted = per_day.withColumn("recent", F.count("*").over(recent))
    return (
        counted.groupBy("car_plate")
        .agg(
            F.count("*").alias("n_days"),
            F.sum("n").alias("n_violations"),
            F.max("recent").alias("max_days"),
            F.min(F.when(F.col("recent") >= days, F.col("date"))).alias("reached_on"),
        )
        .where(F.col("max_days") >= days)
    )


def recheck_violations(stored: DataFrame, cameras: DataFrame) -> DataFrame:
    """Every valid stored violation, judged by the camera table as it is now.

    `speed_now` is the stored speed of an instantaneous violation and the mean
    speed over today's segment of an average one; `holds` tells whether it would
    be a violation today. A camera table that gives no segments raises an error,
    so a faulty one withdraws nothing."""
    segments = camera_segments(cameras).select("camera_id_start", "camera_id_end", "distance_km", "budget_us")
    limits = cameras.select(F.col("camera_id").alias("camera_id_end"), "speed_limit")
    found = valid_stored_elements(stored).select("car_plate", "date", "element.*")
    found = found.join(limits, "camera_id_end", "left").join(segments, ["camera_id_start", "camera_id_end"], "left")
    instant = F.col("violation_type") == "INSTANTANEOUS"
    seconds, us = elapsed_seconds("timestamp_start", "timestamp_end"), elapsed_us("timestamp_start", "timestamp_end")
    mean = F.when(us != 0, F.col("distance_km") / (seconds / F.lit(3600.0)))
    too_fast = ~F.isnan("speed_reading") & (F.col("speed_reading") > F.col("speed_limit"))
    too_soon = (us > 0) & (us < F.col("budget_us"))
    return found.select(
        "car_plate",
        "date",
        *ELEMENT_FIELDS,
        "speed_limit",
        F.when(instant, F.col("speed_reading")).otherwise(mean).alias("speed_now"),
        F.coalesce(F.when(instant, too_fast).otherwise(too_soon), F.lit(False)).alias("holds"),
    )
