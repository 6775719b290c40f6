"""Camera files and the stored camera table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocam.functions.typing import strict_double, strict_int


def read_camera_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed camera CSV by column name and type it.

    camera_id and speed_limit are integers, latitude, longitude and position
    decimals; a field that does not convert is null, for the camera checks
    to report. A file without road_id puts every camera on one road.
    """
    raw = spark.read.option("header", True).csv(path)
    road = F.col("road_id") if "road_id" in raw.columns else F.lit("").alias("road_id")
    return raw.select(
        strict_int("camera_id").alias("camera_id"),
        road.alias("road_id"),
        strict_double("latitude").alias("latitude"),
        strict_double("longitude").alias("longitude"),
        strict_double("position").alias("position"),
        strict_int("speed_limit").alias("speed_limit"),
    )


def read_camera_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored camera table, projected to what detection uses."""
    return spark.read.parquet(path).select("camera_id", "road_id", "position", "speed_limit")
