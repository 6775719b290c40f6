"""Sighting CSV exports: type lines by column name, split accepted/rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocam.functions.typing import first_failure, strict_double, strict_int


def _typed(lines: DataFrame) -> DataFrame:
    return lines.select(
        "source_file",
        "line_no",
        "event_id",
        strict_int("batch_id").alias("batch_id"),
        "car_plate",
        strict_int("camera_id").alias("camera_id"),
        "timestamp",
        strict_double("speed_reading").alias("speed_reading"),
    )


def _reason():
    return first_failure(
        [
            ("batch_id", F.col("batch_id").isNotNull()),
            ("camera_id", F.col("camera_id").isNotNull()),
            ("speed_reading", F.col("speed_reading").isNotNull()),
        ]
    )


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Lines whose batch_id and camera_id are integers and speed a decimal.

    car_plate and timestamp are not checked and stay verbatim.
    """
    return _typed(lines).where(_reason().isNull())


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that fail typing, with the first failing field."""
    return (
        _typed(lines)
        .withColumn("reason", _reason())
        .where(F.col("reason").isNotNull())
        .select("source_file", "line_no", "reason")
    )


def with_producer(accepted: DataFrame, feeds: DataFrame) -> DataFrame:
    """Tag each line with the producer (and topic) serving its file.

    `feeds` is a fixed configuration table of one row per camera, so the
    per-file lookup it yields is tiny and broadcast.
    """
    per_file = feeds.select("source_file", "producer_id", "topic").distinct()
    return accepted.join(F.broadcast(per_file), "source_file", "left")


def read_event_csv(spark, path: str) -> DataFrame:
    """Read headed event CSVs as strings, bound by column name, with the file
    name and a scan-time line order."""
    df = spark.read.option("header", True).option("escape", '"').csv(path)
    return df.withColumn("source_file", F.element_at(F.split(F.input_file_name(), "/"), -1)).withColumn(
        "line_no", F.monotonically_increasing_id()
    )
