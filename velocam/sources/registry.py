"""Vehicle registry file: read by column name, fix the misspelt type header."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocam.functions.timeparse import parse_date_or_datetime


def scan_vehicle_rows(rows: DataFrame) -> DataFrame:
    """Registry lines with `vechicle_type` renamed and dates parsed.

    Strings stay verbatim; a registration_date that is neither an ISO date
    nor an ISO local date-time becomes null.
    """
    return rows.select(
        "line_no",
        "car_plate",
        "owner_name",
        "owner_addr",
        F.col("vechicle_type").alias("vehicle_type"),
        parse_date_or_datetime("registration_date").alias("registration_date"),
    )


def read_vehicle_csv(spark, path: str) -> DataFrame:
    """Read a headed registry CSV as strings, binding columns by name.

    `line_no` is taken from the row's position in its file, assigned at scan
    time before any shuffle (monotonic within a file).
    """
    df = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    return df.withColumn("line_no", F.monotonically_increasing_id())
