"""Vehicle registry: latest registration per plate, ties, checks.

A plate has a few lines (re-registrations); the latest parseable
registration_date wins and, on a tie, the first line in the file. All of it is
one aggregation keyed by plate; `max_by` combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocam.functions.typing import all_failures

_WINNER_FIELDS = ["line_no", "owner_name", "owner_addr", "vehicle_type", "registration_date"]


def competing_rows(vehicles: DataFrame) -> DataFrame:
    """Lines that take part: a plate and a parseable date."""
    return vehicles.where(F.col("car_plate").isNotNull() & F.col("registration_date").isNotNull())


def latest_registration(vehicles: DataFrame) -> DataFrame:
    """One row per plate: the latest registration, smallest line_no on ties."""
    rank = F.struct(F.col("registration_date"), (-F.col("line_no")).alias("neg_line"))
    winner = F.max_by(F.struct(*_WINNER_FIELDS), rank)
    return (
        competing_rows(vehicles)
        .groupBy("car_plate")
        .agg(winner.alias("w"))
        .select("car_plate", *[F.col(f"w.{c}").alias(c) for c in _WINNER_FIELDS])
    )


def registry_ties(vehicles: DataFrame) -> DataFrame:
    """Plates whose latest date is shared by two or more lines.

    Two aggregations, both combined map-side, so a plate with very many lines
    never lands whole in one task: lines per (plate, date), then the latest
    date per plate with its line count and first line.
    """
    per_date = competing_rows(vehicles).groupBy("car_plate", "registration_date").agg(
        F.count("*").alias("n_lines"), F.min("line_no").alias("winner_line")
    )
    latest = per_date.groupBy("car_plate").agg(
        F.max_by(F.struct("registration_date", "n_lines", "winner_line"), F.col("registration_date")).alias("l")
    )
    return latest.select("car_plate", "l.registration_date", "l.n_lines", "l.winner_line").where(
        F.col("n_lines") >= 2
    )


def validate_vehicles(vehicles: DataFrame) -> DataFrame:
    """Lines breaking the vehicles schema with the failing field names."""
    errors = all_failures(
        [
            ("car_plate", F.col("car_plate").isNotNull()),
            ("owner_name", F.col("owner_name").isNotNull()),
            ("owner_addr", F.col("owner_addr").isNotNull()),
            ("vehicle_type", F.col("vehicle_type").isNotNull()),
            ("registration_date", F.col("registration_date").isNotNull()),
        ]
    )
    return vehicles.select("line_no", "car_plate", errors.alias("errors")).where(F.size("errors") > 0)


def registry_quarantine(vehicles: DataFrame) -> DataFrame:
    """Lines that cannot compete (null plate or bad date), with the reason."""
    reason = F.when(F.col("car_plate").isNull(), F.lit("car_plate")).when(
        F.col("registration_date").isNull(), F.lit("registration_date")
    )
    return vehicles.withColumn("reason", reason).where(F.col("reason").isNotNull())


def vehicles_table(vehicles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(vehicles, rejected winners) for the setup load.

    A winner missing owner_name, owner_addr or vehicle_type is rejected and its
    plate gets no row; no earlier line stands in.
    """
    winners = latest_registration(vehicles)
    complete = (
        F.col("owner_name").isNotNull() & F.col("owner_addr").isNotNull() & F.col("vehicle_type").isNotNull()
    )
    winners = winners.withColumn("complete", complete)
    good = winners.where("complete").select(
        "car_plate", "owner_name", "owner_addr", "vehicle_type", "registration_date"
    )
    bad = winners.where(~F.col("complete")).drop("complete").withColumn(
        "reason", F.lit("incomplete winner")
    )
    return good, bad
