"""Daily violation records: one row per plate and day holding a set.

An element is the six stored fields of a violation. Sets are kept as arrays
of distinct elements sorted ascending by those fields, so merging is a
distinct union and the same inputs always give the same bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocam.functions.packing import element_is_valid, sorted_elements, violation_element
from velocam.functions.timeparse import violation_date
from velocam.functions.typing import first_failure
from velocam.schemas import ELEMENT_FIELDS, VIOLATION_TYPES


def log_reason():
    """First reason a flat violation row cannot be stored, or null."""
    checks = [
        ("car_plate", F.col("car_plate").isNotNull()),
        ("violation_type", F.col("violation_type").isin(*VIOLATION_TYPES)),
        ("camera_id_start", F.col("camera_id_start").isNotNull()),
        ("camera_id_end", F.col("camera_id_end").isNotNull()),
        ("timestamp_start", F.col("timestamp_start").isNotNull()),
        ("timestamp_end", F.col("timestamp_end").isNotNull()),
        ("speed_reading", F.col("speed_reading").isNotNull() & ~F.isnan("speed_reading")),
    ]
    return first_failure(checks)


def quarantine_violation_rows(log: DataFrame) -> DataFrame:
    """Flat violation rows that cannot be stored, with the first failed field."""
    return (
        log.withColumn("reason", log_reason())
        .where(F.col("reason").isNotNull())
        .select("batch_id", "query_name", "car_plate", "reason")
    )


def valid_violation_rows(log: DataFrame) -> DataFrame:
    """Rows that pass every storage check. Written as plain predicates so the
    null and type checks are pushed into the Parquet scan."""
    ok = F.col("violation_type").isin(*VIOLATION_TYPES) & ~F.isnan("speed_reading")
    for name in ["car_plate"] + ELEMENT_FIELDS:
        ok = ok & F.col(name).isNotNull()
    return log.where(ok)


def violation_elements(violations: DataFrame, *others: str) -> DataFrame:
    """Flat violations as (car_plate, date, element), with `others` as they are."""
    return violations.select(
        "car_plate",
        violation_date("timestamp_start").alias("date"),
        violation_element().alias("element"),
        *others,
    )


def daily_sets(violations: DataFrame) -> DataFrame:
    """Group valid flat violations into one sorted distinct set per plate and
    start day. `collect_set` dedups map-side before the shuffle."""
    return (
        violation_elements(violations)
        .groupBy("car_plate", "date")
        .agg(sorted_elements(F.collect_set("element")).alias("violations"))
    )


def stored_elements(stored: DataFrame) -> DataFrame:
    """Stored daily rows as (car_plate, date, element); an empty array gives
    one row with a null element so its key survives."""
    return stored.select("car_plate", "date", F.explode_outer("violations").alias("element"))


def merge_daily(stored: DataFrame, new_violations: DataFrame) -> DataFrame:
    """Distinct union of stored sets and new flat violations per plate and day.

    Stored rows that share a key are combined; stored elements are kept as
    stored. `new_violations` must already be valid flat rows.
    """
    unioned = stored_elements(stored).unionByName(violation_elements(new_violations))
    # collect_set dedups map-side, so a busy plate-day ships only distinct
    # elements to its reducer.
    return unioned.groupBy("car_plate", "date").agg(
        sorted_elements(F.collect_set("element")).alias("violations")
    )


def union_daily(rows: DataFrame) -> DataFrame:
    """Daily rows with those that share a plate and day combined: the distinct
    union of their elements. Repeats are found by hash; `array_distinct` compares
    each struct with all others, which takes hours for a plate seen all day."""
    elements = rows.select("car_plate", "date", F.posexplode_outer("violations").alias("place", "element"))
    # In a struct of its own, a missing element of an array counts like any other.
    held = F.when(F.col("place").isNotNull(), F.struct("element"))
    sets = elements.groupBy("car_plate", "date").agg(F.collect_set(held).alias("held"))
    return sets.select("car_plate", "date", sorted_elements(F.col("held.element")).alias("violations"))


def validate_daily_rows(stored: DataFrame) -> DataFrame:
    """Stored daily rows breaking the daily schema, each with its counts."""
    n_bad = F.size(F.filter("violations", lambda e: ~element_is_valid(e)))
    return (
        stored.select(
            "car_plate",
            "date",
            F.when(F.col("violations").isNotNull(), F.size("violations")).cast("int").alias("n_elements"),
            F.when(F.col("violations").isNotNull(), n_bad).cast("int").alias("n_bad"),
            "violations",
        )
        .where(
            F.col("car_plate").isNull()
            | F.col("date").isNull()
            | F.col("violations").isNull()
            | (F.col("n_bad") > 0)
        )
        .drop("violations")
    )


def valid_stored_elements(stored: DataFrame) -> DataFrame:
    """Distinct valid elements of stored rows, per plate and day."""
    return (
        stored.select("car_plate", "date", F.explode("violations").alias("element"))
        .where(element_is_valid(F.col("element")))
        .distinct()
    )
