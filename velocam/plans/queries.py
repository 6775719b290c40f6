"""Read-only queries over a folder of tables (`<tables_dir>/<name>.parquet`).

Each function takes (spark, tables_dir) and returns a DataFrame; no output table
is written. Jobs that write tables are in `velocam.plans.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocam.operators import cameras as cam_ops
from velocam.operators import daily as daily_ops
from velocam.operators import detect
from velocam.operators import movement
from velocam.operators import registry as reg_ops
from velocam.operators import review
from velocam.operators.batches import event_batches as batches_of
from velocam.operators.lateness import lateness_profile
from velocam.plans.detection import detect_all
from velocam.schemas import PAIRS_COLUMNS
from velocam.session import read_fact_table, read_table, scratch_path
from velocam.sources.messages import DECODED_COLUMNS, decode_records, quarantined_records, sightings_from_records
from velocam.sources.plate_reads import accepted_lines, rejected_lines, with_producer
from velocam.sources.registry import scan_vehicle_rows as scan_registry


def _sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sightings_from_records(read_fact_table(spark, tables_dir, "camera_messages"))


def _stored_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sightings decoded once to a table in the shared folder, for queries that
    read them several times."""
    sightings = _sightings(spark, tables_dir)
    path = scratch_path(spark, "sightings")
    sightings.write.parquet(path)
    return spark.read.schema(sightings.schema).parquet(path)


def _cameras(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "camera_sites")


def _topology(spark: SparkSession, tables_dir: str, with_segments: bool = True) -> detect.Topology:
    return detect.prepare_topology(_cameras(spark, tables_dir), with_segments)


# --- decoding -------------------------------------------------------------


def decode_camera_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record decoded into typed sighting columns."""
    return decode_records(read_fact_table(spark, tables_dir, "camera_messages")).select(*DECODED_COLUMNS)


def quarantine_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that cannot yield a sighting, with the first failed check."""
    return quarantined_records(read_fact_table(spark, tables_dir, "camera_messages"))


# --- detection ------------------------------------------------------------


def sighting_speed_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sighting with its camera's speed limit (null for unknown cameras)."""
    topo = _topology(spark, tables_dir, with_segments=False)
    return detect.with_speed_limits(_sightings(spark, tables_dir), topo).select(
        "topic", "partition", "offset", "car_plate", "camera_id", "event_time", "speed_reading", "speed_limit"
    )


def instant_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sightings strictly above their camera's limit."""
    topo = _topology(spark, tables_dir, with_segments=False)
    return detect.instant_violations(_sightings(spark, tables_dir), topo)


def segment_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sightings at segment start cameras with segment end, length and budget."""
    topo = _topology(spark, tables_dir)
    return detect.segment_starts(_sightings(spark, tables_dir), topo).select(
        "topic",
        "partition",
        "offset",
        "car_plate",
        "camera_id_start",
        "camera_id_end",
        "event_time",
        "distance_km",
        "budget_us",
    )


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detect_all(_stored_sightings(spark, tables_dir), _topology(spark, tables_dir)).pairs


def segment_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left interval join: every matching pair, or the start alone."""
    return _pairs(spark, tables_dir).select(*PAIRS_COLUMNS)


def matched_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-plate pairs at adjacent cameras closer in time than lawful."""
    return detect.matched_pairs(_pairs(spark, tables_dir)).select(
        "car_plate", "camera_id_start", "camera_id_end", "timestamp_start", "timestamp_end", "speed_start", "speed_end"
    )


def average_speed_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every matched pair as an AVERAGE violation with its mean speed."""
    return detect.average_speed_violations(detect.matched_pairs(_pairs(spark, tables_dir)))


def unmatched_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start sightings with no partner at the next camera in time."""
    return detect.unmatched_sightings(_pairs(spark, tables_dir))


def all_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instantaneous and average violations in one flat table."""
    return detect_all(_stored_sightings(spark, tables_dir), _topology(spark, tables_dir)).violations


def detected_daily_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per plate and day from all topic records (no write)."""
    return daily_ops.daily_sets(all_violations(spark, tables_dir))


# --- daily records --------------------------------------------------------


def daily_violation_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sets rebuilt from the flat violation log alone."""
    log = read_table(spark, tables_dir, "violation_log")
    return daily_ops.daily_sets(daily_ops.valid_violation_rows(log))


def quarantine_violation_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat violation rows that cannot be stored, with the reason."""
    return daily_ops.quarantine_violation_rows(read_table(spark, tables_dir, "violation_log"))


def merged_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored daily records merged with the valid flat log (no write)."""
    stored = read_table(spark, tables_dir, "violation_days")
    log = daily_ops.valid_violation_rows(read_table(spark, tables_dir, "violation_log"))
    return daily_ops.merge_daily(stored, log)


def validate_daily_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored daily rows with missing keys or malformed elements."""
    return daily_ops.validate_daily_rows(read_table(spark, tables_dir, "violation_days"))


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Camera ids and daily (plate, date) keys stored more than once."""
    cams = (
        _cameras(spark, tables_dir)
        .where(F.col("camera_id").isNotNull())
        .groupBy("camera_id")
        .count()
        .where("count > 1")
        .select(
            F.lit("camera_sites").alias("table_name"),
            F.col("camera_id").cast("string").alias("key_value"),
            F.col("count").alias("n"),
        )
    )
    days = (
        read_table(spark, tables_dir, "violation_days")
        .where(F.col("car_plate").isNotNull() & F.col("date").isNotNull())
        .groupBy("car_plate", "date")
        .count()
        .where("count > 1")
        .select(
            F.lit("violation_days").alias("table_name"),
            F.concat("car_plate", F.lit("|"), F.date_format("date", "yyyy-MM-dd")).alias("key_value"),
            F.col("count").alias("n"),
        )
    )
    return cams.unionByName(days)


def violation_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One notice line per plate and day with its owner on record."""
    stored = read_table(spark, tables_dir, "violation_days")
    elements = daily_ops.valid_stored_elements(stored)
    counts = elements.groupBy("car_plate", "date").agg(
        F.count("*").cast("int").alias("n_violations"),
        F.sum(F.when(F.col("element.violation_type") == "AVERAGE", 1).otherwise(0)).cast("int").alias("n_average"),
    )
    owners, _ = reg_ops.vehicles_table(scan_registry(read_table(spark, tables_dir, "vehicle_rows")))
    return counts.join(owners.drop("registration_date"), "car_plate", "left").select(
        "car_plate", "date", "n_violations", "n_average", "owner_name", "owner_addr", "vehicle_type"
    )


# --- cameras --------------------------------------------------------------


def ordered_cameras(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cameras in adjacency order with their rank on the road."""
    return cam_ops.ordered_cameras(_cameras(spark, tables_dir))


def camera_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Road segments between adjacent cameras with length and budget."""
    return cam_ops.camera_segments(_cameras(spark, tables_dir))


def validate_cameras(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Camera rows breaking the cameras schema."""
    return cam_ops.validate_cameras(_cameras(spark, tables_dir))


# --- registry -------------------------------------------------------------


def scan_vehicle_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry lines with the type header fixed and dates parsed."""
    return scan_registry(read_table(spark, tables_dir, "vehicle_rows"))


def latest_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest registration line per plate, first line winning ties."""
    return reg_ops.latest_registration(scan_vehicle_rows(spark, tables_dir))


def registry_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plates whose latest date is shared by several lines."""
    return reg_ops.registry_ties(scan_vehicle_rows(spark, tables_dir))


def validate_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry lines breaking the vehicles schema."""
    return reg_ops.validate_vehicles(scan_vehicle_rows(spark, tables_dir))


# --- sighting files -------------------------------------------------------


def scan_plate_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sighting CSV lines that type cleanly, tagged with their producer."""
    lines = read_fact_table(spark, tables_dir, "plate_reads")
    feeds = read_table(spark, tables_dir, "camera_feeds")
    return with_producer(accepted_lines(lines), feeds).select(
        "source_file",
        "line_no",
        "event_id",
        "batch_id",
        "car_plate",
        "camera_id",
        "timestamp",
        "speed_reading",
        "producer_id",
    )


def rejected_plate_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sighting CSV lines that fail typing, with the first failing field."""
    return rejected_lines(read_fact_table(spark, tables_dir, "plate_reads"))


def event_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish batches per file in first-seen order."""
    return batches_of(accepted_lines(read_fact_table(spark, tables_dir, "plate_reads")))


# --- feeds ----------------------------------------------------------------


def source_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each feed's sightings trail its newest event time."""
    return lateness_profile(_sightings(spark, tables_dir))


# --- movement ---------------------------------------------------------------


def cloned_plates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plates seen at two places too far apart for the time between."""
    return movement.cloned_plates(_sightings(spark, tables_dir), _cameras(spark, tables_dir))


def camera_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of over an hour in which a camera sent no sightings."""
    return movement.camera_outages(_stored_sightings(spark, tables_dir), _cameras(spark, tables_dir))


def segment_speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentiles of mean speed over all trips, per segment and hour of day."""
    trips = movement.segment_trips(_sightings(spark, tables_dir), _cameras(spark, tables_dir))
    path = scratch_path(spark, "trips")
    trips.write.parquet(path)
    return movement.speed_profile(spark.read.schema(trips.schema).parquet(path))


# --- review of stored violations ----------------------------------------------


def repeat_offenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plates with violations on three or more days within 30."""
    return review.repeat_offenders(read_table(spark, tables_dir, "violation_days"))


def recheck_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored violation judged by the camera table as it is now."""
    return review.recheck_violations(read_table(spark, tables_dir, "violation_days"), _cameras(spark, tables_dir))


# --- reports ----------------------------------------------------------------


def unknown_camera_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per camera id missing from the camera table: sightings, topics and the
    event-time span, to find misconfigured or newly installed cameras."""
    topo = _topology(spark, tables_dir, with_segments=False)
    return (
        _sightings(spark, tables_dir)
        .join(topo.limits.select("camera_id"), "camera_id", "left_anti")
        .groupBy("camera_id")
        .agg(
            F.count("*").alias("n_sightings"),
            F.array_sort(F.collect_set("topic")).alias("topics"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
    )


def daily_violation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and violation type: distinct violations and plates in the
    flat log (replayed batches and repeats count once)."""
    log = daily_ops.valid_violation_rows(read_table(spark, tables_dir, "violation_log"))
    distinct = daily_ops.violation_elements(log).distinct()
    return distinct.groupBy("date", F.col("element.violation_type").alias("violation_type")).agg(
        F.count("*").alias("n_violations"), F.countDistinct("car_plate").alias("n_plates")
    )
