"""Queries over the shared test tables, compared with reference SQL."""

import pytest
from pyspark.sql import functions as F

from fixtures import records_df
from oracle import diff, duck_connection, duck_rows, spark_rows
from velocam.operators.cameras import CameraTableError
from velocam.plans import jobs, queries
from velocam.plans import reference_sql as sql
from velocam.sources.registry import read_vehicle_csv


def cloned_plates(spark, tables_dir):
    """Distances rounded as in the statement: engines differ in the last digit."""
    return queries.cloned_plates(spark, tables_dir).withColumn("distance_km", F.round("distance_km", 6))


CASES = {
    "sighting_speed_limits": (queries.sighting_speed_limits, sql.SIGHTING_SPEED_LIMITS_SQL),
    "instant_violations": (queries.instant_violations, sql.INSTANT_VIOLATIONS_SQL),
    "segment_starts": (queries.segment_starts, sql.SEGMENT_STARTS_SQL),
    "segment_pairs": (queries.segment_pairs, sql.SEGMENT_PAIRS_SQL),
    "matched_pairs": (queries.matched_pairs, sql.MATCHED_PAIRS_SQL),
    "average_speed_violations": (queries.average_speed_violations, sql.AVERAGE_SPEED_VIOLATIONS_SQL),
    "unmatched_sightings": (queries.unmatched_sightings, sql.UNMATCHED_SIGHTINGS_SQL),
    "all_violations": (queries.all_violations, sql.ALL_VIOLATIONS_SQL),
    "detected_daily_sets": (queries.detected_daily_sets, sql.DETECTED_DAILY_SQL),
    "daily_violation_sets": (queries.daily_violation_sets, sql.DAILY_VIOLATION_SETS_SQL),
    "violation_notices": (queries.violation_notices, sql.VIOLATION_NOTICES_SQL),
    "ordered_cameras": (queries.ordered_cameras, sql.ORDERED_CAMERAS_SQL),
    "camera_segments": (queries.camera_segments, sql.CAMERA_SEGMENTS_SQL),
    "latest_registration": (queries.latest_registration, sql.LATEST_REGISTRATION_SQL),
    "registry_ties": (queries.registry_ties, sql.REGISTRY_TIES_SQL),
    "validate_vehicles": (queries.validate_vehicles, sql.VALIDATE_VEHICLES_SQL),
    "validate_cameras": (queries.validate_cameras, sql.VALIDATE_CAMERAS_SQL),
    "validate_daily_store": (queries.validate_daily_store, sql.VALIDATE_DAILY_STORE_SQL),
    "duplicate_keys": (queries.duplicate_keys, sql.DUPLICATE_KEYS_SQL),
    "quarantine_violation_log": (queries.quarantine_violation_log, sql.QUARANTINE_VIOLATION_LOG_SQL),
    "scan_plate_reads": (queries.scan_plate_reads, sql.SCAN_PLATE_READS_SQL),
    "rejected_plate_reads": (queries.rejected_plate_reads, sql.REJECTED_PLATE_READS_SQL),
    "event_batches": (queries.event_batches, sql.EVENT_BATCHES_SQL),
    "decode_camera_messages": (queries.decode_camera_messages, sql.DECODE_CAMERA_MESSAGES_SQL),
    "quarantine_messages": (queries.quarantine_messages, sql.QUARANTINE_MESSAGES_SQL),
    "scan_vehicle_rows": (queries.scan_vehicle_rows, sql.SCAN_VEHICLE_ROWS_SQL),
    "merged_daily": (queries.merged_daily, sql.MERGE_VIOLATION_BATCHES_SQL),
    "load_vehicle_registry": (jobs.load_vehicle_registry, sql.LOAD_VEHICLE_REGISTRY_SQL),
    "load_camera_table": (jobs.load_camera_table, sql.LOAD_CAMERA_TABLE_SQL),
    "reset_daily_store": (jobs.reset_daily_store, sql.RESET_DAILY_STORE_SQL),
    "detect_violations_batch": (jobs.detect_violations_batch, sql.DETECTED_DAILY_SQL),
    "backfill_daily_from_files": (jobs.backfill_daily_from_files, sql.BACKFILL_DAILY_FROM_FILES_SQL),
    "merge_violation_batches": (jobs.merge_violation_batches, sql.MERGE_VIOLATION_BATCHES_SQL),
    "unknown_camera_sightings": (queries.unknown_camera_sightings, sql.UNKNOWN_CAMERA_SIGHTINGS_SQL),
    "daily_violation_summary": (queries.daily_violation_summary, sql.DAILY_VIOLATION_SUMMARY_SQL),
    "camera_outages": (queries.camera_outages, sql.CAMERA_OUTAGES_SQL),
    "segment_speed_profile": (queries.segment_speed_profile, sql.SEGMENT_SPEED_PROFILE_SQL),
    "cloned_plates": (cloned_plates, sql.CLONED_PLATES_SQL),
    "repeat_offenders": (queries.repeat_offenders, sql.REPEAT_OFFENDERS_SQL),
    "recheck_violations": (queries.recheck_violations, sql.RECHECK_VIOLATIONS_SQL),
    "repair_daily_store": (jobs.repair_daily_store, sql.REPAIR_DAILY_STORE_SQL),
    "daily_store_changes": (jobs.daily_store_changes, sql.DAILY_STORE_CHANGES_SQL),
}

# The odd tables repeat camera ids and leave positions empty, so everything
# that needs a valid camera table must refuse to run on them.
NEEDS_VALID_CAMERAS = {
    "sighting_speed_limits",
    "instant_violations",
    "segment_starts",
    "segment_pairs",
    "matched_pairs",
    "average_speed_violations",
    "unmatched_sightings",
    "all_violations",
    "detected_daily_sets",
    "ordered_cameras",
    "camera_segments",
    "load_camera_table",
    "detect_violations_batch",
    "backfill_daily_from_files",
    "unknown_camera_sightings",
    "segment_speed_profile",
    "cloned_plates",
    "recheck_violations",
    "repair_daily_store",
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf0001, name):
    run, statement = CASES[name]
    got = spark_rows(run(spark, sf0001))
    want = duck_rows(duck_connection(sf0001), statement)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd_dir, name):
    run, statement = CASES[name]
    if name in NEEDS_VALID_CAMERAS:
        with pytest.raises(CameraTableError):
            run(spark, odd_dir).collect()
        return
    got = spark_rows(run(spark, odd_dir))
    want = duck_rows(duck_connection(odd_dir), statement)
    assert got == want, diff(got, want)


def test_lateness_profile(spark, sf0001):
    rows = {r.topic: r for r in queries.source_lateness_profile(spark, sf0001).collect()}
    con = duck_connection(sf0001)
    exact = con.execute(
        f"""WITH {sql._DECODED},
        ordered AS (
            SELECT topic, epoch_us(event_time) AS us,
                max(epoch_us(event_time)) OVER (PARTITION BY topic ORDER BY msg_time, "partition", "offset"
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
            FROM sightings)
        SELECT topic, count(*), max(greatest(coalesce(prior - us, 0), 0)) / 1e6,
            list_sort(list(greatest(coalesce(prior - us, 0), 0) / 1e6))
        FROM ordered GROUP BY topic"""
    ).fetchall()
    assert {t for t, *_ in exact} == set(rows)
    for topic, n, max_late, values in exact:
        r = rows[topic]
        assert r.n == n and r.max_lateness_s == pytest.approx(max_late, abs=1e-9)
        for q, got in ((0.5, r.p50_s), (0.99, r.p99_s), (0.999, r.p999_s)):
            lo = sum(1 for v in values if v < got)
            hi = sum(1 for v in values if v <= got)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_detection_reads_decoded_sightings_only(spark, sf0001):
    df = queries.all_violations(spark, sf0001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    final = plan.split("Initial Plan")[0]
    assert "isFinalPlan=true" in plan
    assert "camera_messages.parquet" not in final and "from_json" not in final
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in final


def test_clean_records_leave_no_quarantine(spark, tmp_path):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        clean = records_df(spark)
        bad = clean.limit(1).withColumn("value", F.lit("{bad").cast("binary"))
        _, first = jobs.decode_and_split(spark, clean.union(bad), str(tmp_path))
        assert first.count() == 1
        sightings, quarantine = jobs.decode_and_split(spark, clean, str(tmp_path))
        assert quarantine.count() == 0 and sightings.count() == clean.count()
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_registry_csv_keeps_doubled_quotes(spark, tmp_path):
    # A made-up address with quotes and a comma.
    (tmp_path / "v.csv").write_text('car_plate,owner_addr,vechicle_type\nABC 1,"12 ""Rose"", Lane",CAR\n')
    row = read_vehicle_csv(spark, str(tmp_path / "v.csv")).first()
    assert (row.owner_addr, row.vechicle_type) == ('12 "Rose", Lane', "CAR")
