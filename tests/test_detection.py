"""Detection on a hand-built fixture: strict bounds, truncation, fan-out,
duplicates, unknown cameras and midnight."""

from collections import Counter

import pytest

from fixtures import cameras_df, records_df
from velocam.operators import cameras as cam_ops
from velocam.operators import daily as daily_ops
from velocam.operators import detect
from velocam.plans.detection import detect_all
from velocam.sources.messages import sightings_from_records


@pytest.fixture(scope="module")
def found(spark):
    topo = detect.prepare_topology(cameras_df(spark))
    sightings = sightings_from_records(records_df(spark))
    return detect_all(sightings, topo)


def test_segments_and_budgets(spark):
    seg = {(r.camera_id_start, r.camera_id_end): r for r in cam_ops.camera_segments(cameras_df(spark)).collect()}
    assert set(seg) == {(1, 2), (2, 3)}
    assert seg[(1, 2)].budget_seconds == 32.727272727
    assert seg[(1, 2)].budget_us == 32727272
    assert seg[(2, 3)].budget_us == 40000000
    assert seg[(2, 3)].speed_limit == 90


def test_instantaneous(found):
    rows = found.instant.collect()
    assert Counter(r.car_plate for r in rows) == Counter({"DUP": 2, "FAST": 1, "NIGHT": 2})
    assert all(r.camera_id_start == r.camera_id_end and r.timestamp_start == r.timestamp_end for r in rows)


def test_average_speeds(found):
    got = sorted((r.car_plate, r.camera_id_start, r.camera_id_end, r.speed_reading) for r in found.average.collect())
    assert got == sorted(
        [
            ("FAST", 1, 2, 120.0),
            ("FAST", 2, 3, 100.0),
            ("EDGEIN", 1, 2, 110.00000580555586),
            ("MULTI", 1, 2, 180.0),
            ("MULTI", 1, 2, 144.0),
            ("NIGHT", 1, 2, 144.0),
        ]
    )


def test_unmatched(found):
    rows = found.unmatched.collect()
    assert Counter(r.camera_id_start for r in rows) == Counter({1: 6, 2: 8})
    plates = Counter(r.car_plate for r in rows)
    assert plates["GHOST"] == 0 and plates["FAST"] == 0
    assert plates["DUP"] == 2 and plates["MULTI"] == 2 and plates["EDGEOUT"] == 2


def test_each_start_is_matched_or_unmatched_never_both(spark, found):
    pairs = found.pairs
    matched = {(r.car_plate, r.camera_id_start, r.timestamp_start) for r in detect.matched_pairs(pairs).collect()}
    unmatched = {(r.car_plate, r.camera_id_start, r.timestamp_start) for r in found.unmatched.collect()}
    assert not matched & unmatched
    starts = detect.segment_starts(sightings_from_records(records_df(spark)), detect.prepare_topology(cameras_df(spark)))
    assert starts.count() == len(matched) + found.unmatched.count()


def test_daily_sets(found):
    daily = daily_ops.daily_sets(found.violations).collect()
    sizes = {(r.car_plate, str(r.date)): len(r.violations) for r in daily}
    assert sizes == {
        ("FAST", "2024-01-01"): 3,
        ("EDGEIN", "2024-01-01"): 1,
        ("MULTI", "2024-01-01"): 2,
        ("DUP", "2024-01-01"): 1,
        ("NIGHT", "2024-01-01"): 2,
        ("NIGHT", "2024-01-02"): 1,
    }
    for r in daily:
        keys = [tuple(e) for e in r.violations]
        assert keys == sorted(keys)


def test_every_average_exceeds_end_limit(found):
    limits = {1: 110, 2: 110, 3: 90}
    assert all(r.speed_reading > limits[r.camera_id_end] for r in found.average.collect())


def test_repeated_camera_id_fails(spark):
    rows = [(1, "R1", 1.0, 1.0, 0.0, 100), (1, "R1", 1.0, 1.0, 1.0, 100)]
    with pytest.raises(cam_ops.CameraTableError):
        detect.prepare_topology(cameras_df(spark, rows))


def test_non_positive_end_limit_fails(spark):
    rows = [(1, "R1", 1.0, 1.0, 0.0, 100), (2, "R1", 1.0, 1.0, 1.0, 0)]
    with pytest.raises(cam_ops.CameraTableError):
        cam_ops.camera_segments(cameras_df(spark, rows))
    with pytest.raises(cam_ops.CameraTableError):
        detect.prepare_topology(cameras_df(spark, rows))


def test_one_camera_gives_no_segments(spark):
    assert cam_ops.camera_segments(cameras_df(spark, [(5, "R9", 1.0, 1.0, 3.0, 80)])).count() == 0


def test_falling_markers_never_match(spark):
    # Positions fall as ids rise: the signed distance is negative.
    cams = [(1, "R1", 1.0, 1.0, 10.0, 100), (2, "R1", 1.0, 1.0, 9.0, 100)]
    events = [("a", 1, "P", 1, "2024-01-01T00:00:00", 50), ("b", 1, "P", 2, "2024-01-01T00:00:10", 50)]
    found = detect_all(sightings_from_records(records_df(spark, events)), detect.prepare_topology(cameras_df(spark, cams)))
    assert found.average.count() == 0
    assert found.unmatched.count() == 1


def test_hot_plate_across_bucket_edges(spark):
    # One plate seen every second at both cameras for 200 s: the bucketed
    # join must find exactly the pairs a brute-force check finds.
    cams = [(1, "R1", 1.0, 1.0, 0.0, 120), (2, "R1", 1.0, 1.0, 0.5, 120)]
    events = []
    for i in range(200):
        events.append((f"s{i}", 1, "HOT", 1, f"2024-01-01T00:{i // 60:02d}:{i % 60:02d}.250000", 50))
        events.append((f"e{i}", 1, "HOT", 2, f"2024-01-01T00:{i // 60:02d}:{i % 60:02d}.900000", 50))
    topo = detect.prepare_topology(cameras_df(spark, cams))
    found = detect_all(sightings_from_records(records_df(spark, events)), topo)
    budget = topo.segments.first().budget_us
    s_times = [i * 1_000_000 + 250_000 for i in range(200)]
    e_times = [i * 1_000_000 + 900_000 for i in range(200)]
    expected = sum(1 for s in s_times for e in e_times if 0 < e - s < budget)
    assert found.average.count() == expected
    unmatched_expected = sum(1 for s in s_times if not any(0 < e - s < budget for e in e_times))
    assert found.unmatched.count() == unmatched_expected


def test_plans_stay_native(spark, found):
    plan = found.violations._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
