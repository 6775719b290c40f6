"""Streaming: per-source watermarks, late rows, stream equals batch, retries."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fixtures import cameras_df, message, records_df
from velocam.operators import daily as daily_ops
from velocam.operators import detect
from velocam.plans.detection import detect_all
from velocam.schemas import RECORD_SCHEMA
from velocam.session import scratch_path
from velocam.sources.messages import sightings_from_records
from velocam.streaming import detection as sd
from velocam.streaming.reports import LatenessLog, start_lateness_log
from velocam.streaming.segment_clocks import SegmentClockLog, start_segment_clock_log
from velocam.streaming.segment_join import start_pair_log
from velocam.streaming.sinks import RetryingBatchWriter, write_batch_partition
from velocam.streaming.sources import file_record_reader, record_streams, watermarked_sightings

TWO_CAMERAS = [(1, "R1", 1.0, 1.0, 152.5, 110), (2, "R1", 1.0, 1.0, 153.5, 110)]


def _land(spark, root, topic, rows, offset0):
    recs = [
        (topic, 0, offset0 + i, dt.datetime(2024, 1, 1), message(f"{topic}{offset0 + i}", 1, plate, cam, ts, 100.0))
        for i, (plate, cam, ts) in enumerate(rows)
    ]
    spark.createDataFrame(recs, RECORD_SCHEMA).write.mode("append").parquet(f"{root}/{topic}")


def test_each_late_sighting_counts_once(spark):
    """The middle one of three cameras ends one segment and starts the next."""
    root = scratch_path(spark, "test-lateness")
    for t in ("A", "B"):
        spark.createDataFrame([], RECORD_SCHEMA).write.mode("append").parquet(f"{root}/{t}")
    streams = record_streams(file_record_reader(spark, lambda t: f"{root}/{t}"), ["A", "B"])
    delays = {"A": "5 seconds", "B": "10 minutes"}
    segments = spark.createDataFrame([(1, 2), (2, 3)], "camera_id_start int, camera_id_end int")
    log = LatenessLog(segments, delays, f"{root}/log")
    q = start_lateness_log(watermarked_sightings(streams, delays), log, f"{root}/_ck", "lateness_fixture")
    steps = [
        ([("P", 2, "2024-01-01T08:00:00")], []),  # B is silent: nothing is late yet
        ([("P", 2, "2024-01-01T07:00:00")], [("P", 1, "2024-01-01T08:00:00")]),
        ([("P", 2, "2024-01-01T07:50:00"), ("P", 2, "2024-01-01T07:50:01"), ("P", 99, "2024-01-01T07:00:00")], []),
        ([], [("P", 3, "2024-01-01T07:49:00")]),
    ]
    for n, (a_rows, b_rows) in enumerate(steps):
        for topic, rows in (("A", a_rows), ("B", b_rows)):
            if rows:
                _land(spark, root, topic, rows, 100 * n)
        q.processAllAvailable()
    q.stop()
    got = spark.read.parquet(log.path)
    assert {(r.topic, r.late, r.n) for r in got.groupBy("topic").agg(F.sum("n_late").alias("late"), F.sum("n_sightings").alias("n")).collect()} == {
        ("A", 1, 5),
        ("B", 1, 2),
    }


def test_unmatched_starts_follow_the_clock_of_their_segment(spark):
    """Random sightings on two roads, compared with a plain pass over them in
    order of arrival. The feed of camera 4 stays silent, and the job is stopped
    and started again on the way."""
    root = scratch_path(spark, "test-segment-clocks")
    cameras = [*TWO_CAMERAS, (3, "R2", 1.0, 1.0, 10.0, 110), (4, "R2", 1.0, 1.0, 11.0, 110)]
    allowance = {"A": 5, "B": 120, "C": 5, "D": 5}
    topic_of = dict(zip((1, 2, 3, 4), "ABCD", strict=True))
    delays = {t: f"{s} seconds" for t, s in allowance.items()}
    feeds = spark.createDataFrame([(c, t, delays[t]) for c, t in topic_of.items()], "camera_id int, topic string, watermark_delay string")
    for t in allowance:
        spark.createDataFrame([], RECORD_SCHEMA).write.parquet(f"{root}/{t}")

    rng, begin = random.Random(5), dt.datetime(2024, 1, 1, 8)
    rows = [(rng.choice("PQR"), rng.choice([1, 2, 2, 3]), begin + dt.timedelta(seconds=8 * i - rng.choice([0, 0, 10, 100, 400]))) for i in range(150)]
    topo = detect.prepare_topology(cameras_df(spark, cameras))

    def start():
        streams = record_streams(file_record_reader(spark, lambda t: f"{root}/{t}"), sorted(allowance))
        log = SegmentClockLog(topo, feeds, f"{root}/out")
        return log, start_segment_clock_log(watermarked_sightings(streams, delays), log, f"{root}/_ck", "segment_clocks")

    log, q = start()
    for drop in range(3):
        if drop == 2:
            q.stop()
            log, q = start()
        for topic in "ABC":
            part = [(p, c, t.isoformat()) for p, c, t in rows[50 * drop : 50 * drop + 50] if topic_of[c] == topic]
            _land(spark, root, topic, part, 1000 * drop)
        q.processAllAvailable()
    q.stop()

    latest, on_time = {}, []
    for _, camera, time in rows:
        clock = min(latest["A"], latest["B"]) if {"A", "B"} <= latest.keys() else None
        on_time.append(clock is None or time > clock)
        topic = topic_of[camera]
        latest[topic] = max(latest.get(topic, dt.datetime.min), time - dt.timedelta(seconds=allowance[topic]))
    clock, budget = min(latest["A"], latest["B"]), dt.timedelta(microseconds=32_727_272)
    due, barred = set(), set()
    for (plate, camera, time), timely in zip(rows, on_time, strict=True):
        if camera == 1 and timely and time + budget <= clock:
            partners = [ok for (p, c, t), ok in zip(rows, on_time, strict=True) if (p, c) == (plate, 2) and dt.timedelta(0) < t - time < budget]
            if not partners:
                due.add((plate, time))
            elif any(partners):
                barred.add((plate, time))
    logged = log.read().collect()
    got = {(r.car_plate, r.timestamp_start) for r in logged}
    assert len(due) > 5 and len(barred) > 5
    assert due <= got and not got & barred
    assert all((r.camera_id_start, r.camera_id_end) == (1, 2) and r.timestamp_start + budget <= clock for r in logged)
    assert len({(r.topic, r.partition, r.offset) for r in logged}) == len(logged)


def test_watermarks_hold_back_and_drop_late_rows(spark):
    root = scratch_path(spark, "test-watermarks")
    for t in ("A", "B"):
        spark.createDataFrame([], RECORD_SCHEMA).write.mode("append").parquet(f"{root}/{t}")
    streams = record_streams(file_record_reader(spark, lambda t: f"{root}/{t}"), ["A", "B"])
    sightings = watermarked_sightings(streams, {"A": "5 seconds", "B": "11 minutes"})
    topo = detect.prepare_topology(cameras_df(spark, TWO_CAMERAS))
    pairs = detect.pairs_output(sd.pair_stream(sightings, topo))
    q = sd.start_append_query(pairs, f"{root}/out", f"{root}/_ck", "watermark_fixture", state_partitions=2)
    instant_a = sd.start_append_query(
        sightings.where(F.col("topic") == "A").select("car_plate", "event_time"),
        f"{root}/out_a",
        f"{root}/_ck_a",
        "stateless_a",
    )
    seen = []

    def step(a_rows, b_rows, n):
        if a_rows:
            _land(spark, root, "A", a_rows, 100 * n)
        if b_rows:
            _land(spark, root, "B", b_rows, 100 * n)
        q.processAllAvailable()
        instant_a.processAllAvailable()
        rows = spark.read.parquet(f"{root}/out").collect()
        new = sorted((r.car_plate, r.camera_id_end is not None) for r in rows)
        for r in seen:
            new.remove(r)
        seen.extend(new)
        return sorted(new)

    assert step(
        [("IN", 1, "2024-01-01T08:00:00"), ("EDGE", 1, "2024-01-01T08:00:00"), ("LONE", 1, "2024-01-01T08:00:00")],
        [("IN", 2, "2024-01-01T08:00:32.727271"), ("EDGE", 2, "2024-01-01T08:00:32.727272")],
        1,
    ) == [("IN", True)]
    assert step([("X", 1, "2024-01-01T10:00:00")], [], 2) == []
    assert step([("SLOWA", 1, "2024-01-01T08:30:00")], [("SLOWA", 2, "2024-01-01T08:30:30")], 3) == [
        ("EDGE", False),
        ("LONE", False),
        ("SLOWA", True),
    ]
    assert step([], [("Y", 2, "2024-01-01T10:00:00")], 4) == []
    assert step([("LATE", 1, "2024-01-01T08:10:00")], [("LATE", 2, "2024-01-01T08:10:30")], 5) == []
    assert "LATE" in {r.car_plate for r in spark.read.parquet(f"{root}/out_a").collect()}
    q.stop()
    instant_a.stop()


def test_pair_log_reads_each_record_once_and_pairs_over_restarts(spark):
    """Random sightings, compared with a plain pass over them in order of arrival."""
    root = scratch_path(spark, "test-pair-log")
    allowance = {"A": 5, "B": 120}
    for t in allowance:
        spark.createDataFrame([], RECORD_SCHEMA).write.parquet(f"{root}/{t}")
    rng, begin = random.Random(8), dt.datetime(2024, 1, 1, 8)
    rows = [(rng.choice("PQR"), rng.choice([1, 2]), begin + dt.timedelta(seconds=6 * i - rng.choice([0, 0, 4, 100, 400]))) for i in range(150)]
    topo = detect.prepare_topology(cameras_df(spark, TWO_CAMERAS))

    def start():
        streams = record_streams(file_record_reader(spark, lambda t: f"{root}/{t}"), sorted(allowance))
        delays = {t: f"{s} seconds" for t, s in allowance.items()}
        return start_pair_log(streams, delays, topo, f"{root}/out", f"{root}/_ck", "pair_log_fixture", partitions=2)

    q, n_read = start(), 0
    for drop in range(3):
        if drop == 2:
            n_read += sum(p.numInputRows for p in q.recentProgress)
            q.stop()
            q = start()
        for topic, camera in (("A", 1), ("B", 2)):
            _land(spark, root, topic, [(p, c, t.isoformat()) for p, c, t in rows[50 * drop : 50 * drop + 50] if c == camera], 1000 * drop)
        q.processAllAvailable()
    n_read += sum(p.numInputRows for p in q.recentProgress)
    q.stop()
    assert n_read == len(rows)

    latest, timely = {1: dt.datetime.min, 2: dt.datetime.min}, []
    for _, camera, time in rows:
        timely.append(time > latest[camera])
        latest[camera] = max(latest[camera], time - dt.timedelta(seconds=allowance[" AB"[camera]]))
    budget = dt.timedelta(microseconds=32_727_272)
    seen = list(zip(rows, timely, strict=True))
    pairs = [(p, t, u, ok and fine) for (p, c, t), ok in seen if c == 1 for (r, d, u), fine in seen if (r, d) == (p, 2) and dt.timedelta(0) < u - t < budget]
    every, due = Counter(x[:3] for x in pairs), Counter(x[:3] for x in pairs if x[3])
    logged = spark.read.parquet(f"{root}/out/log").collect()
    got = Counter((r.car_plate, r.timestamp_start, r.timestamp_end) for r in logged if r.timestamp_end)
    assert len(due) > 5 and due <= got <= every
    alone = {(r.car_plate, r.timestamp_start) for r in logged if not r.timestamp_end}
    partnered = {x[:2] for x in every}
    lone = {(p, t) for (p, c, t), ok in seen if c == 1 and ok and (p, t) not in partnered and t + budget <= min(latest.values())}
    assert len(lone) > 5 and lone <= alone and not alone & {x[:2] for x in got}


def test_stream_equals_batch_and_restart_changes_nothing(spark):
    root = scratch_path(spark, "test-enforcement")
    recs = records_df(spark)
    topics = sorted(r.topic for r in recs.select("topic").distinct().collect())
    for t in topics:
        spark.createDataFrame([], RECORD_SCHEMA).write.mode("append").parquet(f"{root}/in/{t}")
    delays = {t: "5 seconds" for t in topics}
    paths = sd.EnforcementPaths(f"{root}/out")
    cams = cameras_df(spark)

    def start():
        streams = record_streams(file_record_reader(spark, lambda t: f"{root}/in/{t}"), topics)
        return sd.EnforcementJob(spark, streams, delays, cams, paths, state_partitions=2).start()

    job = start()
    for t in topics:
        recs.where(F.col("topic") == t).write.mode("append").parquet(f"{root}/in/{t}")
    # A deliberately broken record, made up for the test.
    broken = [(topics[0], 1, 0, dt.datetime(2024, 1, 1), b'{bad"event_id": "x"}')]
    spark.createDataFrame(broken, RECORD_SCHEMA).write.mode("append").parquet(f"{root}/in/{topics[0]}")
    job.process_all_available()
    job.stop()
    job = start()
    # A far-future record at an unknown camera closes every window (made up).
    for t in topics:
        flush = [(t, 0, 999, dt.datetime(2024, 1, 2), message("flush", 0, "~", -1, "2999-01-01T00:00:00", 0.0))]
        spark.createDataFrame(flush, RECORD_SCHEMA).write.mode("append").parquet(f"{root}/in/{t}")
    job.process_all_available()
    job.process_all_available()
    job.stop()

    topo = detect.prepare_topology(cams)
    batch = detect_all(sightings_from_records(recs), topo)
    expected = {(r.car_plate, r.date): [tuple(e) for e in r.violations] for r in daily_ops.daily_sets(batch.violations).collect()}
    got = {(r.car_plate, r.date): [tuple(e) for e in r.violations] for r in job.store.read().collect()}
    assert got == expected
    quarantined = [(r.topic, r.partition, r.reason) for r in spark.read.parquet(paths.quarantine).collect()]
    assert quarantined == [(topics[0], 1, "corrupt")]
    unmatched = spark.read.parquet(paths.unmatched_log).count()
    assert unmatched == batch.unmatched.count() == 14
    cols = ["car_plate", "violation_type", "camera_id_start", "camera_id_end", "timestamp_start", "timestamp_end", "speed_reading"]
    logged = {tuple(r) for r in spark.read.parquet(paths.violation_log).select(*cols).collect()}
    assert logged == {tuple(r) for r in batch.violations.select(*cols).collect()}


class _Flaky:
    def __init__(self, failures):
        self.failures = failures
        self.calls = 0

    def __call__(self, df, batch_id):
        self.calls += 1
        if self.calls <= self.failures:
            raise RuntimeError("injected failure (made up for the test)")


def test_retrying_writer(spark):
    df = spark.range(3)
    sleeps = []
    ok = _Flaky(2)
    RetryingBatchWriter(ok, sleep=sleeps.append)(df, 7)
    assert ok.calls == 3 and sleeps == [2.0, 2.0]
    bad = _Flaky(5)
    with pytest.raises(RuntimeError):
        RetryingBatchWriter(bad, sleep=sleeps.append)(df, 8)
    assert bad.calls == 3
    empty = _Flaky(0)
    RetryingBatchWriter(empty, sleep=sleeps.append)(df.limit(0), 9)
    assert empty.calls == 0


def test_topic_watermarks(spark):
    from velocam.streaming.reports import topic_watermarks

    latest = spark.createDataFrame(
        [("A", dt.datetime(2024, 1, 1, 8, 0, 0)), ("B", dt.datetime(2024, 1, 1, 8, 0, 32, 727272)), ("Z", dt.datetime(2024, 1, 1))],
        "topic string, max_event_time timestamp",
    )
    got = {r.topic: r for r in topic_watermarks(latest, {"A": "5 seconds", "B": "11 minutes"}).collect()}
    assert set(got) == {"A", "B"}
    assert got["A"].delay_seconds == 5 and got["A"].watermark == dt.datetime(2024, 1, 1, 7, 59, 55)
    assert got["B"].delay_seconds == 660 and got["B"].watermark == dt.datetime(2024, 1, 1, 7, 49, 32, 727272)


def test_log_merge_stream_matches_one_merge(spark):
    from velocam.operators import daily as daily_ops
    from velocam.schemas import VIOLATION_LOG_SCHEMA
    from velocam.sources.store import DailyStore

    t0 = dt.datetime(2026, 3, 2, 10, 0, 0, 1)
    t1 = dt.datetime(2026, 3, 2, 10, 0, 30, 2)
    rows = [
        (0, "instant_speed", "P 1", "INSTANTANEOUS", 1, 1, t0, t0, 120.0),
        (0, "average_speed", "P 1", "AVERAGE", 1, 2, t0, t1, 130.0),
        (1, "instant_speed", "P 1", "INSTANTANEOUS", 1, 1, t0, t0, 120.0),
        (1, "instant_speed", None, "INSTANTANEOUS", 1, 1, t0, t0, 120.0),
        (2, "instant_speed", "P 2", "INSTANTANEOUS", 3, 3, t1, t1, 99.5),
    ]
    root = scratch_path(spark, "test-log-merge")
    store = DailyStore(spark, f"{root}/daily")
    spark.createDataFrame([], VIOLATION_LOG_SCHEMA).write.parquet(f"{root}/log")
    stream = spark.readStream.schema(VIOLATION_LOG_SCHEMA).parquet(f"{root}/log")
    q = sd.start_log_merge(stream, store, f"{root}/_ck", quarantine_path=f"{root}/quarantine")
    for batch in (0, 1, 2, 1):  # the last step replays batch 1's rows
        spark.createDataFrame([r for r in rows if r[0] == batch], VIOLATION_LOG_SCHEMA).write.mode("append").parquet(f"{root}/log")
        q.processAllAvailable()
    q.stop()
    log = spark.createDataFrame(rows, VIOLATION_LOG_SCHEMA)
    once = daily_ops.merge_daily(spark.createDataFrame([], store.read().schema), daily_ops.valid_violation_rows(log))
    as_map = lambda df: {(r.car_plate, r.date): [tuple(e) for e in r.violations] for r in df.collect()}
    assert as_map(store.read()) == as_map(once)
    assert [r.reason for r in spark.read.parquet(f"{root}/quarantine").collect()] == ["car_plate", "car_plate"]


def test_replayed_batch_partition_holds_the_last_rows_only(spark):
    """Also when the replay has none, and the table stays readable."""
    path = f"{scratch_path(spark, 'test-partition')}/log"
    for batch_id, n in ((0, 3), (1, 5), (1, 0)):
        write_batch_partition(spark.range(n), path, batch_id)
    assert [(r.batch_id, r.id) for r in spark.read.parquet(path).orderBy("id").collect()] == [(0, 0), (0, 1), (0, 2)]
