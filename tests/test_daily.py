"""Daily sets: validation, quarantine, merge laws and the partitioned store."""

import datetime as dt
import itertools
import pathlib
from time import monotonic

import pytest
from pyspark.sql import functions as F

from velocam.functions.packing import sorted_elements
from velocam.operators import daily as daily_ops
from velocam.schemas import DAILY_SCHEMA, ELEMENT_FIELDS, VIOLATION_LOG_SCHEMA
from velocam.session import scratch_path
from velocam.sources.store import DailyStore, StoreConflictError

T0 = dt.datetime(2026, 3, 2, 23, 59, 50, 123456)
T1 = dt.datetime(2026, 3, 3, 0, 0, 15, 654321)


def log_df(spark, rows):
    return spark.createDataFrame(rows, VIOLATION_LOG_SCHEMA)


def element(vtype, a, b, t0, t1, speed):
    return (vtype, a, b, t0, t1, speed)


LOG = [
    (0, "instant_speed", "P 1", "INSTANTANEOUS", 1, 1, T0, T0, 120.0),
    (0, "instant_speed", "P 1", "INSTANTANEOUS", 1, 1, T0, T0, 120.0),
    (1, "average_speed", "P 1", "AVERAGE", 1, 2, T0, T1, 144.0),
    (1, "average_speed", "P 1", "INSTANTANEOUS", 2, 2, T1, T1, 125.0),
    (2, "average_speed", None, "AVERAGE", 1, 2, T0, T1, 144.0),
    (2, "average_speed", "P 2", "OTHER", 1, 2, T0, T1, 144.0),
    (2, "average_speed", "P 2", "AVERAGE", 1, None, T0, T1, 144.0),
    (2, "average_speed", "P 2", "AVERAGE", 1, 2, None, T1, 144.0),
    (3, "instant_speed", "P 2", "INSTANTANEOUS", 1, 1, T0, T0, float("nan")),
]


def test_quarantine_reasons(spark):
    got = sorted((r.batch_id, r.reason) for r in daily_ops.quarantine_violation_rows(log_df(spark, LOG)).collect())
    assert got == [(2, "camera_id_end"), (2, "car_plate"), (2, "timestamp_start"), (2, "violation_type"), (3, "speed_reading")]


def test_daily_sets_group_by_start_day(spark):
    daily = daily_ops.daily_sets(daily_ops.valid_violation_rows(log_df(spark, LOG))).collect()
    got = {(r.car_plate, str(r.date)): [tuple(e) for e in r.violations] for r in daily}
    assert got == {
        ("P 1", "2026-03-02"): [element("AVERAGE", 1, 2, T0, T1, 144.0), element("INSTANTANEOUS", 1, 1, T0, T0, 120.0)],
        ("P 1", "2026-03-03"): [element("INSTANTANEOUS", 2, 2, T1, T1, 125.0)],
    }


def stored_df(spark):
    e_old = element("INSTANTANEOUS", 5, 5, dt.datetime(2026, 3, 2, 1, 0, 0, 1000), dt.datetime(2026, 3, 2, 1, 0, 0, 1000), 99.0)
    bad = element("OTHER", 5, None, T0, T0, 1.0)
    return spark.createDataFrame(
        [
            ("P 1", dt.date(2026, 3, 2), [e_old]),
            ("P 1", dt.date(2026, 3, 2), []),
            ("P 9", dt.date(2026, 1, 5), []),
            ("P 8", dt.date(2026, 3, 2), [bad]),
        ],
        DAILY_SCHEMA,
    )


def as_map(df):
    return {(r.car_plate, str(r.date)): [tuple(e) for e in r.violations] for r in df.collect()}


def test_merge_is_idempotent_and_order_free(spark):
    stored = stored_df(spark)
    valid = daily_ops.valid_violation_rows(log_df(spark, LOG))
    once = as_map(daily_ops.merge_daily(stored, valid))
    assert len(once[("P 1", "2026-03-02")]) == 3
    assert once[("P 9", "2026-01-05")] == []
    assert once[("P 8", "2026-03-02")] == [element("OTHER", 5, None, T0, T0, 1.0)]
    twice = as_map(daily_ops.merge_daily(daily_ops.merge_daily(stored, valid), valid))
    assert twice == once
    batches = [valid.where(F.col("batch_id") == b) for b in (0, 1)]
    for order in itertools.permutations(batches):
        state = stored
        for b in order:
            state = daily_ops.merge_daily(state, b)
        assert as_map(state) == once


def test_a_plate_seen_all_day_is_combined_in_linear_time(spark):
    """60,000 violations of one plate and day, stored twice. Comparing each with
    all others took minutes."""
    n = 60_000
    time = F.timestamp_micros(F.lit(1_772_409_600_000_000) + F.col("id") * 1_000_000)
    flat = spark.range(n).select(
        F.lit("P 1").alias("car_plate"),
        F.lit("INSTANTANEOUS").alias("violation_type"),
        F.lit(1).alias("camera_id_start"),
        F.lit(1).alias("camera_id_end"),
        time.alias("timestamp_start"),
        time.alias("timestamp_end"),
        F.lit(120.0).alias("speed_reading"),
    )
    began = monotonic()
    daily = daily_ops.daily_sets(flat.unionByName(flat))
    both = daily_ops.union_daily(daily.unionByName(daily))
    got = both.select(F.size("violations").alias("n"), F.col("violations.timestamp_start").alias("times")).collect()
    assert monotonic() - began < 45
    assert [r.n for r in got] == [n]
    assert got[0].times == sorted(set(got[0].times))


def test_sorting_elements_stays_near_the_cost_of_a_plain_sort(spark):
    # Elements of one plate and day, made up for the test.
    second = F.timestamp_seconds(F.col("id") * 7919 % 200_000)
    fields = [F.lit("AVERAGE"), F.lit(1), F.lit(2), second, second, F.lit(120.0)]
    element = F.struct(*[f.alias(name) for f, name in zip(fields, ELEMENT_FIELDS, strict=True)])
    day = spark.range(200_000).agg(F.collect_list(element).alias("found")).localCheckpoint()

    def seconds(order) -> float:
        taken = []
        for _ in range(3):
            began = monotonic()
            day.select(F.xxhash64(order(F.col("found")))).collect()
            taken.append(monotonic() - began)
        return min(taken)

    assert seconds(sorted_elements) < 9 * seconds(F.sort_array) + 0.3


def test_store_merge_puts_no_sets_together_to_find_what_is_new(spark, monkeypatch):
    store = DailyStore(spark, scratch_path(spark, "test-store"))
    rows = daily_ops.valid_violation_rows(log_df(spark, LOG))
    store.merge_batch(rows.where("violation_type = 'AVERAGE'"), 0)
    monkeypatch.setattr("velocam.sources.store.union_daily", None)
    assert store.merge_batch(rows, 1) == 2
    assert store.merge_batch(rows, 2) == 0
    monkeypatch.undo()
    assert sorted(store.read().collect()) == sorted(daily_ops.daily_sets(rows).collect())


def test_store_merge_writes_only_what_it_adds(spark):
    store = DailyStore(spark, scratch_path(spark, "test-store"))
    store.restore(stored_df(spark))
    assert store.read().count() == 3  # the two P 1 rows are combined
    before = data_files(store)
    valid = daily_ops.valid_violation_rows(log_df(spark, LOG))
    assert store.merge_batch(valid) == 2
    after = as_map(store.read())
    assert len(after[("P 1", "2026-03-02")]) == 3 and ("P 1", "2026-03-03") in after
    assert after[("P 9", "2026-01-05")] == []
    assert before < data_files(store) and not [f for f in data_files(store) - before if f.startswith("days/")]
    version = store.version
    assert store.merge_batch(valid) == 0 and store.merge_batch(valid.limit(0)) == 0
    assert store.version == version and as_map(store.read()) == after
    store.reset()
    assert store.read().count() == 0


def data_files(store):
    root = pathlib.Path(store.path.replace("file:", ""))
    return {str(p.relative_to(root)) for p in root.rglob("*.parquet")}


def test_versions_follow_the_micro_batches_and_stay_readable(spark):
    store = DailyStore(spark, scratch_path(spark, "test-store"))
    store.restore(stored_df(spark))
    valid = daily_ops.valid_violation_rows(log_df(spark, LOG))
    states = [as_map(store.read())]
    for batch in (0, 1):
        states.append(as_map(daily_ops.merge_daily(store.read(), valid.where(F.col("batch_id") <= batch))))
    store.merge_batch(valid)
    late = [(9, "instant_speed", "P 7", "INSTANTANEOUS", 1, 1, T1, T1, 150.0)]
    store.merge_batch(log_df(spark, late).drop("batch_id", "query_name"), batch_id=9)
    states.append(as_map(store.read()))
    for _ in range(2):
        assert store.version == 3
        assert [as_map(store.read(version=v)) for v in range(4)] == states
        got = sorted((r.version, r.batch_id, r.query_name, r.car_plate, str(r.date), len(r.added)) for r in store.changes().collect())
        assert got == [
            (1, 0, "instant_speed", "P 1", "2026-03-02", 1),
            (2, 1, "average_speed", "P 1", "2026-03-02", 1),
            (2, 1, "average_speed", "P 1", "2026-03-03", 1),
            (3, 9, None, "P 7", "2026-03-03", 1),
        ]
        store.compact()
    assert not store.compact() and store.changes(after=2).count() == 1
    with pytest.raises(ValueError):
        store.read(version=4)


def test_readers_see_a_whole_version_during_a_write(spark, monkeypatch):
    """Reads begun before a version appears, and those while its files are being
    written, give the version before; a write that dies leaves no trace."""
    path = scratch_path(spark, "test-store")
    store = DailyStore(spark, path)
    store.restore(stored_df(spark))
    old, begun = as_map(store.read()), store.read()
    valid = daily_ops.valid_violation_rows(log_df(spark, LOG))
    whole = as_map(daily_ops.merge_daily(store.read(), valid))
    commit = store._commit

    def read_then_die(manifest, before):
        files = data_files(store)
        assert as_map(DailyStore(spark, path).read()) == old
        assert data_files(store) == files
        raise RuntimeError("lost before the new version")

    monkeypatch.setattr(store, "_commit", read_then_die)
    with pytest.raises(RuntimeError):
        store.merge_batch(valid)
    monkeypatch.setattr(store, "_commit", commit)
    assert as_map(DailyStore(spark, path).read()) == old
    store.merge_batch(valid)
    store.compact()
    assert as_map(begun) == old and as_map(DailyStore(spark, path).read()) == whole


def test_a_second_writer_is_refused(spark):
    store = DailyStore(spark, scratch_path(spark, "test-store"))
    store.restore(stored_df(spark))
    before, manifest = store._commits(), store._manifest()
    store.reset()
    with pytest.raises(StoreConflictError):
        store._commit(manifest, before)


def test_replaced_dates_without_rows_are_emptied(spark):
    store = DailyStore(spark, scratch_path(spark, "test-store"))
    store.restore(stored_df(spark))
    covered = spark.createDataFrame([(dt.date(2026, 3, 2),)], "date date")
    store.replace_dates(store.read().limit(0), covered)
    assert {r.date for r in store.read().collect()} == {dt.date(2026, 1, 5)}


def test_validate_daily_rows(spark):
    bad = element("OTHER", 1, None, T0, T0, float("nan"))
    good = element("AVERAGE", 1, 2, T0, T1, float("nan"))
    df = spark.createDataFrame(
        [("P", dt.date(2026, 3, 2), [good]), ("P", dt.date(2026, 3, 2), [good, bad]), ("Q", dt.date(2026, 3, 2), [])],
        DAILY_SCHEMA,
    )
    got = [(r.car_plate, r.n_elements, r.n_bad) for r in daily_ops.validate_daily_rows(df).collect()]
    assert got == [("P", 2, 1)]
