"""Jobs that write tables: setup loads, batch detection, backfill, merge,
publishing. Each takes (spark, tables_dir, out_dir=None); without `out_dir`
the outputs go to a fresh folder under the shared checkpoint root. Each returns
its main output table, read back from where it was written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocam.operators import cameras as cam_ops
from velocam.operators import daily as daily_ops
from velocam.operators import detect
from velocam.operators import registry as reg_ops
from velocam.operators.batches import publish_rows, write_topic_files
from velocam.plans.detection import detect_all, file_sightings
from velocam.session import read_fact_table, read_table, scratch_path
from velocam.sources.messages import decode_records, quarantine_reason
from velocam.sources.plate_reads import accepted_lines, rejected_lines, with_producer
from velocam.sources.registry import scan_vehicle_rows
from velocam.sources.store import DailyStore, replace_table


class DuplicateKeyError(ValueError):
    """A table that must hold a key once holds it more than once."""


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else scratch_path(spark, name)


def require_unique(df: DataFrame, keys: list[str], what: str) -> None:
    """Fail when any key value occurs twice (a few examples are reported)."""
    dup = df.groupBy(*keys).count().where("count > 1").limit(10).collect()
    if dup:
        raise DuplicateKeyError(f"{what} repeats keys {keys}: {[tuple(r) for r in dup]}")


# --- setup ----------------------------------------------------------------


def load_vehicle_registry(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the vehicles table with one latest complete registration per
    plate; lines with no plate or a bad date, and incomplete winners, go to
    the registry quarantine."""
    out = _out(spark, out_dir, "vehicle-load")
    scanned = scan_vehicle_rows(read_table(spark, tables_dir, "vehicle_rows"))
    vehicles, bad_winners = reg_ops.vehicles_table(scanned)
    quarantine = reg_ops.registry_quarantine(scanned).select("line_no", "car_plate", "reason").unionByName(
        bad_winners.select("line_no", "car_plate", "reason")
    )
    replace_table(quarantine, f"{out}/vehicles_quarantine")
    replace_table(vehicles, f"{out}/vehicles")
    loaded = spark.read.parquet(f"{out}/vehicles")
    require_unique(loaded, ["car_plate"], "vehicles table")
    return loaded


def load_camera_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the cameras table with GeoJSON-located cameras; every row is
    checked first and nothing is written if any row is bad or repeated."""
    out = _out(spark, out_dir, "camera-load")
    cameras = read_table(spark, tables_dir, "camera_sites")
    cam_ops.check_camera_load(cameras)
    replace_table(cam_ops.cameras_with_location(cameras), f"{out}/cameras")
    return spark.read.parquet(f"{out}/cameras")


def reset_daily_store(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the daily store (here first restored from `violation_days`)
    with an empty table of the daily schema. Checkpoints are not touched."""
    out = _out(spark, out_dir, "daily-reset")
    store = DailyStore(spark, f"{out}/daily")
    if not store.exists():
        store.restore(read_table(spark, tables_dir, "violation_days"))
    store.reset()
    return store.read()


# --- detection ------------------------------------------------------------


def decode_and_split(spark: SparkSession, records: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Parse every record once, write the typed result split into sightings
    and quarantine, and read both back. Later stages scan compact columns
    instead of re-parsing JSON, and lost executors recompute from the written
    table rather than from the raw records."""
    decoded = decode_records(records).withColumn("reason", quarantine_reason())
    kind = F.when(F.col("reason").isNull(), F.lit("sighting")).otherwise(F.lit("quarantine"))
    split = decoded.withColumn("kind", kind)
    # Static overwrite: a kind without rows this time keeps none of the last.
    writer = split.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("kind")
    writer.parquet(f"{out}/decoded")
    written = spark.read.schema(split.schema).parquet(f"{out}/decoded")
    quarantine = written.where("kind = 'quarantine'").select("topic", "partition", "offset", "reason")
    return written.where("kind = 'sighting'").drop("kind"), quarantine


def _write_violations(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Find all violations in the topic records and write them, flat, and the
    records that give no sighting."""
    topo = detect.prepare_topology(read_table(spark, tables_dir, "camera_sites"))
    sightings, quarantine = decode_and_split(spark, read_fact_table(spark, tables_dir, "camera_messages"), out)
    replace_table(quarantine, f"{out}/messages_quarantine")
    replace_table(detect_all(sightings, topo).violations, f"{out}/violations")
    return spark.read.parquet(f"{out}/violations")


def detect_violations_batch(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """From all topic records: quarantine records that give no sighting, find
    both violation kinds, and write the daily table (one row per plate and
    day). Returns the daily table."""
    out = _out(spark, out_dir, "detect-batch")
    violations = _write_violations(spark, tables_dir, out)
    store = DailyStore(spark, f"{out}/daily")
    store.replace(daily_ops.daily_sets(violations))
    return store.read()


def repair_daily_store(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Detect violations again in all topic records and add to the daily store
    what it lacks; only the days that gain are rewritten. A store that does not
    exist yet is first loaded from `violation_days`. Returns the repaired records
    with `n_added`, the elements each one gained in this run."""
    out = _out(spark, out_dir, "daily-repair")
    store = DailyStore(spark, f"{out}/daily")
    if not store.exists():
        store.restore(read_table(spark, tables_dir, "violation_days"))
    before = store.version
    store.merge_batch(_write_violations(spark, tables_dir, out))
    store.compact()
    gains = store.changes(after=before).select("car_plate", "date", F.size("added").alias("n_added"))
    return store.read().join(gains, ["car_plate", "date"], "left").fillna(0, ["n_added"])


def backfill_daily_from_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild daily records from the producers' CSV exports: lines that give
    no sighting are quarantined, detection runs as for topic records, and the
    dates covered are rewritten in the daily store."""
    out = _out(spark, out_dir, "backfill")
    topo = detect.prepare_topology(read_table(spark, tables_dir, "camera_sites"))
    lines = read_fact_table(spark, tables_dir, "plate_reads")
    sightings, unusable = file_sightings(lines, read_table(spark, tables_dir, "camera_feeds"))
    replace_table(rejected_lines(lines).unionByName(unusable), f"{out}/lines_quarantine")
    daily = daily_ops.daily_sets(detect_all(sightings, topo).violations)
    store = DailyStore(spark, f"{out}/daily")
    store.replace_dates(daily, sightings.select(F.to_date("event_time").alias("date")))
    return store.read()


# --- daily store maintenance ------------------------------------------------


def merge_violation_batches(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the flat violation log into the daily store: invalid log rows are
    quarantined and only the dates the log touches are rewritten. A store that
    does not exist yet is first loaded from `violation_days`."""
    out = _out(spark, out_dir, "daily-merge")
    store = DailyStore(spark, f"{out}/daily")
    if not store.exists():
        store.restore(read_table(spark, tables_dir, "violation_days"))
    log = read_table(spark, tables_dir, "violation_log")
    replace_table(daily_ops.quarantine_violation_rows(log), f"{out}/log_quarantine")
    store.merge_batch(daily_ops.valid_violation_rows(log))
    store.compact()
    return store.read()


def daily_store_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the flat violation log into the daily store and list what each of
    its micro-batches added, version by version. A store that does not exist yet
    starts as `violation_days`, its version 0; merging the log again adds none."""
    out = _out(spark, out_dir, "daily-changes")
    store = DailyStore(spark, f"{out}/daily")
    merge_violation_batches(spark, tables_dir, out)
    return store.changes()


def quarantine_violation_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write flat violation rows that cannot be stored to their own table."""
    out = _out(spark, out_dir, "log-quarantine")
    log = read_table(spark, tables_dir, "violation_log")
    replace_table(daily_ops.quarantine_violation_rows(log), f"{out}/log_quarantine")
    return spark.read.parquet(f"{out}/log_quarantine")


def quarantine_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write topic records that cannot yield a sighting to their own table."""
    out = _out(spark, out_dir, "message-quarantine")
    _, quarantine = decode_and_split(spark, read_fact_table(spark, tables_dir, "camera_messages"), out)
    replace_table(quarantine, f"{out}/messages_quarantine")
    return spark.read.parquet(f"{out}/messages_quarantine")


# --- producers --------------------------------------------------------------


def publish_camera_events(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, clock: dt.datetime | None = None
) -> DataFrame:
    """Producer job: type each camera file's lines, report rejected ones, and
    publish accepted lines as JSON messages to the producer's topic, batches
    in first-seen order and lines in file order. `clock` is the ingest time
    stamped on every message (now, by default)."""
    out = _out(spark, out_dir, "publish")
    stamp = clock or dt.datetime.now(dt.timezone.utc)
    lines = read_fact_table(spark, tables_dir, "plate_reads")
    replace_table(rejected_lines(lines), f"{out}/rejected_lines")
    accepted = with_producer(accepted_lines(lines), read_table(spark, tables_dir, "camera_feeds"))
    replace_table(publish_rows(accepted, F.lit(stamp)), f"{out}/messages")
    messages = spark.read.parquet(f"{out}/messages")
    write_topic_files(messages, f"{out}/topics")
    return messages
