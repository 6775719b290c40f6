"""The live enforcement job and its single-output streaming queries.

`EnforcementJob` runs ONE streaming query over all topics that decodes each
record once. Its micro-batches go to one `foreachBatch` sink, the only writer of
the daily store, which

1. writes records that yield no sighting to the quarantine table,
2. puts the sightings to the instantaneous test and to the segment interval join
   (left outer, so a start sighting either pairs or, once the clock passes its
   window, comes out unmatched),
3. writes the batch's flat violations to the violation log (partition
   batch_id=<micro-batch id>, so a replay rewrites the same rows),
4. upserts them into the daily store (with retries; idempotent), and
5. writes unmatched start sightings to the unmatched log.

The batch is counted once per kind, and parts 3 to 5 write nothing if empty.

`pair_stream` is the same join as a streaming table, for queries of one's own. It
needs a constant event-time bound to evict state: the largest segment budget
(plus one second) is fixed when the query starts, and the exact per-segment
bound is applied as a residual condition.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velocam.functions.timeparse import elapsed_seconds
from velocam.operators import detect
from velocam.sources.store import DailyStore
from velocam.streaming.segment_join import SegmentJoin
from velocam.streaming.sinks import DailyStoreSink, RetryingBatchWriter, start_with_partitions, write_batch_partition
from velocam.streaming.sources import judged_records

EVICTION_SLACK_US = 1_000_000

_UNIFIED = [
    "kind",
    "car_plate",
    "violation_type",
    "camera_id_start",
    "camera_id_end",
    "timestamp_start",
    "timestamp_end",
    "speed_reading",
    "producer_id",
    "processing_time",
]
_FLAT = ["car_plate", "violation_type", "camera_id_start", "camera_id_end", "timestamp_start", "timestamp_end", "speed_reading"]
_QUERY_NAMES = {"INSTANTANEOUS": "instant_speed", "AVERAGE": "average_speed"}


def stream_bound_us(topo: detect.Topology) -> int:
    return int(topo.max_budget_us) + EVICTION_SLACK_US


def pair_stream(sightings: DataFrame, topo: detect.Topology) -> DataFrame:
    """Streaming left interval join with state eviction by watermark."""
    return detect.segment_pairs(sightings, topo, stream_bound_us(topo))


def instant_stream(sightings: DataFrame, topo: detect.Topology) -> DataFrame:
    """Stateless instantaneous test: late sightings are still judged."""
    return detect.instant_violations(sightings, topo)


def enforcement_rows(sightings: DataFrame, pairs: DataFrame, topo: detect.Topology) -> DataFrame:
    """Instantaneous violations, AVERAGE pairs and unmatched starts in one
    table, told apart by `kind`."""
    instant = detect.instant_violations(sightings, topo).select(
        F.lit("INSTANTANEOUS").alias("kind"),
        *_FLAT,
        F.lit(None).cast("string").alias("producer_id"),
        F.lit(None).cast("timestamp").alias("processing_time"),
    )
    seconds = elapsed_seconds("timestamp_start", "timestamp_end")
    joined = pairs.select(
        F.when(F.col("camera_id_end").isNull(), F.lit("UNMATCHED")).otherwise(F.lit("AVERAGE")).alias("kind"),
        "car_plate",
        F.when(F.col("camera_id_end").isNotNull(), F.lit("AVERAGE")).alias("violation_type"),
        "camera_id_start",
        "camera_id_end",
        "timestamp_start",
        "timestamp_end",
        (F.col("distance_km") / (seconds / F.lit(3600.0))).alias("speed_reading"),
        "producer_id",
        "processing_time",
    )
    return instant.select(*_UNIFIED).unionByName(joined.select(*_UNIFIED))


@dataclass
class EnforcementPaths:
    """Where the job keeps its tables and checkpoint (one root by default)."""

    root: str
    daily: str = ""
    violation_log: str = ""
    unmatched_log: str = ""
    quarantine: str = ""
    checkpoint: str = ""

    def __post_init__(self):
        r = self.root.rstrip("/")
        self.daily = self.daily or f"{r}/daily"
        self.violation_log = self.violation_log or f"{r}/violation_log"
        self.unmatched_log = self.unmatched_log or f"{r}/unmatched_log"
        self.quarantine = self.quarantine or f"{r}/messages_quarantine"
        self.checkpoint = self.checkpoint or f"{r}/_checkpoints"


class EnforcementSink:
    """foreachBatch sink for judged records: quarantine, violation log, daily
    upsert, unmatched log."""

    def __init__(self, spark: SparkSession, paths: EnforcementPaths, join: SegmentJoin, write_daily=None):
        self.spark = spark
        self.paths = paths
        self.join = join
        self.store = DailyStore(spark, paths.daily)
        self.write_daily = write_daily or RetryingBatchWriter(DailyStoreSink(self.store))

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        records = batch_df.persist()
        try:
            refused = records.where("reason is not null").select("topic", "partition", "offset", "reason")
            write_batch_partition(refused, self.paths.quarantine, batch_id)
            sightings = records.where("reason is null")
            self._write(enforcement_rows(sightings, self.join.pairs(sightings, batch_id), self.join.topo), batch_id)
        finally:
            records.unpersist()

    def _write(self, found: DataFrame, batch_id: int) -> None:
        batch = found.persist()
        try:
            counts = {r["kind"]: r["count"] for r in batch.groupBy("kind").count().collect()}
            n_flat = counts.get("INSTANTANEOUS", 0) + counts.get("AVERAGE", 0)
            if n_flat:
                flat = batch.where(F.col("kind") != "UNMATCHED")
                tagged = flat.select(
                    F.when(F.col("violation_type") == "INSTANTANEOUS", F.lit(_QUERY_NAMES["INSTANTANEOUS"]))
                    .otherwise(F.lit(_QUERY_NAMES["AVERAGE"]))
                    .alias("query_name"),
                    *_FLAT,
                )
                write_batch_partition(tagged, self.paths.violation_log, batch_id)
                self.write_daily(flat.select(*_FLAT), batch_id)
            if counts.get("UNMATCHED", 0):
                unmatched = batch.where(F.col("kind") == "UNMATCHED").select(
                    "car_plate", "camera_id_start", "timestamp_start", "producer_id", "processing_time"
                )
                write_batch_partition(unmatched, self.paths.unmatched_log, batch_id)
        finally:
            batch.unpersist()


@dataclass
class EnforcementJob:
    """The live job: one checkpointed query feeding the single daily writer."""

    spark: SparkSession
    streams: dict  # topic -> streaming records DataFrame
    delays: dict  # topic -> watermark delay
    cameras: DataFrame
    paths: EnforcementPaths
    query_name: str = "enforcement"
    trigger: dict | None = None
    write_daily: object = None
    state_partitions: int | None = None
    query: StreamingQuery | None = field(default=None, init=False)

    def start(self) -> "EnforcementJob":
        """Start (or resume from its checkpoint) the enforcement query.

        `state_partitions` sets the shuffle partitions of a new checkpoint; a
        resumed query keeps the count it started with.
        """
        delays = {topic: self.delays[topic] for topic in self.streams}
        checkpoint = f"{self.paths.checkpoint}/{self.query_name}"
        join = SegmentJoin(detect.prepare_topology(self.cameras), delays, f"{checkpoint}_join")
        writer = (
            judged_records(self.streams)
            .writeStream.foreachBatch(EnforcementSink(self.spark, self.paths, join, self.write_daily))
            .queryName(self.query_name)
            .option("checkpointLocation", checkpoint)
        )
        if self.trigger:
            writer = writer.trigger(**self.trigger)
        self.query = start_with_partitions(self.spark, writer, self.state_partitions)
        return self

    def process_all_available(self) -> None:
        self.query.processAllAvailable()

    def stop(self) -> None:
        if self.query is not None and self.query.isActive:
            self.query.stop()

    def run(self) -> None:
        """Run until the job's query ends; a failed query's error is raised. Other
        queries of the session go on."""
        try:
            self.query.awaitTermination()
        finally:
            self.stop()

    @property
    def store(self) -> DailyStore:
        return DailyStore(self.spark, self.paths.daily)


def start_append_query(
    df: DataFrame, path: str, checkpoint: str, name: str, trigger: dict | None = None, state_partitions: int | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet table; the file sink's commit log makes
    the output exactly-once across restarts."""
    writer = (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .queryName(name)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return start_with_partitions(df.sparkSession, writer, state_partitions)


def start_log_merge(
    log_stream: DataFrame,
    store: DailyStore,
    checkpoint: str,
    quarantine_path: str | None = None,
    write=None,
    name: str | None = None,
) -> StreamingQuery:
    """Merge a stream of flat violation rows into the daily store, one
    micro-batch at a time: invalid rows to the quarantine table, valid ones
    into the dates they touch, with retries (`write` replaces the retrying
    daily sink)."""
    sink = write or RetryingBatchWriter(DailyStoreSink(store, quarantine_path))
    writer = log_stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_complete_table(df: DataFrame, path: str, checkpoint: str, name: str) -> StreamingQuery:
    """Keep a streaming aggregate's full result in a Parquet table."""

    def replace(batch_df: DataFrame, _batch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(path)

    return (
        df.writeStream.foreachBatch(replace)
        .outputMode("complete")
        .queryName(name)
        .option("checkpointLocation", checkpoint)
        .start()
    )
