"""Unmatched segment starts, logged live by the clock of each segment's own feeds.

A streaming join has one watermark, the smallest over all topics, so an idle
camera on one road holds back the unmatched starts of every other. Here a topic's
clock is its latest event time less its allowance, and a segment's clock is the
earlier one of its two cameras' topics. A start is logged once its segment's
clock has passed its window without a partner.

What a micro-batch leaves for the next one are three tables: the latest event
time of each topic, the starts that still wait and the ends that a later start
can meet. They hold no more than the allowances and windows span, and they are
joined like any other table, so a plate seen everywhere is spread over many
tasks. Two copies take turns: a micro-batch reads one and writes the other, so
one that fails is repeated from the same state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velocam.functions.timeparse import duration_seconds
from velocam.operators.detect import Topology, floor_div
from velocam.streaming.sinks import CarriedTables, write_batch_partition

LATEST = "topic string, latest_us bigint, before_us bigint"
ENDS = "car_plate string, camera_id_end int, end_us bigint"
STARTS = (
    "topic string, partition int, offset bigint, car_plate string, camera_id_start int, camera_id_end int, "
    "timestamp_start timestamp, producer_id string, processing_time timestamp"
)


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _earlier(a: Column, b: Column) -> Column:
    """The smaller value, or null if one is missing."""
    return F.when(a.isNotNull() & b.isNotNull(), F.least(a, b))


class SegmentClockLog(CarriedTables):
    """foreachBatch sink for sightings: the unmatched log at `path`/log and the
    state at `path`/state, which belong to one checkpoint.

    A sighting not later than its segment's clock after the previous micro-batch
    is late: as a start it is left out, as an end it still finds waiting starts.
    A segment is never closed while one of its cameras has no feed in `feeds`, or
    a feed that has sent nothing.
    """

    def __init__(self, topo: Topology, feeds: DataFrame, path: str):
        self.path = path.rstrip("/")
        delay_us = (duration_seconds("watermark_delay") * 1_000_000).cast("bigint")
        self.segments = topo.segments
        for role in ("start", "end"):
            own = feeds.select(F.col("camera_id").alias(f"camera_id_{role}"), F.col("topic").alias(f"topic_{role}"), delay_us.alias(f"delay_{role}"))
            self.segments = self.segments.join(own, f"camera_id_{role}", "left")

    def _clocks(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Segments with their clocks before and after this micro-batch."""
        before = self._left(batch, "topics", LATEST, batch_id).select("topic", "latest_us", F.col("latest_us").alias("before_us"))
        fresh = batch.select("topic", F.unix_micros("event_time").alias("latest_us"), F.lit(None).cast("bigint").alias("before_us"))
        latest = before.unionByName(fresh).groupBy("topic").agg(F.max("latest_us").alias("latest_us"), F.max("before_us").alias("before_us"))
        topics = self._kept(latest, "topics", batch_id)
        clocks = self.segments
        for role in ("start", "end"):
            named = topics.select(F.col("topic").alias(f"topic_{role}"), *[F.col(c).alias(f"{c}_{role}") for c in ("latest_us", "before_us")])
            clocks = clocks.join(named, f"topic_{role}", "left")
        at = {c: _earlier(*[F.col(f"{c}_{role}") - F.col(f"delay_{role}") for role in ("start", "end")]) for c in ("latest_us", "before_us")}
        clocks = clocks.select("camera_id_start", "camera_id_end", "budget_us", "bucket_us", at["before_us"].alias("clock_before"), at["latest_us"].alias("clock"))
        return self._kept(clocks, "segments", batch_id)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            clocks = self._clocks(batch, batch_id)
            later = F.coalesce(F.unix_micros("event_time") > F.col("clock_before"), F.lit(True))
            starts = batch.join(clocks, F.col("camera_id") == F.col("camera_id_start")).where(later)
            starts = starts.withColumn("timestamp_start", F.col("event_time")).select(*_names(STARTS))
            waiting = starts.unionByName(self._left(batch, "starts", f"{STARTS}, closed boolean", batch_id).where("not closed").drop("closed"))

            ends = batch.join(clocks, F.col("camera_id") == F.col("camera_id_end")).select("car_plate", "camera_id_end", F.unix_micros("event_time").alias("end_us"))
            ends = ends.unionByName(self._left(batch, "ends", ENDS, batch_id)).distinct()

            alone = without_partner(waiting, ends, clocks)
            closed = F.coalesce(F.unix_micros("timestamp_start") + F.greatest("budget_us", F.lit(0)) <= F.col("clock"), F.lit(False))
            judged = self._kept(alone.select(*_names(STARTS), closed.alias("closed")), "starts", batch_id)
            # A later start on time is later than the clock, and its partner later still.
            useful = ends.join(clocks, "camera_id_end").where("clock is null or end_us > clock")
            self._kept(useful.select(*_names(ENDS)), "ends", batch_id)
            write_batch_partition(judged.where("closed").drop("closed"), f"{self.path}/log", batch_id)
        finally:
            batch.unpersist()

    def read(self) -> DataFrame:
        """All starts logged so far."""
        return self.segments.sparkSession.read.schema(f"{STARTS}, batch_id bigint").parquet(f"{self.path}/log").drop("batch_id")


def without_partner(starts: DataFrame, ends: DataFrame, segments: DataFrame) -> DataFrame:
    """The `starts` that no end of the same plate follows within the segment's
    budget, with the columns of `segments`. Both sides meet in time buckets, as
    in the join that finds average-speed violations."""
    timed = starts.join(segments, ["camera_id_start", "camera_id_end"]).withColumn("start_us", F.unix_micros("timestamp_start"))
    timed = timed.withColumn("bucket", floor_div("start_us", "bucket_us"))
    placed = ends.join(segments.where("budget_us > 1").select("camera_id_end", "budget_us", "bucket_us"), "camera_id_end")
    own = floor_div("end_us", "bucket_us")
    buckets = F.when(F.expr("pmod(end_us, bucket_us) < budget_us"), F.array(own, own - 1)).otherwise(F.array(own))
    placed = placed.select(F.col("car_plate").alias("plate"), F.col("camera_id_end").alias("camera"), "end_us", F.explode(buckets).alias("end_bucket"))
    gap = F.col("end_us") - F.col("start_us")
    met = (F.col("plate") == F.col("car_plate")) & (F.col("camera") == F.col("camera_id_end")) & (F.col("end_bucket") == F.col("bucket"))
    return timed.join(placed, met & (gap > 0) & (gap < F.col("budget_us")), "left_anti")


def start_segment_clock_log(sightings: DataFrame, log: SegmentClockLog, checkpoint: str, name: str) -> StreamingQuery:
    """Keep the log for a stream of sightings; a restart goes on where it ended."""
    return sightings.writeStream.foreachBatch(log).queryName(name).option("checkpointLocation", checkpoint).start()
