"""The segment interval join over a stream, one micro-batch at a time.

Each micro-batch joins its sightings, and the earlier ones that can still matter,
like any other table, so nothing is kept in a state store row by row and a plate
seen everywhere is spread over many tasks.

The join's clock is the smallest over all topics of the latest event time less
the topic's allowance. What a micro-batch leaves for the next one are two small
tables: the latest event time of each topic, and the sightings less than the
longest travel time older than the clock. A topic that sends nothing holds the
clock, and sightings are kept until it goes on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velocam.functions.timeparse import duration_seconds
from velocam.operators import detect
from velocam.streaming.sinks import CarriedTables, start_with_partitions, write_batch_partition
from velocam.streaming.sources import SIGHTING_COLUMNS, judged_records

_LATEST = "topic string, latest_us bigint"
_SIGHTINGS = (
    "topic string, partition int, offset bigint, car_plate string, camera_id int, event_time timestamp, "
    "speed_reading double, producer_id string, processing_time timestamp"
)


class SegmentJoin(CarriedTables):
    """Pairs of segment starts and ends across micro-batches, with the state at
    `path`/state, which belongs to one checkpoint.

    A pair comes out with the micro-batch that brings its second sighting, and a
    start without a partner once the clock has passed its window. Sightings not
    later than the clock that earlier micro-batches left are late and not joined.
    """

    def __init__(self, topo: detect.Topology, delays: dict[str, str], path: str):
        self.topo = topo
        self.path = path.rstrip("/")
        seconds = topo.limits.sparkSession.range(1).select(*[duration_seconds(F.lit(d)) for d in delays.values()]).first()
        self.delays_us = {topic: s * 1_000_000 for topic, s in zip(delays, seconds, strict=True)}

    def _clock(self, latest: DataFrame) -> int | None:
        """Microseconds that no sighting on time is older than, if all topics have sent any."""
        found = {r.topic: r.latest_us for r in latest.collect()}
        if not self.delays_us.keys() <= found.keys():
            return None
        return min(found[topic] - delay for topic, delay in self.delays_us.items())

    def pairs(self, sightings: DataFrame, batch_id: int) -> DataFrame:
        """What `detect.segment_pairs` gives for all sightings so far, less the rows
        of earlier micro-batches and the starts that may yet find a partner."""
        before = self._left(sightings, "topics", _LATEST, batch_id)
        fresh = sightings.select("topic", F.unix_micros("event_time").alias("latest_us"))
        latest = self._kept(before.unionByName(fresh).groupBy("topic").agg(F.max("latest_us").alias("latest_us")), "topics", batch_id)
        passed, clock = self._clock(before), self._clock(latest)

        time = F.unix_micros("event_time")
        timely = sightings.where(time > passed) if passed is not None else sightings
        earlier = self._left(sightings, "sightings", _SIGHTINGS, batch_id).withColumn("fresh", F.lit(False))
        known = timely.select(*SIGHTING_COLUMNS, F.lit(True).alias("fresh")).unionByName(earlier)
        useful = known.where(time > clock - self.topo.max_budget_us) if clock is not None else known
        self._kept(useful.drop("fresh"), "sightings", batch_id)

        found = detect.segment_pairs(known, self.topo, tag="fresh")
        closing = F.unix_micros("timestamp_start") + F.greatest("budget_us", F.lit(0))
        open_before = F.col("fresh_start") | (closing > passed if passed is not None else F.lit(True))
        unmatched = open_before & (closing <= clock) if clock is not None else F.lit(False)
        return found.where(F.when(F.col("camera_id_end").isNull(), unmatched).otherwise(F.col("fresh_start") | F.col("fresh_end")))


def start_pair_log(
    streams: dict[str, DataFrame],
    delays: dict[str, str],
    topo: detect.Topology,
    path: str,
    checkpoint: str,
    name: str,
    output: Callable[[DataFrame], DataFrame] = detect.pairs_output,
    partitions: int | None = None,
) -> StreamingQuery:
    """Log the segment pairs of all topics at `path`/log, as `output` shapes them. A
    micro-batch that is repeated writes its own rows again."""
    join = SegmentJoin(topo, {topic: delays[topic] for topic in streams}, path)

    def write(records: DataFrame, batch_id: int) -> None:
        records = records.persist()
        try:
            write_batch_partition(output(join.pairs(records.where("reason is null"), batch_id)), f"{join.path}/log", batch_id)
        finally:
            records.unpersist()

    writer = judged_records(streams).writeStream.foreachBatch(write).queryName(name).option("checkpointLocation", checkpoint)
    return start_with_partitions(topo.limits.sparkSession, writer, partitions)
