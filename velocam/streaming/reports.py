"""Reports about a running stream: watermarks per topic and late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velocam.functions.timeparse import duration_seconds
from velocam.session import path_exists
from velocam.streaming.sinks import write_batch_partition


def topic_watermarks(max_per_topic: DataFrame, delays: dict[str, str]) -> DataFrame:
    """Per topic: its allowance in seconds, latest event time (late rows
    included) and the watermark that allowance gives."""
    spark = max_per_topic.sparkSession
    delay_rows = spark.createDataFrame(sorted(delays.items()), "topic string, watermark_delay string")
    secs = duration_seconds("watermark_delay")
    return max_per_topic.join(F.broadcast(delay_rows), "topic").select(
        "topic",
        secs.alias("delay_seconds"),
        "max_event_time",
        (F.col("max_event_time") - F.make_dt_interval(secs=secs)).alias("watermark"),
    )


class LatenessLog:
    """foreachBatch sink that counts late sightings at segment cameras.

    The interval join drops a sighting that is not newer than the watermark, the
    smallest over all topics of (latest event time - allowance). Per micro-batch
    and topic this writes the sightings read, how many of those at segment
    cameras were late, the latest event time so far and the watermark that the
    earlier micro-batches gave. A sighting counts once, whatever its camera's
    part in segments. A topic that has sent nothing holds the watermark at 1970.

    Spark itself may judge a micro-batch by the watermark one batch older, so
    under a steady backlog the join can still accept some of the late rows.
    """

    def __init__(self, segments: DataFrame, delays: dict[str, str], path: str):
        ends = segments.select(F.explode(F.array("camera_id_start", "camera_id_end")).alias("camera_id"))
        self.segment_cameras = ends.distinct().withColumn("in_segment", F.lit(True))
        topics = segments.sparkSession.createDataFrame(sorted(delays.items()), "topic string, watermark_delay string")
        self.topics = topics.select("topic", duration_seconds("watermark_delay").alias("delay_seconds"))
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = f"{self.path}/batch_id={batch_id - 1}"
        seen = spark.read.parquet(last) if path_exists(spark, last) else spark.createDataFrame([], "topic string, latest_event_time timestamp")
        topics = self.topics.join(seen.select("topic", F.col("latest_event_time").alias("before")), "topic", "left")
        reached = F.unix_millis("before") - F.col("delay_seconds") * 1000
        watermark = max(0, topics.agg(F.min(F.coalesce(reached, F.lit(0)))).first()[0] or 0)
        late = F.col("in_segment") & (F.unix_micros("event_time") <= watermark * 1000)
        counts = (
            batch.join(self.segment_cameras, "camera_id", "left")
            .groupBy("topic")
            .agg(F.count("*").alias("n_read"), F.count_if(late).alias("late"), F.max("event_time").alias("latest"))
        )
        report = topics.join(counts, "topic", "left").select(
            "topic",
            F.coalesce("n_read", F.lit(0)).alias("n_sightings"),
            F.coalesce("late", F.lit(0)).alias("n_late"),
            F.greatest("before", "latest").alias("latest_event_time"),
            F.timestamp_millis(F.lit(watermark)).alias("watermark"),
        )
        write_batch_partition(report, self.path, batch_id)


def start_lateness_log(sightings: DataFrame, log: LatenessLog, checkpoint: str, name: str) -> StreamingQuery:
    """Keep a lateness log of a stream of sightings, one entry per micro-batch."""
    return sightings.writeStream.foreachBatch(log).queryName(name).option("checkpointLocation", checkpoint).start()
