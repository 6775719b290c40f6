"""Producer job: the published messages round-trip to the accepted lines."""

import datetime as dt

from pyspark.sql import functions as F

from velocam.plans import jobs, queries
from velocam.session import scratch_path
from velocam.sources.messages import decode_records


def test_publish_round_trip(spark, sf0001):
    out = scratch_path(spark, "test-publish")
    clock = dt.datetime(2026, 4, 1, 12, 0, 0, 654321, tzinfo=dt.timezone.utc)
    messages = jobs.publish_camera_events(spark, sf0001, out_dir=out, clock=clock)
    accepted = queries.scan_plate_reads(spark, sf0001)
    assert messages.count() == accepted.count()
    as_records = messages.select(
        "topic",
        F.lit(0).alias("partition"),
        F.col("line_no").alias("offset"),
        F.lit(None).cast("timestamp").alias("msg_time"),
        F.col("value").cast("binary").alias("value"),
        "source_file",
    )
    decoded = decode_records(as_records)
    assert decoded.where("corrupt").count() == 0
    got = {
        (r.source_file, r.offset): (r.event_id, r.batch_id, r.car_plate, r.camera_id, r.timestamp, r.speed_reading, r.producer_id, r.kafka_timestamp)
        for r in decoded.collect()
    }
    want = {
        (r.source_file, r.line_no): (r.event_id, r.batch_id, r.car_plate, r.camera_id, r.timestamp, r.speed_reading, r.producer_id, "2026-04-01T12:00:00.654321")
        for r in accepted.collect()
    }
    assert got == want
    seq = {(r.source_file, r.batch_id): r.batch_seq for r in queries.event_batches(spark, sf0001).collect()}
    assert all(seq[(r.source_file, r.batch_id)] == r.batch_seq for r in messages.collect())
    rejected = spark.read.parquet(f"{out}/rejected_lines").count()
    assert rejected + accepted.count() == spark.read.parquet(f"{sf0001}/plate_reads.parquet").count()


def test_topic_files_keep_batch_order(spark, sf0001):
    out = scratch_path(spark, "test-publish-order")
    jobs.publish_camera_events(spark, sf0001, out_dir=out)
    topics = spark.read.parquet(f"{out}/topics")
    files = topics.withColumn("file", F.input_file_name()).groupBy("topic", "file").agg(
        F.min(F.struct("batch_seq", "line_no")).alias("lo"), F.max(F.struct("batch_seq", "line_no")).alias("hi")
    )
    for topic in [r.topic for r in files.select("topic").distinct().collect()]:
        spans = sorted((r.file.rsplit("/", 1)[-1], tuple(r.lo), tuple(r.hi)) for r in files.where(F.col("topic") == topic).collect())
        ranges = [(lo, hi) for _, lo, hi in spans]
        assert all(ranges[i][1] < ranges[i + 1][0] for i in range(len(ranges) - 1))
