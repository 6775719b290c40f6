"""Lateness of each feed: how far a sighting's event time trails the newest
event time its topic had already delivered. Used to choose watermark delays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocam.operators.ranking import chunked_running_max_before

# Arrival chunk for the running maximum: rows of one topic and one chunk are
# ordered within one task, so the chunk is kept short.
CHUNK_SECONDS = 60
PERCENTILE_ACCURACY = 10_000


def sighting_lateness(sightings: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Each sighting's lateness in seconds (0 when nothing earlier is later).

    Arrival order within a topic is msg_time, then partition, then offset.
    """
    df = sightings.select(
        "topic",
        "partition",
        "offset",
        "msg_time",
        F.unix_micros("event_time").alias("event_us"),
        F.floor(F.unix_micros("msg_time") / F.lit(chunk_seconds * 1_000_000)).alias("_arrival_chunk"),
    )
    df = chunked_running_max_before(
        df, "topic", "_arrival_chunk", ["msg_time", "partition", "offset"], "event_us", "_prior_max"
    )
    late = F.greatest(F.coalesce(F.col("_prior_max") - F.col("event_us"), F.lit(0)), F.lit(0))
    return df.select("topic", "partition", "offset", (late / F.lit(1_000_000.0)).alias("lateness_s"))


def lateness_profile(sightings: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Per topic: n, exact max lateness and approximate p50, p99, p99.9."""
    pct = F.percentile_approx("lateness_s", [0.5, 0.99, 0.999], PERCENTILE_ACCURACY)
    return (
        sighting_lateness(sightings, chunk_seconds)
        .groupBy("topic")
        .agg(F.count("*").alias("n"), F.max("lateness_s").alias("max_lateness_s"), pct.alias("_p"))
        .select(
            "topic",
            "n",
            "max_lateness_s",
            F.col("_p")[0].alias("p50_s"),
            F.col("_p")[1].alias("p99_s"),
            F.col("_p")[2].alias("p999_s"),
        )
    )
