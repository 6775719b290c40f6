"""velocam: road-camera speed enforcement on Spark.

Number-plate sightings arrive as broker records (JSON bytes) and as CSV export
lines. From them the library flags instantaneous speeding, finds average-speed
violations between adjacent cameras with an interval join, reports sightings
that found no partner, and keeps one record per vehicle and day in a
date-partitioned store. The same operators serve batch tables and Structured
Streaming.
"""

__version__ = "0.1.0"
