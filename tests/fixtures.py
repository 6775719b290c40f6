"""Small hand-built inputs for the tests (all rows are made up)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

from velocam.schemas import RECORD_SCHEMA

# Three cameras 1 km apart on one road; limits 110, 110, 90 km/h.
CAMERAS = [
    (1, "R1", 10.25, 50.5, 152.5, 110),
    (2, "R1", 10.26, 50.51, 153.5, 110),
    (3, "R1", 10.27, 50.52, 154.5, 90),
]
CAMERA_DDL = "camera_id int, road_id string, latitude double, longitude double, position double, speed_limit int"

# event_id, batch_id, car_plate, camera_id, timestamp, speed_reading
GOLDEN_EVENTS = [
    ("e01", 1, "FAST", 1, "2024-01-01T08:00:00", 100),
    ("e02", 1, "FAST", 2, "2024-01-01T08:00:30", 100),
    ("e03", 1, "FAST", 3, "2024-01-01T08:01:06", 95),
    ("e04", 1, "EXACT", 2, "2024-01-01T08:10:00", 110),
    ("e05", 1, "EXACT", 3, "2024-01-01T08:10:40", 90),
    ("e06", 1, "EDGEIN", 1, "2024-01-01T08:20:00", 100),
    ("e07", 1, "EDGEIN", 2, "2024-01-01T08:20:32.727271", 100),
    ("e08", 1, "EDGEOUT", 1, "2024-01-01T08:30:00", 100),
    ("e09", 1, "EDGEOUT", 2, "2024-01-01T08:30:32.727272", 100),
    ("e10", 1, "SAME", 1, "2024-01-01T08:40:00", 100),
    ("e11", 1, "SAME", 2, "2024-01-01T08:40:00", 100),
    ("e12", 1, "BACK", 2, "2024-01-01T08:50:00", 100),
    ("e13", 1, "BACK", 1, "2024-01-01T08:50:20", 100),
    ("e14", 2, "MULTI", 1, "2024-01-01T09:00:00", 100),
    ("e15", 2, "MULTI", 2, "2024-01-01T09:00:20", 100),
    ("e16", 2, "MULTI", 2, "2024-01-01T09:00:25", 100),
    ("e17", 2, "DUP", 1, "2024-01-01T09:10:00", 130),
    ("e18", 2, "DUP", 1, "2024-01-01T09:10:00", 130),
    ("e19", 3, "SKIP", 1, "2024-01-01T10:00:00", 100),
    ("e20", 3, "SKIP", 3, "2024-01-01T10:00:30", 80),
    ("e21", 3, "GHOST", 9, "2024-01-01T11:00:00", 200),
    ("e22", 4, "NIGHT", 1, "2024-01-01T23:59:50", 120),
    ("e23", 4, "NIGHT", 2, "2024-01-02T00:00:15", 125),
]

PRODUCERS = {1: "A", 2: "B", 3: "C"}


def cameras_df(spark: SparkSession, rows=CAMERAS):
    return spark.createDataFrame(rows, CAMERA_DDL)


def message(event_id, batch_id, plate, camera, ts, speed, producer="A", ingest=None) -> bytes:
    return json.dumps(
        {
            "event_id": event_id,
            "batch_id": batch_id,
            "car_plate": plate,
            "camera_id": camera,
            "timestamp": ts,
            "speed_reading": speed,
            "producer_id": producer,
            "kafka_timestamp": ingest or ts,
        }
    ).encode()


def records_df(spark: SparkSession, events=GOLDEN_EVENTS, base=dt.datetime(2024, 1, 1)):
    """Broker records, one topic per camera, offsets in event order."""
    rows = []
    for i, (eid, bid, plate, cam, ts, speed) in enumerate(events):
        producer = PRODUCERS.get(cam, "X")
        rows.append(
            (f"camera-events-{producer}", 0, i, base + dt.timedelta(seconds=i), message(eid, bid, plate, cam, ts, speed, producer))
        )
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def raw_records_df(spark: SparkSession, values: list):
    """Records with the given raw values (bytes or None), one topic."""
    rows = [("t", 0, i, dt.datetime(2024, 1, 1), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)
