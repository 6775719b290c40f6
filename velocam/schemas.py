"""Declared schemas of every table the library reads or writes.

Schemas are fixed, never inferred: input is typed by explicit casts and output
tables carry exactly these columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one sighting message as a producer serialises it.
MESSAGE_FIELDS = [
    ("event_id", T.StringType()),
    ("batch_id", T.IntegerType()),
    ("car_plate", T.StringType()),
    ("camera_id", T.IntegerType()),
    ("timestamp", T.StringType()),
    ("speed_reading", T.DoubleType()),
    ("producer_id", T.StringType()),
    ("kafka_timestamp", T.StringType()),
]
MESSAGE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in MESSAGE_FIELDS])

# Broker record as the file and Kafka sources hand it over (Kafka's
# `timestamp` column is renamed to msg_time on read).
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("msg_time", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# One stored violation: the six fields that make up its identity.
ELEMENT_FIELDS = [
    "violation_type",
    "camera_id_start",
    "camera_id_end",
    "timestamp_start",
    "timestamp_end",
    "speed_reading",
]
VIOLATION_ELEMENT = T.StructType(
    [
        T.StructField("violation_type", T.StringType()),
        T.StructField("camera_id_start", T.IntegerType()),
        T.StructField("camera_id_end", T.IntegerType()),
        T.StructField("timestamp_start", T.TimestampType()),
        T.StructField("timestamp_end", T.TimestampType()),
        T.StructField("speed_reading", T.DoubleType()),
    ]
)

# Flat violations: plate plus the six element fields.
VIOLATIONS_SCHEMA = T.StructType(
    [T.StructField("car_plate", T.StringType())] + list(VIOLATION_ELEMENT.fields)
)

# Flat violation log as the detection stream writes it.
VIOLATION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("query_name", T.StringType()),
    ]
    + list(VIOLATIONS_SCHEMA.fields)
)

# One record per plate and day.
DAILY_SCHEMA = T.StructType(
    [
        T.StructField("car_plate", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("violations", T.ArrayType(VIOLATION_ELEMENT)),
    ]
)

# What one version of the daily store added to a plate and day.
DAILY_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("query_name", T.StringType()),
        T.StructField("car_plate", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("added", T.ArrayType(VIOLATION_ELEMENT)),
    ]
)

VIOLATION_TYPES = ("INSTANTANEOUS", "AVERAGE")

# Sighting pair of the segment interval join (end columns null when unmatched).
PAIRS_COLUMNS = [
    "car_plate",
    "camera_id_start",
    "camera_id_end",
    "timestamp_start",
    "timestamp_end",
    "speed_start",
    "speed_end",
    "producer_id",
    "processing_time",
]

UNMATCHED_COLUMNS = [
    "car_plate",
    "camera_id_start",
    "timestamp_start",
    "producer_id",
    "processing_time",
]

VEHICLES_SCHEMA = T.StructType(
    [
        T.StructField("car_plate", T.StringType()),
        T.StructField("owner_name", T.StringType()),
        T.StructField("owner_addr", T.StringType()),
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("registration_date", T.TimestampType()),
    ]
)

GEO_POINT = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    ]
)
