"""Dirty input: corrupt messages, CSV typing, registry ties, checks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import cameras_df, message, raw_records_df
from velocam.functions.timeparse import parse_date_or_datetime, parse_local_datetime
from velocam.operators import cameras as cam_ops
from velocam.operators import registry as reg_ops
from velocam.operators.batches import encode_message, event_batches, iso_micros
from velocam.sources.messages import PLAIN_RECORD, decode_records, quarantined_records, sightings_from_records
from velocam.sources.plate_reads import accepted_lines, rejected_lines
from velocam.sources.registry import scan_vehicle_rows


def test_corrupt_and_incomplete_records(spark):
    # Deliberately broken records, made up for the test.
    good = message("a", 1, "P 1", 2, "2026-03-02T10:00:00.5", 80.5)
    values = [
        good,
        b'{"event_id": "a", "batch_id": 1, "car',
        b'{bad"event_id": "a"}',
        b'{"event_id": "a", "batch_id": 1, "car_plate": "P", "camera_id": "2", "timestamp": "2026-03-02T10:00:00", "speed_reading": 1.0}',
        b'{"event_id": "a", "batch_id": 1, "car_plate": null, "camera_id": 2, "timestamp": "2026-03-02T10:00:00", "speed_reading": 1.0}',
        b'{"event_id": "a", "batch_id": 1, "car_plate": "P", "camera_id": 2, "timestamp": "2026-02-30T25:61:00", "speed_reading": 1.0}',
        b'{"event_id": "a", "batch_id": 1, "car_plate": "P", "camera_id": 2, "timestamp": "N/A", "speed_reading": 1.0}',
        b'{"event_id": "a", "batch_id": 1, "car_plate": "P", "camera_id": 2, "timestamp": "2026-03-02T10:00:00", "speed_reading": NaN}',
        b'{"event_id": "a", "batch_id": 1, "car_plate": "P", "camera_id": 2, "timestamp": "2026-03-02T10:00:00"}',
        b"",
        None,
        b"[1, 2]",
    ]
    recs = raw_records_df(spark, values)
    decoded = {r.offset: r for r in decode_records(recs).collect()}
    assert not decoded[0].corrupt and decoded[0].event_time == dt.datetime(2026, 3, 2, 10, 0, 0, 500000)
    for off in (1, 2, 3, 9, 10, 11):
        assert decoded[off].corrupt and decoded[off].car_plate is None and decoded[off].batch_id is None
    assert decoded[7].speed_reading != decoded[7].speed_reading  # NaN survives decoding
    reasons = {r.offset: r.reason for r in quarantined_records(recs).collect()}
    assert reasons == {
        1: "corrupt",
        2: "corrupt",
        3: "corrupt",
        4: "car_plate",
        5: "event_time",
        6: "event_time",
        7: "speed_reading",
        8: "speed_reading",
        9: "corrupt",
        10: "corrupt",
        11: "corrupt",
    }
    assert [r.offset for r in sightings_from_records(recs).collect()] == [0]


def test_fields_of_another_json_type_are_corrupt(spark):
    # Deliberately broken records, made up for the test.
    def record(plate=b'"P 1"', speed=b"80.5", more=b""):
        return b'{"car_plate": ' + plate + b', "camera_id": 2, "timestamp": "2026-03-02T10:00:00", "speed_reading": ' + speed + b"}" + more

    corrupt = [
        record(b"5"), record(b"true"), record(b'{"a": 1}'), record(b'["P"]'), record(speed=b'"NaN"'), record(speed=b'"80.5"'),
        record(more=b" tail"), record(more=b"{}"), record(more=b', {"a": 1}'), record(b'"\xff\xfe"'), b"[" + record() + b"]",
        record().replace(b"car_plate", rb"\u0063ar_plate").replace(b'"P 1"', b"7"),
    ]
    fine = [
        record(), record(b"null"), record(b'"12"'), record(b'"}} x"'), record(rb'"\u00e9 } x"'), record(speed=b"1e2"), record(speed=b"7"),
        record(speed=b"NaN"), record(speed=b"-Infinity"), record(b'"{\\"speed_reading\\": 5"', speed=b"NaN"), record(more=b" \n"),
        record().replace(b"{", b'{"other": {"car_plate": 5}, '),
    ]
    decoded = decode_records(raw_records_df(spark, corrupt + fine)).orderBy("offset").collect()
    assert [r.corrupt for r in decoded] == [True] * len(corrupt) + [False] * len(fine)
    assert decoded[len(corrupt) + 4].car_plate == "é } x" and decoded[-4].speed_reading == float("-inf")


def test_everyday_records_need_no_search_for_doubtful_fields(spark):
    """One pass over the text settles them; a doubtful record is never among them."""
    day = message("e1", 1, "P 1", 2, "2026-03-02T10:00:00", 80.5)
    # Changed on purpose, made up for the test.
    doubtful = [day.replace(b"80.5", b'"80.5"'), day.replace(b'"P 1"', b"7"), day + b" tail", day.replace(b"P 1", rb"\u0050 1")]
    plain = F.col("value").cast("string").rlike(PLAIN_RECORD)
    got = raw_records_df(spark, [day, *doubtful]).orderBy("offset").select(plain.alias("plain")).collect()
    assert [r.plain for r in got] == [True] + [False] * len(doubtful)


def test_microseconds_survive_json_round_trip(spark):
    df = spark.createDataFrame(
        [("e", 1, None, 2, "2024-01-01T08:20:32.727271", 100.0, "A")],
        "event_id string, batch_id int, car_plate string, camera_id int, timestamp string, speed_reading double, producer_id string",
    )
    clock = dt.datetime(2024, 1, 1, 8, 0, 0, 123456, tzinfo=dt.timezone.utc)
    value = df.select(encode_message(iso_micros(F.lit(clock))).alias("v")).first().v
    assert '"car_plate":null' in value
    assert '"kafka_timestamp":"2024-01-01T08:00:00.123456"' in value
    back = decode_records(raw_records_df(spark, [value.encode()])).first()
    assert back.event_time == dt.datetime(2024, 1, 1, 8, 20, 32, 727271)
    assert back.processing_time == dt.datetime(2024, 1, 1, 8, 0, 0, 123456)


def test_timestamp_forms(spark):
    df = spark.createDataFrame(
        [("2026-03-02T10:24:15",), ("2026-03-02T10:24:15.000001",), ("2026-03-02",), ("2026-03-02 10:24:15",),
         ("2026-03-02T10:24:15Z",), ("junk",), ("2026-03-02T10:24:15\n",), ("",), (None,), ("2021-13-40",), ("31/12/2019",)],
        "t string",
    )
    got = [(r.a, r.b) for r in df.select(parse_local_datetime("t").alias("a"), parse_date_or_datetime("t").alias("b")).collect()]
    assert got[0] == (dt.datetime(2026, 3, 2, 10, 24, 15),) * 2
    assert got[1][0] == dt.datetime(2026, 3, 2, 10, 24, 15, 1)
    assert got[2] == (None, dt.datetime(2026, 3, 2))
    assert all(a is None and b is None for a, b in got[3:])


LINE_DDL = (
    "source_file string, line_no bigint, event_id string, batch_id string, car_plate string, camera_id string, "
    "timestamp string, speed_reading string"
)


def test_csv_typing_is_strict(spark):
    lines = spark.createDataFrame(
        [
            ("f.csv", 1, "e1", "1", "P", "2", "2024-01-01T00:00:00", " 97.5 "),
            ("f.csv", 2, "e2", "x", "P", "2", "2024-01-01T00:00:00", "97"),
            ("f.csv", 3, "e3", "1", "P", "12.0", "2024-01-01T00:00:00", "97"),
            ("f.csv", 4, "e4", "1", "P", "2", "junk", None),
            ("f.csv", 5, "e5", None, None, None, "junk", ""),
            ("f.csv", 6, "e6", " 3 ", None, "4", "junk", "1e2"),
        ],
        LINE_DDL,
    )
    acc = {r.line_no: r for r in accepted_lines(lines).collect()}
    assert set(acc) == {1, 6}
    assert acc[1].speed_reading == 97.5 and acc[6].batch_id == 3 and acc[6].car_plate is None
    assert {r.line_no: r.reason for r in rejected_lines(lines).collect()} == {
        2: "batch_id",
        3: "camera_id",
        4: "speed_reading",
        5: "batch_id",
    }


def test_batches_in_first_seen_order(spark):
    lines = spark.createDataFrame(
        [("f.csv", i, f"e{i}", b, "P", "1", "t", "1.0") for i, b in [(1, "2"), (2, "1"), (3, "2"), (4, "7")]]
        + [("g.csv", 9, "e9", "1", "P", "1", "t", "1.0")],
        LINE_DDL,
    )
    got = {(r.source_file, r.batch_id): r for r in event_batches(accepted_lines(lines), lines_per_chunk=2).collect()}
    assert got[("f.csv", 2)].batch_seq == 1 and list(got[("f.csv", 2)].line_nos) == [1, 3]
    assert got[("f.csv", 1)].batch_seq == 2 and got[("f.csv", 7)].batch_seq == 3
    assert got[("g.csv", 1)].batch_seq == 1


VEHICLE_DDL = "line_no bigint, car_plate string, owner_name string, owner_addr string, vechicle_type string, registration_date string"


def test_latest_registration_first_line_wins_ties(spark):
    rows = spark.createDataFrame(
        [
            (1, "ABC 1", "old", "x", "Car", "2020-01-01"),
            (2, "ABC 1", "first", "x", "Car", "2022-01-01"),
            (3, "ABC 1", "second", "x", "Car", "2022-01-01T00:00:00"),
            (4, "ABC 1", "bad date", "x", "Car", "2099-13-40"),
            (5, None, "no plate", "x", "Car", "2023-01-01"),
            (6, "abc 1", "other plate", "x", "Car", "2019-01-01"),
            (7, "XYZ 2", None, "x", "Van", "2021-05-05"),
            (8, "XYZ 2", "older", "x", "Van", "2020-05-05"),
        ],
        VEHICLE_DDL,
    )
    scanned = scan_vehicle_rows(rows)
    latest = {r.car_plate: r for r in reg_ops.latest_registration(scanned).collect()}
    assert latest["ABC 1"].owner_name == "first" and latest["ABC 1"].line_no == 2
    assert latest["abc 1"].owner_name == "other plate"
    ties = {r.car_plate: (r.n_lines, r.winner_line) for r in reg_ops.registry_ties(scanned).collect()}
    assert ties == {"ABC 1": (2, 2)}
    vehicles, rejected = reg_ops.vehicles_table(scanned)
    plates = {r.car_plate for r in vehicles.collect()}
    assert plates == {"ABC 1", "abc 1"}  # XYZ 2's winner lacks a name; no older line stands in
    assert [r.car_plate for r in rejected.collect()] == ["XYZ 2"]
    errors = {r.line_no: list(r.errors) for r in reg_ops.validate_vehicles(scanned).collect()}
    assert errors == {4: ["registration_date"], 5: ["car_plate"], 7: ["owner_name"]}


def test_camera_checks(spark):
    rows = [
        (1, "R1", 1.0, 1.0, 0.0, 100),
        (2, "R1", 1.0, None, 1.0, 100),
        (3, "R1", 1.0, 1.0, None, 100),
        (None, "R1", 1.0, 1.0, 2.0, None),
        (3, "R2", 1.0, 1.0, 5.0, 100),
    ]
    cams = cameras_df(spark, rows)
    errors = sorted((r.camera_id or 0, list(r.errors)) for r in cam_ops.validate_cameras(cams).collect())
    assert errors == [(0, ["camera_id", "speed_limit"]), (2, ["location"]), (3, ["position"])]
    with pytest.raises(cam_ops.CameraTableError):
        cam_ops.check_camera_load(cams)
    with pytest.raises(cam_ops.CameraTableError):
        cam_ops.ordered_cameras(cams)
    point = cam_ops.cameras_with_location(cameras_df(spark)).first().location
    assert point.type == "Point" and list(point.coordinates) == [50.5, 10.25]


def test_ordered_cameras_keep_id_order(spark):
    rows = [(53, "R6", 1.0, 1.0, 72.6, 90), (51, "R6", 1.0, 1.0, 78.9, 90), (52, "R6", 1.0, 1.0, 75.3, 90)]
    ranks = {r.camera_id: r.road_rank for r in cam_ops.ordered_cameras(cameras_df(spark, rows)).collect()}
    assert ranks == {51: 1, 52: 2, 53: 3}


def _write_text(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_readers_bind_columns_by_name(spark, tmp_path):
    from velocam.plans.detection import file_sightings
    from velocam.sources.cameras import read_camera_csv
    from velocam.sources.plate_reads import read_event_csv

    cams = tmp_path / "camera.csv"
    _write_text(cams, "speed_limit,position,longitude,latitude,camera_id\n110,152.5,102.66,2.15,1\n90,153.5,102.65,2.16,2\n")
    typed = {r.camera_id: r for r in read_camera_csv(spark, str(cams)).collect()}
    assert typed[1].speed_limit == 110 and typed[2].position == 153.5 and typed[1].road_id == ""
    a = tmp_path / "a"
    b = tmp_path / "b"
    a.mkdir()
    b.mkdir()
    _write_text(a / "camera_event_A.csv", "event_id,batch_id,car_plate,camera_id,timestamp,speed_reading\ne1,1,P 1,1,2024-01-01T00:00:00,120\ne2,x,P 1,2,2024-01-01T00:00:20,100\n")
    _write_text(b / "camera_event_A.csv", "speed_reading,timestamp,camera_id,car_plate,batch_id,event_id\n120,2024-01-01T00:00:00,1,P 1,1,e1\n100,2024-01-01T00:00:20,2,P 1,x,e2\n")
    feeds = spark.createDataFrame([("camera_event_A.csv", "A", "camera-events-A")], "source_file string, producer_id string, topic string")
    out = []
    for folder in (a, b):
        lines = read_event_csv(spark, str(folder))
        sightings, _ = file_sightings(lines, feeds)
        out.append(sorted((r.event_id, r.batch_id, r.speed_reading, r.producer_id) for r in accepted_lines(lines).join(feeds, "source_file").collect()))
        assert sightings.count() == 1
    assert out[0] == out[1] == [("e1", 1, 120.0, "A")]


def test_registry_csv_keeps_misspelt_header_and_multiline_addresses(spark, tmp_path):
    from velocam.sources.registry import read_vehicle_csv

    path = tmp_path / "vehicle.csv"
    # Made-up registry lines, one with a multi-line address.
    _write_text(
        path,
        'car_plate,owner_name,owner_addr,vechicle_type,registration_date\n'
        'ABC 1,Ana Lim,"12, Jalan Satu\nTaman Dua",Car,2021-05-05\n'
        'ABC 1,Ana Lim,"12, Jalan Satu",car,2021-13-40\n',
    )
    scanned = scan_vehicle_rows(read_vehicle_csv(spark, str(path))).orderBy("line_no").collect()
    assert [r.vehicle_type for r in scanned] == ["Car", "car"]
    assert scanned[0].owner_addr == "12, Jalan Satu\nTaman Dua"
    assert scanned[0].registration_date == dt.datetime(2021, 5, 5) and scanned[1].registration_date is None
    assert scanned[0].line_no < scanned[1].line_no
