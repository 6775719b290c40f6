"""Reference SQL (DuckDB dialect) stating what each query returns.

Each constant is a complete statement over views named like the input tables
(camera_messages, camera_sites, ...). Tests run them in DuckDB and compare the
Spark results row for row. They are plain, direct formulations: brute-force
joins, no buckets.
"""

# Decoding: a record is corrupt when it is not a JSON object or a field has
# the wrong JSON type; then every field is null.
_DECODED = r"""
raw AS (
    SELECT topic, "partition", "offset", msg_time, decode(value) AS v FROM camera_messages
),
typed AS (
    SELECT *,
        CASE WHEN v IS NULL OR trim(v) = '' OR NOT json_valid(v) THEN TRUE
             WHEN json_type(v) <> 'OBJECT' THEN TRUE
             ELSE coalesce(json_type(v, '$.event_id'), 'NULL') NOT IN ('VARCHAR', 'NULL')
               OR coalesce(json_type(v, '$.batch_id'), 'NULL') NOT IN ('UBIGINT', 'BIGINT', 'NULL')
               OR coalesce(json_type(v, '$.car_plate'), 'NULL') NOT IN ('VARCHAR', 'NULL')
               OR coalesce(json_type(v, '$.camera_id'), 'NULL') NOT IN ('UBIGINT', 'BIGINT', 'NULL')
               OR coalesce(json_type(v, '$.timestamp'), 'NULL') NOT IN ('VARCHAR', 'NULL')
               OR coalesce(json_type(v, '$.speed_reading'), 'NULL') NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL')
               OR coalesce(json_type(v, '$.producer_id'), 'NULL') NOT IN ('VARCHAR', 'NULL')
               OR coalesce(json_type(v, '$.kafka_timestamp'), 'NULL') NOT IN ('VARCHAR', 'NULL')
               OR (json_type(v, '$.batch_id') IN ('UBIGINT', 'BIGINT')
                   AND try_cast(v ->> '$.batch_id' AS INTEGER) IS NULL)
               OR (json_type(v, '$.camera_id') IN ('UBIGINT', 'BIGINT')
                   AND try_cast(v ->> '$.camera_id' AS INTEGER) IS NULL)
        END AS corrupt
    FROM raw
),
fields AS (
    SELECT topic, "partition", "offset", msg_time, corrupt,
        CASE WHEN NOT corrupt THEN v ->> '$.event_id' END AS event_id,
        CASE WHEN NOT corrupt THEN CAST(v ->> '$.batch_id' AS INTEGER) END AS batch_id,
        CASE WHEN NOT corrupt THEN v ->> '$.car_plate' END AS car_plate,
        CASE WHEN NOT corrupt THEN CAST(v ->> '$.camera_id' AS INTEGER) END AS camera_id,
        CASE WHEN NOT corrupt THEN v ->> '$.timestamp' END AS "timestamp",
        CASE WHEN NOT corrupt THEN CAST(v ->> '$.speed_reading' AS DOUBLE) END AS speed_reading,
        CASE WHEN NOT corrupt THEN v ->> '$.producer_id' END AS producer_id,
        CASE WHEN NOT corrupt THEN v ->> '$.kafka_timestamp' END AS kafka_timestamp
    FROM typed
),
decoded AS (
    SELECT *,
        CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
             THEN try_strptime("timestamp", ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) END AS event_time,
        CASE WHEN regexp_full_match(kafka_timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
             THEN try_strptime(kafka_timestamp, ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) END
             AS processing_time
    FROM fields
),
sightings AS (
    SELECT * FROM decoded
    WHERE NOT corrupt AND car_plate IS NOT NULL AND camera_id IS NOT NULL AND event_time IS NOT NULL
      AND speed_reading IS NOT NULL AND isfinite(speed_reading)
      AND NOT (CAST(speed_reading AS VARCHAR) ILIKE '%nan%')
)"""

_SEGMENTS = r"""
adjacent AS (
    SELECT road_id,
        lag(camera_id) OVER (PARTITION BY road_id ORDER BY camera_id) AS camera_id_start,
        camera_id AS camera_id_end,
        position - lag(position) OVER (PARTITION BY road_id ORDER BY camera_id) AS distance_km,
        speed_limit
    FROM camera_sites
),
segments AS (
    SELECT road_id, camera_id_start, camera_id_end, distance_km, speed_limit,
        round(distance_km * 3600 / speed_limit, 9) AS budget_seconds,
        CAST(floor(CAST(round(distance_km * 3600 / speed_limit, 9) AS DECIMAL(24, 9)) * 1000000) AS BIGINT)
            AS budget_us
    FROM adjacent WHERE camera_id_start IS NOT NULL
)"""

_PAIRS = r"""
starts AS (
    SELECT s.*, g.camera_id_start, g.camera_id_end, g.distance_km, g.budget_us
    FROM sightings s JOIN segments g ON s.camera_id = g.camera_id_start
),
pairs AS (
    SELECT s.car_plate, s.camera_id_start, e.camera_id AS camera_id_end,
        s.event_time AS timestamp_start, e.event_time AS timestamp_end,
        s.speed_reading AS speed_start, e.speed_reading AS speed_end,
        s.producer_id, s.processing_time, s.distance_km
    FROM starts s LEFT JOIN sightings e
      ON e.car_plate = s.car_plate AND e.camera_id = s.camera_id_end
     AND epoch_us(e.event_time) - epoch_us(s.event_time) > 0
     AND epoch_us(e.event_time) - epoch_us(s.event_time) < s.budget_us
),
average AS (
    SELECT car_plate, 'AVERAGE' AS violation_type, camera_id_start, camera_id_end, timestamp_start, timestamp_end,
        distance_km / (CAST(epoch_us(timestamp_end) - epoch_us(timestamp_start) AS DOUBLE)
                       / CAST(1000000.0 AS DOUBLE) / CAST(3600.0 AS DOUBLE)) AS speed_reading,
        speed_start, speed_end
    FROM pairs WHERE camera_id_end IS NOT NULL
),
instant AS (
    SELECT s.car_plate, 'INSTANTANEOUS' AS violation_type, s.camera_id AS camera_id_start,
        s.camera_id AS camera_id_end, s.event_time AS timestamp_start, s.event_time AS timestamp_end,
        s.speed_reading
    FROM sightings s JOIN camera_sites c ON s.camera_id = c.camera_id
    WHERE s.speed_reading > c.speed_limit
),
violations AS (
    SELECT car_plate, violation_type, camera_id_start, camera_id_end, timestamp_start, timestamp_end, speed_reading
    FROM instant
    UNION ALL
    SELECT car_plate, violation_type, camera_id_start, camera_id_end, timestamp_start, timestamp_end, speed_reading
    FROM average
)"""

_ELEMENT = (
    "{'violation_type': violation_type, 'camera_id_start': camera_id_start, 'camera_id_end': camera_id_end, "
    "'timestamp_start': timestamp_start, 'timestamp_end': timestamp_end, 'speed_reading': speed_reading}"
)

DECODE_CAMERA_MESSAGES_SQL = f"""WITH {_DECODED}
SELECT topic, "partition", "offset", corrupt, event_id, batch_id, car_plate, camera_id, "timestamp", speed_reading,
    producer_id, kafka_timestamp, event_time, processing_time
FROM decoded"""

QUARANTINE_MESSAGES_SQL = f"""WITH {_DECODED}
SELECT topic, "partition", "offset",
    CASE WHEN corrupt THEN 'corrupt' WHEN car_plate IS NULL THEN 'car_plate' WHEN camera_id IS NULL THEN 'camera_id'
         WHEN event_time IS NULL THEN 'event_time' ELSE 'speed_reading' END AS reason
FROM decoded
WHERE corrupt OR car_plate IS NULL OR camera_id IS NULL OR event_time IS NULL OR speed_reading IS NULL
   OR NOT isfinite(speed_reading) OR CAST(speed_reading AS VARCHAR) ILIKE '%nan%'"""

SIGHTING_SPEED_LIMITS_SQL = f"""WITH {_DECODED}
SELECT s.topic, s."partition", s."offset", s.car_plate, s.camera_id, s.event_time, s.speed_reading, c.speed_limit
FROM sightings s LEFT JOIN camera_sites c ON s.camera_id = c.camera_id"""

INSTANT_VIOLATIONS_SQL = f"""WITH {_DECODED}, {_SEGMENTS}, {_PAIRS}
SELECT * FROM instant"""

SEGMENT_STARTS_SQL = f"""WITH {_DECODED}, {_SEGMENTS}, {_PAIRS}
SELECT topic, "partition", "offset", car_plate, camera_id_start, camera_id_end, event_time, distance_km, budget_us
FROM starts"""

SEGMENT_PAIRS_SQL = f"""WITH {_DECODED}, {_SEGMENTS}, {_PAIRS}
SELECT car_plate, camera_id_start, camera_id_end, timestamp_start, timestamp_end, speed_start, speed_end,
    producer_id, processing_time
FROM pairs"""

MATCHED_PAIRS_SQL = f"""WITH {_DECODED}, {_SEGMENTS}, {_PAIRS}
SELECT car_plate, camera_id_start, camera_id_end, timestamp_start, timestamp_end, speed_start, speed_end
FROM pairs WHERE camera_id_end IS NOT NULL"""

AVERAGE_SPEED_VIOLATIONS_SQL = f"""WITH {_DECODED}, {_SEGMENTS}, {_PAIRS}
SELECT * FROM average"""

UNMATCHED_SIGHTINGS_SQL = f"""WITH {_DECODED}, {_SEGMENTS}, {_PAIRS}
SELECT car_plate, camera_id_start, timestamp_start, producer_id, processing_time
FROM pairs WHERE camera_id_end IS NULL"""

ALL_VIOLATIONS_SQL = f"""WITH {_DECODED}, {_SEGMENTS}, {_PAIRS}
SELECT * FROM violations"""

DETECTED_DAILY_SQL = f"""WITH {_DECODED}, {_SEGMENTS}, {_PAIRS}
SELECT car_plate, CAST(timestamp_start AS DATE) AS "date", list_sort(list(DISTINCT {_ELEMENT})) AS violations
FROM violations GROUP BY ALL"""

CAMERA_SEGMENTS_SQL = f"""WITH {_SEGMENTS}
SELECT road_id, camera_id_start, camera_id_end, distance_km, speed_limit, budget_seconds, budget_us FROM segments"""

ORDERED_CAMERAS_SQL = """SELECT camera_id, road_id, position, speed_limit,
    CAST(row_number() OVER (PARTITION BY road_id ORDER BY camera_id) AS INTEGER) AS road_rank
FROM camera_sites"""

VALIDATE_CAMERAS_SQL = """SELECT camera_id, errors FROM (
    SELECT camera_id, list_filter([
        CASE WHEN camera_id IS NULL THEN 'camera_id' END,
        CASE WHEN longitude IS NULL OR latitude IS NULL THEN 'location' END,
        CASE WHEN position IS NULL THEN 'position' END,
        CASE WHEN speed_limit IS NULL THEN 'speed_limit' END], lambda x: x IS NOT NULL) AS errors
    FROM camera_sites)
WHERE len(errors) > 0"""

# Registry: dates are an ISO date (midnight) or an ISO local date-time.
_REGISTRY = r"""
scanned AS (
    SELECT line_no, car_plate, owner_name, owner_addr, vechicle_type AS vehicle_type,
        CASE WHEN regexp_full_match(registration_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                 THEN try_strptime(registration_date, ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S'])
             WHEN regexp_full_match(registration_date, '\d{4}-\d{2}-\d{2}')
                 THEN CAST(try_strptime(registration_date, '%Y-%m-%d') AS TIMESTAMP) END AS registration_date
    FROM vehicle_rows
),
competing AS (
    SELECT * FROM scanned WHERE car_plate IS NOT NULL AND registration_date IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY car_plate ORDER BY registration_date DESC, line_no) AS rk
    FROM competing
)"""

SCAN_VEHICLE_ROWS_SQL = f"""WITH {_REGISTRY}
SELECT * FROM scanned"""

LATEST_REGISTRATION_SQL = f"""WITH {_REGISTRY}
SELECT car_plate, line_no, owner_name, owner_addr, vehicle_type, registration_date FROM ranked WHERE rk = 1"""

REGISTRY_TIES_SQL = f"""WITH {_REGISTRY},
latest AS (SELECT car_plate, max(registration_date) AS d FROM competing GROUP BY car_plate)
SELECT c.car_plate, c.registration_date, count(*) AS n_lines, min(c.line_no) AS winner_line
FROM competing c JOIN latest l ON c.car_plate = l.car_plate AND c.registration_date = l.d
GROUP BY ALL HAVING count(*) >= 2"""

VALIDATE_VEHICLES_SQL = f"""WITH {_REGISTRY}
SELECT line_no, car_plate, errors FROM (
    SELECT line_no, car_plate, list_filter([
        CASE WHEN car_plate IS NULL THEN 'car_plate' END,
        CASE WHEN owner_name IS NULL THEN 'owner_name' END,
        CASE WHEN owner_addr IS NULL THEN 'owner_addr' END,
        CASE WHEN vehicle_type IS NULL THEN 'vehicle_type' END,
        CASE WHEN registration_date IS NULL THEN 'registration_date' END], lambda x: x IS NOT NULL) AS errors
    FROM scanned)
WHERE len(errors) > 0"""

LOAD_VEHICLE_REGISTRY_SQL = f"""WITH {_REGISTRY}
SELECT car_plate, owner_name, owner_addr, vehicle_type, registration_date FROM ranked
WHERE rk = 1 AND owner_name IS NOT NULL AND owner_addr IS NOT NULL AND vehicle_type IS NOT NULL"""

# Sighting CSV lines: strict integers and decimals after trimming blanks.
_LINES = r"""
typed_lines AS (
    SELECT source_file, line_no, event_id,
        CASE WHEN regexp_full_match(trim(batch_id), '[+-]?\d+') THEN try_cast(trim(batch_id) AS INTEGER) END
            AS batch_id,
        car_plate,
        CASE WHEN regexp_full_match(trim(camera_id), '[+-]?\d+') THEN try_cast(trim(camera_id) AS INTEGER) END
            AS camera_id,
        "timestamp",
        CASE WHEN regexp_full_match(trim(speed_reading), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
             THEN try_cast(trim(speed_reading) AS DOUBLE) END AS speed_reading
    FROM plate_reads
),
accepted AS (
    SELECT * FROM typed_lines WHERE batch_id IS NOT NULL AND camera_id IS NOT NULL AND speed_reading IS NOT NULL
)"""

SCAN_PLATE_READS_SQL = f"""WITH {_LINES}
SELECT a.*, f.producer_id
FROM accepted a LEFT JOIN (SELECT DISTINCT source_file, producer_id FROM camera_feeds) f
  ON a.source_file = f.source_file"""

REJECTED_PLATE_READS_SQL = f"""WITH {_LINES}
SELECT source_file, line_no,
    CASE WHEN batch_id IS NULL THEN 'batch_id' WHEN camera_id IS NULL THEN 'camera_id' ELSE 'speed_reading' END
        AS reason
FROM typed_lines WHERE batch_id IS NULL OR camera_id IS NULL OR speed_reading IS NULL"""

EVENT_BATCHES_SQL = f"""WITH {_LINES},
per_batch AS (
    SELECT source_file, batch_id, min(line_no) AS first_line, count(*) AS n_lines, list_sort(list(line_no)) AS line_nos
    FROM accepted GROUP BY ALL
)
SELECT source_file, batch_id,
    CAST(row_number() OVER (PARTITION BY source_file ORDER BY first_line) AS INTEGER) AS batch_seq,
    first_line, n_lines, line_nos
FROM per_batch"""

# Flat violation log and the daily store. NaN is tested through its text
# form: DuckDB's isnan misses some NaN payloads read from Parquet.
_VALID_LOG = """
valid_log AS (
    SELECT * FROM violation_log
    WHERE car_plate IS NOT NULL AND violation_type IN ('INSTANTANEOUS', 'AVERAGE')
      AND camera_id_start IS NOT NULL AND camera_id_end IS NOT NULL
      AND timestamp_start IS NOT NULL AND timestamp_end IS NOT NULL
      AND speed_reading IS NOT NULL AND NOT (CAST(speed_reading AS VARCHAR) ILIKE '%nan%')
)"""

DAILY_VIOLATION_SETS_SQL = f"""WITH {_VALID_LOG}
SELECT car_plate, CAST(timestamp_start AS DATE) AS "date", list_sort(list(DISTINCT {_ELEMENT})) AS violations
FROM valid_log GROUP BY ALL"""

QUARANTINE_VIOLATION_LOG_SQL = """SELECT batch_id, query_name, car_plate,
    CASE WHEN car_plate IS NULL THEN 'car_plate'
         WHEN violation_type IS NULL OR violation_type NOT IN ('INSTANTANEOUS', 'AVERAGE') THEN 'violation_type'
         WHEN camera_id_start IS NULL THEN 'camera_id_start'
         WHEN camera_id_end IS NULL THEN 'camera_id_end'
         WHEN timestamp_start IS NULL THEN 'timestamp_start'
         WHEN timestamp_end IS NULL THEN 'timestamp_end'
         ELSE 'speed_reading' END AS reason
FROM violation_log
WHERE car_plate IS NULL OR violation_type IS NULL OR violation_type NOT IN ('INSTANTANEOUS', 'AVERAGE')
   OR camera_id_start IS NULL OR camera_id_end IS NULL OR timestamp_start IS NULL OR timestamp_end IS NULL
   OR speed_reading IS NULL OR CAST(speed_reading AS VARCHAR) ILIKE '%nan%'"""

MERGE_VIOLATION_BATCHES_SQL = f"""WITH {_VALID_LOG},
elements AS (
    SELECT car_plate, "date", unnest(violations) AS e FROM violation_days
    UNION ALL
    SELECT car_plate, CAST(timestamp_start AS DATE), {_ELEMENT} FROM valid_log
),
keys AS (
    SELECT DISTINCT car_plate, "date" FROM violation_days
    UNION
    SELECT DISTINCT car_plate, CAST(timestamp_start AS DATE) FROM valid_log
)
SELECT k.car_plate, k."date", coalesce(list_sort(list(DISTINCT e.e) FILTER (WHERE e.e IS NOT NULL)), []) AS violations
FROM keys k LEFT JOIN elements e ON k.car_plate = e.car_plate AND k."date" = e."date"
GROUP BY ALL"""

_ELEMENT_OK = (
    "(x.violation_type IN ('INSTANTANEOUS', 'AVERAGE') AND x.camera_id_start IS NOT NULL "
    "AND x.camera_id_end IS NOT NULL AND x.timestamp_start IS NOT NULL AND x.timestamp_end IS NOT NULL "
    "AND x.speed_reading IS NOT NULL)"
)

VALIDATE_DAILY_STORE_SQL = f"""SELECT car_plate, "date", n_elements, n_bad FROM (
    SELECT car_plate, "date", violations, CAST(len(violations) AS INTEGER) AS n_elements,
        CAST(len(list_filter(violations, lambda x: NOT coalesce({_ELEMENT_OK}, FALSE))) AS INTEGER) AS n_bad
    FROM violation_days)
WHERE car_plate IS NULL OR "date" IS NULL OR violations IS NULL OR n_bad > 0"""

DUPLICATE_KEYS_SQL = """SELECT 'camera_sites' AS table_name, CAST(camera_id AS VARCHAR) AS key_value, count(*) AS n
FROM camera_sites WHERE camera_id IS NOT NULL GROUP BY camera_id HAVING count(*) > 1
UNION ALL
SELECT 'violation_days', car_plate || '|' || strftime("date", '%Y-%m-%d'), count(*)
FROM violation_days WHERE car_plate IS NOT NULL AND "date" IS NOT NULL
GROUP BY car_plate, "date" HAVING count(*) > 1"""

VIOLATION_NOTICES_SQL = f"""WITH {_REGISTRY},
owners AS (
    SELECT car_plate, owner_name, owner_addr, vehicle_type FROM ranked
    WHERE rk = 1 AND owner_name IS NOT NULL AND owner_addr IS NOT NULL AND vehicle_type IS NOT NULL
),
elements AS (
    SELECT DISTINCT car_plate, "date", x FROM (SELECT car_plate, "date", unnest(violations) AS x FROM violation_days)
    WHERE coalesce({_ELEMENT_OK}, FALSE)
),
counts AS (
    SELECT car_plate, "date", CAST(count(*) AS INTEGER) AS n_violations,
        CAST(count(*) FILTER (WHERE x.violation_type = 'AVERAGE') AS INTEGER) AS n_average
    FROM elements GROUP BY ALL
)
SELECT c.car_plate, c."date", c.n_violations, c.n_average, o.owner_name, o.owner_addr, o.vehicle_type
FROM counts c LEFT JOIN owners o ON c.car_plate = o.car_plate"""

# Sightings from CSV export lines: accepted lines with a plate, an ISO local
# date-time and a finite speed; files carry no ingest time.
_FILE_SIGHTINGS = r"""
file_sightings AS (
    SELECT a.source_file, a.line_no, a.car_plate, a.camera_id, a.speed_reading, f.producer_id,
        CASE WHEN regexp_full_match(a."timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
             THEN try_strptime(a."timestamp", ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) END AS event_time,
        CAST(NULL AS TIMESTAMP) AS processing_time
    FROM accepted a LEFT JOIN (SELECT DISTINCT source_file, producer_id FROM camera_feeds) f
      ON a.source_file = f.source_file
),
sightings AS (
    SELECT * FROM file_sightings
    WHERE car_plate IS NOT NULL AND event_time IS NOT NULL AND isfinite(speed_reading)
      AND NOT (CAST(speed_reading AS VARCHAR) ILIKE '%nan%')
)"""

BACKFILL_DAILY_FROM_FILES_SQL = f"""WITH {_LINES}, {_FILE_SIGHTINGS}, {_SEGMENTS}, {_PAIRS}
SELECT car_plate, CAST(timestamp_start AS DATE) AS "date", list_sort(list(DISTINCT {_ELEMENT})) AS violations
FROM violations GROUP BY ALL"""

LOAD_CAMERA_TABLE_SQL = """SELECT camera_id, road_id,
    {'type': 'Point', 'coordinates': [longitude, latitude]} AS location, position, speed_limit
FROM camera_sites"""

RESET_DAILY_STORE_SQL = """SELECT car_plate, "date", violations FROM violation_days WHERE FALSE"""

UNKNOWN_CAMERA_SIGHTINGS_SQL = f"""WITH {_DECODED}
SELECT camera_id, count(*) AS n_sightings, list_sort(list(DISTINCT topic)) AS topics,
    min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM sightings WHERE camera_id NOT IN (SELECT camera_id FROM camera_sites WHERE camera_id IS NOT NULL)
GROUP BY camera_id"""

DAILY_VIOLATION_SUMMARY_SQL = f"""WITH {_VALID_LOG},
elements AS (
    SELECT DISTINCT car_plate, CAST(timestamp_start AS DATE) AS "date", violation_type, camera_id_start,
        camera_id_end, timestamp_start, timestamp_end, speed_reading
    FROM valid_log
)
SELECT "date", violation_type, count(*) AS n_violations, count(DISTINCT car_plate) AS n_plates
FROM elements GROUP BY ALL"""

_SEEN = f"""{_DECODED}, seen AS (SELECT DISTINCT car_plate, camera_id, event_time FROM sightings)"""

CLONED_PLATES_SQL = f"""WITH {_SEEN},
placed AS (
    SELECT s.*, radians(c.latitude) AS lat, radians(c.longitude) AS lon FROM seen s JOIN camera_sites c USING (camera_id)
    WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL
),
moves AS (
    SELECT *, lag(camera_id) OVER w AS camera_id_from, lag(event_time) OVER w AS time_from, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0
    FROM placed WINDOW w AS (PARTITION BY car_plate ORDER BY event_time, camera_id)
),
measured AS (
    SELECT *, 2 * 6371 * asin(least(1, sqrt(sin((lat - lat0) / 2) ** 2 + cos(lat) * cos(lat0) * sin((lon - lon0) / 2) ** 2))) AS distance_km
    FROM moves WHERE time_from IS NOT NULL
)
SELECT car_plate, camera_id_from, camera_id AS camera_id_to, time_from, event_time AS time_to, round(distance_km, 6) AS distance_km
FROM measured WHERE distance_km > 250 * ((epoch_us(event_time) - epoch_us(time_from)) / 3600e6)"""

CAMERA_OUTAGES_SQL = f"""WITH {_DECODED},
span AS (SELECT min(event_time) AS a, max(event_time) AS b FROM sightings HAVING count(*) > 0),
times AS (
    SELECT camera_id, event_time AS t FROM sightings WHERE camera_id IN (SELECT camera_id FROM camera_sites)
    UNION ALL SELECT DISTINCT camera_id, unnest([a, b]) FROM camera_sites, span
),
gaps AS (SELECT camera_id, lag(t) OVER (PARTITION BY camera_id ORDER BY t) AS silent_from, t AS silent_to FROM times)
SELECT *, (epoch_us(silent_to) - epoch_us(silent_from)) / 1000000.0 AS silent_seconds
FROM gaps WHERE epoch_us(silent_to) - epoch_us(silent_from) > 3600000000"""

SEGMENT_SPEED_PROFILE_SQL = f"""WITH {_SEEN}, {_SEGMENTS},
starts AS (SELECT s.*, g.* FROM seen s JOIN segments g ON s.camera_id = g.camera_id_start),
ends AS (
    SELECT a.car_plate, a.camera_id_start, a.camera_id_end, a.event_time AS t0, a.distance_km, a.budget_us, min(e.event_time) AS t1
    FROM starts a JOIN seen e ON e.car_plate = a.car_plate AND e.camera_id = a.camera_id_end
        AND e.event_time > a.event_time AND epoch_us(e.event_time) - epoch_us(a.event_time) <= 3600000000
    GROUP BY ALL
),
trips AS (
    SELECT camera_id_start, camera_id_end, CAST(hour(t0) AS INTEGER) AS "hour", epoch_us(t1) - epoch_us(t0) < budget_us AS under,
        abs(distance_km) / ((epoch_us(t1) - epoch_us(t0)) / 1000000.0 / 3600.0) AS speed
    FROM ends x WHERE NOT EXISTS (
        SELECT 1 FROM seen o WHERE o.car_plate = x.car_plate AND o.camera_id = x.camera_id_start AND o.event_time > x.t0 AND o.event_time < x.t1)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY camera_id_start, camera_id_end, "hour" ORDER BY speed) AS r,
        count(*) OVER (PARTITION BY camera_id_start, camera_id_end, "hour") AS n
    FROM trips
)
SELECT camera_id_start, camera_id_end, "hour", count(*) AS n_trips, count(*) FILTER (WHERE under) AS n_under_budget,
    min(speed) FILTER (WHERE 100 * r >= 50 * n) AS p50, min(speed) FILTER (WHERE 100 * r >= 85 * n) AS p85,
    min(speed) FILTER (WHERE 100 * r >= 95 * n) AS p95
FROM ranked GROUP BY ALL"""

_VALID_STORED = f"""stored_elements AS (
    SELECT DISTINCT car_plate, "date", x FROM (SELECT car_plate, "date", unnest(violations) AS x FROM violation_days)
    WHERE coalesce({_ELEMENT_OK}, FALSE)
)"""

REPEAT_OFFENDERS_SQL = f"""WITH {_VALID_STORED},
days AS (SELECT car_plate, "date", count(*) AS n FROM stored_elements GROUP BY ALL),
counted AS (
    SELECT a.car_plate, a."date", a.n, count(*) AS recent FROM days a
    JOIN days b ON a.car_plate = b.car_plate AND b."date" BETWEEN a."date" - 29 AND a."date" GROUP BY ALL
)
SELECT car_plate, count(*) AS n_days, CAST(sum(n) AS BIGINT) AS n_violations, max(recent) AS max_days,
    min("date") FILTER (WHERE recent >= 3) AS reached_on
FROM counted GROUP BY car_plate HAVING max(recent) >= 3"""

RECHECK_VIOLATIONS_SQL = f"""WITH {_VALID_STORED}, {_SEGMENTS},
timed AS (SELECT car_plate, "date", x, epoch_us(x.timestamp_end) - epoch_us(x.timestamp_start) AS us FROM stored_elements)
SELECT t.car_plate, t."date", x.violation_type, x.camera_id_start, x.camera_id_end, x.timestamp_start, x.timestamp_end, x.speed_reading,
    c.speed_limit,
    CASE WHEN x.violation_type = 'INSTANTANEOUS' THEN x.speed_reading
         WHEN us <> 0 THEN g.distance_km / (us / 1000000.0 / 3600.0) END AS speed_now,
    coalesce(CASE WHEN x.violation_type = 'INSTANTANEOUS' THEN x.speed_reading > c.speed_limit AND NOT isnan(x.speed_reading)
         ELSE us > 0 AND us < g.budget_us END, FALSE) AS holds
FROM timed t LEFT JOIN camera_sites c ON c.camera_id = x.camera_id_end
LEFT JOIN segments g ON g.camera_id_start = x.camera_id_start AND g.camera_id_end = x.camera_id_end"""

REPAIR_DAILY_STORE_SQL = f"""WITH detected AS ({DETECTED_DAILY_SQL}),
old AS (SELECT car_plate, "date", flatten(list(violations)) AS v FROM violation_days GROUP BY ALL)
SELECT coalesce(o.car_plate, d.car_plate) AS car_plate, coalesce(o."date", d."date") AS "date",
    list_sort(list_distinct(list_concat(coalesce(o.v, []), coalesce(d.violations, [])))) AS violations,
    CAST(len(list_filter(coalesce(d.violations, []), lambda e: NOT list_contains(coalesce(o.v, []), e))) AS INTEGER) AS n_added
FROM old o FULL JOIN detected d ON o.car_plate = d.car_plate AND o."date" = d."date\""""

DAILY_STORE_CHANGES_SQL = f"""WITH {_VALID_LOG},
old AS (SELECT DISTINCT car_plate, "date", unnest(violations) AS e FROM violation_days),
new AS (
    SELECT car_plate, CAST(timestamp_start AS DATE) AS "date", {_ELEMENT} AS e, min((batch_id, query_name)) AS origin FROM valid_log GROUP BY ALL
),
added AS (
    SELECT n.*, dense_rank() OVER (ORDER BY origin) AS version FROM new n
    WHERE NOT EXISTS (SELECT 1 FROM old o WHERE o.car_plate = n.car_plate AND o."date" = n."date" AND o.e = n.e)
)
SELECT version, origin[1] AS batch_id, origin[2] AS query_name, car_plate, "date", list_sort(list(e)) AS added
FROM added GROUP BY ALL"""
