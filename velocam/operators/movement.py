"""Where plates were, in time order: impossible moves, silent cameras, trips.

All of these look at neighbours in time. A plate or camera can hold a large share
of all sightings, so time is cut into chunks: tasks sort one chunk each, and what
a chunk needs from others is at most one row, carried over from a small table of
the chunks' first and last rows.

A sighting here is a plate at a camera at an event time; repeats count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocam.functions.timeparse import elapsed_seconds, elapsed_us
from velocam.operators.cameras import camera_segments, require_unique_ids

EARTH_RADIUS_KM = 6371.0
# No car covers more km between two cameras in an hour.
POSSIBLE_KMH = 250
OUTAGE_SECONDS = 3600
TRIP_SECONDS = 3600
# Width of the chunks in which one plate's sightings are sorted.
CHUNK_SECONDS = 6 * 3600
# Speeds are ranked within bins of a tenth km/h.
BINS_PER_KMH = 10


def distinct_sightings(sightings: DataFrame) -> DataFrame:
    return sightings.select("car_plate", "camera_id", "event_time").distinct()


def time_chunk(time: str, seconds: int) -> Column:
    return F.floor(F.unix_seconds(time) / seconds)


def great_circle_km(a: str, b: str) -> Column:
    """Distance between two structs with `latitude` and `longitude` in degrees."""
    half_lat = F.radians(F.col(f"{b}.latitude") - F.col(f"{a}.latitude")) / 2
    half_lon = F.radians(F.col(f"{b}.longitude") - F.col(f"{a}.longitude")) / 2
    chord = F.sin(half_lat) ** 2 + F.cos(F.radians(f"{a}.latitude")) * F.cos(F.radians(f"{b}.latitude")) * F.sin(half_lon) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(chord), F.lit(1.0)))


def with_previous(rows: DataFrame, group: str, chunk: Column, row: str, name: str) -> DataFrame:
    """Add `name` = the struct `row` of the row before, in the order of these
    structs within `group`, null for the first one. `chunk` must grow with it."""
    placed = rows.withColumn("_chunk", chunk)
    last = placed.groupBy(group, "_chunk").agg(F.max(row).alias("_last"))
    carried = last.select(group, "_chunk", F.lag("_last").over(Window.partitionBy(group).orderBy("_chunk")).alias("_carried"))
    before = F.lag(row).over(Window.partitionBy(group, "_chunk").orderBy(row))
    return placed.join(carried, [group, "_chunk"]).withColumn(name, F.coalesce(before, "_carried")).drop("_chunk", "_carried")


def cloned_plates(sightings: DataFrame, cameras: DataFrame, kmh: float = POSSIBLE_KMH) -> DataFrame:
    """Neighbouring sightings of a plate too far apart for the time between.

    A plate without a row made every one of its moves at `kmh` or less. Cameras
    that are unknown or have no coordinates are left out; a repeated camera_id
    raises an error."""
    require_unique_ids(cameras)
    places = cameras.where("latitude is not null and longitude is not null").select("camera_id", "latitude", "longitude")
    seen = distinct_sightings(sightings).join(places, "camera_id")
    seen = seen.select("car_plate", F.struct("event_time", "camera_id", "latitude", "longitude").alias("here"))
    moves = with_previous(seen, "car_plate", time_chunk("here.event_time", CHUNK_SECONDS), "here", "before").where("before is not null")
    moves = moves.withColumn("distance_km", great_circle_km("before", "here"))
    return moves.where(F.col("distance_km") > kmh * (elapsed_seconds("before.event_time", "here.event_time") / 3600)).select(
        "car_plate",
        F.col("before.camera_id").alias("camera_id_from"),
        F.col("here.camera_id").alias("camera_id_to"),
        F.col("before.event_time").alias("time_from"),
        F.col("here.event_time").alias("time_to"),
        "distance_km",
    )


def camera_outages(sightings: DataFrame, cameras: DataFrame, seconds: int = OUTAGE_SECONDS) -> DataFrame:
    """Periods of more than `seconds` in which a camera of the table sent nothing.

    The span of all sightings, unknown cameras' too, bounds the first and last
    period. No gap longer than a chunk can lie inside one, so each camera's first
    and last sighting of every chunk are all that is compared."""
    chunks = sightings.groupBy("camera_id", time_chunk("event_time", seconds).alias("chunk")).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last")
    )
    start, end = chunks.agg(F.min("first").cast("string"), F.max("last").cast("string")).first()
    known = cameras.select("camera_id").distinct()
    if start is None:
        start = end = "1970-01-01"
    edges = known.select("camera_id", F.explode(F.array(*[F.to_timestamp(F.lit(t)) for t in (start, end)])).alias("first")).withColumn("last", F.col("first"))
    times = chunks.join(known, "camera_id", "left_semi").select("camera_id", "first", "last").union(edges)
    before = F.lag("last").over(Window.partitionBy("camera_id").orderBy("first", "last"))
    gaps = times.select("camera_id", before.alias("silent_from"), F.col("first").alias("silent_to"))
    return gaps.withColumn("silent_seconds", elapsed_seconds("silent_from", "silent_to")).where(F.col("silent_seconds") > seconds)


def segment_trips(sightings: DataFrame, cameras: DataFrame, seconds: int = TRIP_SECONDS) -> DataFrame:
    """Trips over a segment: a sighting at its start with the plate's earliest
    later one at its end, within `seconds` and with no other start between.

    An as-of join without a join: both cameras' sightings are sorted together, and
    each end looks back to the latest start. Chunks also hold the sightings of the
    `seconds` before them."""
    segments = camera_segments(cameras).select("camera_id_start", "camera_id_end", "distance_km", "budget_us")
    roles = F.explode(F.array(*[F.struct(F.col(f"camera_id_{role}").alias("camera_id"), F.lit(role).alias("role")) for role in ("start", "end")]))
    seen = distinct_sightings(sightings).join(segments.select("*", roles.alias("at")).select("*", "at.*").drop("at"), "camera_id")

    width = 4 * seconds
    own = time_chunk("event_time", width)
    late = F.pmod(F.unix_seconds("event_time"), F.lit(width)) >= width - seconds - 1
    placed = seen.withColumn("own", own).withColumn("chunk", F.explode(F.when(late, F.array("own", F.col("own") + 1)).otherwise(F.array("own"))))
    placed = placed.withColumn("us", F.unix_micros("event_time"))
    earlier = Window.partitionBy("car_plate", "camera_id_start", "camera_id_end", "chunk").orderBy("us").rangeBetween(Window.unboundedPreceding, -1)
    for role in ("start", "end"):
        placed = placed.withColumn(f"last_{role}", F.max(F.when(F.col("role") == role, F.col("event_time"))).over(earlier))
    ends = placed.where("role = 'end' and chunk = own and last_start is not null and (last_end is null or last_end <= last_start)")
    trips = ends.select("car_plate", "camera_id_start", "camera_id_end", F.col("last_start").alias("started"), F.col("event_time").alias("ended"), "distance_km", "budget_us")
    return trips.where(elapsed_us("started", "ended") <= seconds * 1_000_000)


def speed_profile(trips: DataFrame) -> DataFrame:
    """Trips per segment and hour of day, with exact percentiles of mean speed.

    A percentile is the smallest speed that at least so many trips do not exceed.
    Counts per narrow bin of speeds tell the bin that holds it; only that bin is
    sorted, so no task sees a whole segment. `trips` is read twice."""
    group = ["camera_id_start", "camera_id_end", "hour"]
    speed = F.abs("distance_km") / (elapsed_seconds("started", "ended") / F.lit(3600.0))
    lawless = elapsed_us("started", "ended") < F.col("budget_us")
    timed = trips.select("camera_id_start", "camera_id_end", F.hour("started").alias("hour"), speed.alias("speed"), lawless.alias("lawless"))
    timed = timed.withColumn("bin", F.floor(F.col("speed") * BINS_PER_KMH))
    bins = timed.groupBy(*group, "bin").agg(F.count("*").alias("n"), F.count_if("lawless").alias("under"))
    whole = Window.partitionBy(*group)
    ranks = F.explode(F.array(*[F.struct(F.lit(f"p{p}").alias("name"), F.ceil(F.col("n_trips") * p / 100).alias("rank")) for p in (50, 85, 95)]))
    bins = bins.select(
        *group, "bin", "n",
        F.sum("n").over(whole).alias("n_trips"),
        F.sum("under").over(whole).alias("n_under_budget"),
        (F.sum("n").over(whole.orderBy("bin")) - F.col("n")).alias("before"),
    )
    wanted = bins.select("*", ranks.alias("p")).where("p.rank > before and p.rank <= before + n")
    wanted = wanted.groupBy(*group, "bin", "before", "n_trips", "n_under_budget").agg(F.collect_list("p").alias("ps"))
    placed = timed.select(*group, "bin", "speed").join(wanted, [*group, "bin"])
    placed = placed.withColumn("rank", F.col("before") + F.row_number().over(Window.partitionBy(*group, "bin").orderBy("speed")))
    found = placed.select("*", F.explode("ps").alias("p")).where("p.rank = rank")
    values = [F.max(F.when(F.col("p.name") == name, F.col("speed"))).alias(name) for name in ("p50", "p85", "p95")]
    return found.groupBy(*group, "n_trips", "n_under_budget").agg(*values).select(*group, "n_trips", "n_under_budget", "p50", "p85", "p95")
