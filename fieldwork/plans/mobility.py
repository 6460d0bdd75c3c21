"""How phones move between zones, gather outside them, and pass close to their edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.functions.time import micros_between
from fieldwork.operators.boundaries import METRES_PER_DEGREE, near_boundaries, nearest_boundaries
from fieldwork.operators.components import component_roots
from fieldwork.operators.joins import broadcast_if_small
from fieldwork.operators.sequence import fill_forward, time_chunks
from fieldwork.operators.spatial import ZoneIndex
from fieldwork.plans.geofence import (LAT, LNG, PING_COLUMNS, ZONE_VISITS_SQL, containment_sql, coordinate_fault, locate,
                                      visits, zone_index, zone_rings)
from fieldwork.session import checkpoint_root, scratch_path
from fieldwork.sinks.files import write_lines
from fieldwork.tables import load_table

CELLS_PER_DEGREE = 200
# A cell is busy if it holds this many times the pings of an average cell.
BUSY_SHARE = 2
# Neighbours that come later in the order of cells; the others are found from their side.
LATER_NEIGHBOURS = [(0, 1), (1, -1), (1, 0), (1, 1)]
ROW_BITS = 32


def _cell_number(x, y):
    """One number per grid cell that grows with x, then y."""
    return F.shiftleft(x, ROW_BITS) + y + F.lit(1 << (ROW_BITS - 1))


def busy_areas(pings: DataFrame, index: ZoneIndex, *, busy_share: float = BUSY_SHARE) -> DataFrame:
    """Connected areas of busy grid cells outside all zones, with their cells, pings and distinct devices.

    Cells that share an edge or a corner belong together. An area is named by its
    cell with the lowest x, then y. Pings are counted per cell and device first, so
    neither a busy place nor a busy device is gathered in one task.
    """
    checkpoint_root(pings.sparkSession)
    outside = locate(pings.filter(coordinate_fault().isNull()), index).filter(F.size("zones") == 0)
    cell = [F.floor(F.col(name) * float(CELLS_PER_DEGREE)).alias(axis) for name, axis in ((LNG, "x"), (LAT, "y"))]
    counts = outside.select("device_id", *cell).groupBy("x", "y", "device_id").agg(F.count("*").alias("n")).checkpoint()
    cells = counts.groupBy("x", "y").agg(F.sum("n").alias("n"))
    average = cells.agg(F.avg("n")).first()[0] or 0.0
    busy = cells.filter(F.col("n") >= busy_share * average).select("x", "y").checkpoint()
    steps = F.explode(F.array(*[F.struct((F.col("x") + dx).alias("x"), (F.col("y") + dy).alias("y"))
                                for dx, dy in LATER_NEIGHBOURS]))
    links = (busy.select(_cell_number(F.col("x"), F.col("y")).alias("low"), steps.alias("next"))
             .select("low", "next.*").join(busy, ["x", "y"])
             .select("low", _cell_number(F.col("x"), F.col("y")).alias("high")))
    numbered = busy.withColumn("node", _cell_number(F.col("x"), F.col("y")))
    areas = numbered.join(component_roots(links), "node", "left").select(
        "x", "y", F.coalesce("root", "node").alias("area"))
    per_device = counts.join(broadcast_if_small(areas.checkpoint()), ["x", "y"]).groupBy("area", "device_id").agg(
        F.sum("n").alias("n"))
    sizes = areas.groupBy("area").agg(F.count("*").alias("cells"))
    totals = per_device.groupBy("area").agg(F.sum("n").alias("pings"), F.count("*").alias("devices"))
    lowest = F.col("area").bitwiseAND(F.lit((1 << ROW_BITS) - 1)) - F.lit(1 << (ROW_BITS - 1))
    return sizes.join(totals, "area").select(F.shiftright("area", ROW_BITS).alias("cell_x"), lowest.alias("cell_y"),
                                             "cells", "pings", "devices")


def zone_trips(visit_rows: DataFrame) -> DataFrame:
    """Each visit that has an origin: ``device_id``, ``from_zone``, ``to_zone`` and ``gap_seconds`` between them.

    The origin is the device's visit that ended last before this one began, the
    lowest zone winning a tie. Starts and ends are put in one order per device and
    the last end is carried forward, so visits are never compared in pairs.
    """
    checkpoint_root(visit_rows.sparkSession)
    rows = visit_rows.select("device_id", "zone_id", "start_time", "end_time").checkpoint()
    ended = F.struct("end_time", "zone_id")
    # At equal times starts come first, since an origin must have ended earlier.
    events = rows.select("device_id", "zone_id", F.col("start_time").alias("at"), F.lit(0).alias("kind"),
                         F.lit(None).cast("struct<end_time: timestamp_ntz, zone_id: bigint>").alias("ended")).unionByName(
        rows.select("device_id", "zone_id", F.col("end_time").alias("at"), F.lit(1).alias("kind"), ended.alias("ended")))
    events = time_chunks(events.withColumn("later", -F.col("zone_id")), ["device_id"], "at")
    known = fill_forward(events, ["device_id"], "_chunk", ["at", "kind", "later"], "ended", "origin")
    return known.filter("kind = 0 and origin is not null").select(
        "device_id", F.col("origin.zone_id").alias("from_zone"), F.col("zone_id").alias("to_zone"),
        (micros_between(F.col("origin.end_time"), F.col("at")) / 1e6).alias("gap_seconds"))


def flows(trips: DataFrame) -> DataFrame:
    """Trips, distinct devices and mean seconds between zones, per pair of zones."""
    micros = F.round(F.col("gap_seconds") * 1e6).cast("bigint")  # whole numbers add up the same in any order
    per_device = trips.groupBy("from_zone", "to_zone", "device_id").agg(
        F.count("*").alias("n"), F.sum(micros).alias("micros"))
    return per_device.groupBy("from_zone", "to_zone").agg(
        F.sum("n").alias("trips"), F.count("*").alias("devices"), (F.sum("micros") / F.sum("n") / 1e6).alias("avg_gap_seconds"))


def uncertain_matches(pings: DataFrame, rings: DataFrame) -> DataFrame:
    """Pings whose accuracy reaches a zone's boundary, with the zone and whether the ping counts as inside it."""
    return near_boundaries(pings, rings, F.col(LNG), F.col(LAT), F.col("accuracy_m")).select(
        "device_id", "event_time", "accuracy_m", "zone_id", "inside")


def nearest_zones(pings: DataFrame, geofences: DataFrame) -> DataFrame:
    """Every usable ping outside all zones with the nearest zone and its distance in metres.

    The answer depends on the position alone, so each position is looked up once,
    however many pings a device sends from it.
    """
    usable = pings.filter(coordinate_fault().isNull()).select("device_id", "event_time", LAT, LNG)
    outside = locate(usable.select(LNG, LAT).distinct(), zone_index(geofences)).filter(F.size("zones") == 0)
    nearest = nearest_boundaries(outside.select(LNG, LAT).checkpoint(), zone_rings(geofences), LNG, LAT)
    distance = F.when(F.col("distance_m") < 0.001, 0.0).otherwise(F.col("distance_m"))
    return usable.join(nearest, [LNG, LAT]).select(*usable.columns, "zone_id", distance.alias("distance_m"))


PIECE_POSITIONS = 100


def track_pieces(pings: DataFrame, length: int = PIECE_POSITIONS) -> DataFrame:
    """Each device's route in pieces of ``length`` positions, where a piece starts at the end of the one before.

    Positions are numbered per device and day (minute, for very busy devices) and
    the counts of earlier days added, so no task holds a whole route.
    """
    checkpoint_root(pings.sparkSession)
    order = ["event_time", LAT, LNG]
    positions = (pings.filter(coordinate_fault().isNull()).dropDuplicates(PING_COLUMNS)
                 .select("device_id", *order).checkpoint())
    positions = time_chunks(positions, ["device_id"], "event_time")
    device = Window.partitionBy("device_id")
    earlier = device.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = positions.groupBy("device_id", "_chunk").agg(F.count("*").alias("n")).select(
        "device_id", "_chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(device).alias("n"))
    in_chunk = F.row_number().over(Window.partitionBy("device_id", "_chunk").orderBy(*order)) - 1
    place, step = F.col("before") + F.col("in_chunk"), length - 1
    piece = F.floor(place / step)
    joint = (place % step == 0) & (place > 0)
    pieces = F.when(joint & (place == F.col("n") - 1), F.array(piece - 1)).when(joint, F.array(piece - 1, piece)).otherwise(
        F.array(piece)).cast("array<int>")
    parts = (positions.withColumn("in_chunk", in_chunk).join(chunks, ["device_id", "_chunk"])
             .select("device_id", F.explode(pieces).alias("piece"), F.struct(*order).alias("position"))
             .groupBy("device_id", "piece").agg(F.sort_array(F.collect_list("position")).alias("track")))
    return parts.select("device_id", "piece", F.col("track")[0]["event_time"].alias("start_time"),
                        F.element_at("track", -1)["event_time"].alias("end_time"),
                        F.transform("track", lambda p: F.array(p[LNG], p[LAT])).alias("path"))


def map_features(pieces: DataFrame) -> DataFrame:
    """One GeoJSON feature per piece, as a line of text: a LineString, or a Point for a single position."""
    def feature(kind: str, coordinates: Column) -> Column:
        geometry = F.struct(F.lit(kind).alias("type"), coordinates.alias("coordinates"))
        return F.to_json(F.struct(F.lit("Feature").alias("type"), geometry.alias("geometry"),
                                  F.struct("device_id", "piece", "start_time", "end_time").alias("properties")))

    return pieces.select(F.when(F.size("path") == 1, feature("Point", F.col("path")[0]))
                         .otherwise(feature("LineString", F.col("path"))).alias("feature"))


def ping_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busy areas outside all zones, as candidates for new zones."""
    return busy_areas(load_table(spark, data_dir, "location_pings"), zone_index(load_table(spark, data_dir, "geofences")))


def zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where devices go next: an origin-destination table of zones."""
    index = zone_index(load_table(spark, data_dir, "geofences"))
    return flows(zone_trips(visits(load_table(spark, data_dir, "location_pings"), index)))


def ping_zone_uncertain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings whose zone answer is doubtful."""
    return uncertain_matches(load_table(spark, data_dir, "location_pings"),
                             zone_rings(load_table(spark, data_dir, "geofences")))


def ping_nearest_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest zone of every ping outside all zones, to see who passes close by."""
    return nearest_zones(load_table(spark, data_dir, "location_pings"), load_table(spark, data_dir, "geofences"))


def device_tracks_map(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Routes of all devices, written as GeoJSON features that a map can load."""
    pieces = track_pieces(load_table(spark, data_dir, "location_pings")).checkpoint()
    write_lines(map_features(pieces), out_path or scratch_path(spark, "device-tracks"))
    return pieces


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the same tables, used by the tests
# ---------------------------------------------------------------------------

HOTSPOTS_SQL = "WITH RECURSIVE" + containment_sql().removeprefix("\nWITH") + f""",
outside AS (
  SELECT CAST(floor(x * 200.0::DOUBLE) AS BIGINT) AS cx, CAST(floor(y * 200.0::DOUBLE) AS BIGINT) AS cy, device_id
  FROM pts WHERE rid NOT IN (SELECT rid FROM hits) AND abs(y) <= 90 AND abs(x) <= 180 AND NOT (x = 0 AND y = 0)),
cells AS (SELECT cx, cy, count(*) AS n FROM outside GROUP BY cx, cy),
busy AS MATERIALIZED (SELECT cx, cy, n FROM cells WHERE n >= {BUSY_SHARE} * (SELECT avg(n) FROM cells)),
reached AS (
  SELECT cx, cy, cx AS ax, cy AS ay FROM busy
  UNION SELECT b.cx, b.cy, r.ax, r.ay FROM reached r JOIN busy b ON abs(b.cx - r.cx) <= 1 AND abs(b.cy - r.cy) <= 1),
areas AS (SELECT cx, cy, min((ax, ay)) AS area FROM reached GROUP BY cx, cy),
sizes AS (SELECT area, count(*) AS cells FROM areas GROUP BY area)
SELECT area[1] AS cell_x, area[2] AS cell_y, any_value(cells) AS cells, count(*) AS pings,
       count(DISTINCT device_id) AS devices
FROM outside JOIN areas USING (cx, cy) JOIN sizes USING (area) GROUP BY area
"""

ZONE_FLOWS_SQL = f"""
WITH v AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM ({ZONE_VISITS_SQL})),
trips AS (
  SELECT v.device_id, o.zone_id AS from_zone, v.zone_id AS to_zone,
         epoch_us(v.start_time) - epoch_us(o.end_time) AS micros
  FROM v JOIN v AS o ON o.device_id = v.device_id AND o.end_time < v.start_time
  QUALIFY row_number() OVER (PARTITION BY v.id ORDER BY o.end_time DESC, o.zone_id) = 1)
SELECT from_zone, to_zone, count(*) AS trips, count(DISTINCT device_id) AS devices,
       sum(micros) / count(*) / 1e6 AS avg_gap_seconds
FROM trips GROUP BY from_zone, to_zone
"""

UNCERTAIN_MATCHES_SQL = containment_sql() + f""",
placed AS (
  SELECT p.rid, p.accuracy_m, r.zone_id, {METRES_PER_DEGREE} * cos(radians(p.y)) AS kx, {METRES_PER_DEGREE} AS ky,
         (e.a[1] - p.x) * kx AS ax, (e.a[2] - p.y) * ky AS ay, (e.b[1] - e.a[1]) * kx AS dx, (e.b[2] - e.a[2]) * ky AS dy
  FROM pts p, edges e JOIN rings r USING (ring_id) WHERE p.accuracy_m > 0),
shares AS (
  SELECT *, CASE WHEN dx = 0 AND dy = 0 THEN 0
                 ELSE least(1, greatest(0, -(ax * dx + ay * dy) / (dx * dx + dy * dy))) END AS s FROM placed),
near AS (SELECT DISTINCT rid, zone_id FROM shares WHERE sqrt(pow(ax + s * dx, 2) + pow(ay + s * dy, 2)) < accuracy_m)
SELECT p.device_id, p.event_time, p.accuracy_m, n.zone_id, h.rid IS NOT NULL AS inside
FROM near n JOIN pts p USING (rid) LEFT JOIN hits h ON h.rid = n.rid AND h.zone_id = n.zone_id
"""

NEAREST_ZONE_SQL = containment_sql() + f""",
outside AS (
  SELECT * FROM pts WHERE abs(y) <= 90 AND abs(x) <= 180 AND NOT (x = 0 AND y = 0) AND rid NOT IN (SELECT rid FROM hits)),
placed AS (
  SELECT p.rid, r.zone_id, {METRES_PER_DEGREE} * cos(radians(p.y)) AS kx, {METRES_PER_DEGREE} AS ky,
         (e.a[1] - p.x) * kx AS ax, (e.a[2] - p.y) * ky AS ay, (e.b[1] - e.a[1]) * kx AS dx, (e.b[2] - e.a[2]) * ky AS dy
  FROM outside p, edges e JOIN rings r USING (ring_id)),
shares AS (
  SELECT *, CASE WHEN dx = 0 AND dy = 0 THEN 0
                 ELSE least(1, greatest(0, -(ax * dx + ay * dy) / (dx * dx + dy * dy))) END AS s FROM placed),
zones AS (
  SELECT rid, zone_id, min(sqrt(pow(ax + s * dx, 2) + pow(ay + s * dy, 2))) AS d FROM shares GROUP BY rid, zone_id),
nearest AS (
  SELECT rid, min(zone_id) AS zone_id, any_value(least_d) AS d
  FROM (SELECT *, min(d) OVER (PARTITION BY rid) AS least_d FROM zones) WHERE d <= least_d + 0.001 GROUP BY rid)
SELECT p.device_id, p.event_time, p.y AS device_location_lat, p.x AS device_location_lng, n.zone_id,
       CASE WHEN n.d < 0.001 THEN 0 ELSE n.d END AS distance_m
FROM nearest n JOIN outside p USING (rid)
"""

TRACK_PIECES_SQL = f"""
WITH pings AS (
  SELECT DISTINCT {", ".join(PING_COLUMNS)} FROM location_pings
  WHERE abs({LAT}) <= 90 AND abs({LNG}) <= 180 AND NOT ({LAT} = 0 AND {LNG} = 0)),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY event_time, {LAT}, {LNG}) - 1 AS place,
         count(*) OVER (PARTITION BY device_id) AS n FROM pings),
pieces AS (SELECT *, unnest(range(greatest(1, ceil((n - 1) / {PIECE_POSITIONS - 1}))::BIGINT)) AS piece FROM placed)
SELECT device_id, CAST(piece AS INTEGER) AS piece, min(event_time) AS start_time, max(event_time) AS end_time,
       list([{LNG}, {LAT}] ORDER BY place) AS path
FROM pieces WHERE place BETWEEN piece * {PIECE_POSITIONS - 1} AND (piece + 1) * {PIECE_POSITIONS - 1}
GROUP BY device_id, piece
"""
