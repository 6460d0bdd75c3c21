"""Geofencing of phone location pings against zone polygons.

Zones come from GeoJSON geometry text; every Polygon and MultiPolygon part
contributes its exterior ring (holes are ignored). A ping (x = longitude,
y = latitude) is inside a ring when strictly inside by the even-odd rule;
points on an edge or vertex are outside. Matching uses the grid index of
:mod:`fieldwork.operators.spatial`, so no job compares every ping with every zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions.areas import common_area
from fieldwork.functions.text import row_to_text
from fieldwork.functions.geometry import geojson_polygons, great_circle_m, has_area, ring_bounds, ring_length_m, \
    usable_point
from fieldwork.functions.time import micros_between, seconds_between
from fieldwork.functions.udf import per_value
from fieldwork.operators.sequence import fill_forward, time_chunks, with_neighbours
from fieldwork.operators.spatial import ZoneIndex, build_zone_index, neighbouring_zones, zone_matches, zones_containing
from fieldwork.plans.ratings import THETA_LG_NOMINAL_ENTRIES
from fieldwork.session import checkpoint_root
from fieldwork.tables import load_table

LNG, LAT = "device_location_lng", "device_location_lat"
PING_COLUMNS = ["device_id", "event_time", "received_at", LAT, LNG, "accuracy_m", "provider"]

# A device that is silent for longer than this ends its visit to a zone.
VISIT_GAP_SECONDS = 30 * 60


def zone_rings(geofences: DataFrame, geometry: str = "geometry") -> DataFrame:
    """One row per polygon part: its exterior ring as stored and the ring's bounding box."""
    parts = geofences.select("zone_id", F.posexplode(geojson_polygons(F.col(geometry))).alias("part", "polygon"))
    ring = F.get(F.col("polygon"), 0)
    rows = parts.select("zone_id", F.col("part").cast("int").alias("part"), ring.alias("ring"))
    bounds = ring_bounds(F.col("ring"))
    return (rows.filter(F.col("ring").isNotNull() & (F.size("ring") > 0))
            .select("zone_id", "part", "ring", *[b.alias(k) for k, b in bounds.items()]))


def zone_index(geofences: DataFrame) -> ZoneIndex:
    return build_zone_index(zone_rings(geofences))


def locate(pings: DataFrame, index: ZoneIndex, out: str = "zones") -> DataFrame:
    return zones_containing(pings, index, F.col(LNG), F.col(LAT), out)


def point_status(pings: DataFrame, index: ZoneIndex) -> DataFrame:
    """Every ping with ``status`` = inside at least one zone."""
    return (locate(pings, index)
            .select("device_id", "event_time", LAT, LNG, (F.size("zones") > 0).alias("status")))


def point_matches(pings: DataFrame, index: ZoneIndex) -> DataFrame:
    """One row per (ping, zone containing it); copies of a ping give a row each."""
    return (zone_matches(pings.select("device_id", "event_time", LNG, LAT), index, F.col(LNG), F.col(LAT))
            .select("device_id", "event_time", LNG, LAT, "zone_id"))


LEAST_OVERLAP = 1e-6


def overlaps(geofences: DataFrame) -> DataFrame:
    """Pairs of zones with a common area above ``LEAST_OVERLAP`` of the smaller one, and the share of each zone."""
    checkpoint_root(geofences.sparkSession)
    area = per_value(common_area, "double")
    rings = zone_rings(geofences)
    outline = F.transform("ring", lambda p: F.array(p[0], p[1]))
    zones = (rings.filter(has_area(F.col("ring"))).groupBy("zone_id").agg(F.collect_list(outline).alias("rings"))
             .withColumn("area", area("rings", "rings")).checkpoint())
    other = zones.toDF("other_id", "other_rings", "other_area")
    # Dealt out by pair: zones in a crowded place have many.
    pairs = neighbouring_zones(build_zone_index(rings)).join(zones, "zone_id").join(other, "other_id").repartition(
        "zone_id", "other_id")
    common = pairs.withColumn("common", area("rings", "other_rings"))
    return common.filter(F.col("common") > LEAST_OVERLAP * F.least("area", "other_area")).select(
        "zone_id", "other_id", (F.col("common") / F.col("area")).alias("share"),
        (F.col("common") / F.col("other_area")).alias("other_share"))


def zone_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones that overlap and by how much, to settle which of them a ping should count for."""
    return overlaps(load_table(spark, data_dir, "geofences"))


def ping_counts(matches: DataFrame, geofences: DataFrame) -> DataFrame:
    """Pings, distinct devices and first/last sighting per zone; zones without pings included."""
    stats = (matches.groupBy("zone_id")
             .agg(F.count(F.lit(1)).alias("pings"), F.count_distinct("device_id").alias("devices"),
                  F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen")))
    zones = geofences.select("zone_id", "zone_name")
    return (zones.join(stats, "zone_id", "left")
            .select("zone_id", "zone_name", F.coalesce("pings", F.lit(0)).alias("pings"),
                    F.coalesce("devices", F.lit(0)).alias("devices"), "first_seen", "last_seen"))


def distinct_devices_per_day(matches: DataFrame) -> DataFrame:
    """Exact pings and estimated distinct devices per zone and day (mergeable theta sketch)."""
    est = F.theta_sketch_estimate(F.theta_sketch_agg("device_id", THETA_LG_NOMINAL_ENTRIES))
    return (matches.groupBy("zone_id", F.to_date("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("pings"), est.alias("_est"))
            .select("zone_id", "day", "pings", F.least("_est", "pings").cast("bigint").alias("devices_approx")))


_VISIT_ORDER = ["event_time", LAT, LNG, "received_at", "accuracy_m", "provider"]


def visits(pings: DataFrame, index: ZoneIndex, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Maximal runs of a device's consecutive pings inside one zone, at most ``gap_seconds`` apart.

    Per device the pings are ordered by time (ties by latitude, longitude, then
    the remaining columns); a run starts where the previous ping is missing, too
    old, or not inside the zone. Both ordered steps run per (device, day) with
    stitching between days (per minute for very busy devices), so a device
    that pings all the time stays parallel.
    """
    checkpoint_root(pings.sparkSession)
    distinct = pings.filter(usable_point(F.col(LNG), F.col(LAT))).dropDuplicates(PING_COLUMNS)
    # The located pings feed several branches (busy-device counts, the window,
    # the chunk stitching); writing them once keeps the grid join to one pass.
    located = locate(distinct, index).checkpoint(eager=True)
    located = time_chunks(located, ["device_id"], "event_time")
    seq = with_neighbours(located, by=["device_id"], chunk="_chunk", order=_VISIT_ORDER, carry=["zones"],
                          prev="_prev", next=None)
    inside = seq.select(*_VISIT_ORDER, "device_id", "_chunk", "_prev", F.explode("zones").alias("zone_id"))
    prev = F.col("_prev")
    gap_us = micros_between(prev["event_time"], F.col("event_time"))
    starts = (prev.isNull() | (gap_us > F.lit(gap_seconds * 1_000_000))
              | ~F.array_contains(prev["zones"], F.col("zone_id")))
    marked = inside.withColumn("_start", F.when(starts, F.struct(*_VISIT_ORDER)))
    runs = fill_forward(marked, by=["device_id", "zone_id"], chunk="_chunk", order=_VISIT_ORDER,
                        value="_start", out="_run")
    return (runs.groupBy("device_id", "zone_id", "_run")
            .agg(F.min("event_time").alias("start_time"), F.max("event_time").alias("end_time"),
                 F.count(F.lit(1)).alias("pings"))
            .select("device_id", "zone_id", "start_time", "end_time", "pings",
                    seconds_between(F.col("start_time"), F.col("end_time")).alias("seconds")))


def dwell_quantiles(visit_rows: DataFrame) -> DataFrame:
    """Visits per zone and approximate median / 90th percentile visit length (mergeable sketch)."""
    q = F.percentile_approx("seconds", [0.5, 0.9], 10000)
    return (visit_rows.groupBy("zone_id").agg(F.count(F.lit(1)).alias("visits"), q.alias("_q"))
            .select("zone_id", "visits", F.col("_q")[0].cast("bigint").alias("p50_seconds"),
                    F.col("_q")[1].cast("bigint").alias("p90_seconds")))


def coordinate_fault():
    """Why a ping's coordinates cannot be used; null when they can."""
    lat, lng = F.col(LAT), F.col(LNG)
    return (F.when(lat.isNull() | lng.isNull() | F.isnan(lat) | F.isnan(lng), "missing")
              .when((lat < -90) | (lat > 90) | (lng < -180) | (lng > 180), "out_of_range")
              .when((lat == 0) & (lng == 0), "null_island"))


def quarantine(pings: DataFrame) -> DataFrame:
    """Rows whose coordinates cannot be used, with the first failing reason."""
    return pings.withColumn("reason", coordinate_fault()).filter(F.col("reason").isNotNull())


def daily_distance(pings: DataFrame) -> DataFrame:
    """Distance travelled and top speed per device and day, over distinct pings with usable coordinates.

    A leg leads from a device's previous ping, however old, and counts for the day of the later one.
    """
    usable = pings.distinct().filter(coordinate_fault().isNull()).select("device_id", "event_time", LAT, LNG)
    seq = with_neighbours(time_chunks(usable, ["device_id"], "event_time"), by=["device_id"], chunk="_chunk",
                          order=["event_time", LAT, LNG], carry=[], prev="_prev", next=None)
    prev = F.col("_prev")
    meters = great_circle_m(prev[LNG], prev[LAT], F.col(LNG), F.col(LAT))
    seconds = micros_between(prev["event_time"], F.col("event_time")) / F.lit(1e6)
    return (seq.select("device_id", F.to_date("event_time").alias("day"), meters.alias("_m"), seconds.alias("_s"))
            .groupBy("device_id", "day")
            .agg(F.count(F.lit(1)).alias("pings"), F.coalesce(F.sum("_m"), F.lit(0.0)).alias("meters"),
                 F.max(F.when(F.col("_s") > 0, F.col("_m") / F.col("_s") * 3.6)).alias("max_kmh")))


def geometry_report(geofences: DataFrame) -> DataFrame:
    """Per zone: why it cannot match anything (null if it can), its polygon parts, open rings and perimeter."""
    polygons = geojson_polygons(F.col("geometry"))
    rings = F.transform("_polygons", lambda p: F.coalesce(F.get(p, 0), F.array().cast("array<array<double>>")))
    readable = F.col("_polygons").isNotNull() & ~F.exists("_polygons", lambda p: p.isNull())
    problem = (F.when(F.col("geometry").isNull(), "missing").when(~readable, "unreadable")
               .when(F.exists("_rings", lambda r: ~has_area(r)), "too_few_points"))
    is_open = F.filter("_rings", lambda r: F.get(r, 0) != F.get(r, F.size(r) - 1))
    length = F.aggregate("_rings", F.lit(0.0), lambda total, r: total + ring_length_m(r))
    return (geofences.select("zone_id", "geometry", polygons.alias("_polygons"))
            .withColumn("_rings", F.when(readable, rings))
            .select("zone_id", problem.alias("problem"),
                    *[F.coalesce(size.cast("bigint"), F.lit(0)).alias(name) for name, size in
                      [("polygons", F.array_size("_rings")), ("open_rings", F.array_size(is_open))]],
                    F.coalesce(length, F.lit(0.0)).alias("perimeter_m")))


def dedup_pings(pings: DataFrame) -> DataFrame:
    return pings.groupBy(*PING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def square_zone_flags(pings: DataFrame, geofences: DataFrame, zone_id: int = 1) -> DataFrame:
    """Every ping flagged as strictly inside the exterior ring of one zone."""
    rings = zone_rings(geofences.filter(F.col("zone_id") == zone_id)).filter(F.col("part") == 0)
    return (locate(pings, build_zone_index(rings))
            .select("device_id", "event_time", LNG, LAT, (F.size("zones") > 0).alias("inside")))


def text_lines(tagged: DataFrame) -> DataFrame:
    """Tagged points rendered as comma-separated text lines; a missing value leaves its field empty."""
    return tagged.select(row_to_text(tagged.columns).alias("value"))


PING_SCHEMA = ("device_id string, event_time timestamp_ntz, received_at timestamp_ntz, "
               "device_location_lat double, device_location_lng double, accuracy_m double, provider string")


def read_zone_features(spark: SparkSession, path: str) -> DataFrame:
    """Zones from GeoJSON FeatureCollection files: ``zone_id``, ``zone_name``, ``category``, ``geometry`` text.

    Every feature is kept. Geometry is read as raw JSON text and parsed by
    type later, since Polygon and MultiPolygon coordinates nest differently.
    """
    schema = ("features array<struct<id: bigint, properties: struct<zone_id: bigint, zone_name: string, "
              "category: string>, geometry: string>>")
    features = spark.read.option("multiLine", True).schema(schema).json(path)
    f = F.explode("features").alias("f")
    return (features.select(f)
            .select(F.coalesce(F.col("f.properties.zone_id"), F.col("f.id")).alias("zone_id"),
                    F.col("f.properties.zone_name").alias("zone_name"),
                    F.col("f.properties.category").alias("category"), F.col("f.geometry").alias("geometry")))


def tag_points_job(spark: SparkSession, pings_folder: str, zones_path: str, out_path: str) -> DataFrame:
    """The whole geofencing job: gzipped CSV drops and a GeoJSON file in, tagged text lines out."""
    from fieldwork.sinks.files import write_lines
    from fieldwork.sources.files import read_gzip_csv_folder

    from fieldwork.session import checkpoint_root

    checkpoint_root(spark)
    pings = read_gzip_csv_folder(spark, pings_folder, PING_SCHEMA)
    # Materialised once, so writing the lines and returning the table share one pass over the drops.
    tagged = point_status(pings, zone_index(read_zone_features(spark, zones_path))).checkpoint(eager=True)
    write_lines(text_lines(tagged), out_path)
    return tagged


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def _pings_zones(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "location_pings"), load_table(spark, data_dir, "geofences")


def geojson_zone_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_rings(load_table(spark, data_dir, "geofences"))


def point_in_square_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return square_zone_flags(*_pings_zones(spark, data_dir))


def point_zone_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    pings, zones = _pings_zones(spark, data_dir)
    return point_matches(pings, zone_index(zones))


def geofence_point_status_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    pings, zones = _pings_zones(spark, data_dir)
    return point_status(pings, zone_index(zones))


def zone_ping_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    pings, zones = _pings_zones(spark, data_dir)
    return ping_counts(point_matches(pings, zone_index(zones)), zones)


def zone_distinct_devices_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    pings, zones = _pings_zones(spark, data_dir)
    return distinct_devices_per_day(point_matches(pings, zone_index(zones)))


def zone_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    pings, zones = _pings_zones(spark, data_dir)
    return visits(pings, zone_index(zones))


def zone_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long devices stay in each zone: visit count and typical and long visit lengths."""
    pings, zones = _pings_zones(spark, data_dir)
    return dwell_quantiles(visits(pings, zone_index(zones)))


def device_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movement per device and day; impossible speeds point at broken trackers."""
    return daily_distance(load_table(spark, data_dir, "location_pings"))


def zone_geometry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geometry check of every zone."""
    return geometry_report(load_table(spark, data_dir, "geofences"))


def ping_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine(load_table(spark, data_dir, "location_pings"))


def ping_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_pings(load_table(spark, data_dir, "location_pings"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the same tables, used by the tests
# ---------------------------------------------------------------------------

PING_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT *, CASE
    WHEN device_location_lat IS NULL OR device_location_lng IS NULL
      OR isnan(device_location_lat) OR isnan(device_location_lng) THEN 'missing'
    WHEN device_location_lat < -90 OR device_location_lat > 90
      OR device_location_lng < -180 OR device_location_lng > 180 THEN 'out_of_range'
    WHEN device_location_lat = 0 AND device_location_lng = 0 THEN 'null_island' END AS reason
  FROM location_pings)
WHERE reason IS NOT NULL
"""

def _great_circle_sql(lng1: str, lat1: str, lng2: str, lat2: str) -> str:
    return (f"12742000 * asin(least(1, sqrt(power(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) "
            f"* cos(radians({lat2})) * power(sin(radians({lng2} - {lng1}) / 2), 2))))")


DAILY_DISTANCE_SQL = f"""
WITH p AS (SELECT device_id, event_time, device_location_lat AS lat, device_location_lng AS lng
           FROM (SELECT DISTINCT * FROM location_pings)
           WHERE abs(device_location_lat) <= 90 AND abs(device_location_lng) <= 180
             AND NOT (device_location_lat = 0 AND device_location_lng = 0)),
seq AS (SELECT *, lag(lat) OVER w AS lat0, lag(lng) OVER w AS lng0, lag(event_time) OVER w AS t0
        FROM p WINDOW w AS (PARTITION BY device_id ORDER BY event_time, lat, lng)),
legs AS (SELECT *, {_great_circle_sql("lng0", "lat0", "lng", "lat")} AS m, (epoch_us(event_time) - epoch_us(t0)) / 1e6 AS s FROM seq)
SELECT device_id, CAST(event_time AS DATE) AS day, CAST(count(*) AS BIGINT) AS pings, coalesce(sum(m), 0) AS meters,
       max(m / s * 3.6) FILTER (WHERE s > 0) AS max_kmh
FROM legs GROUP BY ALL
"""

PING_DEDUP_SQL = """
SELECT device_id, event_time, received_at, device_location_lat, device_location_lng, accuracy_m, provider,
       CAST(count(*) AS BIGINT) AS copies
FROM location_pings
GROUP BY device_id, event_time, received_at, device_location_lat, device_location_lng, accuracy_m, provider
"""

PING_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n FROM location_pings"

ZONE_RINGS_SQL = """
WITH parsed AS (
  SELECT zone_id, json_extract_string(geometry, '$.type') AS kind, json_extract(geometry, '$.coordinates') AS coords
  FROM geofences WHERE geometry IS NOT NULL AND json_valid(geometry)),
polygons AS (
  SELECT zone_id, CASE WHEN kind = 'Polygon' THEN [CAST(coords AS DOUBLE[][][])]
                       ELSE CAST(coords AS DOUBLE[][][][]) END AS polys
  FROM parsed WHERE kind IN ('Polygon', 'MultiPolygon')),
parts AS (
  SELECT zone_id, CAST(generate_subscripts(polys, 1) - 1 AS INTEGER) AS part, unnest(polys) AS poly FROM polygons)
SELECT zone_id, part, poly[1] AS ring,
       list_min(list_transform(poly[1], lambda p: p[1])) AS min_lng,
       list_min(list_transform(poly[1], lambda p: p[2])) AS min_lat,
       list_max(list_transform(poly[1], lambda p: p[1])) AS max_lng,
       list_max(list_transform(poly[1], lambda p: p[2])) AS max_lat
FROM parts WHERE len(poly) > 0 AND poly[1] IS NOT NULL AND len(poly[1]) > 0
"""


def containment_sql(ring_filter: str = "TRUE", pings: str = "location_pings") -> str:
    """Pings (numbered, copies kept) and the (ping, zone) pairs whose ring strictly contains the ping.

    Written as a bounding-box join followed by per-edge crossing counts, an
    independent formulation of the same even-odd rule.
    """
    return f"""
WITH pts AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, device_id, event_time, received_at, device_location_lng AS x,
         device_location_lat AS y, accuracy_m, provider
  FROM {pings}),
rings AS MATERIALIZED (
  SELECT row_number() OVER () AS ring_id, * FROM ({ZONE_RINGS_SQL})
  WHERE len(list_distinct(ring)) >= 3 AND {ring_filter}),
edges AS (
  SELECT ring_id, ring[CASE WHEN i = 1 THEN len(ring) ELSE i - 1 END] AS a, ring[i] AS b
  FROM (SELECT ring_id, ring, unnest(range(1, len(ring) + 1)) AS i FROM rings)),
cand AS (
  SELECT p.rid, p.x, p.y, r.zone_id, r.ring_id FROM pts p JOIN rings r
    ON p.x > r.min_lng AND p.x < r.max_lng AND p.y > r.min_lat AND p.y < r.max_lat
  WHERE NOT isnan(p.x) AND NOT isnan(p.y)),
tested AS (
  SELECT c.rid, c.zone_id,
    sum(CASE WHEN least(e.a[2], e.b[2]) <= c.y AND c.y < greatest(e.a[2], e.b[2])
              AND CASE WHEN e.b[2] - e.a[2] > 0
                       THEN (c.x - e.a[1]) * (e.b[2] - e.a[2]) < (e.b[1] - e.a[1]) * (c.y - e.a[2])
                       ELSE (c.x - e.a[1]) * (e.b[2] - e.a[2]) > (e.b[1] - e.a[1]) * (c.y - e.a[2]) END
             THEN 1 ELSE 0 END) AS crossings,
    bool_or(c.x BETWEEN least(e.a[1], e.b[1]) AND greatest(e.a[1], e.b[1])
            AND c.y BETWEEN least(e.a[2], e.b[2]) AND greatest(e.a[2], e.b[2])
            AND (e.b[1] - e.a[1]) * (c.y - e.a[2]) = (e.b[2] - e.a[2]) * (c.x - e.a[1])) AS boundary
  FROM cand c JOIN edges e USING (ring_id) GROUP BY c.rid, c.zone_id, c.ring_id),
hits AS (SELECT DISTINCT rid, zone_id FROM tested WHERE crossings % 2 = 1 AND NOT boundary)
"""


POINT_ZONE_MATCHES_SQL = containment_sql() + """
SELECT p.device_id, p.event_time, p.x AS device_location_lng, p.y AS device_location_lat, h.zone_id
FROM hits h JOIN pts p USING (rid)
"""

POINT_STATUS_SQL = containment_sql() + """
SELECT device_id, event_time, y AS device_location_lat, x AS device_location_lng,
       rid IN (SELECT rid FROM hits) AS status
FROM pts
"""

SQUARE_ZONE_SQL = containment_sql("zone_id = 1 AND part = 0") + """
SELECT device_id, event_time, x AS device_location_lng, y AS device_location_lat,
       rid IN (SELECT rid FROM hits) AS inside
FROM pts
"""

ZONE_PING_COUNTS_SQL = f"""
WITH m AS ({POINT_ZONE_MATCHES_SQL})
SELECT g.zone_id, g.zone_name, CAST(count(m.zone_id) AS BIGINT) AS pings,
       CAST(count(DISTINCT m.device_id) AS BIGINT) AS devices, min(m.event_time) AS first_seen,
       max(m.event_time) AS last_seen
FROM geofences g LEFT JOIN m ON g.zone_id = m.zone_id GROUP BY g.zone_id, g.zone_name
"""

# Below 4096 distinct devices per zone and day the sketch is exact, so exact counts are the reference.
ZONE_DAILY_DEVICES_SQL = f"""
SELECT zone_id, CAST(event_time AS DATE) AS day, CAST(count(*) AS BIGINT) AS pings,
       CAST(count(DISTINCT device_id) AS BIGINT) AS devices_approx
FROM ({POINT_ZONE_MATCHES_SQL}) GROUP BY zone_id, CAST(event_time AS DATE)
"""

ZONE_VISITS_SQL = containment_sql(pings="""(
  SELECT DISTINCT * FROM location_pings
  WHERE device_location_lat IS NOT NULL AND device_location_lng IS NOT NULL
    AND NOT isnan(device_location_lat) AND NOT isnan(device_location_lng))""") + """,
seq AS (
  SELECT *, lag(rid) OVER w AS prev_rid, lag(event_time) OVER w AS prev_time FROM pts
  WINDOW w AS (PARTITION BY device_id ORDER BY event_time, y, x, received_at NULLS FIRST,
                                             accuracy_m NULLS FIRST, provider NULLS FIRST)),
marked AS (
  SELECT s.*, h.zone_id,
         CASE WHEN s.prev_rid IS NULL OR s.event_time - s.prev_time > INTERVAL 30 MINUTE OR p.rid IS NULL
              THEN 1 ELSE 0 END AS start
  FROM hits h JOIN seq s USING (rid) LEFT JOIN hits p ON p.rid = s.prev_rid AND p.zone_id = h.zone_id),
runs AS (
  SELECT *, sum(start) OVER (PARTITION BY device_id, zone_id
                             ORDER BY event_time, y, x, received_at NULLS FIRST, accuracy_m NULLS FIRST,
                                      provider NULLS FIRST ROWS UNBOUNDED PRECEDING) AS run
  FROM marked)
SELECT device_id, zone_id, min(event_time) AS start_time, max(event_time) AS end_time,
       CAST(count(*) AS BIGINT) AS pings,
       CAST((epoch_us(max(event_time)) - epoch_us(min(event_time))) // 1000000 AS BIGINT) AS seconds
FROM runs GROUP BY device_id, zone_id, run
"""
