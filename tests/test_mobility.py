"""Hotspots, trips between zones and doubtful zone answers, against reference SQL and plain Python."""

from __future__ import annotations

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldwork.plans import geofence, mobility
from fieldwork.tables import load_table
from oracle import assert_same_rows

PINGS = "device_id string, device_location_lng double, device_location_lat double"


@pytest.mark.parametrize("folder", ["tiny", "odd"])
@pytest.mark.parametrize("name, sql", [("ping_hotspots", mobility.HOTSPOTS_SQL), ("zone_flows", mobility.ZONE_FLOWS_SQL),
                                       ("ping_zone_uncertain", mobility.UNCERTAIN_MATCHES_SQL),
                                       ("ping_nearest_zone", mobility.NEAREST_ZONE_SQL),
                                       ("device_tracks_map", mobility.TRACK_PIECES_SQL)])
def test_jobs_match_sql(spark, request, name, sql, folder):
    data = request.getfixturevalue(folder)
    assert_same_rows(getattr(mobility, name)(spark, data), sql, data)


def flood_fill(cells: set[tuple[int, int]]) -> dict[tuple[int, int], int]:
    areas, left = {}, set(cells)
    while left:
        first, size = min(left), 0
        waiting = [first]
        left.discard(first)
        while waiting:
            x, y = waiting.pop()
            size += 1
            near = {(x + i, y + j) for i in (-1, 0, 1) for j in (-1, 0, 1)} & left
            left -= near
            waiting += near
        areas[first] = size
    return areas


def test_long_thin_areas_stay_whole(spark):
    random = np.random.default_rng(3)
    snake = {(x, 0 if x % 4 == 0 else 2 if x % 4 == 2 else 1) for x in range(-300, 300)}
    scattered = {(int(x), int(y)) for x, y in random.integers(20, 60, (500, 2))}
    cells = snake | scattered
    rows = [(f"d{k}", (x + 0.5) / 200, (y + 0.5) / 200) for x, y in cells for k in range(4)]
    rows += [("z", (x + 0.5) / 200, 40.0) for x in range(3_000)]  # quiet cells, which make the others busy
    index = geofence.zone_index(spark.createDataFrame([], "zone_id bigint, geometry string"))
    got = mobility.busy_areas(spark.createDataFrame(rows, PINGS), index).collect()
    assert {(r.cell_x, r.cell_y): r.cells for r in got} == flood_fill(cells)
    assert all(r.pings == 4 * r.cells and r.devices == 4 for r in got)


def boundary_distance(x, y, ring):
    best, k = math.inf, math.cos(math.radians(y)) * 111_320
    for a, b in zip([ring[-1], *ring[:-1]], ring, strict=True):
        ax, ay, bx, by = (a[0] - x) * k, (a[1] - y) * 111_320, (b[0] - x) * k, (b[1] - y) * 111_320
        length = (bx - ax) ** 2 + (by - ay) ** 2
        t = min(1, max(0, -(ax * (bx - ax) + ay * (by - ay)) / length)) if length else 0
        best = min(best, math.hypot(ax + t * (bx - ax), ay + t * (by - ay)))
    return best


def test_accuracy_from_metres_to_kilometres(spark, tiny):
    zones = geofence.zone_rings(load_table(spark, tiny, "geofences"))
    random = np.random.default_rng(5)
    points = [(k, float(random.uniform(-98.2, -97.3)), float(random.uniform(29.9, 30.7)), float(10 ** random.uniform(0, 5.5)))
              for k in range(300)] + [(900, None, 30.2, 10.0), (901, -97.7, 30.2, None), (902, -97.7, 30.2, 0.0)]
    df = spark.createDataFrame(points, "k long, x double, y double, r double")
    got = {(row.k, row.zone_id) for row in
           mobility.near_boundaries(df, zones, F.col("x"), F.col("y"), F.col("r")).collect()}
    rings = [(row.zone_id, row.ring) for row in zones.collect() if len({tuple(p) for p in row.ring}) >= 3]

    expected = {(k, zone) for k, x, y, r in points[:300] for zone, ring in rings if boundary_distance(x, y, ring) < r}
    assert got == expected and len({k for k, _ in got}) > 50


def test_overlapping_visits_and_ties_have_the_right_origin(spark):
    at = lambda minute: f"2025-03-01 {minute // 60:02d}:{minute % 60:02d}:00"
    random = np.random.default_rng(6)
    rows = []
    for device in "ab":
        for _ in range(60):
            start = int(random.integers(0, 300))
            rows.append((device, int(random.integers(1, 6)), start, start + int(random.integers(0, 40))))
    visits = spark.createDataFrame([(d, z, at(s), at(e)) for d, z, s, e in rows],
                                   "device_id string, zone_id bigint, start_time string, end_time string")
    visits = visits.select("device_id", "zone_id", F.to_timestamp_ntz("start_time").alias("start_time"),
                           F.to_timestamp_ntz("end_time").alias("end_time"))
    expected = []
    for device, zone, start, _ in rows:
        earlier = [(-e, z) for d, z, _, e in rows if d == device and e < start]
        if earlier:
            end, origin = min(earlier)
            expected.append((device, origin, zone, 60.0 * (start + end)))
    assert sorted(map(tuple, mobility.zone_trips(visits).collect())) == sorted(expected)


def test_nearest_zone_is_found_at_any_distance(spark, tiny):
    zones = geofence.zone_rings(load_table(spark, tiny, "geofences"))
    random = np.random.default_rng(8)
    points = [(float(-97.7 + random.choice([-1, 1]) * 10 ** random.uniform(-3, 1.9)),
               float(30.3 + random.choice([-1, 1]) * 10 ** random.uniform(-3, 1.7))) for _ in range(200)]
    points += [(179.9, -60.0), (-179.9, 89.0), (0.0, 90.0)]
    got = mobility.nearest_boundaries(spark.createDataFrame(points, "x double, y double"), zones, "x", "y").collect()
    rings = [(row.zone_id, row.ring) for row in zones.collect() if len({tuple(p) for p in row.ring}) >= 3]
    assert len(got) == len(points)
    for row in got:
        distances = [(boundary_distance(row.x, row.y, ring), zone) for zone, ring in rings]
        least = min(distances)[0]
        assert row.distance_m == pytest.approx(least, abs=1e-4)
        assert row.zone_id in {zone for d, zone in distances if d <= least + 0.0011}
    nothing = zones.limit(0)
    assert mobility.nearest_boundaries(spark.createDataFrame(points, "x double, y double"), nothing, "x", "y").isEmpty()


def test_pieces_of_a_track_join(spark):
    counts = {"one": 1, "two": 2, "full": 4, "more": 5, "two full": 7, "long": 12}
    rows = [(device, f"2025-03-0{1 + i % 3} 10:00:{i:02d}", float(i), 10.0 + i) for device, n in counts.items() for i in range(n)]
    pings = spark.createDataFrame(rows, f"device_id string, at string, {geofence.LAT} double, {geofence.LNG} double").select(
        "*", F.to_timestamp_ntz("at").alias("event_time"), F.lit(None).cast("timestamp_ntz").alias("received_at"),
        F.lit(None).cast("double").alias("accuracy_m"), F.lit(None).cast("string").alias("provider"))
    pieces = mobility.track_pieces(pings.union(pings), length=4).cache()
    for device, n in counts.items():
        track = sorted((10.0 + i, float(i), 1 + i % 3) for i in range(n))
        track = [[x, y] for x, y, _ in sorted(track, key=lambda p: (p[2], p[0]))]
        expected = [track[i:i + 4] for i in range(0, max(1, n - 1), 3)]
        assert [r.path for r in pieces.filter(F.col("device_id") == device).orderBy("piece").collect()] == expected
    features = [json.loads(r.feature) for r in mobility.map_features(pieces).collect()]
    kinds = {f["properties"]["device_id"]: f["geometry"] for f in features}
    assert kinds["one"] == {"type": "Point", "coordinates": [10.0, 0.0]} and kinds["two"]["type"] == "LineString"
