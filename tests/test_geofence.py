"""Geofencing: hand-computed containment, and the grid join against a plain-Python check."""

from __future__ import annotations

import json
import math
import os

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brute import exterior_rings, inside, zones_of
from fieldwork.functions.geometry import inside_ring, ring_bounds
from fieldwork.plans import geofence
from fieldwork.tables import load_table
from oracle import assert_same_rows

SQUARE = [[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0]]
POINTS = [((1.0, 1.0), True), ((0.0, 2.0), False), ((4.0, 2.0), False), ((2.0, 0.0), False),
          ((0.0, 0.0), False), ((5.0, 1.0), False), ((-1.0, 0.0), False), ((None, 1.0), False)]


@pytest.mark.parametrize("ring", [SQUARE, SQUARE + [SQUARE[0]], list(reversed(SQUARE))],
                         ids=["unclosed", "closed", "reversed"])
def test_containment_hand_cases(spark, ring):
    df = spark.createDataFrame([(x, y) for (x, y), _ in POINTS], "x double, y double")
    flags = [r[0] for r in df.select(inside_ring(lit_ring(ring), df.x, df.y)).collect()]
    assert flags == [want for _, want in POINTS]


def lit_ring(ring):
    from pyspark.sql import functions as F
    return F.array(*[F.array(F.lit(p[0]), F.lit(p[1])) for p in ring])


def _expected_matches(data_dir):
    pings = pd.read_parquet(os.path.join(data_dir, "location_pings.parquet"))
    zones = pd.read_parquet(os.path.join(data_dir, "geofences.parquet"))
    zl = [(z, [r for _, r in exterior_rings(t)]) for z, t in zip(zones.zone_id, zones.geometry)]
    out = []
    for r in pings.itertuples():
        x = None if pd.isna(r.device_location_lng) else r.device_location_lng
        y = None if pd.isna(r.device_location_lat) else r.device_location_lat
        out += [(r.device_id, r.event_time.to_pydatetime(), z) for z in zones_of((x, y), zl)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_grid_join_equals_plain_check(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = sorted(((r.device_id, r.event_time, r.zone_id)
                  for r in geofence.point_zone_matches(spark, data_dir).collect()), key=repr)
    assert got == _expected_matches(data_dir)


def test_status_and_square_flags(spark, tiny):
    pings = pd.read_parquet(os.path.join(tiny, "location_pings.parquet"))
    status = geofence.geofence_point_status_from_tables(spark, tiny).collect()
    assert len(status) == len(pings)
    matched = {(d, t) for d, t, _ in _expected_matches(tiny)}
    assert sum(r.status for r in status) == sum((r.device_id, r.event_time.to_pydatetime()) in matched
                                                for r in pings.itertuples())
    zones = pd.read_parquet(os.path.join(tiny, "geofences.parquet"))
    ring = exterior_rings(zones[zones.zone_id == 1].geometry.iloc[0])[0][1]
    flags = geofence.point_in_square_zone(spark, tiny).collect()
    assert sum(r.inside for r in flags) == sum(
        inside(ring, r.device_location_lng, r.device_location_lat) for r in flags)


def test_zone_rings_keep_every_part(spark):
    geo = [(1, json.dumps({"type": "MultiPolygon", "coordinates": [[[[0, 0], [1, 0], [1, 1]]], [[[5, 5], [6, 5], [6, 6]]]]})),
           (2, '{"type": "Polygon", "coordinates": [[[0, 0], [1'),
           (3, None),
           (4, json.dumps({"type": "Polygon", "coordinates": [[[0, 0], [2, 0], [2, 2]], [[0.5, 0.5], [1, 0.5], [1, 1]]]}))]
    df = spark.createDataFrame(geo, "zone_id bigint, geometry string")
    rows = {(r.zone_id, r.part): r for r in geofence.zone_rings(df).collect()}
    assert sorted(rows) == [(1, 0), (1, 1), (4, 0)]
    assert rows[(1, 1)].min_lng == 5.0 and rows[(4, 0)].ring == [[0.0, 0.0], [2.0, 0.0], [2.0, 2.0]]


def test_geometry_report(spark):
    square = [[0, 0], [1, 0], [1, 1], [0, 1]]
    shapes = [
        None, "no json", {"type": "Point", "coordinates": [1, 2]}, {"type": "Polygon", "coordinates": [square]},
        {"type": "Polygon", "coordinates": [[*reversed(square), square[-1]]]},
        {"type": "MultiPolygon", "coordinates": [[square], [[[0, 0], [1, 0], [0, 0]]]]},
        {"type": "Polygon", "coordinates": [[]]},
    ]
    rows = [(i, s if s is None or isinstance(s, str) else json.dumps(s)) for i, s in enumerate(shapes)]
    report = geofence.geometry_report(spark.createDataFrame(rows, "zone_id bigint, geometry string"))
    got = {r.zone_id: (r.problem, r.polygons, r.open_rings, round(r.perimeter_m)) for r in report.collect()}
    degree = 6_371_000 * math.pi / 180
    top = 2 * 6_371_000 * math.asin(math.cos(math.radians(1)) * math.sin(math.radians(0.5)))
    around = round(3 * degree + top)
    assert got == {0: ("missing", 0, 0, 0), 1: ("unreadable", 0, 0, 0), 2: ("unreadable", 0, 0, 0),
                   3: (None, 1, 1, around), 4: (None, 1, 0, around),
                   5: ("too_few_points", 2, 1, round(5 * degree + top)), 6: ("too_few_points", 1, 0, 0)}


@pytest.mark.parametrize("name,sql", [("ping_quarantine", geofence.PING_QUARANTINE_SQL),
                                      ("device_daily_distance", geofence.DAILY_DISTANCE_SQL),
                                      ("ping_dedup", geofence.PING_DEDUP_SQL)])
@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_location_cleaning(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(geofence, name)(spark, data_dir), sql, data_dir)


def _visits_by_hand(data_dir):
    pings = pd.read_parquet(os.path.join(data_dir, "location_pings.parquet")).drop_duplicates()
    pings = pings.dropna(subset=["device_location_lat", "device_location_lng"])
    zones = pd.read_parquet(os.path.join(data_dir, "geofences.parquet"))
    zl = [(z, [r for _, r in exterior_rings(t)]) for z, t in zip(zones.zone_id, zones.geometry)]
    pings = pings.sort_values(["device_id", "event_time", "device_location_lat", "device_location_lng",
                               "received_at", "accuracy_m", "provider"], na_position="first")
    out = []
    for device, group in pings.groupby("device_id", sort=False):
        open_runs = {}
        prev_t = None
        for r in group.itertuples():
            here = set(zones_of((r.device_location_lng, r.device_location_lat), zl))
            gap_ok = prev_t is not None and (r.event_time - prev_t).total_seconds() <= 1800
            for z in list(open_runs):
                if z not in here or not gap_ok:
                    out.append((device, z, *open_runs.pop(z)))
            for z in here:
                if z in open_runs:
                    s, _, n = open_runs[z]
                    open_runs[z] = (s, r.event_time, n + 1)
                else:
                    open_runs[z] = (r.event_time, r.event_time, 1)
            prev_t = r.event_time
        out += [(device, z, *v) for z, v in open_runs.items()]
    return sorted(((d, z, s.to_pydatetime(), e.to_pydatetime(), n) for d, z, s, e, n in out), key=repr)


def test_visits_match_a_sequential_scan(spark, tiny):
    got = sorted(((r.device_id, r.zone_id, r.start_time, r.end_time, r.pings)
                  for r in geofence.zone_visits(spark, tiny).collect()), key=repr)
    assert got == _visits_by_hand(tiny)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_zone_rings_match_plain_parse(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    zones = pd.read_parquet(os.path.join(data_dir, "geofences.parquet"))
    want = sorted((int(z), part, [[float(v) for v in p] for p in ring])
                  for z, t in zip(zones.zone_id, zones.geometry) for part, ring in exterior_rings(t))
    rows = geofence.geojson_zone_rings(spark, data_dir).collect()
    got = sorted((r.zone_id, r.part, r.ring) for r in rows)
    assert got == want
    assert all(r.min_lng == min(p[0] for p in r.ring) and r.max_lat == max(p[1] for p in r.ring) for r in rows)


def test_zone_counts_and_daily_devices(spark, tiny):
    pings = pd.read_parquet(os.path.join(tiny, "location_pings.parquet"))
    matches = pd.DataFrame(_expected_matches(tiny), columns=["device_id", "event_time", "zone_id"])
    per_zone = {r.zone_id: r for r in geofence.zone_ping_counts(spark, tiny).collect()}
    zones = pd.read_parquet(os.path.join(tiny, "geofences.parquet"))
    assert set(per_zone) == set(zones.zone_id)
    for zid, group in matches.groupby("zone_id"):
        r = per_zone[zid]
        assert (r.pings, r.devices) == (len(group), group.device_id.nunique())
        assert r.first_seen == group.event_time.min() and r.last_seen == group.event_time.max()
    assert all(r.pings == 0 and r.first_seen is None for z, r in per_zone.items() if z not in set(matches.zone_id))
    matches["day"] = matches.event_time.map(lambda t: t.date())
    daily = {(r.zone_id, r.day): r for r in geofence.zone_distinct_devices_approx(spark, tiny).collect()}
    expected = matches.groupby(["zone_id", "day"]).agg(pings=("device_id", "size"), devices=("device_id", "nunique"))
    assert len(daily) == len(expected)
    for (zid, day_), e in expected.iterrows():
        r = daily[(zid, day_)]
        assert r.pings == e.pings and r.devices_approx == e.devices
    assert len(pings) > 0


def test_dwell_quantiles_follow_the_visits(spark, tiny):
    visits = pd.DataFrame(_visits_by_hand(tiny), columns=["device_id", "zone_id", "start", "end", "pings"])
    visits["seconds"] = [int((e - s).total_seconds()) for s, e in zip(visits.start, visits.end)]
    got = {r.zone_id: r for r in geofence.zone_dwell_quantiles(spark, tiny).collect()}
    assert set(got) == set(visits.zone_id)
    for zid, group in visits.groupby("zone_id"):
        lengths = sorted(group.seconds)
        r = got[zid]
        assert r.visits == len(lengths) and r.p50_seconds <= r.p90_seconds
        assert r.p50_seconds == lengths[math.ceil(0.5 * len(lengths)) - 1]


GEO_SQL = [
    ("geojson_zone_rings", geofence.ZONE_RINGS_SQL),
    ("point_zone_matches", geofence.POINT_ZONE_MATCHES_SQL),
    ("geofence_point_status_from_tables", geofence.POINT_STATUS_SQL),
    ("point_in_square_zone", geofence.SQUARE_ZONE_SQL),
    ("zone_ping_counts", geofence.ZONE_PING_COUNTS_SQL),
    ("zone_distinct_devices_approx", geofence.ZONE_DAILY_DEVICES_SQL),
    ("zone_visits", geofence.ZONE_VISITS_SQL),
]


@pytest.mark.parametrize("name,sql", GEO_SQL, ids=[c[0] for c in GEO_SQL])
def test_matches_reference_sql(spark, odd, name, sql):
    assert_same_rows(getattr(geofence, name)(spark, odd), sql, odd)


@settings(max_examples=3, deadline=None)
@given(st.sampled_from([0.0007, 0.003, 0.02, 0.4]))
def test_grid_join_is_independent_of_cell_size(spark, tiny, cell):
    from fieldwork.operators.spatial import build_zone_index
    from fieldwork.tables import load_table

    index = build_zone_index(geofence.zone_rings(load_table(spark, tiny, "geofences")), base=cell)
    got = sorted(((r.device_id, r.event_time, r.zone_id) for r in
                  geofence.point_matches(load_table(spark, tiny, "location_pings"), index).collect()), key=repr)
    assert got == _expected_matches(tiny)


def test_plans_have_no_python_evaluation(spark, tiny):
    from fieldwork.plans import ratings

    for df in (geofence.point_zone_matches(spark, tiny), geofence.zone_visits(spark, tiny),
               ratings.ratings_top_users_per_star(spark, tiny), ratings.ratings_enriched_from_tables(spark, tiny)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_zones_crowded_into_one_cell_are_divided(spark):
    from fieldwork.operators import spatial

    side, count = 0.004 / 200, 200
    corner = lambda name: (F.floor("id") % count if name == "x" else F.floor(F.col("id") / count)) * F.lit(side)
    vertex = lambda dx, dy: F.array(corner("x") + dx * 0.9 * side, corner("y") + dy * 0.9 * side)
    zones = spark.range(count * count).select(F.col("id").alias("zone_id"), F.array(
        vertex(0, 0), vertex(1, 0), vertex(1, 1), vertex(0, 1)).alias("ring"))
    large = spark.createDataFrame([(-1, [[-1.0, -1.0], [2.0, -1.0], [2.0, 2.0], [-1.0, 2.0]])],
                                  "zone_id bigint, ring array<array<double>>")
    rings = zones.unionByName(large)
    rings = rings.select("*", *[bound.alias(name) for name, bound in ring_bounds(F.col("ring")).items()])
    index = spatial.build_zone_index(rings)
    most = index.cells.groupBy(*spatial.CELL).agg(F.count("*").alias("zones")).agg(F.max("zones")).first()[0]
    assert most < 200
    points = spark.range(3_000).select("id", (F.rand(1) * 0.005).alias("x"), (F.rand(2) * 0.005).alias("y")).checkpoint()
    expected = set()
    for row in points.collect():
        expected.add((row.id, -1))
        i, j = int(row.x / side), int(row.y / side)
        if i < count and j < count and row.x - i * side < 0.9 * side and row.y - j * side < 0.9 * side:
            expected.add((row.id, j * count + i))
    matches = spatial.zone_matches(points, index, F.col("x"), F.col("y")).select("id", "zone_id").collect()
    assert sorted(map(tuple, matches)) == sorted(expected)
    located = spatial.zones_containing(points, index, F.col("x"), F.col("y")).select("id", F.explode("zones")).collect()
    assert sorted(map(tuple, located)) == sorted(expected)


def test_common_areas_of_known_shapes(spark):
    def box(x, y, w, h):
        return [[x, y], [x + w, y], [x + w, y + h], [x, y + h]]

    bow = [[10, 0], [12, 2], [12, 0], [10, 2]]  # crosses itself: two triangles of area 1
    shapes = {1: [box(0, 0, 2, 2)], 2: [box(1, 1, 2, 2)[::-1]], 3: [box(2, 0, 1, 1)], 4: [box(0.5, 0.5, 0.01, 0.01)],
              5: [bow], 6: [box(10, 0, 2, 1)], 7: [box(-50, -50, 100, 100), box(0, 0, 1, 1)], 8: [[[0, 0], [1, 1]]]}
    table = spark.createDataFrame([(z, json.dumps({"type": "MultiPolygon", "coordinates": [[r] for r in rings]}))
                                   for z, rings in shapes.items()], "zone_id long, geometry string")
    got = {(r.zone_id, r.other_id): (r.share, r.other_share) for r in geofence.overlaps(table).collect()}
    expected = {(1, 2): (0.25, 0.25), (2, 3): None, (1, 4): (0.000025, 1), (5, 6): (0.5, 0.5), (1, 7): (1, 0.0004),
                (2, 7): (1, 0.0004), (3, 7): (1, 0.0001), (4, 7): (1, 1e-8), (5, 7): (1, 0.0002), (6, 7): (1, 0.0002)}
    assert got == {pair: pytest.approx(shares, rel=1e-6) for pair, shares in expected.items() if shares}


def test_overlaps_agree_with_sampled_points(spark, tiny):
    got = {(r.zone_id, r.other_id): (r.share, r.other_share) for r in geofence.zone_overlaps(spark, tiny).collect()}
    zones = {r.zone_id: [ring for _, ring in exterior_rings(r.geometry)]
             for r in load_table(spark, tiny, "geofences").collect()}
    random = np.random.default_rng(4)
    for zone in random.permutation([z for z in zones if zones[z]]).tolist()[:15]:
        rings = zones[zone]
        xs, ys = zip(*[p[:2] for ring in rings for p in ring])
        points = [p for p in zip(random.uniform(min(xs), max(xs), 900), random.uniform(min(ys), max(ys), 900))
                  if any(inside(ring, *p) for ring in rings)]
        for other in zones:
            pair = (min(zone, other), max(zone, other))
            if other != zone and points:
                hit = sum(any(inside(ring, *p) for ring in zones[other]) for p in points) / len(points)
                assert got.get(pair, (0, 0))[zone > other] == pytest.approx(hit, abs=0.12)
