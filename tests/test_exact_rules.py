"""Cases at the edge of the text, time, order and area rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fieldwork.functions.text import array_range, is_ascii_digits
from fieldwork.functions.time import parse_wall_clock
from fieldwork.operators.sequence import time_chunks, with_neighbours
from fieldwork.operators.spatial import build_zone_index, zone_matches, zones_containing
from fieldwork.plans.geofence import text_lines


def test_digits_with_a_final_line_break_are_not_digits(spark):
    df = spark.createDataFrame([("12345",), ("12345\n",), (None,)], "text string")
    assert [row[0] for row in df.select(is_ascii_digits(F.col("text"), 5)).collect()] == [True, False, False]


def test_a_signed_year_is_not_a_time(spark):
    df = spark.createDataFrame([("2025-01-06 08:00:00",), ("-2025-01-06 08:00:00",)], "text string")
    assert [row[0] is None for row in df.select(parse_wall_clock(F.col("text"))).collect()] == [False, True]


def test_a_range_beyond_a_short_array_is_empty(spark):
    df = spark.createDataFrame([([1],), ([1, 2, 3, 4],)], "items array<int>")
    assert [row["item"] for row in array_range(df, "items", 2).collect()] == [3, 4]


def test_busy_entities_keep_their_order_when_clocks_change(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = ["2025-03-09 01:59:00", "2025-03-09 02:30:00", "2025-03-09 03:10:00"]
        df = spark.createDataFrame([(1, text) for text in times], "who int, text string")
        df = df.select("who", "text", parse_wall_clock(F.col("text")).alias("ts"))
        for hot_rows in (0, 1_000):
            chunked = time_chunks(df, ["who"], "ts", hot_rows=hot_rows)
            rows = with_neighbours(chunked, ["who"], "_chunk", ["ts"], ["text"], next=None).collect()
            assert {row["text"]: row["prev"] and row["prev"]["text"] for row in rows} == dict(
                zip(times, [None, *times[:-1]], strict=True))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_zones_far_from_the_origin_are_matched(spark):
    low, high = 2.0e9, 2.0e9 + 0.004
    rings = spark.createDataFrame([(7, [[low, low], [high, low], [high, high], [low, high], [low, low]],
                                    low, low, high, high)],
                                  "zone_id long, ring array<array<double>>, min_lng double, min_lat double, "
                                  "max_lng double, max_lat double")
    index = build_zone_index(rings)
    points = spark.createDataFrame([(low + 0.002, low + 0.002), (0.0, 0.0)], "x double, y double")
    assert zone_matches(points, index, F.col("x"), F.col("y")).count() == 1
    found = zones_containing(points, index, F.col("x"), F.col("y")).collect()
    assert sorted(len(row["zones"]) for row in found) == [0, 1]


def test_missing_values_keep_their_field_in_text_lines(spark):
    df = spark.createDataFrame([("a", None, 1.5)], "device string, lat double, lng double")
    assert text_lines(df).first()["value"] == "a,,1.5"
