"""Column helpers: splitting, nested paths, array ranges, epoch formatting and the Python hooks."""

from __future__ import annotations


from fieldwork.functions.text import array_range, explode_tokens, nested_path, remove_pattern, row_to_text, \
    split_item
from fieldwork.functions.time import epoch_seconds, format_epoch, parse_wall_clock
from fieldwork.functions.udf import flat_map_rows, map_rows, vectorised


def test_split_item_and_tokens(spark):
    df = spark.createDataFrame([("a::b",), ("x",)], "s string")
    assert [r[0] for r in df.select(split_item(df.s, "::", 1)).collect()] == ["b", None]
    assert [r.token for r in explode_tokens(df, "s", "::").collect()] == ["a", "b", "x"]


def test_epoch_round_trip(spark):
    df = spark.createDataFrame([(1710495727,)], "e bigint")
    text = df.select(format_epoch(df.e).alias("t")).first().t
    assert text == "2024-03-15 09:42:07"
    back = spark.createDataFrame([(text,)], "t string")
    assert back.select(epoch_seconds(parse_wall_clock(back.t))).first()[0] == 1710495727


def test_nested_path_and_array_range(spark):
    df = spark.createDataFrame([({"features": [{"id": 1}, {"id": 2}, {"id": 3}]},)],
                               "doc struct<features: array<struct<id: int>>>")
    assert df.select(nested_path(df.doc, ["features", 1, "id"])).first()[0] == 2
    assert df.select(nested_path(df.doc, ["features", 9, "id"])).first()[0] is None
    flat = df.select("doc.features")
    assert [(r.item_pos, r.item.id) for r in array_range(flat, "features", 1).collect()] == [(1, 2), (2, 3)]


def test_text_rendering(spark):
    df = spark.createDataFrame([(1, "a=b", None)], "x int, s string, t string")
    assert df.select(row_to_text(["x", "s", "t"], "|")).first()[0] == "1|a=b|"
    assert df.select(remove_pattern(df.s, "=+")).first()[0] == "ab"


def test_python_hooks_run_per_batch(spark):
    df = spark.createDataFrame([(1, "a b"), (2, "c")], "id long, words string")
    upper = vectorised(lambda s: s.str.upper())
    assert [r[0] for r in df.select(upper("words")).orderBy(1).collect()] == ["A B", "C"]
    kept = map_rows(df, lambda b: b[b.id > 1], "id long, words string")
    assert [r.id for r in kept.collect()] == [2]
    words = flat_map_rows(df, lambda row: [{"id": row.id, "w": w} for w in row.words.split()], "id long, w string")
    assert sorted((r.id, r.w) for r in words.collect()) == [(1, "a"), (1, "b"), (2, "c")]


def test_wall_clock_results_ignore_the_session_time_zone(spark):
    from fieldwork.functions.time import time_of_day

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on this day does not exist in New York (clocks jump to 03:00).
        df = spark.createDataFrame([("2024-03-10 02:30:15",)], "t string")
        ts = parse_wall_clock(df.t)
        row = df.select(time_of_day(ts).alias("tod"), epoch_seconds(ts).alias("e")).first()
        assert row.tod == "02:30:15"
        assert df.select(format_epoch(epoch_seconds(ts))).first()[0] == "2024-03-10 02:30:15"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_elapsed_time_truncates_toward_zero(spark):
    import datetime as dt

    from fieldwork.functions.time import micros_between, seconds_between

    a = dt.datetime(2024, 3, 15, 23, 59, 59, 900000)
    b = dt.datetime(2024, 3, 16, 0, 0, 1, 100000)
    df = spark.createDataFrame([(a, b)], "a timestamp_ntz, b timestamp_ntz")
    row = df.select(micros_between(df.a, df.b).alias("m"), seconds_between(df.a, df.b).alias("s"),
                    seconds_between(df.b, df.a).alias("r")).first()
    assert (row.m, row.s, row.r) == (1_200_000, 1, -1)
    far = spark.createDataFrame([(dt.datetime(2000, 1, 1), dt.datetime(2025, 6, 30, 12))],
                                "a timestamp_ntz, b timestamp_ntz")
    expected = int((dt.datetime(2025, 6, 30, 12) - dt.datetime(2000, 1, 1)).total_seconds())
    assert far.select(seconds_between(far.a, far.b)).first()[0] == expected
