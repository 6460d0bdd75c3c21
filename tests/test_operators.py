"""Sequence operators agree with plain windows; the global numbering has no gaps."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldwork.operators import joins
from fieldwork.operators.joins import broadcast_if_small
from fieldwork.operators.sequence import fill_forward, with_global_row_number, with_neighbours


def _events(spark, n=400, seed=7):
    rnd = random.Random(seed)
    rows = [(rnd.choice([1, 2, 3, 4]), rnd.randint(0, 20), rnd.randint(0, 5), rnd.choice([None, "a", "b"]))
            for _ in range(n)]
    # Entity 1 is made hot on purpose: most rows belong to it.
    rows += [(1, rnd.randint(0, 20), rnd.randint(0, 5), "hot") for _ in range(n)]
    return spark.createDataFrame(rows, "k int, day int, t int, v string")


def test_neighbours_match_a_plain_window(spark):
    df = _events(spark)
    chunked = with_neighbours(df, by=["k"], chunk="day", order=["t"], carry=["v"], prev="p", next="n")
    w = Window.partitionBy("k").orderBy("day", "t", "v")
    plain = df.select("k", "day", "t", "v", F.lag(F.struct("t", "v")).over(w).alias("p"),
                      F.lead(F.struct("t", "v")).over(w).alias("n"))
    got = sorted(((r.k, r.day, r.t, r.v, (r.p.t, r.p.v) if r.p else None, (r.n.t, r.n.v) if r.n else None)
                  for r in chunked.collect()), key=repr)
    want = sorted(((r.k, r.day, r.t, r.v, (r.p.t, r.p.v) if r.p else None, (r.n.t, r.n.v) if r.n else None)
                   for r in plain.collect()), key=repr)
    assert got == want


def test_fill_forward_matches_a_plain_window(spark):
    df = _events(spark).withColumn("mark", F.when(F.col("t") == 0, F.col("day")))
    chunked = fill_forward(df, by=["k"], chunk="day", order=["t", "v"], value="mark", out="filled")
    w = Window.partitionBy("k").orderBy("day", "t", "v").rowsBetween(Window.unboundedPreceding, 0)
    plain = df.withColumn("filled", F.last("mark", ignorenulls=True).over(w))
    cols = ["k", "day", "t", "v", "mark", "filled"]
    assert sorted(map(tuple, chunked.select(cols).collect()), key=repr) == sorted(
        map(tuple, plain.select(cols).collect()), key=repr)


def test_global_row_number_is_dense_and_ordered(spark):
    df = _events(spark).repartition(5)
    numbered = with_global_row_number(df, ["day", "t", "k", "v"]).collect()
    assert sorted(r.row_number for r in numbered) == list(range(1, len(numbered) + 1))
    ordered = sorted(numbered, key=lambda r: r.row_number)
    keys = [(r.day, r.t, r.k, r.v is not None, r.v or "") for r in ordered]
    assert keys == sorted(keys)


def _marked(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().logical().toString().lower()


def test_broadcast_only_below_the_limit(spark, monkeypatch):
    small = spark.range(10)
    assert _marked(broadcast_if_small(small))
    # Without an estimate, the measured rows and bytes decide.
    monkeypatch.setattr(joins, "planned_bytes", lambda df: None)
    assert _marked(broadcast_if_small(small, max_rows=100, max_bytes=1000))
    assert not _marked(broadcast_if_small(small, max_rows=5, max_bytes=1000))
    assert not _marked(broadcast_if_small(small, max_rows=100, max_bytes=20))


def test_busy_entities_get_minute_chunks_with_the_same_answer(spark):
    import datetime as dt

    from fieldwork.operators.sequence import time_chunks

    rnd = random.Random(3)
    base = dt.datetime(2024, 3, 15)
    rows = [(rnd.choice([1, 1, 1, 2]), base + dt.timedelta(seconds=rnd.randint(0, 3 * 86400)), rnd.randint(0, 9))
            for _ in range(600)]
    df = spark.createDataFrame(rows, "k int, ts timestamp_ntz, v int")
    chunked = time_chunks(df, ["k"], "ts", hot_rows=100)
    assert chunked.filter("k = 1").select("_chunk").distinct().count() > 3
    got = with_neighbours(chunked, by=["k"], chunk="_chunk", order=["ts"], carry=["v"], prev="p", next="n")
    w = Window.partitionBy("k").orderBy("ts", "v")
    plain = df.select("k", "ts", "v", F.lag(F.struct("ts", "v")).over(w).alias("p"),
                      F.lead(F.struct("ts", "v")).over(w).alias("n"))
    cols = ["k", "ts", "v", "p", "n"]
    assert sorted(map(tuple, got.select(cols).collect()), key=repr) == sorted(
        map(tuple, plain.select(cols).collect()), key=repr)
