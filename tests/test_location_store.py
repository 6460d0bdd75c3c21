"""Deliveries to the location store: late, repeated and broken ones."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldwork.plans import location_store
from fieldwork.tables import load_table
from oracle import assert_same_rows


def files_of(folder) -> dict[str, float]:
    return {os.path.join(root, name): os.stat(os.path.join(root, name)).st_mtime_ns
            for root, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


@pytest.mark.parametrize("data", ["tiny", "odd"])
def test_any_split_gives_the_same_store(spark, request, tmp_path, data):
    folder, store = request.getfixturevalue(data), str(tmp_path / "store")
    pings = load_table(spark, folder, "location_pings").withColumn("part", F.ntile(3).over(Window.orderBy("received_at")))
    added = [location_store.add_delivery(pings.filter(F.col("part").isin(parts)), store)
             for parts in ([1], [1, 2], [2], [3, 1])]
    assert added[2] == 0 and min(added[0], added[1], added[3]) > 0
    assert_same_rows(location_store.daily_report(location_store.read_store(spark, store)), location_store.DAILY_STORE_SQL,
                     folder)
    stored = location_store.read_store(spark, store).drop("day")
    assert stored.count() == stored.distinct().count() == load_table(spark, folder, "location_pings").distinct().count()


def test_only_new_rows_make_files(spark, tmp_path):
    store = str(tmp_path / "store")

    def deliver(*rows):
        folder = str(tmp_path / f"drop{len(os.listdir(tmp_path))}")
        times = [(device, f"2025-03-{day:02d} 10:00:00", f"2025-03-{day + 1:02d} 09:00:00", 30.2, -97.7, accuracy, None)
                 for device, day, accuracy in rows]
        (spark.createDataFrame(times, "a string, b string, c string, d double, e double, f double, g string")
         .write.option("compression", "gzip").csv(folder))
        return location_store.store_delivery(spark, folder, store)

    assert deliver(("a", 1, 5.0), ("a", 1, 5.0), ("b", 2, None)) == 2
    before = files_of(store)
    assert deliver(("b", 2, None), ("a", 1, 5.0)) == 0
    assert files_of(store) == before
    assert deliver(("a", 2, 5.0), ("b", 2, None), ("a", 3, 1.0)) == 2
    after = files_of(store)
    assert before.items() <= after.items()
    assert {name for name in after if "day=2025-03-01" in name} == {name for name in before if "day=2025-03-01" in name}
    assert spark.read.parquet(store).count() == 4


def test_tasks_write_equal_shares(spark, tmp_path, monkeypatch):
    """Each task writes about its share, although one day has most of the rows."""
    monkeypatch.setattr(location_store, "ROWS_PER_TASK", 500)
    store = str(tmp_path / "store")
    pings = spark.range(4000).selectExpr(
        "'a' AS device_id",
        "timestamp_ntz'2025-03-01 10:00:00' + make_interval(0, 0, 0, greatest(id - 3000, 0) div 100) AS event_time",
        "timestamp_ntz'2025-03-12 10:00:00' AS received_at", "30.2D AS device_location_lat",
        "-97.7D AS device_location_lng", "double(id) AS accuracy_m", "'gps' AS provider")
    assert location_store.add_delivery(pings, store) == 4000
    task = F.regexp_extract(F.input_file_name(), "part-([0-9]+)-", 1)
    written = [row["count"] for row in spark.read.parquet(store).groupBy(task).count().collect()]
    assert sum(written) == 4000 and max(written) <= 1000
    assert len(files_of(store)) <= 10 + len(written)
