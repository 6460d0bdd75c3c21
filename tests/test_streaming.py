"""Streaming jobs equal the batch answer across files, restarts and replays."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldwork.streaming import jobs

SCHEMA = "case_id string, product string"


def _drop(spark, folder, rows, i):
    df = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    df.write.mode("append").option("header", True).option("quote", '"').option("escape", '"').csv(folder)


def test_running_counts_survive_a_restart(spark, tmp_path):
    folder, out, cp = (os.path.join(tmp_path, p) for p in ("in", "out", "cp"))
    os.makedirs(folder)
    def run():
        return jobs.count_snapshots_job(spark, folder, SCHEMA, ["product"], out, cp, "counts_test")
    _drop(spark, folder, [("1", "x"), ("2", "y")], 0)
    assert {r.product: r.n for r in run().collect()} == {"x": 1, "y": 1}
    _drop(spark, folder, [("3", "x")], 1)
    assert {r.product: r.n for r in run().collect()} == {"x": 2, "y": 1}
    _drop(spark, folder, [("4", "y"), ("5", None)], 2)
    assert {r.product: r.n for r in run().collect()} == {"x": 2, "y": 2, None: 1}


def _batch(spark, *rows):
    return spark.createDataFrame(list(rows), "k int, n int")


def test_column_names_with_dots_survive_the_merge(spark, tmp_path):
    folder, target, cp = (os.path.join(tmp_path, p) for p in ("in", "table", "cp"))
    schema = "case_id string, `Opened.Date` string, closed_at string"
    (spark.createDataFrame([("c1", "2024-01-01", None), ("c1", "2024-01-02", "2024-01-03 00:00:00")], schema)
     .coalesce(1).write.option("header", True).csv(folder))
    (row,) = jobs.case_latest_state_job(spark, folder, schema, target, cp).collect()
    assert (row["Opened.Date"], row.versions) == ("2024-01-02", 2)


def test_stream_without_a_usable_row_gives_an_empty_board(spark, tmp_path):
    folder, target, cp = (os.path.join(tmp_path, p) for p in ("in", "table", "cp"))
    devices = spark.createDataFrame([(1, "in")], "device_id bigint, status string")
    spark.createDataFrame([(7, "a", 1, "no time")], jobs.SWIPE_SCHEMA).coalesce(1).write.parquet(folder)
    assert jobs.presence_board_job(spark, folder, devices, target, cp).collect() == []


def test_presence_board_orders_by_time_not_arrival(spark, tmp_path):
    folder, target, cp = (os.path.join(tmp_path, p) for p in ("in", "table", "cp"))
    devices = spark.createDataFrame([(1, "in"), (2, "out")], "device_id bigint, status string")
    later = [(7, "a", 2, "2024-03-15 18:00:00"), (8, "b", 1, "2024-03-15 09:00:00")]
    earlier = [(7, "a", 1, "2024-03-15 08:00:00"), (8, "b", 2, "2024-03-15 09:00:00")]
    for rows in (later, earlier):
        spark.createDataFrame(rows, jobs.SWIPE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        board = jobs.presence_board_job(spark, folder, devices, target, cp)
    got = {r.emp_id: (r.last_status, r.inside, r.swipes) for r in board.collect()}
    assert got == {7: ("out", False, 2), 8: ("out", False, 2)}


def test_waiting_swipe_files_are_taken_together(spark, tmp_path):
    folder, target, cp = (os.path.join(tmp_path, p) for p in ("in", "table", "cp"))
    devices = spark.createDataFrame([(1, "in"), (2, "out")], "device_id bigint, status string")
    rows = [(k % 3, "a", 1 + k % 2, f"2024-03-15 {8 + k:02}:00:00") for k in range(8)]
    spark.createDataFrame(rows, jobs.SWIPE_SCHEMA).repartition(4).write.parquet(folder)
    board = jobs.presence_board_job(spark, folder, devices, target, cp)
    assert {r.emp_id: (r.inside, r.swipes) for r in board.collect()} == {0: (True, 3), 1: (False, 3), 2: (False, 2)}
    assert [name for name in os.listdir(os.path.join(cp, "commits")) if name.isdigit()] == ["0"]


def test_waiting_ping_files_are_taken_together(spark, tmp_path):
    from fieldwork.plans.geofence import zone_index
    folder, target, cp = (os.path.join(tmp_path, p) for p in ("in", "table", "cp"))
    index = zone_index(spark.createDataFrame(
        [(1, '{"type": "Polygon", "coordinates": [[[0, 0], [4, 0], [4, 4], [0, 4]]]}')], "zone_id bigint, geometry string"))
    # The files are read in one batch, so that none of the early pings comes too late.
    rows = [("d", f"2025-03-01 {hour:02d}:05:00", f"2025-03-01 {hour:02d}:05:01", 1.0, 1.0, None, None) for hour in range(20)]
    spark.createDataFrame(rows[::-1], "a string, b string, c string, d double, e double, f double, g string").repartition(
        4).write.csv(folder)
    counts = jobs.zone_hourly_counts_job(spark, folder, index, target, cp)
    assert sorted((r.window_start.hour, r.n) for r in counts.collect()) == [(hour, 1) for hour in range(20)]
    assert [name for name in os.listdir(os.path.join(cp, "sources", "0")) if name.isdigit()] == ["0"]


def test_case_versions_are_chosen_by_content(spark, tmp_path):
    folder, target, cp = (os.path.join(tmp_path, p) for p in ("in", "table", "cp"))
    schema = "case_id string, product string, closed_at string"
    batches = [[("c1", "A", "2024-01-02 00:00:00")], [("c1", "B", None), ("c1", "A", "2024-01-02 00:00:00")]]
    for rows in batches:
        (spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").option("header", True)
         .csv(folder))
        table = jobs.case_latest_state_job(spark, folder, schema, target, cp)
    rows = table.collect()
    assert [(r.case_id, r.product, r.versions) for r in rows] == [("c1", "A", 2)]


def test_windowed_counts_use_event_time(spark, tmp_path):
    from fieldwork.plans.geofence import zone_index
    folder, target, cp = (os.path.join(tmp_path, p) for p in ("in", "table", "cp"))
    zones = spark.createDataFrame(
        [(1, '{"type": "Polygon", "coordinates": [[[0, 0], [4, 0], [4, 4], [0, 4]]]}')],
        "zone_id bigint, geometry string")
    pings = spark.createDataFrame(
        [("d", "2025-03-01 10:05:00", "2025-03-01 10:05:01", 1.0, 1.0, None, None),
         ("d", "2025-03-01 10:55:00", "2025-03-01 10:55:01", 2.0, 2.0, None, None),
         ("d", "2025-03-01 11:10:00", "2025-03-01 11:10:01", 2.0, 9.0, None, None)],
        "device_id string, event_time string, received_at string, device_location_lat double, "
        "device_location_lng double, accuracy_m double, provider string")
    pings.coalesce(1).write.mode("append").csv(folder)
    counts = jobs.zone_hourly_counts_job(spark, folder, zone_index(zones), target, cp)
    got = [(r.zone_id, str(r.window_start), r.n) for r in counts.collect()]
    assert got == [(1, "2025-03-01 10:00:00", 2)]


def _interrupt(checkpoint: str) -> None:
    """Leave the checkpoint as a stop right after the last batch's output does: that batch is not noted as done."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


@pytest.mark.parametrize("new_checkpoint", [False, True])
def test_presence_board_restarts(spark, tmp_path, new_checkpoint):
    folder, target, cp = (os.path.join(tmp_path, p) for p in ("in", "table", "cp"))
    devices = spark.createDataFrame([(1, "in"), (2, "out")], "device_id bigint, status string")
    rows = [[(7, "a", 1, "2024-03-15 08:00:00")], [(7, "a", 2, "2024-03-15 12:00:00"), (8, "b", 1, "2024-03-15 09:00:00")],
            [(8, "b", 2, "2024-03-15 18:00:00"), (9, "c", 1, "2024-03-15 18:00:00")]]
    for part in rows:
        if part is rows[-1]:
            _interrupt(cp)
            cp = cp + "-new" if new_checkpoint else cp
        spark.createDataFrame(part, jobs.SWIPE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        board = jobs.presence_board_job(spark, folder, devices, target, cp)
    assert {r.emp_id: (r.inside, r.swipes) for r in board.collect()} == {7: (False, 2), 8: (False, 2), 9: (True, 1)}


@pytest.mark.parametrize("new_checkpoint", [False, True])
def test_zone_counts_restart(spark, tmp_path, new_checkpoint):
    from fieldwork.plans.geofence import zone_index
    folder, target, cp = (os.path.join(tmp_path, p) for p in ("in", "table", "cp"))
    index = zone_index(spark.createDataFrame(
        [(1, '{"type": "Polygon", "coordinates": [[[0, 0], [4, 0], [4, 4], [0, 4]]]}')], "zone_id bigint, geometry string"))
    for minute in (5, 20, 35):
        if minute == 35:
            _interrupt(cp)
            cp = cp + "-new" if new_checkpoint else cp
        time = f"2025-03-01 10:{minute:02d}:00"
        spark.createDataFrame([("d", time, time, 1.0, 1.0, None, None)] * 2, "a string, b string, c string, d double, "
                              "e double, f double, g string").coalesce(1).write.mode("append").csv(folder)
        counts = jobs.zone_hourly_counts_job(spark, folder, index, target, cp)
    assert [r.n for r in counts.collect()] == [6]


def test_a_new_checkpoint_loses_no_case(spark, tmp_path):
    folder, target = (os.path.join(tmp_path, p) for p in ("in", "table"))
    for number in ("1", "2", "3"):
        (spark.createDataFrame([(f"c{number}", None)], "case_id string, closed_at string").coalesce(1)
         .write.mode("append").option("header", True).csv(folder))
        table = jobs.case_latest_state_job(spark, folder, "case_id string, closed_at string", target,
                                           os.path.join(tmp_path, f"cp{number}"))
    assert sorted((r.case_id, r.versions) for r in table.collect()) == [("c1", 1), ("c2", 1), ("c3", 1)]


products = st.lists(st.sampled_from(["ABC-1", "abc-1 ", "", None, "Ω-9"]), min_size=1, max_size=12)


@settings(max_examples=3, deadline=None)
@given(products, st.integers(1, 4), st.integers(0, 4))
def test_stream_equals_batch_for_any_split(spark, tmp_path_factory, values, files, restart_after):
    root = tmp_path_factory.mktemp("split")
    folder, out, cp = (os.path.join(root, p) for p in ("in", "out", "cp"))
    os.makedirs(folder)
    rows = [(str(i), v) for i, v in enumerate(values)]
    chunks = [rows[i::files] for i in range(files)]

    def run():
        return jobs.count_snapshots_job(spark, folder, SCHEMA, ["product"], out, cp, "split_test", null_value="\\N")

    result = None
    for i, chunk in enumerate(chunks):
        if chunk:
            (spark.createDataFrame(chunk, SCHEMA).coalesce(1).write.mode("append").option("header", True)
             .option("nullValue", "\\N").option("emptyValue", '""').option("ignoreTrailingWhiteSpace", False)
             .option("ignoreLeadingWhiteSpace", False).csv(folder))
        if i == restart_after or i == len(chunks) - 1:
            result = run()
    expected = {}
    for v in values:
        expected[v] = expected.get(v, 0) + 1
    assert {r.product: r.n for r in result.collect()} == expected
