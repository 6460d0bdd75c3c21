"""Attendance jobs: reference SQL on generated and odd tables, hand-computed days, properties."""

from __future__ import annotations

import datetime as dt
import hmac
from collections import Counter
from datetime import datetime, time, timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldwork.plans import attendance
from oracle import assert_same_rows

CASES = [
    ("attendance_swipes", attendance.VALID_SWIPES_SQL),
    ("attendance_sessions", attendance.SESSIONS_SQL),
    ("attendance_daily_span", attendance.DAILY_SPAN_SQL),
    ("attendance_daily_inside", attendance.DAILY_INSIDE_SQL),
    ("attendance_report_from_tables", attendance.ATTENDANCE_REPORT_SQL),
    ("attendance_swipe_gaps", attendance.SWIPE_GAPS_SQL),
    ("attendance_swipe_counts", attendance.SWIPE_COUNTS_SQL),
    ("attendance_rejected_swipes", attendance.REJECTED_SWIPES_SQL),
    ("attendance_literal_pairing", attendance.LITERAL_PAIRING_SQL),
    ("attendance_monthly_summary", attendance.MONTHLY_SUMMARY_SQL),
    ("attendance_unpaired_swipes", attendance.UNPAIRED_SWIPES_SQL),
    ("device_swipe_left_join", attendance.READER_SWIPE_LEFT_SQL),
    ("device_swipe_right_join", attendance.READER_SWIPE_RIGHT_SQL),
    ("device_swipe_full_join", attendance.READER_SWIPE_FULL_SQL),
    ("swipe_global_numbering", attendance.GLOBAL_NUMBERING_SQL),
    ("device_hourly_traffic", attendance.HOURLY_TRAFFIC_SQL),
    ("swipe_log_lines", attendance.SWIPE_LOG_SQL),
    ("attendance_shift_time", attendance.SHIFT_TIME_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_matches_reference_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(attendance, name)(spark, data_dir), sql, data_dir)


DEVICES = [(1, "in"), (2, "out"), (3, "IN"), (4, None)]


def swipe_frames(spark, rows):
    swipes = spark.createDataFrame(rows, "emp_id bigint, name string, device_id bigint, timings string")
    devices = spark.createDataFrame(DEVICES, "device_id bigint, status string")
    return swipes, devices


def day(hhmm: str, date: str = "2024-03-15") -> str:
    return f"{date} {hhmm}:00  "


def test_hand_computed_days(spark):
    rows = [
        (1, "p1", 1, day("09:10")), (1, "p1", 2, day("12:00")), (1, "p1", 1, day("12:45")), (1, "p1", 2, day("17:40")),
        (2, "p2", 1, day("09:30")), (2, "p2", 2, day("11:00")),
        (3, "p3", 1, day("08:00")), (3, "p3", 1, day("08:05")), (3, "p3", 2, day("10:00")), (3, "p3", 2, day("10:02")),
        (4, "p4", 1, day("22:00")), (4, "p4", 2, day("06:00", "2024-03-16")),
        (5, "p5", 1, day("09:00")),
    ]
    report = attendance.attendance_report_frame(*swipe_frames(spark, rows))
    got = {(r.emp_id, r.work_date): (r.inside_seconds, r.span_seconds, r.outside_seconds) for r in report.collect()}
    d = dt.date(2024, 3, 15)
    assert got == {(1, d): (27900, 30600, 2700), (2, d): (5400, 5400, 0), (3, d): (6900, 6900, 0),
                   (4, d): (28800, 28800, 0)}


def test_invalid_times_and_readers_are_rejected(spark):
    # Made-up swipes covering each rejection reason.
    rows = [
        (1, "a", 1, "2024-03-15 09:00:00"),
        (1, "a", 1, "2024-03-15 09:00:00\r"),
        (1, "a", 1, "2024-02-30 09:00:00"),
        (1, "a", 1, None),
        (1, "a", 99, "2024-03-15 10:00:00"),
        (1, "a", 3, "2024-03-15 11:00:00"),
        (1, "a", 4, "2024-03-15 12:00:00"),
    ]
    swipes, devices = swipe_frames(spark, rows)
    reasons = sorted(r.reason for r in attendance.rejected_swipes(swipes, devices).collect())
    assert reasons == ["bad_time", "bad_time", "bad_time", "no_direction", "no_direction", "unknown_device"]
    assert attendance.valid_swipes(swipes, devices).count() == 3


times = st.lists(st.tuples(st.integers(1, 3), st.sampled_from([1, 2]), st.integers(0, 3 * 24 * 60)),
                 min_size=1, max_size=25)


def _rows(events):
    base = dt.datetime(2024, 3, 15)
    return [(emp, f"e{emp}", dev, (base + dt.timedelta(minutes=m)).strftime("%Y-%m-%d %H:%M:%S"))
            for emp, dev, m in events]


@settings(max_examples=8, deadline=None)
@given(times, times)
def test_other_people_never_change_a_report(spark, mine, others):
    mine = [(1, d, m) for _, d, m in mine]
    others = [(2 + (e % 2), d, m) for e, d, m in others]
    alone = attendance.attendance_report_frame(*swipe_frames(spark, _rows(mine)))
    mixed = attendance.attendance_report_frame(*swipe_frames(spark, _rows(mine + others))).filter("emp_id = 1")
    assert sorted(map(tuple, alone.collect())) == sorted(map(tuple, mixed.collect()))
    assert all(r.outside_seconds >= 0 for r in mixed.collect())


def test_report_plan_has_no_python_and_no_single_partition(spark, tiny):
    plan = attendance.attendance_report_from_tables(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_session_quantiles_are_session_values_near_the_exact_rank(spark, small):
    import math

    sessions = attendance.attendance_sessions(spark, small).toPandas()
    got = {r.emp_id: r for r in attendance.session_length_quantiles(spark, small).collect()}
    assert set(got) == set(sessions.emp_id)
    for emp, group in sessions.groupby("emp_id"):
        lengths = sorted(group.seconds)
        n = len(lengths)
        r = got[emp]
        assert r.sessions == n and r.p50_seconds <= r.p90_seconds
        for q, value in ((0.5, r.p50_seconds), (0.9, r.p90_seconds)):
            exact = math.ceil(q * n)
            tolerance = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(lengths) if v == value]
            assert ranks and min(abs(k - exact) for k in ranks) <= tolerance


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_overtime_days(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(attendance.attendance_overtime_days(spark, data_dir), attendance.OVERTIME_DAYS_SQL, data_dir)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_reader_fault_days(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(attendance.attendance_reader_fault_days(spark, data_dir), attendance.READER_FAULT_DAYS_SQL,
                     data_dir)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_peak_headcount_matches_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same_rows(attendance.attendance_peak_headcount(spark, data), attendance.PEAK_HEADCOUNT_SQL, data)


def test_peak_headcount_equals_a_count_minute_by_minute(spark):
    random, start, rows = np.random.default_rng(2), datetime(2025, 3, 1), []
    for person in range(40):
        minute = int(random.integers(0, 600))
        while minute < 5 * 1440:
            stay = int(random.choice([0, 30, 500, 3_000]))
            rows.append((person, start + timedelta(minutes=minute), start + timedelta(minutes=minute + stay)))
            minute += stay + int(random.integers(0, 900))
    sessions = spark.createDataFrame(rows, "emp_id long, in_ts timestamp_ntz, out_ts timestamp_ntz").withColumn(
        "work_date", F.to_date("in_ts"))
    expected = {}
    for day in {came.date() for _, came, _ in rows}:
        minutes = [datetime.combine(day, time()) + timedelta(minutes=k) for k in range(1440)]
        inside = [sum(came <= at < left for _, came, left in rows) for at in minutes]
        visitors = len({person for person, came, _ in rows if came.date() == day})
        expected[day] = (visitors, max(inside), minutes[inside.index(max(inside))])
    got = {row.work_date: (row.visitors, row.peak, row.peak_ts) for row in attendance.peak_headcount(sessions).collect()}
    assert got == expected


def test_pseudonyms_stand_for_people_and_depend_on_the_key(spark, odd):
    valid = attendance.attendance_swipes(spark, odd)
    first, other = (attendance.pseudonymized(valid, key) for key in (b"made up for this test", b"another one"))
    assert first.columns == ["person", "device_id", "status", "ts"]
    swipes = Counter((r.emp_id, r.device_id, r.status, r.ts) for r in valid.collect())
    people = {str(emp_id): emp_id for emp_id, *_ in swipes}
    tokens = {hmac.new(b"made up for this test", text.encode(), "sha256").hexdigest(): emp_id for text, emp_id in people.items()}
    assert Counter((tokens[r.person], r.device_id, r.status, r.ts) for r in first.collect()) == swipes
    assert not {r.person for r in other.collect()} & set(tokens)
    assert "made up" not in first._jdf.queryExecution().toString()
