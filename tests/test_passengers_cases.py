"""Passenger cleaning and support-case reports against reference SQL and a pandas check."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from fieldwork.plans import cases, passengers
from oracle import assert_same_rows

CASES = [
    (passengers, "passenger_name_parts", passengers.NAME_PARTS_SQL),
    (passengers, "passenger_name_search", passengers.NAME_SEARCH_SQL),
    (passengers, "passenger_fill_missing", passengers.FILL_MISSING_SQL),
    (passengers, "passenger_drop_incomplete", passengers.DROP_INCOMPLETE_SQL),
    (passengers, "passenger_column_profile", passengers.COLUMN_PROFILE_SQL),
    (passengers, "passenger_survival_rates", passengers.SURVIVAL_RATES_SQL),
    (passengers, "passenger_rule_check", passengers.RULE_CHECK_SQL),
    (passengers, "passenger_dedup", passengers.DEDUP_SQL),
    (cases, "case_counts_by_product", cases.PRODUCT_COUNTS_SQL),
    (cases, "case_opened_time_parse", cases.OPENED_TIME_PARSE_SQL),
    (cases, "case_resolution_days", cases.RESOLUTION_DAYS_SQL),
    (cases, "case_backlog_by_month", cases.BACKLOG_SQL),
    (cases, "case_change_log", cases.CHANGE_LOG_SQL),
    (cases, "case_latest_state_from_tables", cases.LATEST_STATE_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_matches_reference_sql(spark, request, folder, module, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(module, name)(spark, data_dir), sql, data_dir)


def test_cleaning_takes_names_with_dots(spark):
    df = spark.createDataFrame([("a", None), (None, 1.0), ("b", float("nan"))], "`home.dest` string, `body.no` double")
    filled = [r["home.dest"] for r in passengers.fill_missing_text(df).collect()]
    assert filled == ["a", "unknown", "b"]
    assert passengers.drop_incomplete(df, ["home.dest", "body.no"]).collect() == []
    assert passengers.drop_incomplete(df, ["home.dest"]).count() == 2


def test_profile_of_an_empty_table_lists_its_columns(spark):
    rows = passengers.column_profile(spark.createDataFrame([], "a string, b double")).collect()
    assert sorted(map(tuple, rows)) == [("a", 0, 0, 0), ("b", 0, 0, 0)]


def test_male_filter_is_a_prefix_match(spark):
    df = spark.createDataFrame([("a", "male"), ("b", "female"), ("c", None), ("d", "Male "), ("e", "male ")],
                               "name string, sex string")
    assert sorted(r.name for r in passengers.male_names(df).collect()) == ["a", "e"]


def test_name_parts_edge_cases(spark):
    df = spark.createDataFrame([("Smith, Mr. John",), ("NoComma",), ("Doe, Jane",),
                                ('Brown, Mrs. James (Margaret "Molly")',)], "name string")
    got = {r.name: (r.surname, r.title, r.given) for r in passengers.name_parts(df).collect()}
    assert got["Smith, Mr. John"] == ("Smith", "Mr", "John")
    assert got["NoComma"] == ("NoComma", None, None)
    assert got["Doe, Jane"] == ("Doe", None, "Jane")
    assert got['Brown, Mrs. James (Margaret "Molly")'][2] == 'James (Margaret "Molly")'


def _kept_by_hand(data_dir):
    df = pd.read_parquet(os.path.join(data_dir, "support_cases.parquet"))
    cols = list(df.columns)
    out = {}
    for case_id, group in df.groupby("case_id"):
        versions = {tuple(r) for r in group.astype(object).where(group.notna(), None).itertuples(index=False)}

        def key(v):
            closed = v[cols.index("closed_at")]
            return (closed is not None, closed or "", tuple((x is not None, x or "") for x in v))
        best = max(versions, key=key)
        out[case_id] = (best[cols.index("product")], best[cols.index("days_open")], len(versions))
    return out


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_kept_versions_and_resolution_days(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = _kept_by_hand(data_dir)
    got = {r.case_id: (r.product, r.days_open, r.versions)
           for r in cases.case_latest_state_from_tables(spark, data_dir).collect()}
    assert got == expected
    per_product = {}
    for product, days, _ in expected.values():
        closed = days is not None and days.isascii() and days.isdigit()
        entry = per_product.setdefault(product, [0, 0, []])
        entry[0] += 1
        if closed:
            entry[1] += 1
            entry[2].append(int(days))
    rows = {r.product: r for r in cases.case_resolution_days(spark, data_dir).collect()}
    assert set(rows) == set(per_product)
    for product, (n, closed, days) in per_product.items():
        r = rows[product]
        assert (r.cases, r.closed) == (n, closed)
        assert r.max_days == (max(days) if days else None)
        assert (r.avg_days is None) if not days else abs(r.avg_days - sum(days) / len(days)) < 1e-9


def test_other_rules_divide_any_table(spark, tmp_path):
    rows = [(1, "a", None), (1, "a", None), (2, None, 0.5), (3, "c", float("nan"))]
    table = spark.createDataFrame(rows, "`no.` long, text string, share double")
    rules = {"no text": lambda row: row["text"] is None, "low number": lambda row: row["no."] < 3}
    got = [(r["no."], r.rule) for r in passengers.check_rules(table, rules, str(tmp_path)).collect()]
    assert sorted(got) == [(1, "low number"), (1, "low number"), (2, "low number"), (2, "no text")]
    clean, broken = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("clean", "broken"))
    assert clean.dtypes == broken.dtypes == table.dtypes
    assert [r["no."] for r in clean.collect()] == [3] and sorted(r["no."] for r in broken.collect()) == [1, 1, 2]
