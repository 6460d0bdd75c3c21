"""Ratings reports against reference SQL, plus hand-computed rankings and parsing cases."""

from __future__ import annotations

import os

import pytest

from fieldwork.plans import ratings
from fieldwork.sources.files import read_delimited
from oracle import assert_same_rows

CASES = [
    ("ratings_enriched_from_tables", ratings.ENRICHED_RATINGS_SQL),
    ("ratings_histogram", ratings.HISTOGRAM_SQL),
    ("ratings_top_movies", ratings.TOP_MOVIES_SQL),
    ("ratings_by_month", ratings.MONTHLY_RATINGS_SQL),
    ("ratings_by_year", ratings.YEARLY_RATINGS_SQL),
    ("ratings_top_users_per_star", ratings.TOP_USERS_PER_STAR_SQL),
    ("ratings_top_users", ratings.TOP_USERS_SQL),
    ("ratings_by_genres", ratings.GENRE_STRING_COUNTS_SQL),
    ("ratings_latest_per_pair", ratings.LATEST_PER_PAIR_SQL),
    ("movie_average_rating", ratings.AVERAGE_RATING_SQL),
    ("trending_movies", ratings.TRENDING_SQL),
    ("ratings_per_genre", ratings.PER_GENRE_SQL),
    ("ratings_by_rater_profile", ratings.RATER_PROFILE_SQL),
    ("movie_release_year_counts", ratings.RELEASE_YEAR_COUNTS_SQL),
    ("raters_zip_parts", ratings.ZIP_PARTS_SQL),
    ("rater_cohort_retention", ratings.COHORT_RETENTION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_matches_reference_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(ratings, name)(spark, data_dir), sql, data_dir)


def test_sorted_reports_come_in_order(spark, small):
    months = [r.n for r in ratings.ratings_by_month(spark, small).collect()]
    assert months == sorted(months, reverse=True)
    anyten = ratings.ratings_any_users_sorted(spark, small).collect()
    assert len(anyten) == 10 and [r.n for r in anyten] == sorted((r.n for r in anyten), reverse=True)


def test_top_users_break_ties_by_id(spark):
    movies = spark.createDataFrame([(1, "A (2000)", "Drama")], "movie_id bigint, title string, genres string")
    rows = [(u, 1, 3, 1_700_000_000 + i) for u in range(1, 13) for i in range(u)]
    rated = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating int, rated_at bigint")
    got = [r.user_id for r in ratings.top_users(rated, movies).orderBy("rank").collect()]
    assert got == list(range(12, 2, -1))


def test_month_names_are_spelled_out(spark):
    df = spark.range(1, 13).selectExpr("cast(id as int) as m")
    from fieldwork.functions.time import month_name
    names = [r[0] for r in df.select(month_name(df.m)).collect()]
    assert names[1] == "February" and names[8] == "September"


def test_distinct_estimate_is_exact_for_small_counts_and_capped(spark, small):
    est = ratings.movie_distinct_raters_approx(spark, small)
    exact = ratings.movie_average_rating(spark, small).select("movie_id", "users")
    joined = est.join(exact, "movie_id").collect()
    assert joined and all(r.users_approx <= r.n for r in joined)
    assert all(r.users_approx == r.users for r in joined if r.users < 100)


def test_heavy_hitters_cover_the_threshold(spark, small):
    counts = {r.movie_id: r.n for r in ratings.movie_average_rating(spark, small).collect()}
    total = sum(counts.values())
    got = {r.movie_id: r.n_approx for r in ratings.popular_movies_approx(spark, small).collect()}
    assert {m for m, n in counts.items() if n >= 0.005 * total} <= set(got)
    assert all(counts[m] >= 0.0025 * total and abs(counts[m] - n) <= 0.0005 * total for m, n in got.items())


def test_double_colon_titles_keep_commas(spark, tmp_path):
    path = os.path.join(tmp_path, "movies.dat")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("2::Harbor, The (1991)::Comedy\n3::No genres::\n4::Short\n")
    rows = {r.movie_id: r for r in read_delimited(spark, path, ratings.MOVIES_SCHEMA).collect()}
    assert rows[2].title == "Harbor, The (1991)" and rows[2].genres == "Comedy"
    assert rows[3].genres is None and rows[4].genres is None
    marked = read_delimited(spark, path, ratings.MOVIES_SCHEMA, null_value="\\N").collect()
    assert {r.movie_id: r.genres for r in marked}[3] == ""


def test_trend_takes_another_weighting(spark):
    def first_week(rating, age):
        return float(rating) if age < 7 else 0.0

    movies = spark.createDataFrame([(1, "A (2000)", "Drama"), (2, "B", "")], "movie_id long, title string, genres string")
    day = 86_400
    rated = [(1, 1, 5, 20 * day), (2, 1, 4, 13 * day), (3, 1, 3, 14 * day), (3, 2, 2, 0), (4, 2, None, 30 * day)]
    table = spark.createDataFrame(rated, "user_id long, movie_id long, rating int, rated_at long")
    assert sorted(map(tuple, ratings.trending(table, movies, first_week).collect())) == [
        (1, "A (2000)", 3, 8.0), (2, "B", 1, 0.0)]
    assert ratings.trending(table.limit(0), movies, first_week).collect() == []
