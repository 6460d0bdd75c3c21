"""Movie-rating reports.

A rating counts when it has a score and a time and its movie is in the movie
file with a title and a genre string; ratings of unknown users still count.
Reports that group by movie aggregate the ratings first and join movie
details afterwards, so the large side is reduced before any join and titles
never travel through a shuffle. The movie table is broadcast only after a size
check; beyond it the join shuffles and adaptive execution splits the hot movie.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.functions.time import epoch_to_date, epoch_to_wall_clock, month_name, time_of_day
from fieldwork.functions.udf import per_value
from fieldwork.operators.joins import broadcast_if_small
from fieldwork.tables import load_table

TOP_K = 10


# ---------------------------------------------------------------------------
# DataFrame-level steps
# ---------------------------------------------------------------------------

def usable_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.filter(F.col("rating").isNotNull() & F.col("rated_at").isNotNull())


def complete_movies(movies: DataFrame) -> DataFrame:
    """Movies whose title and genre string are present (an empty genre string is present)."""
    return movies.filter(F.col("title").isNotNull() & F.col("genres").isNotNull())


def matched_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Usable ratings of complete movies, without movie columns (a semi join)."""
    ids = broadcast_if_small(complete_movies(movies).select("movie_id"))
    return usable_ratings(ratings).join(ids, "movie_id", "left_semi")


def enrich(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings joined to their movie, incomplete rows dropped, calendar fields of the UTC time added."""
    details = broadcast_if_small(complete_movies(movies).select("movie_id", "title", "genres"))
    ts = epoch_to_wall_clock(F.col("rated_at"))
    day = epoch_to_date(F.col("rated_at"))
    return (usable_ratings(ratings).join(details, "movie_id")
            .select("movie_id", "title", "genres", "user_id", "rating",
                    day.alias("date"), time_of_day(ts).alias("time"),
                    F.year(day).alias("year"), F.month(day).alias("month"), F.dayofmonth(day).alias("day")))


def histogram(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """How often each movie received each score."""
    counts = usable_ratings(ratings).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    titles = broadcast_if_small(complete_movies(movies).select("movie_id", "title"))
    return counts.join(titles, "movie_id").select("movie_id", "rating", "title", "n")


def ranked(df: DataFrame, order: list, k: int = TOP_K) -> DataFrame:
    """The first ``k`` rows of a total order with their 1-based rank (a top-k, no full sort)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_movies(ratings: DataFrame, movies: DataFrame, k: int = TOP_K) -> DataFrame:
    """Highest score first, then most votes: the most five-star votes, not the best average."""
    order = [F.col("rating").desc(), F.col("n").desc(), F.col("movie_id").asc()]
    return ranked(histogram(ratings, movies), order, k).select("rank", "movie_id", "title", "rating", "n")


def counts_by_calendar(matched: DataFrame, part: str) -> DataFrame:
    day = epoch_to_date(F.col("rated_at"))
    unit = {"month": F.month(day), "year": F.year(day)}[part]
    return matched.groupBy(unit.alias(part)).agg(F.count(F.lit(1)).alias("n"))


def by_month(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    counts = counts_by_calendar(matched_ratings(ratings, movies), "month")
    return (counts.orderBy(F.col("n").desc(), F.col("month"))
            .select(month_name(F.col("month")).alias("month_name"), "n"))


def by_year(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    counts = counts_by_calendar(matched_ratings(ratings, movies), "year")
    return counts.orderBy(F.col("n").desc(), F.col("year")).select("year", "n")


def user_counts(matched: DataFrame, *keys: str) -> DataFrame:
    return matched.groupBy(*keys, "user_id").agg(F.count(F.lit(1)).alias("n"))


def top_users_per_star(ratings: DataFrame, movies: DataFrame, k: int = TOP_K) -> DataFrame:
    """For each score, the users who gave it most often (ties to the lower id).

    The per-score limit is planned as a window group limit, so each task keeps
    only its local top ``k`` per score before the shuffle.
    """
    counts = user_counts(matched_ratings(ratings, movies), "rating")
    w = Window.partitionBy("rating").orderBy(F.col("n").desc(), F.col("user_id"))
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("rating", "rank", "user_id", "n"))


def top_users(ratings: DataFrame, movies: DataFrame, k: int = TOP_K) -> DataFrame:
    order = [F.col("n").desc(), F.col("user_id").asc()]
    return ranked(user_counts(matched_ratings(ratings, movies)), order, k).select("rank", "user_id", "n")


def any_users_sorted(ratings: DataFrame, movies: DataFrame, k: int = TOP_K) -> DataFrame:
    """Any ``k`` users with their true counts, then sorted by count (limit before sort)."""
    return user_counts(matched_ratings(ratings, movies)).limit(k).orderBy(F.col("n").desc())


def per_movie_counts(ratings: DataFrame) -> DataFrame:
    return usable_ratings(ratings).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))


def by_genres(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings per whole genre string (not split)."""
    genres = broadcast_if_small(complete_movies(movies).select("movie_id", "genres"))
    return (per_movie_counts(ratings).join(genres, "movie_id")
            .groupBy("genres").agg(F.sum("n").alias("n")))


def latest_per_pair(ratings: DataFrame) -> DataFrame:
    """The current score of each user for each movie: latest time, then highest score."""
    usable = F.col("rating").isNotNull() & F.col("rated_at").isNotNull()
    latest = F.max(F.when(usable, F.struct("rated_at", "rating")))
    return (ratings.groupBy("user_id", "movie_id")
            .agg(latest.alias("_latest"), F.count(F.lit(1)).alias("versions"))
            .filter(F.col("_latest").isNotNull())
            .select("user_id", "movie_id", F.col("_latest")["rating"].alias("rating"),
                    F.col("_latest")["rated_at"].alias("rated_at"), "versions"))


def average_rating(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    stats = (usable_ratings(ratings).groupBy("movie_id")
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("users"),
                  F.avg("rating").alias("avg_rating")))
    titles = broadcast_if_small(complete_movies(movies).select("movie_id", "title"))
    return stats.join(titles, "movie_id").select("movie_id", "title", "n", "users", "avg_rating")


HALF_LIFE_DAYS = 90


def fading(rating: int, age_days: float) -> float:
    """A rating that counts half as much for every ``HALF_LIFE_DAYS`` of its age."""
    return rating * 0.5 ** (age_days / HALF_LIFE_DAYS)


def trending(ratings: DataFrame, movies: DataFrame, weight: Callable[[int, float], float] = fading) -> DataFrame:
    """Ratings per movie and the sum of ``weight(rating, age in days)``, ages counted back from the latest rating."""
    matched = matched_ratings(ratings, movies)
    latest = matched.agg(F.max("rated_at")).first()[0]
    age = (F.lit(latest) - F.col("rated_at")) / 86_400
    scores = (matched.select("movie_id", per_value(weight, "double")("rating", age).alias("weight"))
              .groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("weight").alias("score")))
    titles = broadcast_if_small(complete_movies(movies).select("movie_id", "title"))
    return scores.join(titles, "movie_id").select("movie_id", "title", "n", "score")


def genre_pieces(movies: DataFrame) -> DataFrame:
    """One row per (movie, distinct non-empty genre) of complete movies."""
    pieces = F.array_distinct(F.filter(F.split(F.col("genres"), r"\|"), lambda g: g != ""))
    return complete_movies(movies).select("movie_id", F.explode(pieces).alias("genre"))


def per_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    pieces = broadcast_if_small(genre_pieces(movies))
    return (usable_ratings(ratings).join(pieces, "movie_id")
            .groupBy("genre")
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("users"),
                 F.avg("rating").alias("avg_rating")))


def by_rater_profile(ratings: DataFrame, movies: DataFrame, raters: DataFrame) -> DataFrame:
    profiles = broadcast_if_small(raters.select("user_id", "gender", "age"))
    return (matched_ratings(ratings, movies).join(profiles, "user_id")
            .groupBy("gender", "age")
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("users"),
                 F.avg("rating").alias("avg_rating")))


def release_year(title):
    """Four digits of a ``(dddd)`` group that ends the title (trailing blanks ignored)."""
    found = F.regexp_extract(F.rtrim(title), r"\(([0-9]{4})\)\z", 1)
    return F.when(found != "", found.cast("int"))


def release_year_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Movies and counted ratings per release year taken from the title."""
    complete = F.col("title").isNotNull() & F.col("genres").isNotNull()
    rated = per_movie_counts(ratings)
    return (movies.select("movie_id", release_year(F.col("title")).alias("release_year"),
                          complete.alias("_complete"))
            .join(rated, "movie_id", "left")
            .groupBy("release_year")
            .agg(F.count(F.lit(1)).alias("movies"),
                 F.coalesce(F.sum(F.when(F.col("_complete"), F.col("n"))), F.lit(0)).cast("bigint").alias("ratings")))


# Nominal entries of the distinct-count sketch: exact below 4096 distinct
# values, relative standard error about 1.6% above.
THETA_LG_NOMINAL_ENTRIES = 12


def distinct_estimate(column: str, bound: str | None = None):
    """Mergeable distinct-count estimate (theta sketch), capped by an exact row count if given."""
    est = F.theta_sketch_estimate(F.theta_sketch_agg(column, THETA_LG_NOMINAL_ENTRIES))
    return F.least(est, F.col(bound)) if bound else est


def distinct_raters_approx(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    ids = broadcast_if_small(complete_movies(movies).select("movie_id"))
    stats = (usable_ratings(ratings).groupBy("movie_id")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.theta_sketch_estimate(F.theta_sketch_agg("user_id", THETA_LG_NOMINAL_ENTRIES)).alias("_est")))
    return (stats.join(ids, "movie_id", "left_semi")
            .select("movie_id", "n", F.least(F.col("_est"), F.col("n")).cast("bigint").alias("users_approx")))


# Movies at or above this share of all counted ratings are reported.
HEAVY_HITTER_SHARE = 0.005


def popular_movies(ratings: DataFrame, movies: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Movies holding at least ``share`` of all counted ratings.

    Counts are combined map-side, so each task ships at most one row per movie
    it saw; the total is a scalar subquery over the per-movie counts.
    """
    titles = broadcast_if_small(complete_movies(movies).select("movie_id", "title"))
    counts = per_movie_counts(ratings).join(titles, "movie_id")
    total = counts.select(F.sum("n")).scalar()
    return (counts.filter(F.col("n") >= total * F.lit(share))
            .select("movie_id", "title", F.col("n").alias("n_approx"), (F.col("n") / total).alias("share")))


def zip_parts(raters: DataFrame) -> DataFrame:
    """Five-digit postal code and optional four-digit extension, with a validity flag."""
    z = F.col("zip_code")
    pos = F.instr(z, "-")
    zip5 = F.when(pos > 0, F.substr(z, F.lit(1), pos - 1)).otherwise(z)
    zip4 = F.when(pos > 0, F.substr(z, pos + 1))
    valid = F.coalesce(zip5.rlike(r"^[0-9]{5}\z") & (zip4.isNull() | zip4.rlike(r"^[0-9]{4}\z")), F.lit(False))
    return raters.select("user_id", "zip_code", zip5.alias("zip5"), zip4.alias("zip4"), valid.alias("valid"))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def cohort_retention(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Users by the month of their first rating, and how many of them rated in each later month.

    Ratings are reduced to one row per user and month before anything is
    ordered, so the busiest user has as many rows as months.
    """
    month = F.trunc(epoch_to_date(F.col("rated_at")), "month")
    active = matched_ratings(ratings, movies).select("user_id", month.alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("user_id"))
    month_no = F.months_between("month", "cohort_month").cast("int")
    users = (active.withColumn("cohort_month", first).groupBy("cohort_month", month_no.alias("month_no"))
             .agg(F.count(F.lit(1)).alias("users")))
    size = F.max(F.when(F.col("month_no") == 0, F.col("users"))).over(Window.partitionBy("cohort_month"))
    return users.withColumn("share", F.col("users") / size)


def _rm(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "ratings"), load_table(spark, data_dir, "movies")


def ratings_enriched_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich(*_rm(spark, data_dir))


def ratings_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return histogram(*_rm(spark, data_dir))


def ratings_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_movies(*_rm(spark, data_dir))


def ratings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return by_month(*_rm(spark, data_dir))


def ratings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return by_year(*_rm(spark, data_dir))


def ratings_top_users_per_star(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_users_per_star(*_rm(spark, data_dir))


def ratings_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_users(*_rm(spark, data_dir))


def ratings_by_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return by_genres(*_rm(spark, data_dir))


def ratings_any_users_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    return any_users_sorted(*_rm(spark, data_dir))


def ratings_latest_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_per_pair(load_table(spark, data_dir, "ratings"))


def movie_average_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_rating(*_rm(spark, data_dir))


def trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is popular now: ratings that count less the older they are."""
    return trending(*_rm(spark, data_dir))


def ratings_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_genre(*_rm(spark, data_dir))


def ratings_by_rater_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return by_rater_profile(*_rm(spark, data_dir), load_table(spark, data_dir, "raters"))


def movie_release_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return release_year_counts(*_rm(spark, data_dir))


def movie_distinct_raters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_raters_approx(*_rm(spark, data_dir))


def popular_movies_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return popular_movies(*_rm(spark, data_dir))


def rater_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users keep rating in the months after their first rating."""
    return cohort_retention(*_rm(spark, data_dir))


def raters_zip_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return zip_parts(load_table(spark, data_dir, "raters"))


MOVIES_SCHEMA = "movie_id bigint, title string, genres string"
RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating int, rated_at bigint"
USERS_SCHEMA = "user_id bigint, gender string, age int, occupation int, zip_code string"


def ratings_load_job(spark: SparkSession, movies_path: str, ratings_path: str, users_path: str, out_dir: str,
                     null_value: str | None = None) -> DataFrame:
    """The whole ratings load: parse the three '::' files, enrich, write the table and the reports.

    The text files are parsed exactly once into typed Parquet tables
    (``movies``, ``ratings``, ``users`` under ``out_dir``); the enriched table
    (``enriched``) and the reports ``top_movies``, ``by_month``, ``by_year``,
    ``top_users_per_star`` and ``top_users`` are then computed from those
    columnar copies. Returns the enriched table as written.
    """
    from fieldwork.sources.files import read_delimited

    out = out_dir.rstrip("/")
    for name, path, schema in (("movies", movies_path, MOVIES_SCHEMA), ("ratings", ratings_path, RATINGS_SCHEMA),
                               ("users", users_path, USERS_SCHEMA)):
        read_delimited(spark, path, schema, null_value=null_value).write.mode("overwrite").parquet(f"{out}/{name}")
    movies = spark.read.parquet(f"{out}/movies")
    ratings = spark.read.parquet(f"{out}/ratings")
    enrich(ratings, movies).write.mode("overwrite").parquet(f"{out}/enriched")
    reports = {
        "top_movies": top_movies(ratings, movies),
        "by_month": by_month(ratings, movies),
        "by_year": by_year(ratings, movies),
        "top_users_per_star": top_users_per_star(ratings, movies),
        "top_users": top_users(ratings, movies),
    }
    for name, df in reports.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/enriched")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the same tables, used by the tests
# ---------------------------------------------------------------------------

ENRICHED_RATINGS_SQL = """
SELECT r.movie_id, m.title, m.genres, r.user_id, r.rating,
       CAST(to_timestamp(r.rated_at) AT TIME ZONE 'UTC' AS DATE) AS date,
       strftime(to_timestamp(r.rated_at) AT TIME ZONE 'UTC', '%H:%M:%S') AS time,
       CAST(year(to_timestamp(r.rated_at) AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(to_timestamp(r.rated_at) AT TIME ZONE 'UTC') AS INTEGER) AS month,
       CAST(day(to_timestamp(r.rated_at) AT TIME ZONE 'UTC') AS INTEGER) AS day
FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
WHERE m.title IS NOT NULL AND m.genres IS NOT NULL AND r.rating IS NOT NULL AND r.rated_at IS NOT NULL
"""

TRENDING_SQL = f"""
WITH rated AS (
  SELECT r.movie_id, m.title, r.rating, (max(r.rated_at) OVER () - r.rated_at) / 86400.0::DOUBLE AS age
  FROM ratings r JOIN movies m USING (movie_id)
  WHERE m.title IS NOT NULL AND m.genres IS NOT NULL AND r.rating IS NOT NULL AND r.rated_at IS NOT NULL)
SELECT movie_id, title, count(*) AS n, sum(rating * pow(0.5::DOUBLE, age / {HALF_LIFE_DAYS})) AS score
FROM rated GROUP BY movie_id, title
"""

HISTOGRAM_SQL = f"""
SELECT movie_id, rating, title, CAST(count(*) AS BIGINT) AS n FROM ({ENRICHED_RATINGS_SQL})
GROUP BY movie_id, rating, title
"""

TOP_MOVIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rating DESC, n DESC, movie_id) AS INTEGER) AS rank, movie_id, title, rating, n
FROM ({HISTOGRAM_SQL}) ORDER BY rating DESC, n DESC, movie_id LIMIT 10
"""

MONTHLY_RATINGS_SQL = f"""
SELECT monthname(make_date(2000, month, 1)) AS month_name, CAST(count(*) AS BIGINT) AS n
FROM ({ENRICHED_RATINGS_SQL}) GROUP BY month
"""

YEARLY_RATINGS_SQL = f"SELECT year, CAST(count(*) AS BIGINT) AS n FROM ({ENRICHED_RATINGS_SQL}) GROUP BY year"

TOP_USERS_PER_STAR_SQL = f"""
SELECT rating, CAST(rank AS INTEGER) AS rank, user_id, n FROM (
  SELECT rating, user_id, n, row_number() OVER (PARTITION BY rating ORDER BY n DESC, user_id) AS rank
  FROM (SELECT rating, user_id, CAST(count(*) AS BIGINT) AS n FROM ({ENRICHED_RATINGS_SQL}) GROUP BY rating, user_id))
WHERE rank <= 10
"""

TOP_USERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, user_id) AS INTEGER) AS rank, user_id, n
FROM (SELECT user_id, CAST(count(*) AS BIGINT) AS n FROM ({ENRICHED_RATINGS_SQL}) GROUP BY user_id)
ORDER BY n DESC, user_id LIMIT 10
"""

GENRE_STRING_COUNTS_SQL = f"SELECT genres, CAST(count(*) AS BIGINT) AS n FROM ({ENRICHED_RATINGS_SQL}) GROUP BY genres"

LATEST_PER_PAIR_SQL = """
SELECT user_id, movie_id,
       arg_max(rating, (rated_at, rating)) FILTER (WHERE rating IS NOT NULL AND rated_at IS NOT NULL) AS rating,
       max(rated_at) FILTER (WHERE rating IS NOT NULL AND rated_at IS NOT NULL) AS rated_at,
       CAST(count(*) AS BIGINT) AS versions
FROM ratings GROUP BY user_id, movie_id
HAVING count(*) FILTER (WHERE rating IS NOT NULL AND rated_at IS NOT NULL) > 0
"""

AVERAGE_RATING_SQL = f"""
SELECT movie_id, title, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       avg(rating) AS avg_rating
FROM ({ENRICHED_RATINGS_SQL}) GROUP BY movie_id, title
"""

PER_GENRE_SQL = f"""
SELECT genre, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT user_id) AS BIGINT) AS users, avg(rating) AS avg_rating
FROM (SELECT DISTINCT e.rid, e.user_id, e.rating, g.genre
      FROM (SELECT row_number() OVER () AS rid, * FROM ({ENRICHED_RATINGS_SQL})) e,
           unnest(string_split(e.genres, '|')) AS g(genre)
      WHERE g.genre <> '')
GROUP BY genre
"""

RATER_PROFILE_SQL = f"""
SELECT u.gender, u.age, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT e.user_id) AS BIGINT) AS users,
       avg(e.rating) AS avg_rating
FROM ({ENRICHED_RATINGS_SQL}) e JOIN raters u ON e.user_id = u.user_id
GROUP BY u.gender, u.age
"""

RELEASE_YEAR_COUNTS_SQL = f"""
WITH m AS (
  SELECT movie_id, CAST(NULLIF(regexp_extract(rtrim(title), '\\(([0-9]{{4}})\\)$', 1), '') AS INTEGER) AS release_year
  FROM movies),
r AS (SELECT movie_id, count(*) AS n FROM ({ENRICHED_RATINGS_SQL}) GROUP BY movie_id)
SELECT release_year, CAST(count(*) AS BIGINT) AS movies, CAST(coalesce(sum(r.n), 0) AS BIGINT) AS ratings
FROM m LEFT JOIN r USING (movie_id) GROUP BY release_year
"""

# Below 4096 distinct users per movie the sketch is exact, so exact counts are the reference.
DISTINCT_RATERS_SQL = f"""
SELECT movie_id, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT user_id) AS BIGINT) AS users_approx
FROM ({ENRICHED_RATINGS_SQL}) GROUP BY movie_id
"""

POPULAR_MOVIES_SQL = f"""
WITH c AS (SELECT movie_id, title, count(*) AS n FROM ({ENRICHED_RATINGS_SQL}) GROUP BY movie_id, title)
SELECT movie_id, title, CAST(n AS BIGINT) AS n_approx, n / (SELECT sum(n) FROM c) AS share
FROM c WHERE n >= 0.005 * (SELECT sum(n) FROM c)
"""

COHORT_RETENTION_SQL = f"""
WITH active AS (SELECT DISTINCT user_id, date_trunc('month', date) AS month FROM ({ENRICHED_RATINGS_SQL})),
cohorts AS (SELECT user_id, min(month) AS cohort_month FROM active GROUP BY ALL)
SELECT CAST(c.cohort_month AS DATE) AS cohort_month,
       CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS month_no, CAST(count(*) AS BIGINT) AS users,
       count(*) / (SELECT count(*) FROM cohorts k WHERE k.cohort_month = c.cohort_month) AS share
FROM active a JOIN cohorts c ON a.user_id IS NOT DISTINCT FROM c.user_id GROUP BY c.cohort_month, a.month
"""

ZIP_PARTS_SQL = """
SELECT user_id, zip_code,
       CASE WHEN strpos(zip_code, '-') > 0 THEN substr(zip_code, 1, strpos(zip_code, '-') - 1) ELSE zip_code END AS zip5,
       CASE WHEN strpos(zip_code, '-') > 0 THEN substr(zip_code, strpos(zip_code, '-') + 1) END AS zip4,
       coalesce(regexp_full_match(CASE WHEN strpos(zip_code, '-') > 0
                                       THEN substr(zip_code, 1, strpos(zip_code, '-') - 1) ELSE zip_code END, '[0-9]{5}')
                AND (strpos(zip_code, '-') = 0
                     OR regexp_full_match(substr(zip_code, strpos(zip_code, '-') + 1), '[0-9]{4}')), false) AS valid
FROM raters
"""

DELIMITED_MOVIES_SQL = "SELECT movie_id, title, NULLIF(genres, '') AS genres FROM movies"
