"""Support-case exports: product counts, time parsing and the current state of each case.

Cases are exported repeatedly, so one case id can have several versions. The
version kept is chosen by content, never by arrival order: a closed version
beats an open one, then the greater closing time, then the greater row when
all columns are compared as text in column order (nulls lowest). That makes
the choice the same for any order of arrival, which a replayed stream needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldwork.functions.text import is_ascii_digits
from fieldwork.functions.time import parse_first_format, parse_wall_clock
from fieldwork.sources.files import read_csv_with_header
from fieldwork.tables import load_table

OPENED_FORMATS = ["yyyy-MM-dd HH:mm:ss", "dd.MM.yyyy HH:mm"]


def value_counts_with_share(df: DataFrame, key: str) -> DataFrame:
    """Rows per value (null is a group) and the share of all rows; the total is a scalar subquery."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return counts.withColumn("share", F.col("n") / total)


def opened_time_parse(cases: DataFrame) -> DataFrame:
    opened = parse_first_format(F.col("opened_at"), OPENED_FORMATS)
    closed = parse_first_format(F.col("closed_at"), OPENED_FORMATS)
    return cases.select("case_id", "opened_at", opened.alias("opened_ts"), closed.alias("closed_ts"),
                        opened.isNotNull().alias("ok"))


def version_id(columns: list[str]) -> Column:
    """A 64-bit fingerprint of a row's full content (nulls distinguished by position)."""
    return F.xxhash64(F.to_json(F.struct(*[F.col(f"`{c}`") for c in columns])))


def preference(columns: list[str]) -> Column:
    """Sort key of a version: closed first, then closing time, then all columns as text."""
    return F.struct(F.col("closed_at").isNotNull().alias("_closed"), F.col("closed_at").alias("_closed_at"),
                    *[F.col(f"`{c}`").cast("string").alias(f"_k{i}") for i, c in enumerate(columns)])


def preferred_row(best: Column, schema: StructType) -> list[Column]:
    """The columns of the version that holds the greatest :func:`preference`."""
    return [best[f"_k{i}"].cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]


def kept_versions(cases: DataFrame) -> DataFrame:
    """One row per case id: its preferred version (all columns) and the number of distinct versions."""
    return (cases.groupBy("case_id")
            .agg(F.max(preference(cases.columns)).alias("_best"),
                 F.count_distinct(version_id(cases.columns)).alias("versions"))
            .select(*preferred_row(F.col("_best"), cases.schema), "versions"))


def resolution_days(cases: DataFrame) -> DataFrame:
    """Per product of the kept versions: cases, closed cases and their days open."""
    kept = kept_versions(cases)
    closed = is_ascii_digits(F.col("days_open"))
    days = F.when(closed, F.col("days_open").try_cast("bigint"))
    return (kept.groupBy("product")
            .agg(F.count_distinct("case_id").alias("cases"),
                 F.count(F.when(closed, F.lit(1))).alias("closed"),
                 F.avg(days).alias("avg_days"), F.max(days).alias("max_days")))


def backlog_by_month(cases: DataFrame) -> DataFrame:
    """Cases per product that were open at the end of each calendar month (midnight after its last day).

    Each case adds one in the month it opened and takes one away in the first
    month at whose end it was closed. These changes are summed per product and
    month before they are ordered, and the months between two changes repeat
    the last number. Cases without a readable opening time are left out.
    """
    def month(ts):
        return F.year(ts) * 12 + F.month(ts) - 1

    times = kept_versions(cases).select(
        "product", parse_first_format(F.col("opened_at"), OPENED_FORMATS).alias("opened"),
        parse_first_format(F.col("closed_at"), OPENED_FORMATS).alias("closed")).filter(F.col("opened").isNotNull())
    last = times.agg(F.max(month(F.greatest("opened", "closed")))).scalar()
    # A case closed at the very midnight is no longer open then.
    gone = month(F.timestamp_add("MICROSECOND", F.lit(-1), F.col("closed")))
    changes = F.array(F.struct(month(F.col("opened")).alias("month"), F.lit(1).alias("change")),
                      F.struct(F.greatest(gone, month(F.col("opened"))).alias("month"), F.lit(-1).alias("change")))
    monthly = (times.select("product", F.col("closed").isNotNull().alias("_ends"), F.inline(changes))
               .filter(F.col("_ends") | (F.col("change") == 1))
               .groupBy("product", "month").agg(F.sum("change").alias("change")))
    ordered = Window.partitionBy("product").orderBy("month")
    until = F.coalesce(F.lead("month").over(ordered) - 1, last)
    spans = (monthly.select("product", "month", until.alias("until"), F.sum("change").over(ordered).alias("open_cases"))
             .filter(F.col("open_cases") > 0))
    m = F.col("m")
    return (spans.select("product", F.explode(F.sequence("month", "until")).alias("m"), "open_cases")
            .select("product", F.last_day(F.make_date(F.floor(m / 12).cast("int"), m % 12 + 1, F.lit(1)))
                    .alias("month_end"), "open_cases"))


def change_log(cases: DataFrame) -> DataFrame:
    """What changed in a case from one version to the next, one row per changed column.

    Versions are a case's distinct rows, ordered from the least preferred to
    the kept one, so the order of arrival does not matter.
    """
    columns = cases.columns
    order = Window.partitionBy("case_id").orderBy(preference(columns))
    row = F.struct(*[F.col(f"`{c}`") for c in columns])
    versions = cases.distinct().select("case_id", F.row_number().over(order).cast("bigint").alias("version"),
                                       row.alias("_new"), F.lag(row).over(order).alias("_old"))
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("_old")[c].cast("string").alias("old_value"),
                               F.col("_new")[c].cast("string").alias("new_value")) for c in columns])
    return (versions.filter(F.col("version") > 1).select("case_id", "version", F.inline(pairs))
            .filter(~F.col("old_value").eqNullSafe(F.col("new_value"))))


# Columns of a support-case export, in export order (the tie-break order of versions).
CASE_COLUMNS = [
    "case_id", "product", "case_number", "account_site", "opened_at", "closed_at", "case_owner", "service_org",
    "owner_company", "market", "serial_number", "material", "material_number", "equipment", "equipment_no",
    "analyzer_type", "subject", "description", "analysis_steps", "workaround", "solution_proposal", "solution",
    "language", "issue", "issue_description", "case_class", "component", "fault_condition", "error_code",
    "opened_date", "opened_month", "opened_year", "days_open", "category",
]
# Headings that the export writes with a dot.
DOTTED_HEADINGS = {"opened_date": "Opened.Date", "opened_month": "Opened.month", "opened_year": "Opened.year",
                   "days_open": "days.open"}
EXPORT_HEADINGS = [DOTTED_HEADINGS.get(c, c) for c in CASE_COLUMNS]


def clean_exports(exports: DataFrame) -> DataFrame:
    """Distinct exported rows with a tidy product name, a typed opening date and typed days open."""
    product = F.upper(F.trim("product"))
    opened, days = F.col("`Opened.Date`"), F.col("`days.open`")
    cleaned = {"product": F.coalesce(F.nullif(product, F.lit("")), F.lit("unknown")),
               "Opened.Date": F.to_date(parse_wall_clock(opened, "yyyy-MM-dd")),
               "days.open": F.when(is_ascii_digits(days), days.try_cast("bigint"))}
    return exports.distinct().select(*[cleaned.get(c, F.col(f"`{c}`")).alias(c) for c in exports.columns])


def export_intake(spark: SparkSession, exports: str, out_path: str) -> DataFrame:
    """Whole case intake: CSV exports in, one cleaned table under the original headings out.

    Empty fields are null and quoted text may hold line breaks. Returns the
    written table's main columns.
    """
    schema = ", ".join(f"`{c}` string" for c in EXPORT_HEADINGS)
    clean_exports(read_csv_with_header(spark, exports, schema=schema, multiline=True)).write.parquet(out_path)
    return spark.read.parquet(out_path).select("case_id", "product", F.col("`Opened.Date`").alias("opened_on"),
                                               F.col("`days.open`").alias("days_open"), "description")


def case_backlog_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open cases per product at the end of every month."""
    return backlog_by_month(load_table(spark, data_dir, "support_cases"))


def case_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit trail of all cases."""
    return change_log(load_table(spark, data_dir, "support_cases"))


def case_counts_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_counts_with_share(load_table(spark, data_dir, "support_cases"), "product")


def case_opened_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return opened_time_parse(load_table(spark, data_dir, "support_cases"))


def case_resolution_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolution_days(load_table(spark, data_dir, "support_cases"))


def case_latest_state_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch answer of the streaming upsert: the kept version of every case."""
    return (kept_versions(load_table(spark, data_dir, "support_cases"))
            .select("case_id", "product", "opened_at", "closed_at", "days_open", "versions"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the same tables, used by the tests
# ---------------------------------------------------------------------------

PRODUCT_COUNTS_SQL = """
SELECT product, CAST(count(*) AS BIGINT) AS n, count(*) / sum(count(*)) OVER () AS share
FROM support_cases GROUP BY product
"""

MONTHLY_PRODUCT_COUNTS_SQL = """
SELECT product, opened_year, opened_month, CAST(count(*) AS BIGINT) AS n
FROM support_cases GROUP BY product, opened_year, opened_month
"""


def _case_time_sql(column: str) -> str:
    """The column as a time in the first of the two formats that fits it."""
    return f"""
    coalesce(CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                  THEN try_strptime({column}, '%Y-%m-%d %H:%M:%S') END,
             CASE WHEN regexp_full_match({column}, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}')
                  THEN try_strptime({column}, '%d.%m.%Y %H:%M') END)"""


OPENED_TIME_PARSE_SQL = f"""
WITH t AS (SELECT case_id, opened_at, {_case_time_sql("opened_at")} AS opened_ts,
                  {_case_time_sql("closed_at")} AS closed_ts FROM support_cases)
SELECT case_id, opened_at, opened_ts, closed_ts, opened_ts IS NOT NULL AS ok FROM t
"""

CLEAN_EXPORTS_SQL = f"""
SELECT case_id, coalesce(nullif(upper(trim(product)), ''), 'unknown') AS product,
       CASE WHEN regexp_full_match(opened_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(opened_date AS DATE) END AS opened_on,
       CASE WHEN regexp_full_match(days_open, '[0-9]+') THEN TRY_CAST(days_open AS BIGINT) END AS days_open, description
FROM (SELECT DISTINCT {", ".join(f"nullif({c}, '') AS {c}" for c in CASE_COLUMNS)} FROM support_cases)
"""

KEPT_VERSIONS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY case_id
    ORDER BY closed_at IS NOT NULL DESC, closed_at DESC NULLS LAST,
             {", ".join(f"{c} DESC NULLS LAST" for c in CASE_COLUMNS)}) AS rn
  FROM support_cases),
versions AS (SELECT case_id, CAST(count(*) AS BIGINT) AS versions FROM (SELECT DISTINCT * FROM support_cases)
             GROUP BY case_id)
SELECT r.*, v.versions FROM ranked r JOIN versions v USING (case_id) WHERE r.rn = 1
"""

LATEST_STATE_SQL = f"SELECT case_id, product, opened_at, closed_at, days_open, versions FROM ({KEPT_VERSIONS_SQL})"

BACKLOG_SQL = f"""
WITH t AS (SELECT product, {_case_time_sql("opened_at")} AS opened_ts, {_case_time_sql("closed_at")} AS closed_ts
           FROM ({KEPT_VERSIONS_SQL}) WHERE opened_ts IS NOT NULL),
ends AS (SELECT unnest(generate_series(date_trunc('month', min(opened_ts)), max(greatest(opened_ts, closed_ts)),
                                       INTERVAL 1 MONTH)) + INTERVAL 1 MONTH AS midnight FROM t)
SELECT product, CAST(midnight - INTERVAL 1 DAY AS DATE) AS month_end, CAST(count(*) AS BIGINT) AS open_cases
FROM t JOIN ends ON opened_ts < midnight AND (closed_ts IS NULL OR closed_ts > midnight) GROUP BY product, midnight
"""

CHANGE_LOG_SQL = f"""
WITH numbered AS (
  SELECT *, row_number() OVER (
    PARTITION BY case_id
    ORDER BY closed_at IS NOT NULL, closed_at NULLS FIRST, {", ".join(f"{c} NULLS FIRST" for c in CASE_COLUMNS)}) AS version
  FROM (SELECT DISTINCT * FROM support_cases))
""" + " UNION ALL ".join(f"""
SELECT n.case_id, CAST(n.version AS BIGINT) AS version, '{c}' AS column_name, o.{c} AS old_value, n.{c} AS new_value
FROM numbered n JOIN numbered o ON n.case_id IS NOT DISTINCT FROM o.case_id AND n.version = o.version + 1
WHERE n.{c} IS DISTINCT FROM o.{c}""" for c in CASE_COLUMNS)

RESOLUTION_DAYS_SQL = f"""
SELECT product, CAST(count(DISTINCT case_id) AS BIGINT) AS cases,
       CAST(count(*) FILTER (WHERE regexp_full_match(days_open, '[0-9]+')) AS BIGINT) AS closed,
       avg(TRY_CAST(days_open AS BIGINT)) FILTER (WHERE regexp_full_match(days_open, '[0-9]+')) AS avg_days,
       max(TRY_CAST(days_open AS BIGINT)) FILTER (WHERE regexp_full_match(days_open, '[0-9]+')) AS max_days
FROM ({KEPT_VERSIONS_SQL}) GROUP BY product
"""
