"""Cleaning and profiling of a passenger list exported from a spreadsheet."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from fieldwork.functions.text import after_first, before_first, starts_with_pattern
from fieldwork.functions.udf import matching_tests
from fieldwork.session import checkpoint_root, scratch_path
from fieldwork.tables import load_table

MODEL_FIELDS = ["pclass", "survived", "sex", "age", "sibsp", "parch", "fare", "embarked"]


def male_names(passengers: DataFrame) -> DataFrame:
    """Rows whose sex is present and starts with ``male`` (case-sensitive, so not ``female``)."""
    return (passengers.filter(F.col("sex").isNotNull())
            .filter(F.col("sex").startswith("male"))
            .select("name", "sex"))


# Name patterns of the passenger search: one person, doctors and young masters, and wives with a maiden name.
NAME_PATTERNS = [r"Allen, Miss. Elisabeth Walton", r"[^,]+, (Dr|Master)\.", r"[^,]+, Mrs\. [^(]*\("]


def search_names(passengers: DataFrame, patterns: list[str] = NAME_PATTERNS) -> DataFrame:
    """One row per passenger and pattern (numbered from 1) that matches from the name's first character on."""
    hits = F.array(*[F.when(starts_with_pattern(F.col("name"), p), F.lit(i)) for i, p in enumerate(patterns, start=1)])
    return passengers.select(F.explode(F.array_compact(hits)).alias("pattern_no"), "name", "sex")


def name_parts(passengers: DataFrame) -> DataFrame:
    """``Surname, Title. Given names`` split into its three parts."""
    name = F.col("name")
    has_comma = F.instr(name, ",") > 0
    rest = F.ltrim(after_first(name, ","))
    has_title = F.instr(rest, ". ") > 0
    return passengers.select(
        "name",
        before_first(name, ",").alias("surname"),
        F.when(has_comma & has_title, F.trim(before_first(rest, ". "))).alias("title"),
        F.when(has_comma & has_title, F.trim(after_first(rest, ". ")))
        .when(has_comma, rest).alias("given"),
    )


def fill_missing_text(df: DataFrame, value: str = "unknown") -> DataFrame:
    """Replace nulls in string columns only; numeric columns keep their nulls."""
    return df.select(*[
        F.coalesce(F.col(f"`{f.name}`"), F.lit(value)).alias(f.name) if isinstance(f.dataType, StringType)
        else F.col(f"`{f.name}`") for f in df.schema.fields])


def drop_incomplete(passengers: DataFrame, fields: list[str] = MODEL_FIELDS) -> DataFrame:
    """Rows with every model field present (NaN counts as missing)."""
    kept = passengers.select(*[F.col(f"`{c}`") for c in fields])
    for c in fields:
        kept = kept.filter(~_missing(kept, c))
    return kept


def _missing(df: DataFrame, name: str):
    col = F.col(f"`{name}`")
    dtype = df.schema[name].dataType
    if isinstance(dtype, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def column_profile(df: DataFrame) -> DataFrame:
    """Rows, missing values and distinct present values of every column.

    The table is unpivoted into (column, value) cells and counted in one
    aggregation with map-side combining; values are compared as stored text.
    """
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"),
                 _missing(df, c).alias("missing"))
        for c in df.columns
    ])
    per_value = (df.select(F.inline(cells))
                 .groupBy("column_name", "value", "missing").agg(F.count(F.lit(1)).alias("n")))
    # Every column has a row, also in an empty table.
    none = df.sparkSession.createDataFrame([(c, None, True, 0) for c in df.columns], per_value.schema)
    per_value = per_value.unionByName(none)
    return (per_value.groupBy("column_name")
            .agg(F.sum("n").cast("bigint").alias("rows"),
                 F.coalesce(F.sum(F.when(F.col("missing"), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
                 F.count(F.when(~F.col("missing"), F.lit(1))).cast("bigint").alias("distinct_values")))


def survival_rates(passengers: DataFrame) -> DataFrame:
    return (passengers.groupBy("pclass", "sex")
            .agg(F.count(F.lit(1)).alias("passengers"),
                 F.count(F.when(F.col("survived") == 1, F.lit(1))).alias("survivors"))
            .withColumn("rate", F.col("survivors") / F.col("passengers")))


def dedup_with_copies(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per distinct row (nulls equal to nulls) with its number of copies."""
    counted = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("copies"))
    return counted.select(*(keep or df.columns), "copies")


def _travels_alone(row: dict) -> bool:
    return row["sibsp"] == 0 and row["parch"] == 0


def _younger(row: dict, years: int) -> bool:
    return row["age"] is not None and row["age"] < years  # never true for NaN


# What is wrong with a passenger, by name; each function takes a whole row.
PASSENGER_RULES: dict[str, Callable[[dict], bool]] = {
    "sex_code": lambda row: row["sex"] not in ("male", "female"),
    "child_alone": lambda row: _younger(row, 10) and _travels_alone(row),
    "young_mrs": lambda row: _younger(row, 14) and ", Mrs. " in row["name"],
}


def check_rules(table: DataFrame, rules: Mapping[str, Callable[[dict], bool]], out_dir: str) -> DataFrame:
    """Write rows that break no rule to ``out_dir/clean`` and the others to ``out_dir/broken``, all columns unchanged.

    Returns the broken rows with ``rule``, once per rule that a row breaks. The
    rules run once per row; their answers are kept in the checkpoint folder.
    """
    checkpoint_root(table.sparkSession)
    checked = matching_tests(table, rules, "_broken").checkpoint()
    for name, rows in (("clean", checked.filter(F.size("_broken") == 0)), ("broken", checked.filter(F.size("_broken") > 0))):
        rows.drop("_broken").write.parquet(f"{out_dir.rstrip('/')}/{name}")
    return checked.withColumn("rule", F.explode("_broken")).drop("_broken")


def class_counts(passengers: DataFrame) -> DataFrame:
    return passengers.groupBy("pclass").agg(F.count(F.lit(1)).alias("n"))


def sheet_intake(spark: SparkSession, workbooks: str, out_dir: str) -> DataFrame:
    """Whole spreadsheet intake: load every workbook, report the schema, list classes, count per class.

    Writes ``schema``, ``classes`` and ``class_counts`` under ``out_dir`` and returns the counts.
    """
    from fieldwork.plans.intake import describe_schema
    from fieldwork.sources.workbook import read_workbooks

    table = read_workbooks(spark, workbooks)
    reports = {"schema": describe_schema(table), "classes": table.select("pclass").distinct(),
               "class_counts": class_counts(table)}
    for name, report in reports.items():
        report.write.parquet(f"{out_dir.rstrip('/')}/{name}")
    return spark.read.parquet(f"{out_dir.rstrip('/')}/class_counts")


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def _p(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "passengers")


def passenger_name_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers whose name starts with one of the patterns."""
    return search_names(_p(spark, data_dir))


def passenger_name_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_parts(_p(spark, data_dir))


def passenger_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_missing_text(_p(spark, data_dir))


def passenger_drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_incomplete(_p(spark, data_dir))


def passenger_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_profile(_p(spark, data_dir))


def passenger_survival_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return survival_rates(_p(spark, data_dir))


def passenger_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_with_copies(_p(spark, data_dir), ["pclass", "name", "sex", "ticket", "age"])


def passenger_rule_check(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Passengers that break a rule of the site, once per broken rule."""
    broken = check_rules(_p(spark, data_dir), PASSENGER_RULES, out_dir or scratch_path(spark, "passenger-check"))
    return broken.select("name", "ticket", "sex", "age", "rule")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the same tables, used by the tests
# ---------------------------------------------------------------------------

MALE_NAMES_SQL = "SELECT name, sex FROM passengers WHERE sex IS NOT NULL AND starts_with(sex, 'male')"

NAME_SEARCH_SQL = " UNION ALL ".join(
    f"SELECT {i} AS pattern_no, name, sex FROM passengers WHERE regexp_matches(name, '^(?:{p})')"
    for i, p in enumerate(NAME_PATTERNS, start=1))

RULE_CHECK_SQL = """
SELECT name, ticket, sex, age, 'sex_code' AS rule FROM passengers WHERE sex IS NULL OR sex NOT IN ('male', 'female')
UNION ALL
SELECT name, ticket, sex, age, 'child_alone' FROM passengers WHERE age < 10 AND sibsp = 0 AND parch = 0
UNION ALL
SELECT name, ticket, sex, age, 'young_mrs' FROM passengers WHERE age < 14 AND contains(name, ', Mrs. ')
"""

NAME_PARTS_SQL = """
WITH p AS (
  SELECT name, strpos(name, ',') AS c,
         ltrim(CASE WHEN strpos(name, ',') > 0 THEN substr(name, strpos(name, ',') + 1) END) AS rest
  FROM passengers)
SELECT name,
       CASE WHEN c > 0 THEN substr(name, 1, c - 1) ELSE name END AS surname,
       CASE WHEN c > 0 AND strpos(rest, '. ') > 0 THEN trim(substr(rest, 1, strpos(rest, '. ') - 1)) END AS title,
       CASE WHEN c > 0 AND strpos(rest, '. ') > 0 THEN trim(substr(rest, strpos(rest, '. ') + 2))
            WHEN c > 0 THEN rest END AS given
FROM p
"""

FILL_MISSING_SQL = """
SELECT pclass, survived, coalesce(name, 'unknown') AS name, coalesce(sex, 'unknown') AS sex, age, sibsp, parch,
       coalesce(ticket, 'unknown') AS ticket, fare, coalesce(cabin, 'unknown') AS cabin,
       coalesce(embarked, 'unknown') AS embarked, coalesce(boat, 'unknown') AS boat, body,
       coalesce(home_dest, 'unknown') AS home_dest
FROM passengers
"""

DROP_INCOMPLETE_SQL = """
SELECT pclass, survived, sex, age, sibsp, parch, fare, embarked FROM passengers
WHERE pclass IS NOT NULL AND survived IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL AND NOT isnan(age)
  AND sibsp IS NOT NULL AND parch IS NOT NULL AND fare IS NOT NULL AND NOT isnan(fare) AND embarked IS NOT NULL
"""

SURVIVAL_RATES_SQL = """
SELECT pclass, sex, CAST(count(*) AS BIGINT) AS passengers, CAST(count(*) FILTER (WHERE survived = 1) AS BIGINT) AS survivors,
       count(*) FILTER (WHERE survived = 1) / count(*) AS rate
FROM passengers GROUP BY pclass, sex
"""

DEDUP_SQL = """
SELECT pclass, name, sex, ticket, age, CAST(count(*) AS BIGINT) AS copies FROM passengers
GROUP BY pclass, survived, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked, boat, body, home_dest
"""

CLASS_COUNTS_SQL = "SELECT pclass, CAST(count(*) AS BIGINT) AS n FROM passengers GROUP BY pclass"

_PASSENGER_COLUMNS = [("pclass", False), ("survived", False), ("name", False), ("sex", False), ("age", True),
                      ("sibsp", False), ("parch", False), ("ticket", False), ("fare", True), ("cabin", False),
                      ("embarked", False), ("boat", False), ("body", False), ("home_dest", False)]

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
    + (f"CAST(count(*) FILTER (WHERE {c} IS NULL OR isnan({c})) AS BIGINT) AS nulls, "
       f"CAST(count(DISTINCT {c}) FILTER (WHERE NOT isnan({c})) AS BIGINT) AS distinct_values "
       if is_float else
       f"CAST(count(*) - count({c}) AS BIGINT) AS nulls, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values ")
    + "FROM passengers"
    for c, is_float in _PASSENGER_COLUMNS)
