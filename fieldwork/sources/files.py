"""Readers for delimited text, JSON and raw lines.

Each reader is a thin, explicit configuration of Spark's own file sources so
that the parsing rules (quotes, nulls, separators) are stated once and used by
every job. Files are split across tasks by Spark; gzip files, which cannot be
split, are read one task per file.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# RFC 4180 style quoting: fields may be quoted with '"' and a quote inside a
# quoted field is written twice.
QUOTE = '"'
# Spark reads an empty field as null only when it equals the null marker; with
# a marker that never occurs in text, an unquoted empty field is null while a
# quoted empty field ("") stays empty text.
UNQUOTED_EMPTY_IS_NULL = "\u0000"


def _csv(spark: SparkSession, header: bool, sep: str = ",", multiline: bool = False):
    return (spark.read.option("header", header).option("sep", sep)
            .option("quote", QUOTE).option("escape", QUOTE).option("nullValue", UNQUOTED_EMPTY_IS_NULL)
            .option("multiLine", multiline).option("mode", "PERMISSIVE"))


def read_csv_positional(spark: SparkSession, path: str | list[str], schema: StructType | str | None = None) -> DataFrame:
    """Headerless CSV; without a schema the columns are strings named ``_c0``, ``_c1``, ..."""
    reader = _csv(spark, header=False)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_csv_with_header(spark: SparkSession, path: str | list[str], infer_types: bool = False,
                         schema: StructType | str | None = None, sep: str = ",",
                         multiline: bool = False) -> DataFrame:
    """CSV with names from the first line; strings unless types are inferred or declared.

    Inference costs an extra pass over the data, so declared schemas are preferred.
    """
    reader = _csv(spark, header=True, sep=sep, multiline=multiline)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_types:
        reader = reader.option("inferSchema", True).option("samplingRatio", 1.0)
    return reader.csv(path)


def read_delimited(spark: SparkSession, path: str | list[str], schema: StructType | str, sep: str = "::",
                   null_value: str | None = None) -> DataFrame:
    """UTF-8 text records split on a literal, possibly multi-character separator, with no quoting.

    Commas, quotes and brackets inside fields are kept. Missing trailing fields
    read as null and unparseable numbers as null. Without ``null_value`` an
    empty field is null; with it only that marker is null and an empty field
    stays an empty string. Lines are split across tasks like any text file.
    """
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    parts = F.split(F.col("value"), re.escape(sep), -1)
    cols = []
    for i, field in enumerate(struct.fields):
        raw = F.get(parts, i)
        missing = raw.isNull() | (raw == F.lit(null_value) if null_value is not None else raw == F.lit(""))
        cols.append(F.when(~missing, raw.try_cast(field.dataType)).alias(field.name))
    return read_lines(spark, path).select(*cols)


def read_json_records(spark: SparkSession, path: str | list[str], schema: StructType | str | None = None,
                      multiline: bool = False) -> DataFrame:
    """JSON lines (or whole-file documents with ``multiline``), schema inferred unless given."""
    reader = spark.read.option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Raw text lines as a single ``value`` column."""
    return spark.read.text(path)


def read_gzip_csv_folder(spark: SparkSession, folder: str, schema: StructType | str | None = None,
                         pattern: str = "*.csv.gz") -> DataFrame:
    """Every gzipped CSV file of a folder as one table (one task per file at least)."""
    return read_csv_positional(spark, f"{folder.rstrip('/')}/{pattern}", schema)
