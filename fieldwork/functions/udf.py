"""Hooks for callers' own Python logic, vectorised through Arrow.

The jobs in this package use native expressions only; these helpers are for
code that has no native equivalent. Each takes Arrow batches inside the
executors; ``per_value``, ``matching_tests`` and ``flat_map_rows`` then call the given
function once per row, so it can be plain Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType


def vectorised(fn: Callable[..., pd.Series], return_type: str = "string") -> Callable[..., Column]:
    """Wrap a function of pandas Series (one per argument column) as a column function."""
    return F.pandas_udf(fn, returnType=return_type)


def per_value(fn: Callable[..., Any], return_type: str) -> Callable[..., Column]:
    """Wrap a function of single, non-null values (one per argument column) as a column function."""
    def run(*columns: pd.Series) -> pd.Series:
        return pd.Series([fn(*values) for values in zip(*(column.tolist() for column in columns))], dtype="object")
    return F.pandas_udf(run, returnType=return_type)


def matching_tests(df: DataFrame, tests: Mapping[str, Callable[[dict], bool]], out: str) -> DataFrame:
    """Add ``out``: the names of the ``tests`` that are true for a row, in their order.

    A test takes the whole row as a dict of column values, nulls as ``None``. The
    row's own columns pass through untouched.
    """
    names = df.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.rename_columns(names).to_pylist()
            found = pa.array([[name for name, test in tests.items() if test(row)] for row in rows], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*names, out])

    numbered = df.toDF(*map(str, range(len(names))))  # names with dots cannot be passed to Python
    return numbered.mapInArrow(run, StructType([*df.schema.fields, StructField(out, ArrayType(StringType()))]))


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Transform or filter whole rows: ``fn`` maps one pandas batch to a batch of output rows."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)
    return df.mapInPandas(run, schema)


def flat_map_rows(df: DataFrame, fn: Callable[[tuple], list[dict]], schema: str) -> DataFrame:
    """Emit any number of rows per input row: ``fn`` takes a row (a named tuple) and returns row dicts."""
    columns = StructType.fromDDL(schema).fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [out for row in batch.itertuples(index=False) for out in fn(row)]
            yield pd.DataFrame(rows, columns=columns)
    return df.mapInPandas(run, schema)
