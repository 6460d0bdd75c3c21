"""Spreadsheet intake: ``.xlsx`` workbooks to a typed table.

Workbooks are read as binary files, one task per workbook, and decoded with
the standard library (an ``.xlsx`` file is a zip of XML parts). Every cell is
kept as text; the header row names the columns, empty cells are null, and
column types are then inferred by Spark over all rows. The legacy binary
``.xls`` format is not decoded; pass another ``decode`` function for it.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.session import checkpoint_root
from fieldwork.sources.inference import typed_by_content

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}

CELLS_SCHEMA = "path string, row_index int, cells array<string>"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile, sheet: int) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rid = wb.find("m:sheets", _NS)[sheet].get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall("p:Relationship", _NS) if r.get("Id") == rid)
    return target.lstrip("/") if target.startswith("/") else f"xl/{target}"


def decode_xlsx(content: bytes, sheet: int = 0) -> list[list[str | None]]:
    """Rows of one sheet as lists of cell text (None for empty cells)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        root = ET.fromstring(z.read(_first_sheet_path(z, sheet)))
    rows = []
    for row in root.iter(f"{{{_NS['m']}}}row"):
        values: dict[int, str | None] = {}
        for c in row.findall("m:c", _NS):
            kind = c.get("t")
            if kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            else:
                v = c.find("m:v", _NS)
                text = v.text if v is not None else None
                if kind == "s" and text is not None:
                    text = shared[int(text)]
            values[_column_index(c.get("r"))] = text if text != "" else None
        width = max(values) + 1 if values else 0
        rows.append([values.get(i) for i in range(width)])
    return rows


def _decode_batches(decode: Callable[[bytes], list[list[str | None]]]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = decode(bytes(content))
                yield pd.DataFrame({"path": path, "row_index": range(len(rows)), "cells": rows})
    return run


def workbook_cells(spark: SparkSession, path: str, decode: Callable[[bytes], list[list[str | None]]] = decode_xlsx
                   ) -> DataFrame:
    """(path, row_index, cells) for every row of every workbook matching ``path``, decoded in parallel."""
    files = spark.read.format("binaryFile").load(path)
    n = max(1, files.select("path").count())
    # Range partitioning on the path gives each workbook its own task.
    spread = files.repartitionByRange(n, "path").select("path", "content")
    return spread.mapInPandas(_decode_batches(decode), CELLS_SCHEMA)


def read_workbooks(spark: SparkSession, path: str,
                   decode: Callable[[bytes], list[list[str | None]]] = decode_xlsx) -> DataFrame:
    """All workbooks as one table: header from the first row, empty cells null, types inferred."""
    checkpoint_root(spark)
    cells = workbook_cells(spark, path, decode).checkpoint(eager=True)  # each workbook is decoded once
    headers = [r["cells"] for r in cells.filter(F.col("row_index") == 0).select("cells").distinct().limit(2).collect()]
    if len(headers) != 1:
        raise ValueError(f"workbooks must share one header row, found: {headers}")
    return typed_by_content(cells.filter(F.col("row_index") > 0).select(
        *[F.get(F.col("cells"), i).alias(name) for i, name in enumerate(headers[0])]))
