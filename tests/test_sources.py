"""File sources: CSV quoting and nulls, delimiter detection, JSON schema report, raw-line filters."""

from __future__ import annotations

import os
from fieldwork.sources.files import read_csv_positional, read_csv_with_header, read_gzip_csv_folder, \
    read_json_records, read_lines


def _write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def test_gzip_folder_reads_every_file(spark, tmp_path):
    out = os.path.join(tmp_path, "drops")
    spark.range(0, 100).repartition(4).write.option("compression", "gzip").csv(out)
    assert read_gzip_csv_folder(spark, out).count() == 100
