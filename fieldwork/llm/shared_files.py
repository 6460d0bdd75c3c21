"""Files written by tasks to shared storage: temporary names first, a manifest makes them final.

A task that fails or runs twice leaves only files that no manifest names. Spark
commits one attempt's list of files per task; the listed files then get their
final names, and the manifest is written last. Storage is reached through
pyarrow, so a folder may be on local disk, HDFS or an object store.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

FILE_SCHEMA = "part int, number int, temporary string, name string, records long, items long, bytes long"


class FileInProgress:
    """A file under its temporary name, with counts of what went into it."""

    def __init__(self, folder: str, part: int, number: int, extension: str):
        store, path = fs.FileSystem.from_uri(folder)
        name = f"{part:05d}-{number:05d}{extension}"
        self.facts = {"part": part, "number": number, "temporary": f"{name}.{uuid.uuid4().hex}", "name": name,
                      "records": 0, "items": 0, "bytes": 0}
        store.create_dir(path, recursive=True)
        self.stream = store.open_output_stream(f"{path}/{self.facts['temporary']}", compression=None)

    def write(self, data: bytes, records: int, items: int) -> None:
        self.stream.write(data)
        self.facts["records"] += records
        self.facts["items"] += items
        self.facts["bytes"] += len(data)

    def close(self) -> pa.RecordBatch:
        self.stream.close()
        return pa.RecordBatch.from_pylist([self.facts], schema=pa.schema([
            ("part", pa.int32()), ("number", pa.int32()), ("temporary", pa.string()), ("name", pa.string()),
            ("records", pa.int64()), ("items", pa.int64()), ("bytes", pa.int64())]))


def write_files(rows: DataFrame, folder: str, extension: str, roll_bytes: int,
                encode: Callable[[Iterable[pa.RecordBatch]], Iterator[tuple[bytes, int, int]]]) -> DataFrame:
    """Write the partitions of ``rows`` as files in ``folder`` and return the manifest.

    ``encode`` turns a partition's batches into pieces: bytes, records and items
    in them. A piece is never split; a new file begins once the last one has
    ``roll_bytes``. The manifest has one row per file; (part, number) is the order
    of the files. A partition without rows makes no file.
    """
    spark = rows.sparkSession

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, file = TaskContext.get().partitionId(), 0, None
        for data, records, items in encode(batches):
            file = file or FileInProgress(folder, part, number, extension)
            file.write(data, records, items)
            if file.facts["bytes"] >= roll_bytes:
                yield file.close()
                number, file = number + 1, None
        if file:
            yield file.close()

    def rename(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                final = f"{path}/{row['name']}"
                if store.get_file_info(final).type == fs.FileType.NotFound:  # else an earlier attempt renamed it
                    store.move(f"{path}/{row['temporary']}", final)
            yield batch

    rows.mapInArrow(write, FILE_SCHEMA).write.parquet(f"{folder}/written")
    written = spark.read.parquet(f"{folder}/written")
    written.mapInArrow(rename, FILE_SCHEMA).drop("temporary").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_files(manifest: DataFrame, folder: str, schema: str,
               decode: Callable[[pa.NativeFile, dict], Iterator[pa.RecordBatch]]) -> DataFrame:
    """Decode the files that ``manifest`` names, spread over the cluster's tasks.

    ``decode`` gets an open file and its manifest row, and yields batches of ``schema``.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_stream(f"{path}/{row['name']}", compression=None) as stream:
                    yield from decode(stream, row)

    files = max(1, manifest.count())
    return manifest.repartition(files, "part", "number").mapInArrow(read, schema)
