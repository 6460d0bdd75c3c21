"""How the filters of a cleaning job overlap: what each removes, alone and in every order.

Each document fails some of the filters, which makes a mask. Masks are counted
once per part of the corpus, and the counts alone answer every question about
any order of the filters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from fieldwork.llm.columns import col
from fieldwork.session import checkpoint_root
from fieldwork.tables import load_table

# The filters by their bit: short, repetitive, capitals, symbols, copy of an earlier text.
FILTERS = "ABCDE"
COPY = 16
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 50, 65, 5  # words; percent of words; percent of characters
SYMBOLS = b"#$%&*|"
CAPITALS = bytes(range(65, 91))
LATER_BYTES = bytes(range(128, 192))  # all but the first byte of a character

CELLS_PER_TEXT = 16
MOST_CELLS = 1 << 27
CHUNK = 1 << 16
HASHES = 3
FACTS = "doc_id long, part string, mask int, digest binary"


def text_mask(text: bytes) -> int:
    """The filters that a text fails by itself, as bits."""
    words = text.split()
    characters = len(text.translate(None, LATER_BYTES))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return ((len(words) < LEAST_WORDS) | (100 * len(set(words)) < LEAST_DISTINCT * len(words)) << 1
            | (100 * capitals > MOST_CAPITALS * characters) << 2
            | (len(text.translate(None, SYMBOLS)) < len(text)) << 3)


def text_facts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mask and SHA-256 digest of each text; the texts themselves go no further."""
    for batch in batches:
        texts = [text or b"" for text in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([text_mask(text) for text in texts], pa.int32()),
             pa.array([hashlib.sha256(text).digest() for text in texts], pa.binary())],
            ["doc_id", "part", "mask", "digest"])


def cells_of(digests: Iterable[bytes], size: int) -> np.ndarray:
    """The cells that each text counts in, one row per text."""
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 4)[:, :HASHES] & np.uint64(size - 1)


def repeat_sketch(facts: DataFrame) -> np.ndarray:
    """A bit per cell of a counting Bloom filter: set if the cell was counted at least twice.

    Each task counts its texts up to two, and the counts of all tasks are added
    chunk by chunk. The filter has ``CELLS_PER_TEXT`` cells a text up to
    ``MOST_CELLS``, so the bits that reach the driver never exceed 16 MB. In a
    corpus of many more texts it clears fewer of them; the exact step then sees
    more digests, and its result stays the same.
    """
    size = min(MOST_CELLS, max(CHUNK, 1 << (CELLS_PER_TEXT * facts.count() - 1).bit_length()))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, dtype=np.uint8)
        for batch in batches:
            cells, times = np.unique(cells_of(batch.column(0).to_pylist(), size), return_counts=True)
            counts[cells] = np.minimum(counts[cells] + times, 2)
        for number, chunk in enumerate(counts.reshape(-1, CHUNK)):
            if chunk.any():
                yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([chunk.tobytes()])],
                                                 ["chunk", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, total = None, np.zeros(CHUNK, dtype=np.uint8)
        for batch in batches:
            for number, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                total = np.minimum(total + np.frombuffer(counts, np.uint8), 2)
        yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([np.packbits(total > 1).tobytes()])],
                                         ["chunk", "bits"])

    merged = (facts.select("digest").mapInArrow(count, "chunk int, counts binary")
              .groupBy("chunk").applyInArrow(add, "chunk int, bits binary"))
    sketch = np.zeros((size // CHUNK, CHUNK // 8), dtype=np.uint8)
    for number, bits in merged.collect():
        sketch[number] = np.frombuffer(bits, np.uint8)
    return sketch.ravel()


def may_repeat(digest: Column, sketch: np.ndarray) -> Column:
    """False only for texts that occur once; a few of those are true as well."""
    @F.pandas_udf(BooleanType())
    def check(digests: pd.Series) -> pd.Series:
        cells = cells_of(digests, 8 * len(sketch))
        return pd.Series(((sketch[cells >> np.uint64(3)] >> (7 - (cells & np.uint64(7)))) & 1).all(axis=1))
    return check(digest)


def failed_filters(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                   part_col: str = "source") -> DataFrame:
    """``doc_id``, ``part`` and ``mask`` of every row of ``docs``; bit k stands for filter k of ``FILTERS``.

    Only texts that may occur again are grouped, by the digest of the whole text,
    to find the smallest id of each. A null text is an empty one and a null part is
    an empty string. Rows without an id are no copies and have none; rows that
    share the smallest id of a text are no copies either.
    """
    checkpoint_root(docs.sparkSession)
    facts = docs.select(col(id_col).cast("long").alias("doc_id"),
                        F.coalesce(col(part_col).cast("string"), F.lit("")).alias("part"),
                        col(text_col).cast("binary").alias("text")).mapInArrow(text_facts, FACTS).checkpoint()
    repeat = may_repeat(F.col("digest"), repeat_sketch(facts))
    possible = facts.filter(repeat)
    first = possible.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    checked = possible.join(first, ["doc_id", "digest"], "left").withColumn(
        "mask", F.col("mask") + F.when(copy, COPY).otherwise(0))
    return facts.filter(~repeat).select("doc_id", "part", "mask").unionByName(checked.select("doc_id", "part", "mask"))


def filter_steps(filters: str = FILTERS) -> pd.DataFrame:
    """What a document with each mask meets at each step of each order of the filters."""
    rows, bits = [], {letter: 1 << k for k, letter in enumerate(filters)}
    orders = list(permutations(filters))
    for order in orders:
        earlier = 0
        for step, letter in enumerate(order, 1):
            bit = bits[letter]
            for mask in range(1 << len(filters)):
                fails, gone = bool(mask & bit), bool(mask & earlier)
                rows.append((mask, "".join(order), step, not fails and not gone, fails and not gone, fails and gone,
                             mask == bit, len(orders) // mask.bit_count() if fails else 0))
            earlier |= bit
    names = ["mask", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "shapley"]
    return pd.DataFrame(rows, columns=names).astype(dict.fromkeys(names[3:], "int64"))


def audit(masks: DataFrame, labels: DataFrame, *, filters: str = FILTERS) -> DataFrame:
    """Per part, order of filters and step: documents kept, removed, failing redundantly or alone, and labels lost.

    ``masks`` comes from :func:`failed_filters`. ``shapley`` is what the step's filter removes, summed over all
    orders. An id with several labels counts as good or toxic if any of them is.
    The masks are counted first, so hot parts cost nothing more.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), "quality", "toxic").groupBy("doc_id").agg(
        *[F.coalesce(F.max((F.col(name) == 1).cast("int")), F.lit(0)).alias(name) for name in ("quality", "toxic")])
    counts = masks.join(known, "doc_id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("n"), *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("quality", "toxic")])
    steps = masks.sparkSession.createDataFrame(filter_steps(filters))
    total = lambda n, role: F.sum(F.col(n) * F.col(role)).cast("long")
    return counts.join(F.broadcast(steps), "mask").groupBy("part", "filter_order", F.col("step").cast("int").alias("step")).agg(
        *[total("n", role).alias(role) for role in ("kept", "removed", "redundant", "unique_fails")],
        total("quality", "removed").alias("good_lost"), total("toxic", "removed").alias("toxic_lost"),
        total("n", "shapley").alias("shapley"))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the five filters over all documents, by source."""
    return audit(failed_filters(load_table(spark, data_dir, "documents")), load_table(spark, data_dir, "labels"))
