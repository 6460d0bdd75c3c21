"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from fieldwork.llm.columns import col, unused_name
from fieldwork.operators.components import component_roots
from fieldwork.session import checkpoint_root, scratch_path
from fieldwork.tables import load_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
CROWD = 2_000  # fingerprints that share a segment before the rest of their bits is cut again
BLOCK = 1 << 16


def fingerprint_of(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's shingles."""
    found = (text or b"").lower().split()
    if not found:
        return 0
    count, votes = max(len(found) - words + 1, 1), np.zeros(64, dtype=np.int64)
    for start in range(0, count, BLOCK):
        block = found[start:start + BLOCK + words - 1]
        shingles = zip(*(block[k:] for k in range(words)), strict=False) if len(found) >= words else [block]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(x), SEED) for x in shingles], dtype=">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > count).view(">i8")[0])


@F.pandas_udf(LongType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """SimHash fingerprint of each text, given as UTF-8 bytes; 0 for texts without words and nulls."""
    return pd.Series([fingerprint_of(text) for text in texts], dtype="int64")


def near_fingerprints(fingerprints: DataFrame, *, crowd: int = CROWD) -> DataFrame:
    """All pairs ``low`` < ``high`` of the distinct fingerprints in ``bits`` that differ in 1 to 3 bits.

    Of two halves, one differs in at most one bit, so the two fingerprints share
    a half with one bit deleted. Each distinct half is indexed under every such
    variant; a variant has two halves at most, whatever the data. Fingerprints
    of equal or neighbouring halves are then joined and compared in full. Where
    more than ``crowd`` fingerprints would meet, their other halves must also
    lie within three bits, so these are cut and matched in the same way, down to
    pieces so short that few distinct fingerprints can share all the rest.
    """
    spark = fingerprints.sparkSession
    checkpoint_root(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    members = fingerprints.select(F.lit(0).cast("long").alias("crowd"), "bits", F.col("bits").alias("rest"))
    half, found = 32, []
    while True:
        mask = F.lit((1 << half) - 1)
        upper, lower = F.shiftrightunsigned("rest", half).bitwiseAND(mask), F.col("rest").bitwiseAND(mask)
        members = members.select("crowd", "bits", F.explode(F.array(
            F.struct(F.lit(0).alias("side"), upper.alias("segment"), lower.alias("rest")),
            F.struct(F.lit(1).alias("side"), lower.alias("segment"), upper.alias("rest")))).alias("cut"))
        members = members.select("crowd", "bits", "cut.*")
        segments = members.groupBy("crowd", "side", "segment").agg(F.count("*").alias("size"))
        deleted = F.expr("segment & ~shiftleft(1L, bit)")
        # Few bytes become many rows here, so the number of tasks is set and not taken from the bytes.
        neighbours = (segments.repartition(tasks, "crowd", "side", "segment").withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(half - 1))))
                      .groupBy("crowd", "side", "bit", deleted.alias("variant"))
                      .agg(F.min("segment").alias("one"), F.max("segment").alias("other"), F.sum("size").alias("size"))
                      .filter("one < other").select("crowd", "side", "one", "other", "size"))
        meetings = segments.filter("size > 1").select(
            "crowd", "side", F.col("segment").alias("one"), F.col("segment").alias("other"), "size")
        meetings = meetings.unionByName(neighbours).checkpoint()
        few = meetings if half == 8 else meetings.filter(F.col("size") <= crowd)
        left = members.select("crowd", "side", F.col("segment").alias("one"), F.col("bits").alias("low"))
        right = members.select("crowd", "side", F.col("segment").alias("other"), F.col("bits").alias("high"))
        found.append(few.join(left, ["crowd", "side", "one"]).join(right, ["crowd", "side", "other"])
                     .filter("(one < other or low < high) and bit_count(low ^ high) between 1 and 3")
                     .select(F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high")))
        many = meetings.filter(F.col("size") > crowd)
        if half == 8 or many.isEmpty():
            return reduce(DataFrame.unionByName, found).distinct()
        many = many.select("crowd", "side", F.explode(F.array_distinct(F.array("one", "other"))).alias("segment"),
                           F.xxhash64("crowd", "side", "one", "other").alias("next"))
        members = members.join(many, ["crowd", "side", "segment"]).select(F.col("next").alias("crowd"), "bits", "rest")
        half //= 2


def fingerprint_classes(fingerprints: DataFrame) -> DataFrame:
    """``bits`` and ``root``, the same for all of the distinct fingerprints that links connect."""
    roots = component_roots(near_fingerprints(fingerprints)).withColumnRenamed("node", "bits")
    return fingerprints.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Documents whose fingerprints differ in three bits or fewer are linked, and
    ``component_id`` is the smallest id that links reach. Exact copies meet as
    one fingerprint before anything is compared. Texts without words have
    fingerprint 0 and are linked like any other. Rows without an id take part;
    their component is null if no linked row has an id.
    """
    checkpoint_root(docs.sparkSession)
    prints = docs.select(col(id_col).cast("long").alias("doc_id"),
                         fingerprint(col(text_col).cast("binary")).alias("bits")).checkpoint()
    groups = fingerprint_classes(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")).checkpoint())
    smallest = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = groups.join(smallest, "root").select("bits", "component_id")
    return prints.join(classes, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each near-duplicate group of ``docs``, with its own columns: that with the smallest id.

    Rows are told apart by a number of their own, so copies that share an id or
    have none go as well; a row without an id stays only if its group has no id.
    """
    key, path = unused_name(docs, "row_key"), scratch_path(docs.sparkSession, "numbered")
    docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
    numbered = docs.sparkSession.read.parquet(path)
    number = col(id_col).cast("long")
    place = F.struct(number.isNull().alias("unnamed"), number.alias("id"), F.col(key).alias("key"))
    prints = numbered.select(place.alias("place"), fingerprint(col(text_col).cast("binary")).alias("bits"))
    groups = fingerprint_classes(prints.groupBy("bits").agg(F.min("place").alias("place")).checkpoint())
    kept = groups.groupBy("root").agg(F.min("place").alias("place")).select(F.col("place.key").alias(key))
    return numbered.join(kept, key, "left_semi").select(*map(col, docs.columns))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(load_table(spark, data_dir, "documents"))
