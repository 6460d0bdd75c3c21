"""Shards from a weighted tree of regions and racks: each level is decided by hash draws.

At every level each child draws a number from the row's key and its own name;
the smallest draw, divided by weight, wins. A child's draws never depend on its
siblings, so a change of weights moves rows only into or out of the subtrees
whose weights change.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.llm.columns import col
from fieldwork.session import checkpoint_root
from fieldwork.tables import load_table

SHARDS = 16
SHARDS_PER_RACK = 4
RACKS_PER_REGION = 2
SLOT_CHUNK_ROWS = 100_000


class Shard(NamedTuple):
    """A leaf of the tree: where it stands and how much it takes."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_layout(shards: int) -> list[Shard]:
    """Shards of equal weight, four to a rack and two racks to a region."""
    return [Shard(k // (SHARDS_PER_RACK * RACKS_PER_REGION), k // SHARDS_PER_RACK, k) for k in range(shards)]


def grown(layout: list[Shard], weight: float = 1.0) -> list[Shard]:
    """``layout`` with one more shard, which takes rows from all others and moves none between them.

    It stands in a region of its own: in an old one it would raise that region's
    weight, and some of the rows drawn in would land beside it.
    """
    return [*layout, Shard(*(max(column) + 1 for column in list(zip(*layout, strict=True))[:3]), weight)]


def draw(key: Column, children: dict[int, float], level: str) -> Column:
    """The child that wins ``key``'s weighted draw."""
    if len(children) == 1:
        return F.lit(next(iter(children)))
    draws = []
    for child, weight in sorted(children.items()):
        chance = (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{level}/{child}")), 11) + 0.5) / float(1 << 53)
        draws.append(F.struct((-F.log(chance) / weight).alias("draw"), F.lit(child).alias("child")))
    return F.least(*draws)["child"]


def shard_of(key: Column, layout: list[Shard]) -> Column:
    """The shard of a row: draw a region, then one of its racks, then one of that rack's shards.

    ``key`` alone decides. A null key draws like a value of its own. Weights must
    be positive.
    """
    regions, racks, shards = defaultdict(float), defaultdict(lambda: defaultdict(float)), defaultdict(dict)
    for leaf in layout:
        regions[leaf.region] += leaf.weight
        racks[leaf.region][leaf.rack] += leaf.weight
        shards[leaf.rack][leaf.shard] = leaf.weight

    def among(parent: Column, choices: dict[int, Column]) -> Column:
        chosen = F.lit(None).cast("int")
        for name, choice in choices.items():
            chosen = F.when(parent == name, choice).otherwise(chosen)
        return chosen

    # The lambda's argument keeps the rack's expression from being written out once per rack.
    region = draw(key, regions, "region")
    rack = among(region, {name: draw(key, inner, "rack") for name, inner in racks.items()})
    return F.transform(F.array(rack), lambda one: among(
        one, {name: draw(key, inner, "shard") for name, inner in shards.items()}))[0]


def with_slots(rows: DataFrame, order: list[str], chunk_rows: int = SLOT_CHUNK_ROWS) -> DataFrame:
    """Add ``slot``, which numbers each shard's rows from 0 without gaps.

    A shard is numbered in chunks of about ``chunk_rows`` rows, chosen by hash, so
    that no task orders a whole shard; each chunk starts where the last one ends.
    """
    chunks = max(1, rows.count() // chunk_rows)
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)))
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "chunk").agg(F.count("*").alias("rows")).select(
        "shard", "chunk", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy(*order)) - 1
    return (rows.withColumn("place", place).join(starts, ["shard", "chunk"])
            .withColumn("slot", (F.col("first") + F.col("place")).cast("long")).drop("chunk", "place", "first"))


def place_documents(docs: DataFrame, layout: list[Shard], *, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Shard and slot of every document, and its shard once the layout has grown by one.

    ``size`` is the text's bytes in UTF-8 plus 1; a null text has none. Rows with
    equal ids share a shard. The narrow rows are kept in the checkpoint folder, so
    texts are read once.
    """
    text = F.coalesce(col(text_col), F.lit("")).cast("binary")
    rows = docs.select(col(id_col).cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    rows = rows.withColumns({"shard": shard_of(F.col("doc_id"), layout),
                             "grown_shard": shard_of(F.col("doc_id"), grown(layout))})
    checkpoint_root(docs.sparkSession)
    return with_slots(rows.checkpoint(), ["doc_id", "size", "text_crc32"])


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents over 16 shards, decided by document id and number of shards alone."""
    placed = place_documents(load_table(spark, data_dir, "documents"), even_layout(SHARDS))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
