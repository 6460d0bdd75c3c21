"""A trie of conversations: every opening that conversations share is one node.

Nodes are known by a hash of their turns, so equal openings meet in one grouping
and no conversation is ever held whole. Totals of subtrees are rolled up in
bands of fixed height: nodes add to their ancestors in the same band, then the
totals of the bands' top nodes are rolled up in the same way and added to
everything above them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.session import checkpoint_root

BAND = 16
CHUNK_TURNS = 1_024
IDS_PER_PIECE = 4_096
NODE = "node"


def turn_hashes(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 1), ``one``, ``other`` and ``bytes`` of every turn in ``conv_id, turn, role, text``.

    Turns are ordered by number, missing numbers first; turns with equal numbers
    by those hashes. Two 64-bit hashes stand for role and text, nulls being empty; the
    text goes no further. Rows without a conversation are left out. Places are
    counted per chunk of turn numbers, so no conversation is ordered in one task.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    rows = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.coalesce(F.floor(F.col("turn") / CHUNK_TURNS), F.lit(-1 << 62)).cast("long").alias("chunk"),
        F.xxhash64(role, text).alias("one"), F.xxhash64(F.lit(1), role, text).alias("other"),
        F.octet_length(text).cast("long").alias("bytes"))
    earlier = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("conv_id", "chunk").agg(F.count("*").alias("size")).select(
        "conv_id", "chunk", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("conv_id", "chunk").orderBy("turn", "one", "other")
    return rows.withColumn("number", F.row_number().over(within)).join(sizes, ["conv_id", "chunk"]).select(
        "conv_id", (F.col("before") + F.col("number")).alias("place"), "one", "other", "bytes")


def paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The nodes that each conversation passes: ``conv_id``, ``place``, ``node``, ``above`` and ``bytes`` of the last turn.

    ``turns`` is like the result of :func:`turn_hashes`. Every conversation in
    ``conversations`` starts at the root, place 0. A node's hash combines those of
    its turns and their places by exclusive or, so runs of turns combine first.
    """
    hashes = ("one", "other")
    rows = turns.select("conv_id", "place", F.floor((F.col("place") - 1) / CHUNK_TURNS).alias("chunk"),
                        *[F.xxhash64("place", name).alias(name) for name in hashes], "bytes")
    earlier = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy("conv_id", "chunk").agg(*[F.bit_xor(name).alias(name) for name in hashes]).select(
        "conv_id", "chunk", *[F.coalesce(F.bit_xor(name).over(earlier), F.lit(0)).alias(f"{name}_before")
                              for name in hashes])
    so_far = Window.partitionBy("conv_id", "chunk").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.join(chunks, ["conv_id", "chunk"]).withColumns(
        {f"{name}_now": F.bit_xor(name).over(so_far).bitwiseXOR(F.col(f"{name}_before")) for name in hashes})
    node = F.struct(*[F.col(f"{name}_now").alias(name) for name in hashes])
    above = F.struct(*[F.col(f"{name}_now").bitwiseXOR(F.col(name)).alias(name) for name in hashes])
    root = F.struct(*[F.lit(0).cast("long").alias(name) for name in hashes])
    return rows.select("conv_id", "place", node.alias(NODE), above.alias("above"), "bytes").unionByName(
        conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).cast("long").alias("place"),
                             root.alias(NODE), F.lit(None).cast("struct<one: long, other: long>").alias("above"),
                             F.lit(0).cast("long").alias("bytes")).distinct())


def subtree_totals(steps: DataFrame, values: DataFrame, names: Sequence[str], deepest: int,
                   height: int = BAND) -> DataFrame:
    """``node`` and the sums of the columns ``names`` of ``values`` over each node's subtree, itself included.

    ``steps`` holds ``conv_id``, ``place``, ``node`` and ``above``, the node one place
    earlier. A node adds to at most ``height`` ancestors, and the top nodes of the
    bands form a smaller trie of ``deepest / height`` places, treated alike.
    """
    band = Window.partitionBy("conv_id", F.floor(F.col("place") / height)).orderBy("place")
    lineage = steps.withColumn("lineage", F.collect_list(NODE).over(band)).groupBy(NODE).agg(
        F.min("above").alias("above"), F.min("place").alias("place"), F.min("lineage").alias("lineage"))
    lineage = lineage.checkpoint() if deepest >= height else lineage
    sums = [F.sum(name).alias(name) for name in names]
    totals = lineage.join(values, NODE).select(F.explode("lineage").alias(NODE), *names).groupBy(NODE).agg(*sums)
    if deepest < height:
        return totals
    totals = totals.checkpoint()
    tops = lineage.filter(F.col("place") % height == 0)
    upper = steps.filter(F.col("place") % height == 0).select("conv_id", (F.col("place") / height).cast("long").alias("place"),
                                                              NODE)
    before = Window.partitionBy("conv_id").orderBy("place")
    upper = upper.withColumn("above", F.lag(NODE).over(before))
    complete = subtree_totals(upper, totals.join(tops.select(NODE), NODE), names, deepest // height, height)
    hanging = tops.filter("place > 0").select(NODE, "above").join(complete, NODE).groupBy("above").agg(*sums)
    carried = hanging.withColumnRenamed("above", NODE).join(lineage.select(NODE, "lineage"), NODE).select(
        F.explode("lineage").alias(NODE), *names)
    return totals.unionByName(carried).groupBy(NODE).agg(*sums)


def joined_digests(members: DataFrame) -> DataFrame:
    """``node`` and the SHA-256 of its comma-joined ``conv_id`` in ascending order.

    Ids are joined in pieces of neighbouring numbers, each in its own task. Only
    these pieces are hashed one after another, so a node with any number of
    conversations needs no more memory than one piece.
    """
    pieces = members.groupBy(NODE, F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for now, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if now != node:
                    done += [(node, state.hexdigest())] if state else []
                    node, state = now, hashlib.sha256(ids.encode())
                else:
                    state.update(f",{ids}".encode())
            yield table(done)
        if state:
            yield table([(node, state.hexdigest())])

    def table(rows: list[tuple[dict, str]]) -> pa.RecordBatch:
        kind = pa.struct([("one", pa.int64()), ("other", pa.int64())])
        return pa.RecordBatch.from_arrays([pa.array([node for node, _ in rows], kind),
                                           pa.array([text for _, text in rows], pa.string())], [NODE, "digest"])

    ordered = pieces.repartition(NODE).sortWithinPartitions(NODE, "piece").select(NODE, "ids")
    return ordered.mapInArrow(digest, "node struct<one: long, other: long>, digest string")


def trie_nodes(turns: DataFrame, conversations: DataFrame | None = None, *, height: int = BAND) -> DataFrame:
    """One row per distinct opening of the conversations, the empty one included.

    ``turns`` is like the result of :func:`turn_hashes`; ``conversations`` may name
    more, without turns. ``conv_id`` is the smallest member, ``parent_conv_id`` that
    of the opening one turn shorter (null at the root), ``n_convs`` counts members,
    ``n_children`` longer openings by one turn, and ``n_leaves`` openings below that
    end there. ``saved_tokens`` is what sharing saves in the subtree: the last text's
    bytes for every member but one. ``ends_sha256`` digests the ids of conversations
    that end at the node. Without conversations there is no node.
    """
    checkpoint_root(turns.sparkSession)
    named = turns if conversations is None else conversations
    steps = paths(turns, named.select("conv_id")).checkpoint()
    deepest = steps.agg(F.max("place")).first()[0] or 0
    nodes = steps.groupBy(NODE).agg(
        F.min("conv_id").alias("conv_id"), F.min("place").alias("depth"), F.min("above").alias("above"),
        F.count("*").alias("n_convs"), F.min("bytes").alias("bytes")).checkpoint()
    children = nodes.groupBy(F.col("above").alias(NODE)).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    values = nodes.select(NODE, (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                          ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"))
    totals = subtree_totals(steps.select("conv_id", "place", NODE, "above"), values, ["n_leaves", "saved_tokens"],
                            deepest, height)
    last = steps.groupBy("conv_id").agg(F.max_by(NODE, "place").alias(NODE))
    parents = nodes.select(F.col(NODE).alias("above"), F.col("conv_id").alias("parent_conv_id"))
    # The root and other common openings have many children: adaptive execution splits their side of this join.
    return (nodes.join(totals, NODE).join(joined_digests(last), NODE, "left").join(parents, "above", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("digest", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256")))
