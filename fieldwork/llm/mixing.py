"""Mix sources to target weights by balanced sampling with the cube method.

Every document gets its source's rate: whole copies, and a chance of one more.
The chances move through directions that change neither the number of documents
nor their words, until each is 0 or 1; only a few per source have to be settled
against those totals.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.llm.columns import WORD_PATTERN, col, unused_name
from fieldwork.operators.joins import broadcast_if_small
from fieldwork.session import checkpoint_root
from fieldwork.tables import load_table

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BLOCK_ROWS = 4_096
LANDING_ROWS = 12
SEED = 7
EDGE = 1e-9


def source_targets(totals: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` words to a table of ``source`` and ``source_size``.

    Sources in code point order, null last, take the weights in turn and share
    the words of all. None gets more than ``most`` times its own; what it leaves
    goes to the others by weight. Ordered by limit over weight, the limited
    sources come first, so running sums settle it. The table has one row per
    source, which one task can order.
    """
    everything, ordered = Window.partitionBy(), Window.orderBy("ratio", "number")
    before, rest = ordered.rowsBetween(Window.unboundedPreceding, -1), ordered.rowsBetween(0, Window.unboundedFollowing)
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    rows = totals.withColumn("number", number).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("number") - 1) % len(weights) + 1))
    rows = rows.withColumn("limit", F.lit(float(most)) * F.col("source_size"))
    rows = rows.withColumn("ratio", F.col("limit") / F.col("weight"))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rows = rows.withColumn("share", left / F.sum("weight").over(rest))
    level = F.max(F.when(F.col("share") <= F.col("ratio"), F.col("share"))).over(everything)
    return rows.withColumn("level", level).select(
        "source", "number", "source_size",
        F.when(F.col("share") > F.col("ratio"), F.col("limit")).otherwise(F.col("level") * F.col("weight"))
        .alias("target"))


def flight(chances: np.ndarray, rows: np.ndarray, words: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Move ``chances`` to 0 or 1 with both weighted totals unchanged, until two at most are left between.

    Three open chances always have a direction that keeps the sums of ``rows`` and
    ``words``; a step along it, forth or back with odds that keep each chance's
    mean, closes one of them.
    """
    x, c, t = chances.tolist(), rows.tolist(), words.tolist()
    waiting = [k for k in range(len(x) - 1, -1, -1) if EDGE < x[k] < 1 - EDGE]
    draws, trio = iter(random.random(len(waiting) + 3).tolist()), []
    while True:
        while len(trio) < 3 and waiting:
            trio.append(waiting.pop())
        if len(trio) < 3:
            return np.array(x)
        i, j, k = trio
        move = (c[j] * t[k] - c[k] * t[j], c[k] * t[i] - c[i] * t[k], c[i] * t[j] - c[j] * t[i])
        if not any(move):  # words in proportion to rows: two of them can trade
            move = (c[j], -c[i], 0)
        forth = min((1 - x[a]) / m if m > 0 else x[a] / -m for a, m in zip(trio, move, strict=True) if m)
        back = min(x[a] / m if m > 0 else (1 - x[a]) / -m for a, m in zip(trio, move, strict=True) if m)
        step = forth if next(draws) * (forth + back) < back else -back
        for a, m in zip(trio, move, strict=True):
            x[a] += step * m
            if x[a] < EDGE or x[a] > 1 - EDGE:
                x[a] = float(round(x[a]))
        trio = [a for a in trio if 0 < x[a] < 1]


def landing(chances: np.ndarray, rows: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Settle a few open chances: of all ways within one row of their total, the nearest to their words."""
    ways = (np.arange(1 << len(chances))[:, None] >> np.arange(len(chances))) & 1
    off_rows = np.abs(ways @ rows - chances @ rows)
    off_words = np.abs(ways @ words - chances @ words)
    return ways[np.lexsort((off_rows, off_words, off_rows >= rows.max(initial=1)))[0]].astype(float)


def balanced_copies(units: DataFrame, *, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Replace ``chance`` by 0 or 1 in a table of ``number`` (the source), ``doc_id``, ``rows``, ``words`` and ``chance``.

    Sources are cut into blocks of about ``block_rows`` documents by hash. A block
    leaves two open chances at most; those meet in fewer blocks, round by round,
    until one block per source is left to land. Draws depend on ids alone.
    """
    checkpoint_root(units.sparkSession)
    schema, settled, turn = units.schema, None, 0
    order = ["place", "doc_id", "words", "rows"]

    def settle(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        number, part, last = (int(x) for x in key)
        block = block.sort_values(order, ignore_index=True)
        chances, rows, words = (block[name].to_numpy(float) for name in ("chance", "rows", "words"))
        random = np.random.default_rng([SEED, turn, number, part])
        hold = max(0, len(block) - LANDING_ROWS + 2) if last else len(block)
        chances[:hold] = flight(chances[:hold], rows[:hold], words[:hold], random)
        if last:
            left = np.flatnonzero((chances > 0) & (chances < 1))
            chances[left] = landing(chances[left], rows[left], words[left])
        block["chance"] = chances
        return block[schema.names]

    left = units
    while True:
        counts = left.groupBy("number").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
        dealt = (left.join(broadcast_if_small(counts), "number").withColumn("place", F.xxhash64("doc_id", "words", F.lit(turn)))
                 .withColumns({"part": F.pmod("place", "blocks"), "last": (F.col("blocks") == 1).cast("int")}))
        dealt = dealt.repartition("number", "part")  # blocks of one source go to many tasks
        done = dealt.groupBy("number", "part", "last").applyInPandas(settle, schema).checkpoint()
        closed = done.filter("chance in (0, 1)")
        settled = closed if settled is None else settled.unionByName(closed)
        left, turn = done.filter("chance not in (0, 1)"), turn + 1
        if left.isEmpty():
            return settled


def mix_sources(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """How often the mix takes each document: ``copies``, beside its ``size`` in words and its source's figures.

    One row per distinct id, source and size; ``rows`` tells how many rows of
    ``docs`` it stands for, and these are taken or left together. A null text has
    no words; a null source is a source of its own. Sources without words are left
    out of the mix.
    """
    size = F.regexp_count(F.coalesce(col(text_col), F.lit("")), F.lit(WORD_PATTERN)).cast("long")
    checkpoint_root(docs.sparkSession)
    units = (docs.select(col(id_col).cast("long").alias("doc_id"), col(source_col).cast("string").alias("source"),
                         size.alias("size"))
             .groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows")).checkpoint())
    totals = units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    targets = source_targets(totals, weights, most).withColumnRenamed("source", "its_source").checkpoint()
    units = units.join(targets, F.col("source").eqNullSafe(F.col("its_source"))).drop("its_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = units.withColumn("whole", F.floor(rate + EDGE)).withColumn(
        "chance", F.greatest(F.lit(0.0), rate - F.col("whole"))).withColumn("words", F.col("size") * F.col("rows"))
    return balanced_copies(units).withColumn("copies", (F.col("whole") + F.col("chance")).cast("int")).drop(
        "number", "whole", "chance", "words")


def repeat_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                     source_col: str = "source") -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, with its own columns."""
    size, copies = unused_name(docs, "size"), unused_name(docs, "copies")
    mix = mix_sources(docs, id_col=id_col, text_col=text_col, source_col=source_col).filter("copies > 0").select(
        F.col("doc_id").alias("mix_id"), F.col("source").alias("mix_source"), F.col("size").alias("mix_size"),
        F.col("copies").alias(copies))
    sized = docs.withColumn(size, F.regexp_count(F.coalesce(col(text_col), F.lit("")), F.lit(WORD_PATTERN)))
    joined = sized.join(mix, sized[f"`{id_col}`"].cast("long").eqNullSafe(mix["mix_id"])
                        & sized[f"`{source_col}`"].cast("string").eqNullSafe(mix["mix_source"])
                        & (sized[size] == mix["mix_size"]))
    again = F.explode(F.sequence(F.lit(1), mix[copies]))
    return joined.select(*[sized[f"`{name}`"] for name in docs.columns], again.alias(copies)).drop(copies)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document, repeats counted."""
    mix = mix_sources(load_table(spark, data_dir, "documents"))
    return mix.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int")))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
