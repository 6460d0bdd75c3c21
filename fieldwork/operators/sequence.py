"""Ordered-sequence operators that stay parallel when one entity is huge.

A plain ``Window.partitionBy(entity)`` puts all rows of an entity into one
task, so a single busy entity (a stuck tracker, a door everyone uses) becomes
the whole job. These operators instead partition by ``(entity, chunk)`` where
the chunk is a coarse, order-compatible bucket such as the calendar day, do the
work inside each chunk, and stitch neighbouring chunks together through a
small per-chunk summary table (one row per entity and chunk).

Requirement: ``chunk`` must be non-decreasing along the order, e.g. the date of
the timestamp that leads the order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _record(order: Sequence[str], carry: Sequence[str]) -> Column:
    cols = list(dict.fromkeys([*order, *carry]))
    return F.struct(*[F.col(c) for c in cols])


# Entities with more rows than this are cut into minute chunks instead of days.
HOT_ENTITY_ROWS = 1_000_000


def time_chunks(df: DataFrame, by: Sequence[str], ts: str, out: str = "_chunk",
                hot_rows: int = HOT_ENTITY_ROWS) -> DataFrame:
    """Add an order-compatible chunk column: the day of ``ts``, or its minute for very busy entities.

    Busy entities are found with one map-side-combined count per entity. The
    list is broadcast without a separate size check because its size is bounded
    by construction: at most (rows / ``hot_rows``) keys, e.g. 10 million keys of
    a few bytes for 10^13 rows, and in practice a handful.
    """
    hot = (df.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > hot_rows)
           .select(*by, F.lit(True).alias("_hot")))
    marked = df.join(F.broadcast(hot), list(by), "left")
    # Counted from calendar fields: truncating to a minute would pass through the session time zone.
    day = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")) * 1440
    chunk = F.when(F.col("_hot"), day + F.hour(ts) * 60 + F.minute(ts)).otherwise(day)
    return marked.withColumn(out, chunk).drop("_hot")


def with_neighbours(df: DataFrame, by: Sequence[str], chunk: str, order: Sequence[str],
                    carry: Sequence[str], prev: str | None = "prev",
                    next: str | None = "next") -> DataFrame:
    """Add the previous and/or next row (as structs of ``order + carry``) within each ``by`` group.

    Rows are ordered ascending by ``chunk`` then ``order`` (nulls first). The
    first row of a group gets a null ``prev`` and the last a null ``next``.
    The first and last rows of each chunk are read off the same window (no
    aggregation), so the stitching tables cost one small window each.
    """
    by = list(by)
    # Carried columns also break ties, so every row has one defined position.
    inner = Window.partitionBy(*by, chunk).orderBy(*dict.fromkeys([*order, *carry]))
    out = (df.withColumn("_rec", _record(order, carry))
           .withColumn("_lag", F.lag("_rec").over(inner))
           .withColumn("_lead", F.lead("_rec").over(inner)))
    across = Window.partitionBy(*by).orderBy(chunk)
    keys = [*by, chunk]
    if prev:
        tails = (out.filter(F.col("_lead").isNull())
                 .select(*keys, F.lag("_rec").over(across).alias("_prev_chunk_tail")))
        out = (out.join(tails, keys, "left")
               .withColumn(prev, F.coalesce(F.col("_lag"), F.col("_prev_chunk_tail"))).drop("_prev_chunk_tail"))
    if next:
        heads = (out.filter(F.col("_lag").isNull())
                 .select(*keys, F.lead("_rec").over(across).alias("_next_chunk_head")))
        out = (out.join(heads, keys, "left")
               .withColumn(next, F.coalesce(F.col("_lead"), F.col("_next_chunk_head"))).drop("_next_chunk_head"))
    return out.drop("_rec", "_lag", "_lead")


def fill_forward(df: DataFrame, by: Sequence[str], chunk: str, order: Sequence[str],
                 value: str, out: str) -> DataFrame:
    """``out`` = the last non-null ``value`` at or before each row within its ``by`` group.

    Same chunked layout as :func:`with_neighbours`: a running ``last`` inside
    each chunk, and the carried value of earlier chunks (read off each chunk's
    last row) for rows that have none yet.
    """
    by = list(by)
    ordered = Window.partitionBy(*by, chunk).orderBy(*order)
    running = ordered.rowsBetween(Window.unboundedPreceding, 0)
    filled = (df.withColumn(out, F.last(value, ignorenulls=True).over(running))
              .withColumn("_is_tail", F.lead(F.lit(1)).over(ordered).isNull()))
    across = Window.partitionBy(*by).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    tails = (filled.filter(F.col("_is_tail"))
             .select(*by, chunk, F.last(out, ignorenulls=True).over(across).alias("_carry")))
    return (filled.join(tails, [*by, chunk], "left")
            .withColumn(out, F.coalesce(F.col(out), F.col("_carry"))).drop("_carry", "_is_tail"))


def with_global_row_number(df: DataFrame, order: Sequence[Column | str], name: str = "row_number") -> DataFrame:
    """Number all rows 1, 2, ... in one global order without a single-partition window.

    The data is range-partitioned and sorted in parallel, each row gets its
    position inside its partition, and per-partition row counts (one row per
    partition, a bounded table) turn that into a global number. The sorted data
    is checkpointed first so both passes see the same partitioning.
    """
    from fieldwork.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    # A final random key spreads large groups of fully tied rows (copies) over
    # several range partitions; which copy gets which number does not matter.
    ordered = df.orderBy(*order, F.rand(17)).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    ordered = (ordered.withColumn("_part", F.shiftright("_mid", 33))
               .withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_part"), 33)))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"))
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos") + 1).cast("bigint"))
            .drop("_mid", "_part", "_pos", "_offset"))
