"""Join helpers: size-checked broadcast and rank-based pairing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table, in rows, that is copied to every task. Beyond it the
# join shuffles on its keys and adaptive execution splits skewed partitions.
BROADCAST_ROW_LIMIT = 2_000_000
# A side whose planned size (Spark's own estimate from file sizes, the same one
# its automatic broadcast uses) is below this is broadcast without counting.
BROADCAST_BYTE_LIMIT = 32 * 1024 * 1024


def planned_bytes(df: DataFrame) -> int | None:
    """Spark's size estimate for a DataFrame's optimized plan, if it is available."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                       max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when its size is known to be small.

    First the planned size is checked (no job runs); when that estimate is
    missing or large, at most ``max_rows + 1`` rows are counted and measured, so
    the check stays cheap even when the table turns out to be large. Large
    tables are returned unmarked and joined by shuffling.
    """
    estimate = planned_bytes(df)
    if estimate is not None and estimate <= max_bytes:
        return F.broadcast(df)
    width = sum((F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) for c in df.columns), F.lit(8))
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(width.cast("bigint"))).first()
    return F.broadcast(df) if rows <= max_rows and (size or 0) <= max_bytes else df


def zip_by_rank(left: DataFrame, right: DataFrame, rank_col: str) -> DataFrame:
    """Pair the k-th row of ``left`` with the k-th row of ``right`` by a shared rank column.

    Surplus rows of the longer side are dropped (inner join on the rank).
    """
    return left.join(right, on=rank_col, how="inner")
