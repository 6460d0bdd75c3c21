"""Grid-indexed point-in-polygon matching as equi-joins.

A containment join is a nested loop if written directly. Instead every zone
is placed on a square grid whose cell size is a power of two times a base
size, chosen per zone so that the zone's bounding box spans at most 2 x 2
cells. A point looks up its cell at each grid level in use (a handful) with
an equi-join, gets the short list of zones registered in that cell, and the
exact even-odd test runs only against those. Every zone lives on exactly one
level and is listed once per cell, so a point meets each zone at most once.

A cell keeps only the edges of a zone that it needs: those that touch it, and
those beside it that a ray from the cell may cross or miss. Edges that every such
ray crosses are just counted. Cells in which many edges meet are divided into four,
again and again, so zones crowded into one place end up in cells of their own size.

The cell table has one row per cell and zone. It is checkpointed once and
broadcast after a size check, otherwise the joins shuffle on the cell key, where
adaptive execution splits a crowded cell.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.functions.geometry import has_area, inside_edges, ring_edges, usable_point
from fieldwork.operators.joins import BROADCAST_BYTE_LIMIT
from fieldwork.session import checkpoint_root

# Size of an undivided cell at least, in coordinate units (degrees for WGS84 data).
BASE_CELL = 0.005
# Cells with more edges are divided, down to this level (about half a metre).
CROWDED_EDGES = 512
FINEST_LEVEL = -10
SLACK = 1e-9  # coordinate units, beyond any rounding
# Memory that an edge of a zone takes in a broadcast cell, and a zone without its edges.
EDGE_BYTES, ZONE_BYTES = 64, 160
CELL = ["level", "cx", "cy"]


@dataclass
class ZoneIndex:
    cells: DataFrame  # level, cx, cy, zone_id, parts: array<struct<bbox, crossed, edges>>
    levels: list[int]
    base: float
    bounds: tuple[float, float, float, float]  # least and greatest x, least and greatest y of all zones
    small: bool  # the cells can be broadcast

    def cell_size(self, level: int) -> float:
        return self.base * (2.0 ** level)

    def near(self, x: Column, y: Column) -> Column:
        """True for usable points within the zones' common bounding box; no other point is in a zone."""
        x_low, x_high, y_low, y_high = self.bounds
        return usable_point(x, y) & x.between(x_low, x_high) & y.between(y_low, y_high)

    @cached_property
    def whole_cells(self) -> DataFrame:
        """One row per cell, with ``candidates``: its zones and their parts."""
        return self.cells.groupBy(*CELL).agg(F.collect_list(F.struct("zone_id", "parts")).alias("candidates")).checkpoint()

    def sized(self, cells: DataFrame) -> DataFrame:
        return F.broadcast(cells) if self.small else cells


def _borders(base: float) -> tuple[Column, Column, Column, Column]:
    """Least and greatest x, least and greatest y of the row's cell."""
    size = F.lit(base) * F.pow(F.lit(2.0), F.col("level"))
    left, low = F.col("cx") * size - SLACK, F.col("cy") * size - SLACK
    return left, left + size + 2 * SLACK, low, low + size + 2 * SLACK


def _clipped(part: Column, base: float) -> Column:
    """``part`` with only the edges that the row's cell needs."""
    left, right, low, high = _borders(base)
    beyond = lambda e: (e["xlo"] > right) & (e["ylo"] <= low) & (e["yhi"] > high)  # crossed by every ray from the cell
    needed = lambda e: (e["xhi"] >= left) & (e["yhi"] >= low) & (e["ylo"] <= high) & ~beyond(e)
    crossed = (part["crossed"] + F.size(F.filter(part["edges"], beyond))) % 2
    return F.struct(*[part[name].alias(name) for name in ("xlo", "xhi", "ylo", "yhi")], crossed.alias("crossed"),
                    F.filter(part["edges"], needed).alias("edges"))


def _divide_crowded(cells: DataFrame, base: float) -> DataFrame:
    """Cut cells with too many edges into four until none is left, or they are as small as cells get."""
    while True:
        crowded = cells.groupBy(*CELL).agg(F.sum(F.size("part.edges")).alias("edges")).filter(
            (F.col("edges") > CROWDED_EDGES) & (F.col("level") > FINEST_LEVEL)).select(*CELL)
        if crowded.isEmpty():
            return cells
        corner = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (0, 1) for j in (0, 1)]))
        quarters = cells.join(crowded, CELL).withColumn("corner", corner).select(
            (F.col("level") - 1).alias("level"), (2 * F.col("cx") + F.col("corner.i")).alias("cx"),
            (2 * F.col("cy") + F.col("corner.j")).alias("cy"), "zone_id", "part")
        cells = cells.join(crowded, CELL, "left_anti").unionByName(_needed(quarters, base)).checkpoint()


def _needed(cells: DataFrame, base: float) -> DataFrame:
    """The cells with clipped parts, without those that no point of the part can be in."""
    left, right, low, high = _borders(base)
    meets = ((F.col("part.xlo") <= right) & (F.col("part.xhi") >= left)
             & (F.col("part.ylo") <= high) & (F.col("part.yhi") >= low))
    return cells.filter(meets).withColumn("part", _clipped(F.col("part"), base)).filter(
        (F.size("part.edges") > 0) | (F.col("part.crossed") == 1))


def build_zone_index(rings: DataFrame, base: float = BASE_CELL) -> ZoneIndex:
    """Index exterior rings (``zone_id, ring, min_lng, min_lat, max_lng, max_lat``) on a grid."""
    checkpoint_root(rings.sparkSession)
    usable = rings.filter(has_area(F.col("ring")))
    extent = (usable.groupBy("zone_id")
              .agg(F.greatest(F.max("max_lng") - F.min("min_lng"), F.max("max_lat") - F.min("min_lat")).alias("_ext")))
    level = F.greatest(F.lit(0), F.ceil(F.log2(F.greatest(F.col("_ext"), F.lit(base)) / F.lit(base)))).cast("int")
    levelled = usable.join(extent.select("zone_id", level.alias("level")), "zone_id")
    cell = F.lit(base) * F.pow(F.lit(2.0), F.col("level"))
    placed = (levelled
              .withColumn("cx", F.explode(F.sequence(F.floor(F.col("min_lng") / cell), F.floor(F.col("max_lng") / cell))))
              .withColumn("cy", F.explode(F.sequence(F.floor(F.col("min_lat") / cell), F.floor(F.col("max_lat") / cell))))
              .select(*CELL, "zone_id", F.struct(
                  F.col("min_lng").alias("xlo"), F.col("max_lng").alias("xhi"), F.col("min_lat").alias("ylo"),
                  F.col("max_lat").alias("yhi"), F.lit(0).alias("crossed"), ring_edges(F.col("ring")).alias("edges")).alias("part")))
    # The index is derived from the zone table alone and is reused, so it is written to the shared checkpoint folder.
    parts = _divide_crowded(_needed(placed, base).checkpoint(), base)
    # One small job gives the grid levels in use, the zones' extent and the table's size.
    per_level = parts.groupBy("level").agg(
        F.sum(F.size("part.edges") * EDGE_BYTES + ZONE_BYTES).alias("bytes"),
        F.min("part.xlo").alias("x_low"), F.max("part.xhi").alias("x_high"),
        F.min("part.ylo").alias("y_low"), F.max("part.yhi").alias("y_high")).collect()
    bounds = tuple(pick((row[name] for row in per_level), default=0.0) for pick, name in
                   ((min, "x_low"), (max, "x_high"), (min, "y_low"), (max, "y_high")))
    cells = parts.groupBy(*CELL, "zone_id").agg(F.collect_list("part").alias("parts")).checkpoint()
    return ZoneIndex(cells=cells, levels=sorted(row["level"] for row in per_level), base=base, bounds=bounds,
                     small=sum(row["bytes"] for row in per_level) <= BROADCAST_BYTE_LIMIT)


def _inside(parts: Column, x: Column, y: Column) -> Column:
    """In any of a zone's parts. Most fail by their bounding box, before any edge is looked at."""
    return F.exists(parts, lambda p: (x > p["xlo"]) & (x < p["xhi"]) & (y > p["ylo"]) & (y < p["yhi"])
                    & inside_edges(p["edges"], x, y, p["crossed"]))


def zones_containing(points: DataFrame, index: ZoneIndex, x: Column, y: Column, out: str = "zones") -> DataFrame:
    """Add ``out``: ids of the zones whose exterior ring strictly contains the point ``(x, y)``.

    One row per input row is kept (left joins on unique cell keys), so copies
    of a point stay separate rows. A cell's zones meet in one row here, each with
    the few edges it has left; those that cover the cell have none.
    """
    if not index.levels:
        return points.withColumn(out, F.array().cast("array<bigint>"))
    cells = index.whole_cells
    cand_type = cells.schema["candidates"].dataType
    finite = index.near(x, y)
    df = points
    cand_cols = []
    for level in index.levels:
        size = index.cell_size(level)
        px, py, cx, cy, cand = (f"_{name}{level}" for name in ("px", "py", "cx", "cy", "cand"))
        table = index.sized(cells.filter(F.col("level") == level)
                            .select(F.col("cx").alias(cx), F.col("cy").alias(cy), F.col("candidates").alias(cand)))
        df = (df.withColumn(px, F.when(finite, F.floor(x / F.lit(size))))
              .withColumn(py, F.when(finite, F.floor(y / F.lit(size)))))
        df = df.join(table, (df[px] == table[cx]) & (df[py] == table[cy]), "left").drop(px, py, cx, cy)
        cand_cols.append(F.coalesce(F.col(cand), F.array().cast(cand_type)))
    candidates = F.flatten(F.array(*cand_cols))
    hits = F.filter(candidates, lambda z: _inside(z["parts"], x, y))
    return (df.withColumn(out, F.transform(hits, lambda z: z["zone_id"]))
            .drop(*[f"_cand{level}" for level in index.levels]))


def zone_matches(points: DataFrame, index: ZoneIndex, x: Column, y: Column, out: str = "zone_id") -> DataFrame:
    """One row per (point, zone strictly containing it); points inside no zone give no row.

    Each point is expanded to one cell key per grid level and meets the cell
    table in a single equi-join, so no per-point candidate lists are built.
    A zone lives on one level and appears once per cell, so no pair repeats.
    """
    if not index.levels:
        return points.withColumn(out, F.lit(None).cast("bigint")).filter(F.lit(False))
    finite = index.near(x, y)
    keys = F.array(*[F.struct(F.lit(level).alias("level"),
                              F.floor(x / F.lit(index.cell_size(level))).alias("cx"),
                              F.floor(y / F.lit(index.cell_size(level))).alias("cy"))
                     for level in index.levels])
    probes = points.filter(finite).withColumn("_key", F.explode(keys))
    probes = (probes.withColumn("_level", F.col("_key.level")).withColumn("_cx", F.col("_key.cx"))
              .withColumn("_cy", F.col("_key.cy")).drop("_key"))
    cells = index.cells.select(F.col("level").alias("_level"), F.col("cx").alias("_cx"), F.col("cy").alias("_cy"),
                               F.col("zone_id").alias("_zone"), F.col("parts").alias("_parts"))
    pairs = probes.join(index.sized(cells), ["_level", "_cx", "_cy"]).drop("_level", "_cx", "_cy")
    return pairs.filter(_inside(F.col("_parts"), x, y)).withColumn(out, F.col("_zone")).drop("_zone", "_parts")


def neighbouring_zones(index: ZoneIndex) -> DataFrame:
    """Pairs ``zone_id`` < ``other_id`` that share a cell, which all zones with a common area do.

    Zones lie on grids of different sizes, so each cell also looks for zones in the
    coarser cells around it.
    """
    cells = index.cells.select(*CELL, "zone_id")
    coarser = F.filter(F.lit(index.levels).cast("array<int>"), lambda level: level >= F.col("level"))
    width = F.pow(F.lit(2.0), F.col("around") - F.col("level"))
    around = cells.withColumn("around", F.explode(coarser)).select(
        F.col("around").alias("level"), F.floor(F.col("cx") / width).alias("cx"), F.floor(F.col("cy") / width).alias("cy"),
        F.col("zone_id").alias("found"))
    return (around.distinct().join(cells, CELL).filter("found != zone_id")
            .select(F.least("found", "zone_id").alias("zone_id"), F.greatest("found", "zone_id").alias("other_id")).distinct())
