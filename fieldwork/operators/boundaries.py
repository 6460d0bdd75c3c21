"""Which zone boundaries lie within a radius of its own around each point, and which is nearest.

Boundaries are cut over grids of several cell sizes. A point uses the grid whose
cells are at least twice its radius wide, and each cell lists the edges up to half
a cell beyond its border. So a point looks up one cell, which holds every edge that
its circle can touch. The cell table has one row per cell and zone, with only
the edges near that cell: a crowded cell is many rows, not a large one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.functions.geometry import has_area, inside_edges, ring_edges, usable_point
from fieldwork.operators.joins import broadcast_if_small
from fieldwork.session import checkpoint_root

METRES_PER_DEGREE = 111_320.0
FINEST_CELL = 0.005  # degrees
GRIDS = 18  # the coarsest has cells wider than the globe
SLACK = 1e-9  # degrees, beyond any rounding


def boundary_cells(edges: DataFrame) -> DataFrame:
    """``grid``, ``cx``, ``cy``, ``zone_id`` and the ``near`` edges, from one row per zone and edge.

    An edge is followed column by column, so a long one is listed along its course
    and not in its whole bounding box.
    """
    edge, size = F.col("edge"), F.lit(FINEST_CELL) * F.pow(F.lit(2.0), F.col("grid"))
    reach = F.col("size") / 2 + SLACK
    columns = (edges.withColumn("grid", F.explode(F.sequence(F.lit(0), F.lit(GRIDS - 1)))).withColumn("size", size)
               .withColumn("cx", F.explode(F.sequence(F.floor((edge["xlo"] - reach) / F.col("size")),
                                                      F.floor((edge["xhi"] + reach) / F.col("size"))))))
    left, right = F.col("cx") * F.col("size") - reach, (F.col("cx") + 1) * F.col("size") + reach

    def height(x: Column) -> Column:
        along = F.least(F.greatest(x, edge["xlo"]), edge["xhi"])
        return edge["y1"] + edge["dy"] * (along - edge["x1"]) / edge["dx"]

    steep = edge["dx"] == 0
    ends = [F.when(steep, edge["ylo"]).otherwise(F.least(height(left), height(right))),
            F.when(steep, edge["yhi"]).otherwise(F.greatest(height(left), height(right)))]
    cells = columns.withColumn("cy", F.explode(F.sequence(F.floor((ends[0] - reach) / F.col("size")),
                                                          F.floor((ends[1] + reach) / F.col("size")))))
    return cells.groupBy("grid", "cx", "cy", "zone_id").agg(F.collect_list("edge").alias("near"))


def boundary_index(rings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The usable ``rings`` as ``zone_id`` and ``edges``, and their boundary cells."""
    checkpoint_root(rings.sparkSession)
    parts = rings.filter(has_area(F.col("ring"))).select("zone_id", ring_edges(F.col("ring")).alias("edges")).checkpoint()
    return parts, boundary_cells(parts.select("zone_id", F.explode("edges").alias("edge"))).checkpoint()


def placed(points: DataFrame, x: Column, y: Column, radius: Column) -> DataFrame:
    """``points`` with the ``grid``, ``cx`` and ``cy`` of the cell that lists all edges within ``radius`` metres."""
    narrow = F.greatest(F.abs(F.cos(F.radians(y))), F.lit(1e-12))
    degrees = radius / (METRES_PER_DEGREE * narrow)
    grid = F.greatest(F.lit(0), F.least(F.lit(GRIDS - 1), F.ceil(F.log2(2 * degrees / FINEST_CELL)))).cast("int")
    size = F.lit(FINEST_CELL) * F.pow(F.lit(2.0), F.col("grid"))
    return points.withColumn("grid", grid).withColumn("cx", F.floor(x / size)).withColumn("cy", F.floor(y / size))


def edge_distance(edge: Column, x: Column, y: Column) -> Column:
    """Metres from a point to an edge, planar around the point."""
    ax, ay = (edge["x1"] - x) * METRES_PER_DEGREE * F.cos(F.radians(y)), (edge["y1"] - y) * METRES_PER_DEGREE
    dx, dy = edge["dx"] * METRES_PER_DEGREE * F.cos(F.radians(y)), edge["dy"] * METRES_PER_DEGREE
    length = dx * dx + dy * dy
    share = F.when(length > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), -(ax * dx + ay * dy) / length))).otherwise(0.0)
    return F.hypot(ax + share * dx, ay + share * dy)


def near_boundaries(points: DataFrame, rings: DataFrame, x: Column, y: Column, radius: Column) -> DataFrame:
    """One row per point and zone whose boundary is nearer than ``radius`` metres, with ``inside``.

    ``x`` and ``y`` are degrees of longitude and latitude; distances are planar
    around the point. ``rings`` has ``zone_id`` and ``ring``; a zone's boundary is all
    of its rings, and rings without an area have none. ``inside`` tells whether the
    point is strictly within one of them. Points without coordinates or radius give
    no row; copies of a point give a row each.
    """
    parts, cells = boundary_index(rings)
    near = (placed(points.filter(usable_point(x, y) & (radius > 0)), x, y, radius)
            .join(broadcast_if_small(cells), ["grid", "cx", "cy"])
            .filter(F.exists("near", lambda edge: edge_distance(edge, x, y) < radius)))
    zones = parts.groupBy("zone_id").agg(F.collect_list("edges").alias("zone_edges"))
    return (near.join(broadcast_if_small(zones), "zone_id")
            .withColumn("inside", F.exists("zone_edges", lambda edges: inside_edges(edges, x, y)))
            .drop("grid", "cx", "cy", "near", "zone_edges"))


def nearest_boundaries(positions: DataFrame, rings: DataFrame, x: str, y: str, tie: float = 0.001) -> DataFrame:
    """``zone_id`` and ``distance_m`` of the zone whose boundary is nearest to each position, however far.

    ``positions`` are distinct pairs of ``x`` and ``y`` in degrees. The finest cell
    around a position that lists any edge gives a distance to stay within; the
    cell for that radius then holds the nearest edge. Of the zones within ``tie``
    metres of the least distance the lowest counts. Without usable rings there
    are no rows.
    """
    _, cells = boundary_index(rings)
    box = [pick(f"near.{side}").alias(side) for side, pick in
           (("xlo", F.array_min), ("xhi", F.array_max), ("ylo", F.array_min), ("yhi", F.array_max))]
    cells = broadcast_if_small(cells.select("*", *box))
    px, py = F.col(x), F.col(y)
    distance = F.array_min(F.transform("near", lambda edge: edge_distance(edge, px, py)))

    finest = positions.select(x, y, F.floor(px / FINEST_CELL).alias("x0"), F.floor(py / FINEST_CELL).alias("y0"))
    width = F.pow(F.lit(2.0), F.col("grid"))
    around = (finest.select("x0", "y0").distinct().withColumn("grid", F.explode(F.sequence(F.lit(0), F.lit(GRIDS - 1))))
              .withColumn("cx", F.floor(F.col("x0") / width)).withColumn("cy", F.floor(F.col("y0") / width)))
    first = F.min(F.struct("grid", "cx", "cy")).alias("cell")
    filled = around.join(cells, ["grid", "cx", "cy"], "left_semi").groupBy("x0", "y0").agg(first)
    reached = (finest.join(filled, ["x0", "y0"]).select(x, y, "cell.*").join(cells, ["grid", "cx", "cy"])
               .groupBy(x, y).agg(F.min(distance).alias("reach")))

    radius = F.col("reach") + 2 * tie
    beside = F.greatest(F.col("xlo") - px, px - F.col("xhi"), F.lit(0.0))
    above = F.greatest(F.col("ylo") - py, py - F.col("yhi"), F.lit(0.0))
    # Most zones are ruled out by the box around their edges, without a look at any edge.
    box_distance = METRES_PER_DEGREE * F.hypot(beside * F.cos(F.radians(py)), above)
    zones = (placed(reached, px, py, radius).join(cells, ["grid", "cx", "cy"]).filter(box_distance < radius)
             .select(x, y, "zone_id", distance.alias("distance_m"), radius.alias("radius"))
             .filter("distance_m < radius"))
    least = F.min("distance_m").over(Window.partitionBy(x, y))
    return (zones.withColumn("least", least).filter(F.col("distance_m") <= F.col("least") + tie)
            .groupBy(x, y).agg(F.min("zone_id").alias("zone_id"), F.min("least").alias("distance_m")))
