"""Planar geometry as native column expressions (no per-row Python).

A ring is ``array<array<double>>`` of ``[x, y]`` vertices (GeoJSON order, so
x is longitude). Rings need not be closed: the last vertex joins the first.
Containment is the even-odd rule with points on an edge or vertex counted as
outside; tests use cross products, never division, so horizontal edges are safe.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POLYGON_COORDS = "array<array<array<double>>>"
MULTIPOLYGON_COORDS = "array<array<array<array<double>>>>"


def geojson_polygons(geometry_text: Column) -> Column:
    """GeoJSON geometry text to ``array<polygon>``; null when not a (Multi)Polygon or unparseable.

    The coordinates are first kept as raw JSON text, then parsed with the schema
    that the geometry type calls for, since the two types nest differently.
    """
    head = F.from_json(geometry_text, "type string, coordinates string")
    coords = head.getField("coordinates")
    kind = head.getField("type")
    return (
        F.when(kind == "Polygon", F.array(F.from_json(coords, POLYGON_COORDS)))
        .when(kind == "MultiPolygon", F.from_json(coords, MULTIPOLYGON_COORDS))
    )


EARTH_RADIUS_M = 6_371_000.0


def great_circle_m(lng1: Column, lat1: Column, lng2: Column, lat2: Column) -> Column:
    """Metres between two points given in degrees, on a sphere."""
    half = (F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
            + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lng2 - lng1) / 2), 2))
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def ring_length_m(ring: Column) -> Column:
    """Metres along a ring of degrees, the closing edge included."""
    n = F.size(ring)

    def leg(i):
        a, b = F.get(ring, F.pmod(i - 1, n)), F.get(ring, i)
        return great_circle_m(a[0], a[1], b[0], b[1])

    legs = F.transform(F.sequence(F.lit(0), n - 1), leg)
    return F.when(n > 1, F.aggregate(legs, F.lit(0.0), lambda total, x: total + x)).otherwise(F.lit(0.0))


def has_area(ring: Column) -> Column:
    """A ring needs three distinct vertices to enclose anything."""
    return F.coalesce(F.size(F.array_distinct(ring)) >= 3, F.lit(False))


def ring_bounds(ring: Column) -> dict[str, Column]:
    """Bounding box of a ring's vertices."""
    xs = F.transform(ring, lambda p: p.getItem(0))
    ys = F.transform(ring, lambda p: p.getItem(1))
    return {
        "min_lng": F.array_min(xs),
        "min_lat": F.array_min(ys),
        "max_lng": F.array_max(xs),
        "max_lat": F.array_max(ys),
    }


def ring_edges(ring: Column) -> Column:
    """Edges of a ring, closing it implicitly, with the deltas and bounds the tests reuse.

    ``array<struct<x1, y1, dx, dy, xlo, xhi, ylo, yhi>>``, computed once per ring.
    """
    n = F.size(ring)

    def edge(i):
        prev = F.element_at(ring, F.when(i == 0, n).otherwise(i))
        cur = F.element_at(ring, i + 1)
        x1, y1, x2, y2 = prev.getItem(0), prev.getItem(1), cur.getItem(0), cur.getItem(1)
        return F.struct(
            x1.alias("x1"), y1.alias("y1"), (x2 - x1).alias("dx"), (y2 - y1).alias("dy"),
            F.least(x1, x2).alias("xlo"), F.greatest(x1, x2).alias("xhi"),
            F.least(y1, y2).alias("ylo"), F.greatest(y1, y2).alias("yhi"),
        )

    return F.transform(F.sequence(F.lit(0), n - 1), edge)


def _on_edge(e: Column, x: Column, y: Column) -> Column:
    return (
        x.between(e["xlo"], e["xhi"]) & y.between(e["ylo"], e["yhi"])
        & (e["dx"] * (y - e["y1"]) == e["dy"] * (x - e["x1"]))
    )


def _crossing(e: Column, x: Column, y: Column) -> Column:
    """1 when a ray from the point towards +x crosses the edge, else 0 (half-open in y)."""
    straddles = (e["ylo"] <= y) & (y < e["yhi"])
    lhs = (x - e["x1"]) * e["dy"]
    rhs = e["dx"] * (y - e["y1"])
    return F.when(straddles & F.when(e["dy"] > 0, lhs < rhs).otherwise(lhs > rhs), 1).otherwise(0)


def inside_edges(edges: Column, x: Column, y: Column, crossed: Column | None = None) -> Column:
    """Strictly inside the ring given by ``edges`` (even-odd rule, boundary outside).

    ``crossed`` counts edges that are known to be crossed and left out. The boundary scan only runs when the crossing count is odd, since an even
    count is outside anyway.
    """
    first = F.lit(0) if crossed is None else crossed
    crossings = F.aggregate(edges, first, lambda acc, e: acc + _crossing(e, x, y))
    return (crossings % 2 == 1) & ~F.exists(edges, lambda e: _on_edge(e, x, y))


def inside_ring(ring: Column, x: Column, y: Column) -> Column:
    """Strictly inside an (optionally unclosed) ring; false for degenerate rings or null points."""
    usable = has_area(ring) & x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
    return F.coalesce(usable & inside_edges(ring_edges(ring), x, y), F.lit(False))


def usable_point(x: Column, y: Column) -> Column:
    """Both coordinates present and numeric."""
    return F.coalesce(x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y), F.lit(False))
