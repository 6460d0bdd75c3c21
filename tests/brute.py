"""Plain-Python versions of the geometry rules, used to check the Spark jobs on small tables."""

from __future__ import annotations

import json
import math


def exterior_rings(geometry_text):
    """[(part, ring)] of a GeoJSON Polygon/MultiPolygon text; [] when unusable."""
    if geometry_text is None:
        return []
    try:
        g = json.loads(geometry_text)
    except ValueError:
        return []
    if not isinstance(g, dict):
        return []
    coords = g.get("coordinates")
    if g.get("type") == "Polygon" and coords:
        polys = [coords]
    elif g.get("type") == "MultiPolygon" and coords:
        polys = coords
    else:
        return []
    return [(i, p[0]) for i, p in enumerate(polys) if p]


def inside(ring, x, y) -> bool:
    """Strictly inside by the even-odd rule; boundary points are outside."""
    if x is None or y is None or math.isnan(x) or math.isnan(y):
        return False
    pts = [(p[0], p[1]) for p in ring]
    if len(set(pts)) < 3:
        return False
    n = len(pts)
    crossings = 0
    for i in range(n):
        x1, y1 = pts[i - 1]
        x2, y2 = pts[i]
        cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        if cross == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
            return False
        if (y1 > y) != (y2 > y):
            dy = y2 - y1
            lhs = (x - x1) * dy
            rhs = (x2 - x1) * (y - y1)
            if (lhs < rhs) if dy > 0 else (lhs > rhs):
                crossings += 1
    return crossings % 2 == 1


def zones_of(point, zones):
    """Ids of zones (zone_id, [rings]) containing the point (x, y)."""
    x, y = point
    return sorted({zid for zid, rings in zones if any(inside(r, x, y) for r in rings)})
