"""Areas that two groups of rings have in common, for rings of any shape."""

from __future__ import annotations

import numpy as np


def common_area(first: list, second: list) -> float:
    """Area inside at least one ring of ``first`` and one of ``second``, each ring by the even-odd rule.

    The plane is cut into upright strips at every vertex and crossing, so edges
    never meet within a strip and its covered parts are trapezoids. With the same
    rings twice this is the area of their union. Time grows with the square of
    the number of edges that share a range of x.
    """
    edges = []
    for number, ring in enumerate([*first, *second]):
        ends = np.vstack(ring)
        edges.append(np.column_stack([np.roll(ends, 1, axis=0), ends, np.full(len(ends), number)]))
    low = max(min(e[:, 0].min() for e in group) for group in (edges[:len(first)], edges[len(first):]))
    high = min(max(e[:, 0].max() for e in group) for group in (edges[:len(first)], edges[len(first):]))
    x1, y1, x2, y2, ring_number = np.vstack(edges).T
    left, right = np.minimum(x1, x2) - low, np.maximum(x1, x2) - low
    used = (left < right) & (right > 0) & (left < high - low)
    if low >= high or not used.any():
        return 0.0
    left, right, ring_number = left[used], right[used], ring_number[used].astype(int)
    slope = ((y2 - y1)[used]) / (x2 - x1)[used]
    start = y1[used] - slope * (x1[used] - low)  # height at the first strip
    one, other = np.triu_indices(len(slope), 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        crossings = (start[other] - start[one]) / (slope[one] - slope[other])
    met = (crossings > np.maximum(left[one], left[other])) & (crossings < np.minimum(right[one], right[other]))
    cuts = np.unique(np.clip(np.concatenate([left, right, crossings[met]]), 0, high - low))
    total = 0.0
    for begin, end in zip(cuts[:-1], cuts[1:]):
        middle = (begin + end) / 2
        here = np.flatnonzero((left < middle) & (right > middle))
        height = start[here] + slope[here] * middle
        order = np.argsort(height)
        crossed = ring_number[here][order][:, None] == np.arange(len(edges))
        inside = np.cumsum(crossed, axis=0) % 2 == 1
        both = inside[:, :len(first)].any(axis=1) & inside[:, len(first):].any(axis=1)
        total += (end - begin) * float(np.diff(height[order])[both[:-1]].sum())
    return total
