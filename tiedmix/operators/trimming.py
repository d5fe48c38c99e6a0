"""Ranks over whole tables: the value at a place in sorted order, and the density below which points are left out.

The value at a place is found by narrowing a range: each pass aggregates (a quantile sketch proposes
two values, exact counts say between which the place lies) until few values are left to sort. The
table itself is never sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiedmix.functions import kernels

# Values of the narrowed range that are sorted in the end.
SORTED_VALUES = 10_000
SKETCH_ACCURACY = 10_000
# Bins into which a pass over the densities divides a range.
DENSITY_BINS = 1000


def value_at(df: DataFrame, column: str, place: int, n: int):
    """The value at a 0-based place in ascending order, and how many values are smaller.

    ``df`` has ``n`` rows and no NULL in ``column``.
    """
    value = F.col(column)
    left, below, inside = df.select(column), 0, n
    while inside > SORTED_VALUES:
        share, margin = (place - below) / inside, 2 / SKETCH_ACCURACY
        a, b = left.agg(F.percentile_approx(value, [max(0.0, share - margin), min(1.0, share + margin)], SKETCH_ACCURACY)).first()[0]
        counts = left.agg(*[F.count_if(c) for c in (value < a, value <= a, value < b, value <= b)]).first()
        under_a, to_a, under_b, to_b = (below + c for c in counts)
        if place < under_a:
            left, inside = left.where(value < a), under_a - below
        elif place < to_a:
            return a, under_a
        elif place < under_b:
            left, below, inside = left.where((value > a) & (value < b)), to_a, under_b - to_a
        elif place < to_b:
            return b, under_b
        else:
            left, below, inside = left.where(value > b), to_b, inside - (to_b - below)
    values = sorted(r[0] for r in left.collect())
    found = values[place - below]
    return found, below + values.index(found)


def _ordered(value: float | int, to_value: bool = False) -> float | int:
    """The place of a number among all doubles, or the number at a place."""
    bits = value if to_value else int(np.float64(value).view(np.int64))
    bits = bits if bits >= 0 else -(1 << 63) - bits
    return float(np.int64(bits).view(np.float64)) if to_value else bits


def _edges(places: Iterable[int]) -> np.ndarray:
    highest = _ordered(np.finfo(float).max)
    return np.array([_ordered(p, to_value=True) for p in sorted(places) if -highest <= p <= highest])


def _edges_between(lo: float, hi: float) -> np.ndarray:
    """Edges of bins from ``lo`` to ``hi``, evenly spaced among the doubles between them; lower and higher values lie outside."""
    first, last = _ordered(lo), _ordered(hi)
    return _edges({last + 1, *(first - (first - last) * i // DENSITY_BINS for i in range(DENSITY_BINS + 1))})


def _edges_around(value: float) -> np.ndarray:
    """Edges that lie the closer together the nearer they are to a value."""
    at = _ordered(value)
    steps = [int(2 ** (i / 16)) for i in range(16 * 32, 16 * 63)]
    return _edges({at, *(at - s for s in steps), *(at + s for s in steps)})


def density_cuts(points: DataFrame, specs: dict, share: float, sizes: dict, near: dict | None = None,
                 left_out: bool = False) -> dict[int, float]:
    """Per model, the log density that its kept rows reach.

    Left out are the floor(share x N) least likely of a model's N rows (``sizes``), less those as likely as the first
    kept one. ``points`` has ``g`` and ``x``; rows belong to models as in ``kernels.em_stats_fn``.

    All models share the passes. Each pass counts densities in bins and divides the bin that holds the wanted place
    again, until it holds one value. ``near`` has values close to which cuts are expected; a wrong one costs a pass, no more.
    """
    places = {g: math.floor(Fraction(str(share)) * sizes.get(g, 0)) for g in specs}
    cuts = {g: -math.inf for g, place in places.items() if not place}
    whole = np.finfo(float)
    edges = {g: _edges_around(near[g]) if near and math.isfinite(near.get(g, math.inf)) else _edges_between(whole.min, whole.max)
             for g in specs if g not in cuts}
    while edges:
        bins = points.mapInArrow(kernels.density_bins_fn({g: specs[g] for g in edges}, edges, left_out), kernels.DENSITY_BINS_SCHEMA)
        table = bins.groupBy("g", "bin").agg(F.sum("n").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi")).toArrow()
        codes, numbers, *columns = (c.to_numpy() for c in table.columns)
        order = np.lexsort((numbers, codes))
        for g in list(edges):
            n, lo, hi = (c[order[codes[order] == g]] for c in columns)
            found = np.searchsorted(np.cumsum(n), places[g], side="right")
            if lo[found] == hi[found]:
                cuts[g] = float(lo[found])
                del edges[g]
            else:
                edges[g] = _edges_between(lo[found], hi[found])
    return cuts
