"""Histogram bin expressions.

Bins are centred on a grid and closed on the right, as the usual plotting
convention does: bin ``k`` holds ``(k - 0.5)·w < x - origin <= (k + 0.5)·w``.
A fuzz of 1e-8 bins keeps values that lie on an edge in the bin below, even
when floating-point division puts them a hair above it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FUZZ = 1e-8


def thirty_bin_rule(x: Column, lo: Column, hi: Column, bins: int = 30) -> tuple[Column, Column]:
    """Return (bin index, bin centre) for ``bins`` bins spanning ``lo`` .. ``hi``.

    ``w = (hi - lo) / (bins - 1)`` so that ``lo`` and ``hi`` are bin centres;
    ``lo`` falls in bin 0. When ``hi == lo`` everything is bin 0.
    """
    w = (hi - lo) / F.lit(bins - 1)
    raw = F.ceil((x - lo) / w - F.lit(0.5) - F.lit(FUZZ))
    k = F.when(hi == lo, F.lit(0)).otherwise(F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)))
    k = k.cast("int")
    center = F.when(hi == lo, lo).otherwise(lo + k * w)
    return k, center


def center_width_bin(x: Column, smallest: Column, width: float) -> Column:
    """Bin index for bins of ``width`` centred on its multiples.

    Right-closed, except that the smallest value, when it lies exactly on an
    edge, goes to the bin above it.
    """
    w = F.lit(float(width))
    regular = F.ceil(x / w - F.lit(0.5) - F.lit(FUZZ))
    floor_of_smallest = F.floor(smallest / w - F.lit(0.5) + F.lit(FUZZ)) + F.lit(1)
    return F.greatest(regular, floor_of_smallest)
