"""Column expressions for percentages and histogram binning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AUTO_BINS = 100

# Bin widths 1, 2, 5, 10, 20, 50, ..., enough to cover the full 32-bit integer range.
_NICE_WIDTHS = [step * 10**power for power in range(10) for step in (1, 2, 5)]


def percent(part: Column, whole: Column) -> Column:
    """Return 100 * part / whole, rounded half up to two decimals.

    Integer division avoids floating-point error on ties.
    """
    return F.call_function("div", part * 20_000 + whole, whole * 2) / 100


def floor_to(value: Column, width: Column | int) -> Column:
    """Round `value` down to a multiple of `width`."""
    return F.floor(value / width) * width


def auto_width(lowest: Column, highest: Column) -> Column:
    """Return the smallest bin width (1, 2, 5, 10, ...) that spans the range in `AUTO_BINS` steps."""
    span = highest.cast("long") - lowest
    widths = F.expr(f"array({', '.join(f'{width}L' for width in _NICE_WIDTHS)})")
    return F.array_min(F.filter(widths, lambda width: width * AUTO_BINS >= span))
