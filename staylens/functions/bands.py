"""Helpers for binning numeric values into labelled bands."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bands:
    """Labelled, right-closed bins. Band ``n`` (1-based) covers ``(edges[n - 1], edges[n]]``."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def number_of(self, value: Column) -> Column:
        """Return the 1-based band number for ``value``, or null if it is out of range."""
        in_range = (value > self.edges[0]) & (value <= self.edges[-1])
        return F.when(in_range, band_number(value, self.edges[1:-1]))


# Reporting bands for age (years) and length of stay (days).
AGE_BANDS = Bands(
    (0, 18, 35, 50, 65, 80, 120), ("0-18", "19-35", "36-50", "51-65", "66-80", "81+")
)
STAY_LENGTH_BANDS = Bands(
    (0, 1, 3, 7, 14, 30, 100),
    ("1 day", "2-3 days", "4-7 days", "8-14 days", "15-30 days", "30+ days"),
)


def band_number(
    value: Column, inner_edges: tuple[float, ...], tolerance: float = 0.0
) -> Column:
    """Return the band number: one plus the number of edges that ``value`` exceeds by more than ``tolerance``."""
    return sum(
        ((value > edge + tolerance).cast("int") for edge in inner_edges), F.lit(1)
    )


def equal_width_edges(
    min_value: float, max_value: float, band_count: int
) -> tuple[float, ...]:
    """Return equal-width bin edges. The first edge is lowered by 0.1% of the range to include ``min_value``."""
    value_range = max_value - min_value
    inner_edges = (
        min_value + value_range * i / band_count for i in range(1, band_count)
    )
    return (min_value - value_range * 0.001, *inner_edges, max_value)
