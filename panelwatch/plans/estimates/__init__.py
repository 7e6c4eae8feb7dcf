"""Approximate analytics: sketches and nearest-neighbour search."""

from panelwatch.plans.estimates.peers import (
    approx_comoving_stocks,
    approx_similar_stocks,
)
from panelwatch.plans.estimates.sketches import (
    approx_distinct_stocks,
    approx_frequent_unreadable_cells,
    approx_metric_quantiles,
)

__all__ = [
    "approx_comoving_stocks",
    "approx_distinct_stocks",
    "approx_frequent_unreadable_cells",
    "approx_metric_quantiles",
    "approx_similar_stocks",
]
