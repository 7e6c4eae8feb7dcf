"""Data quality audits for keys, cell parsing, deliveries and metric values."""

from panelwatch.plans.quality.cells import (
    cell_parse_profile,
    percent_grouping_audit,
    recoverable_cells,
)
from panelwatch.plans.quality.collection import (
    delivery_audit,
    page_layout_drift,
    pages_to_refetch,
    restatement_diff,
)
from panelwatch.plans.quality.figures import (
    price_jump_outliers,
    ratio_consistency,
    stale_price_runs,
)
from panelwatch.plans.quality.keys import provider_coverage, repeated_key_audit

__all__ = [
    "cell_parse_profile",
    "delivery_audit",
    "page_layout_drift",
    "pages_to_refetch",
    "percent_grouping_audit",
    "price_jump_outliers",
    "provider_coverage",
    "ratio_consistency",
    "recoverable_cells",
    "repeated_key_audit",
    "restatement_diff",
    "stale_price_runs",
]
