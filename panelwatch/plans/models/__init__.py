"""Model training and inference jobs based on historical snapshots."""

from panelwatch.plans.models.page_rules import (
    extract_redesigned_pages,
    relearn_page_extraction,
)
from panelwatch.plans.models.price_direction import (
    predict_price_direction,
    score_price_direction,
)
from panelwatch.plans.models.scores import (
    cluster_score_profiles,
    estimate_missing_ratings,
    score_components,
)
from panelwatch.plans.models.sectors import infer_missing_sectors
from panelwatch.plans.models.splits import split_adjusted_prices

__all__ = [
    "cluster_score_profiles",
    "estimate_missing_ratings",
    "extract_redesigned_pages",
    "infer_missing_sectors",
    "predict_price_direction",
    "relearn_page_extraction",
    "score_components",
    "score_price_direction",
    "split_adjusted_prices",
]
